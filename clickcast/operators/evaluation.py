"""Evaluation of (label, prediction, score) rows, per model, as small DataFrames.

Every metric reduces the scored rows with partial (map-side) aggregation to at most one row per
(group, label, prediction) or per (group, distinct score) before anything else happens, so the
work after the first shuffle is proportional to the number of models and distinct scores, never to
rows. Curve metrics (ROC, precision-recall, thresholds) need running totals over distinct scores;
those use :func:`clickcast.operators.ranking.running_sums`, which spreads a model's scores over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.operators.ranking import running_sums


def impression_labels(impressions: DataFrame) -> DataFrame:
    """One row per non-null impid: ``label`` 1.0 when any of its rows is a click, else 0.0.

    Partial aggregation collapses repeated impids before the shuffle, so a hot impid costs nothing.
    """
    return (
        impressions.where(F.col("impid").isNotNull())
        .groupBy("impid")
        .agg(F.max(fx.encode_label("label")).alias("label"))
    )


def scored_pairs(model_scores: DataFrame, impressions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Stored scores paired with the label of their impression.

    Score rows need a non-null impid, score and prediction, and an impression with that impid;
    repeated score rows count each time. Columns: model, impid, score, prediction, label, and any
    ``extra`` score-table columns. The join is an inner equi-join on impid; the impression side has
    one row per impid, and skewed impids are split by adaptive execution.
    """
    scores = model_scores.where(
        F.col("impid").isNotNull() & F.col("score").isNotNull() & F.col("prediction").isNotNull()
    ).select("model", "impid", "score", "prediction", *extra)
    return scores.join(impression_labels(impressions), "impid", "inner")


def outcome_cells(pairs: DataFrame, group_cols: Sequence[str] = ("model",), label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """tp, fn, fp, tn and total per group, from one aggregation."""
    lab = F.col(label) == F.lit(1.0)
    pred = F.col(prediction) == F.lit(1.0)
    return pairs.groupBy(*group_cols).agg(
        F.count_if(pred & lab).alias("tp"),
        F.count_if(~pred & lab).alias("fn"),
        F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & ~lab).alias("tn"),
        F.count(F.lit(1)).alias("total"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_confusion_metrics(cells: DataFrame) -> DataFrame:
    """Add accuracy, per-class precision/recall/FPR and their class-weighted means to outcome cells.

    A class never predicted has precision 0; other undefined ratios are null.
    """
    tp, fn, fp, tn, total = (F.col(c) for c in ("tp", "fn", "fp", "tn", "total"))
    pos = tp + fn
    neg = fp + tn
    prec1 = F.coalesce(_ratio(tp, tp + fp), F.lit(0.0))
    prec0 = F.coalesce(_ratio(tn, tn + fn), F.lit(0.0))
    rec1 = _ratio(tp, pos)
    rec0 = _ratio(tn, neg)
    fpr1 = _ratio(fp, neg)
    fpr0 = _ratio(fn, pos)
    share1 = _ratio(pos, total)
    share0 = _ratio(neg, total)

    def weighted(m0: Column, m1: Column) -> Column:
        part0 = F.when(neg > 0, m0 * share0).otherwise(F.lit(0.0))
        part1 = F.when(pos > 0, m1 * share1).otherwise(F.lit(0.0))
        return part0 + part1

    both = (pos > 0) & (neg > 0)
    return cells.select(
        "*",
        _ratio(tp + tn, total).alias("accuracy"),
        prec0.alias("precision_0"),
        prec1.alias("precision_1"),
        rec0.alias("recall_0"),
        rec1.alias("recall_1"),
        fpr0.alias("fpr_0"),
        fpr1.alias("fpr_1"),
        weighted(prec0, prec1).alias("weighted_precision"),
        weighted(F.coalesce(rec0, F.lit(0.0)), F.coalesce(rec1, F.lit(0.0))).alias("weighted_recall"),
        F.when(both, weighted(fpr0, fpr1)).alias("weighted_fpr"),
    )


def confusion_matrix(cells: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Four rows per group: (actual, predicted, n), zero cells included."""
    stacked = F.explode(
        F.array(
            F.struct(F.lit(0.0).alias("actual"), F.lit(0.0).alias("predicted"), F.col("tn").alias("n")),
            F.struct(F.lit(0.0).alias("actual"), F.lit(1.0).alias("predicted"), F.col("fp").alias("n")),
            F.struct(F.lit(1.0).alias("actual"), F.lit(0.0).alias("predicted"), F.col("fn").alias("n")),
            F.struct(F.lit(1.0).alias("actual"), F.lit(1.0).alias("predicted"), F.col("tp").alias("n")),
        )
    ).alias("cell")
    return cells.select(*group_cols, stacked).select(*group_cols, "cell.actual", "cell.predicted", "cell.n")


def per_label_metrics(cells: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Two rows per group: precision, recall and FPR of class 0.0 and of class 1.0."""
    m = with_confusion_metrics(cells)
    stacked = F.explode(
        F.array(
            F.struct(F.lit(0.0).alias("label"), F.col("precision_0").alias("precision"),
                     F.col("recall_0").alias("recall"), F.col("fpr_0").alias("fpr")),
            F.struct(F.lit(1.0).alias("label"), F.col("precision_1").alias("precision"),
                     F.col("recall_1").alias("recall"), F.col("fpr_1").alias("fpr")),
        )
    ).alias("m")
    return m.select(*group_cols, stacked).select(*group_cols, "m.label", "m.precision", "m.recall", "m.fpr")


def squared_error(pairs: DataFrame, group_cols: Sequence[str] = ("model",), label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """RMSE of prediction against label per group."""
    err = F.col(prediction) - F.col(label)
    return pairs.groupBy(*group_cols).agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def score_counts(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per (group, distinct score): the input of every curve metric."""
    lab = F.col(label) == F.lit(1.0)
    return pairs.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.count_if(lab).alias("pos"),
        F.count_if(~lab).alias("neg"),
    )


def threshold_counts(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
                     label: str = "label", slices: int | None = None) -> DataFrame:
    """For each group and distinct score t: pairs at or above t (cum_pos, cum_neg), pairs at t
    (pos, neg) and the group totals (total_pos, total_neg)."""
    counts = score_counts(pairs, group_cols, score, label)
    cum = running_sums(counts, group_cols, [F.col("threshold").desc()], ["pos", "neg"], slices=slices)
    totals = counts.groupBy(*group_cols).agg(
        F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg")
    )
    return cum.join(totals, list(group_cols), "inner")


def threshold_metrics(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
                      label: str = "label", slices: int | None = None) -> DataFrame:
    """Precision and recall per group and distinct score t when ``score >= t`` predicts a click."""
    t = threshold_counts(pairs, group_cols, score, label, slices)
    return t.select(
        *group_cols,
        "threshold",
        _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _ratio(F.col("cum_pos"), F.col("total_pos")).alias("recall"),
    )


def roc_curve(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
              label: str = "label", slices: int | None = None) -> DataFrame:
    """False- and true-positive rate per group and distinct score threshold."""
    t = threshold_counts(pairs, group_cols, score, label, slices)
    return t.select(
        *group_cols,
        "threshold",
        _ratio(F.col("cum_neg"), F.col("total_neg")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("total_pos")).alias("tpr"),
    )


def roc_auc(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
            label: str = "label", out: str = "auc", slices: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per group (ties count half); null when a class is absent.

    Each distinct score adds the trapezoid ``neg * (cum_pos - pos / 2)`` (in pair units); the sum
    over P * N is the area. Only running positive counts are needed.
    """
    counts = score_counts(pairs, group_cols, score, label)
    cum = running_sums(counts, group_cols, [F.col("threshold").desc()], ["pos"], slices=slices)
    area = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))
    agg = cum.groupBy(*group_cols).agg(
        F.sum(area).alias("__area"),
        F.sum("pos").alias("__p"),
        F.sum("neg").alias("__n"),
    )
    return agg.select(
        *group_cols,
        F.when((F.col("__p") > 0) & (F.col("__n") > 0),
               F.col("__area") / (F.col("__p").cast("double") * F.col("__n"))).alias(out),
    )


def pr_auc(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
           label: str = "label", slices: int | None = None) -> DataFrame:
    """Exact area under the precision-recall curve per group, trapezoids between consecutive
    thresholds, starting at (recall 0, precision of the highest threshold). Null without positives.
    """
    t = threshold_counts(pairs, group_cols, score, label, slices)
    cum_all = F.col("cum_pos") + F.col("cum_neg")
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_all = cum_all - F.col("pos") - F.col("neg")
    precision = F.col("cum_pos").cast("double") / cum_all
    prev_precision = F.when(prev_all > 0, prev_pos.cast("double") / prev_all).otherwise(precision)
    d_recall = F.col("pos").cast("double") / F.col("total_pos")
    piece = F.when(F.col("total_pos") > 0, d_recall * (precision + prev_precision) / F.lit(2.0))
    agg = t.groupBy(*group_cols).agg(F.sum(piece).alias("auc_pr"), F.max("total_pos").alias("__p"))
    return agg.select(*group_cols, F.when(F.col("__p") > 0, F.col("auc_pr")).alias("auc_pr"))


def roc_auc_binned(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
                   label: str = "label", bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` score bins that hold about equally many pairs of a group.

    The bounds are approximate quantiles, so neither outliers nor scores crowded into a narrow range
    take the detail away. After binning a group has at most ``bins`` rows, so the running totals use a
    plain window.
    """
    lab = F.col(label) == F.lit(1.0)
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    bounds = pairs.groupBy(*group_cols).agg(F.percentile_approx(score, shares, 20 * bins).alias("__bounds"))
    # A binary search counts the bounds below the score.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(bins.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(F.col("__bounds"), at + step - 1) < F.col(score), step).otherwise(0))
    binned = pairs.join(bounds, list(group_cols), "inner").select(*group_cols, below.alias("__bin"), lab.alias("__lab"))
    counts = binned.groupBy(*group_cols, "__bin").agg(
        F.count_if(F.col("__lab")).alias("pos"), F.count_if(~F.col("__lab")).alias("neg")
    )
    w = Window.partitionBy(*group_cols).orderBy(F.col("__bin").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counts.withColumn("cum_pos", F.sum("pos").over(w))
    area = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))
    agg = cum.groupBy(*group_cols).agg(
        F.sum(area).alias("__area"), F.sum("pos").alias("__p"), F.sum("neg").alias("__n")
    )
    return agg.select(
        *group_cols,
        F.when((F.col("__p") > 0) & (F.col("__n") > 0),
               F.col("__area") / (F.col("__p").cast("double") * F.col("__n"))).alias("auc_approx"),
    )


def calibration(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
                label: str = "label", buckets: int = 10) -> DataFrame:
    """Mean score against observed click rate in ``buckets`` equal score buckets of [0, 1]."""
    bucket = F.least(F.floor(F.col(score) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    return pairs.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("click_rate"),
    )


def evaluation_report(pairs: DataFrame, group_cols: Sequence[str] = ("model",), score: str = "score",
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per group: outcome counts, accuracy, weighted precision/recall/FPR, ROC area, RMSE.

    All parts come from the same pairs: one aggregation for the counts and the error, one for the
    ROC area; the two small results are joined per group.
    """
    lab = F.col(label) == F.lit(1.0)
    pred = F.col(prediction) == F.lit(1.0)
    err = F.col(prediction) - F.col(label)
    cells = pairs.groupBy(*group_cols).agg(
        F.count_if(pred & lab).alias("tp"),
        F.count_if(~pred & lab).alias("fn"),
        F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & ~lab).alias("tn"),
        F.count(F.lit(1)).alias("total"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
    m = with_confusion_metrics(cells)
    auc = roc_auc(pairs, group_cols, score, label)
    return m.join(auc, list(group_cols), "left").select(
        *group_cols,
        F.col("total").alias("pairs"),
        "tp", "fp", "fn", "tn",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_fpr",
        "auc",
        "rmse",
    )
