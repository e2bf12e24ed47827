"""Jobs over stored model scores: evaluation per model, score hygiene and export layouts.

Pairs are score rows with a non-null score and prediction whose impid has an impression; a pair's
label is 1.0 when any impression with that impid was clicked. Every metric is computed from those
pairs per model with partial aggregation; see :mod:`clickcast.operators.evaluation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.functions.layout import export_columns
from clickcast.operators import bootstrap
from clickcast.operators import evaluation as ev
from clickcast.operators.ranking import rank_within_groups, running_sums
from clickcast.plans import sql_fragments as sq
from clickcast.sources.tables import materialize, read_table

DEFAULT_EXPORT_MODEL = "forest-v3"


def _pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return ev.scored_pairs(read_table(spark, table_dir, "model_scores"), read_table(spark, table_dir, "impressions"))


def outcome_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """True/false positives and negatives of each model's stored predictions."""
    return ev.outcome_cells(_pairs(spark, table_dir)).select("model", "tp", "fn", "fp", "tn", "total")


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each model's 2x2 confusion matrix as (actual, predicted, n), zero cells included."""
    return ev.confusion_matrix(ev.outcome_cells(_pairs(spark, table_dir)))


def accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each model's accuracy over its pairs."""
    m = ev.with_confusion_metrics(ev.outcome_cells(_pairs(spark, table_dir)))
    return m.select("model", F.col("total").alias("pairs"), "accuracy")


def per_label_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Precision, recall and false-positive rate per model and class."""
    return ev.per_label_metrics(ev.outcome_cells(_pairs(spark, table_dir)))


def weighted_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class-weighted precision, recall and false-positive rate per model."""
    m = ev.with_confusion_metrics(ev.outcome_cells(_pairs(spark, table_dir)))
    return m.select("model", "weighted_precision", "weighted_recall", "weighted_fpr")


def rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Root mean squared error of each model's stored prediction."""
    return ev.squared_error(_pairs(spark, table_dir))


def threshold_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Precision and recall per model at every distinct score threshold."""
    return ev.threshold_metrics(_pairs(spark, table_dir))


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """False- and true-positive rate per model at every distinct score threshold."""
    return ev.roc_curve(_pairs(spark, table_dir))


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact area under each model's ROC curve."""
    return ev.roc_auc(_pairs(spark, table_dir))


def pr_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact area under each model's precision-recall curve."""
    return ev.pr_auc(_pairs(spark, table_dir))


def roc_auc_binned(spark: SparkSession, table_dir: str, bins: int = 1000) -> DataFrame:
    """Each model's ROC area from at most ``bins`` score bins."""
    return ev.roc_auc_binned(_pairs(spark, table_dir), bins=bins)


def roc_auc_interval(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each model's exact ROC area with its 95% confidence interval, so that chance isn't taken for progress."""
    return bootstrap.roc_auc_interval(_pairs(spark, table_dir))


def evaluation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """One report row per model: counts, accuracy, weighted metrics, ROC area and RMSE."""
    return ev.evaluation_report(_pairs(spark, table_dir))


def calibration_by_score_bucket(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean score against click rate in ten score buckets per model."""
    return ev.calibration(_pairs(spark, table_dir))


def metrics_by_segment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accuracy and ROC area per model and normalised OS of the scored impression.

    A pair counts once for each distinct normalised OS among its impid's impressions.
    """
    imp = read_table(spark, table_dir, "impressions")
    scores = read_table(spark, table_dir, "model_scores")
    pairs = ev.scored_pairs(scores, imp)
    os_of = (
        imp.where(F.col("impid").isNotNull())
        .select("impid", fx.normalize_os("os").alias("os"))
        .groupBy("impid", "os")
        .agg(F.lit(1).alias("one"))
        .drop("one")
    )
    seg = pairs.join(os_of, "impid", "inner")
    groups = ["model", "os"]
    counts = seg.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("label") == 1.0).alias("clicks"),
        F.try_divide(F.count_if(F.col("label") == F.col("prediction")).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("accuracy"),
    )
    auc = ev.roc_auc(seg, groups)
    return counts.join(auc, groups, "left").select("model", "os", "pairs", "clicks", "accuracy", "auc")


def orphan_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per model: score rows, rows matching no impression (or with null impid), null impids.

    A left join against the distinct impids of the impression table (one row per impid).
    """
    scores = read_table(spark, table_dir, "model_scores").select("model", "impid")
    known = (
        read_table(spark, table_dir, "impressions")
        .where(F.col("impid").isNotNull())
        .groupBy("impid")
        .agg(F.lit(True).alias("__known"))
    )
    joined = scores.join(known, "impid", "left")
    return joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count_if(F.col("__known").isNull()).alias("orphans"),
        F.count_if(F.col("impid").isNull()).alias("null_impid"),
    )


def latest_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most recent score row of each (impid, model).

    ``max_by`` over a struct aggregates partially, so a hot impid collapses before the shuffle.
    """
    scores = read_table(spark, table_dir, "model_scores").where(F.col("impid").isNotNull())
    latest = scores.groupBy("impid", "model").agg(
        F.max_by(F.struct("score", "prediction", "scored_at"), F.col("scored_at")).alias("s")
    )
    return latest.select("impid", "model", "s.score", "s.prediction", "s.scored_at")


def score_stability(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each model's score of an impression moves from one scoring to the next.

    Re-delivered rows count once. Scorings are numbered in time order and each is joined with the
    next by that number, and the 95th percentile is read off running counts, so neither an
    impression scored very often nor a model's moves meet in one task.
    """
    rows = read_table(spark, table_dir, "model_scores").dropna(subset=["impid", "score", "prediction"]).distinct()
    order = [F.col("scored_at"), F.col("score"), F.col("prediction")]
    ranked = materialize(rank_within_groups(rows, ["model", "impid"], order, out="turn").select(
        "model", "impid", "turn", "score", "prediction"))
    before = ranked.select("model", "impid", (F.col("turn") + 1).alias("turn"), F.col("score").alias("score_before"),
                           F.col("prediction").alias("prediction_before"))
    moves = ranked.join(before, ["model", "impid", "turn"]).groupBy(
        "model", F.abs(F.col("score") - F.col("score_before")).alias("move")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("turn") == 1).alias("impids"),
        F.count_if(F.col("prediction") != F.col("prediction_before")).alias("flips"),
    )
    moves = materialize(running_sums(moves, ["model"], [F.col("move")], ["n"], prefix="upto_"))
    totals = moves.groupBy("model").agg(
        F.sum("impids").alias("rescored_impids"), F.sum("n").alias("rescorings"),
        (F.sum(F.col("move") * F.col("n")) / F.sum("n")).alias("mean_move"), F.max("move").alias("max_move"),
        F.sum("flips").alias("flips"),
    )
    p95 = moves.join(totals.select("model", "rescorings"), "model").where(
        F.col("upto_n") * 100 >= F.col("rescorings") * 95).groupBy("model").agg(F.min("move").alias("p95_move"))
    impids = ranked.groupBy("model").agg(F.count_if(F.col("turn") == 0).alias("impids"))
    none = F.lit(0).cast("bigint")
    return impids.join(totals, "model", "left").join(p95, "model", "left").select(
        "model", "impids", F.coalesce("rescored_impids", none).alias("rescored_impids"),
        F.coalesce("rescorings", none).alias("rescorings"), "mean_move", "p95_move", "max_move",
        F.coalesce("flips", none).alias("flips"),
    )


def attach_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored scores joined to their impressions by impid (inner, all matching pairs)."""
    imp = read_table(spark, table_dir, "impressions").where(F.col("impid").isNotNull()).select(
        "impid", "label", "publisher"
    )
    scores = read_table(spark, table_dir, "model_scores").where(F.col("impid").isNotNull()).select(
        "impid", "model", "score", "prediction", "scored_at"
    )
    joined = scores.join(imp, "impid", "inner")
    return joined.select("impid", "model", "score", "prediction", "scored_at", "label", "publisher")


def _model_scores_of(spark: SparkSession, table_dir: str, model: str) -> DataFrame:
    return (
        read_table(spark, table_dir, "model_scores")
        .where((F.col("model") == F.lit(model)) & F.col("impid").isNotNull())
        .select("impid", "prediction")
    )


def export_labelled(spark: SparkSession, table_dir: str, model: str = DEFAULT_EXPORT_MODEL) -> DataFrame:
    """Labelled export layout of stored predictions: banner class, prediction, then the raw
    columns in alphabetical order without size."""
    imp = read_table(spark, table_dir, "impressions").where(F.col("impid").isNotNull())
    joined = imp.join(_model_scores_of(spark, table_dir, model), "impid", "inner")
    return joined.select(
        fx.banner_size_class("size").alias("sizeReset"), "prediction", *export_columns(imp.columns)
    )


def export_unlabelled(spark: SparkSession, table_dir: str, model: str = DEFAULT_EXPORT_MODEL) -> DataFrame:
    """Unlabelled export layout: banner class, raw columns without size or label, then the
    predicted label as a boolean."""
    imp = read_table(spark, table_dir, "impressions").drop("label").where(F.col("impid").isNotNull())
    joined = imp.join(_model_scores_of(spark, table_dir, model), "impid", "inner")
    return joined.select(
        fx.banner_size_class("size").alias("sizeReset"),
        *export_columns(imp.columns),
        F.coalesce(F.col("prediction") == F.lit(1.0), F.lit(False)).alias("label"),
    )




# Reference SQL (DuckDB, over the tables as views) stating what each job returns.
_W = f"WITH {sq.PAIRS_SQL}, {sq.CELLS_SQL} "
OUTCOME_COUNTS_SQL = _W + "SELECT model, tp, fn, fp, tn, total FROM cells"
CONFUSION_MATRIX_SQL = _W + (
    "SELECT model, 0.0::DOUBLE AS actual, 0.0::DOUBLE AS predicted, tn AS n FROM cells UNION ALL "
    "SELECT model, 0.0, 1.0, fp FROM cells UNION ALL SELECT model, 1.0, 0.0, fn FROM cells UNION ALL "
    "SELECT model, 1.0, 1.0, tp FROM cells"
)
ACCURACY_SQL = _W + "SELECT model, total AS pairs, CAST(tp + tn AS DOUBLE) / total AS accuracy FROM cells"
PER_LABEL_METRICS_SQL = _W + (
    "SELECT model, 0.0::DOUBLE AS label, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS precision, "
    "CAST(tn AS DOUBLE) / nullif(tn + fp, 0) AS recall, CAST(fn AS DOUBLE) / nullif(tp + fn, 0) AS fpr FROM cells "
    "UNION ALL SELECT model, 1.0, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0), "
    "CAST(tp AS DOUBLE) / nullif(tp + fn, 0), CAST(fp AS DOUBLE) / nullif(tn + fp, 0) FROM cells"
)
_WEIGHTED = (
    "SELECT model, "
    "coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) * (tn + fp) / total "
    "+ coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) * (tp + fn) / total AS weighted_precision, "
    "CAST(tp + tn AS DOUBLE) / total AS weighted_recall, "
    "CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN CAST(fn AS DOUBLE) / (tp + fn) * (tn + fp) / total "
    "+ CAST(fp AS DOUBLE) / (tn + fp) * (tp + fn) / total END AS weighted_fpr"
)
WEIGHTED_METRICS_SQL = _W + _WEIGHTED + " FROM cells"
RMSE_SQL = f"WITH {sq.PAIRS_SQL} SELECT model, sqrt(avg((prediction - label) * (prediction - label))) AS rmse FROM pairs GROUP BY model"
_T = f"WITH {sq.PAIRS_SQL}, {sq.THRESHOLDS_SQL} "
THRESHOLD_METRICS_SQL = _T + (
    "SELECT model, threshold, CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg) AS precision, "
    "CAST(cum_pos AS DOUBLE) / nullif(total_pos, 0) AS recall FROM cum"
)
ROC_CURVE_SQL = _T + (
    "SELECT model, threshold, CAST(cum_neg AS DOUBLE) / nullif(total_neg, 0) AS fpr, "
    "CAST(cum_pos AS DOUBLE) / nullif(total_pos, 0) AS tpr FROM cum"
)
ROC_AUC_SQL = _T + (
    "SELECT model, CASE WHEN max(total_pos) > 0 AND max(total_neg) > 0 THEN "
    "sum(neg * (cum_pos - pos / 2.0)) / (max(total_pos) * max(total_neg)) END AS auc FROM cum GROUP BY model"
)
PR_AUC_SQL = _T + (
    ", pts AS (SELECT *, CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg) AS p, "
    "lag(CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg)) OVER (PARTITION BY model ORDER BY threshold DESC) AS prev_p FROM cum) "
    "SELECT model, CASE WHEN max(total_pos) > 0 THEN sum(CAST(pos AS DOUBLE) / total_pos * (p + coalesce(prev_p, p)) / 2) END "
    "AS auc_pr FROM pts GROUP BY model"
)
CALIBRATION_BY_SCORE_BUCKET_SQL = (
    f"WITH {sq.PAIRS_SQL} SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS bucket, count(*) AS pairs, "
    "avg(score) AS mean_score, avg(label) AS click_rate FROM pairs GROUP BY ALL"
)
EVALUATION_REPORT_SQL = (
    f"WITH {sq.PAIRS_SQL}, {sq.CELLS_SQL}, {sq.THRESHOLDS_SQL}, "
    "auc AS (SELECT model, CASE WHEN max(total_pos) > 0 AND max(total_neg) > 0 THEN "
    "sum(neg * (cum_pos - pos / 2.0)) / (max(total_pos) * max(total_neg)) END AS auc FROM cum GROUP BY model), "
    "err AS (SELECT model, sqrt(avg((prediction - label) * (prediction - label))) AS rmse FROM pairs GROUP BY model), "
    f"w AS ({_WEIGHTED} FROM cells) "
    "SELECT c.model, c.total AS pairs, tp, fp, fn, tn, CAST(tp + tn AS DOUBLE) / total AS accuracy, "
    "weighted_precision, weighted_recall, weighted_fpr, auc, rmse FROM cells c JOIN w USING (model) "
    "JOIN auc USING (model) JOIN err USING (model)"
)
SCORE_STABILITY_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM model_scores WHERE impid IS NOT NULL AND score IS NOT NULL AND prediction IS NOT NULL), "
    "m AS (SELECT model, impid, abs(score - lag(score) OVER w) AS move, prediction != lag(prediction) OVER w AS flip "
    "FROM d WINDOW w AS (PARTITION BY model, impid ORDER BY scored_at, score, prediction)) "
    "SELECT model, count(DISTINCT impid) AS impids, count(DISTINCT impid) FILTER (WHERE move IS NOT NULL) AS rescored_impids, "
    "count(move) AS rescorings, avg(move) AS mean_move, quantile_disc(move, 0.95) AS p95_move, max(move) AS max_move, "
    "count(*) FILTER (WHERE flip) AS flips FROM m GROUP BY model"
)
ORPHAN_SCORES_SQL = (
    "SELECT s.model, count(*) AS score_rows, count(*) FILTER (WHERE k.impid IS NULL) AS orphans, "
    "count(*) FILTER (WHERE s.impid IS NULL) AS null_impid FROM model_scores s "
    "LEFT JOIN (SELECT DISTINCT impid FROM impressions WHERE impid IS NOT NULL) k ON s.impid = k.impid GROUP BY s.model"
)
ATTACH_PREDICTIONS_SQL = (
    "SELECT s.impid, s.model, s.score, s.prediction, s.scored_at, i.label, i.publisher "
    "FROM model_scores s JOIN impressions i ON s.impid = i.impid"
)
_EXPORT_RAW = "appOrSite, bidFloor, city, exchange, i.impid, interests, {label}media, network, os, publisher, timestamp, type, user"
EXPORT_LABELLED_SQL = (
    f"SELECT {sq.size_sql()} AS sizeReset, s.prediction, " + _EXPORT_RAW.format(label="label, ")
    + " FROM impressions i JOIN model_scores s ON i.impid = s.impid WHERE s.model = 'forest-v3'"
)
EXPORT_UNLABELLED_SQL = (
    f"SELECT {sq.size_sql()} AS sizeReset, " + _EXPORT_RAW.format(label="")
    + ", coalesce(s.prediction = 1.0, false) AS label FROM impressions i JOIN model_scores s ON i.impid = s.impid "
    "WHERE s.model = 'forest-v3'"
)
METRICS_BY_SEGMENT_SQL = (
    f"WITH {sq.PAIRS_SQL}, "
    f"os_of AS (SELECT DISTINCT impid, {sq.os_sql()} AS os FROM impressions WHERE impid IS NOT NULL), "
    "seg AS (SELECT p.*, o.os FROM pairs p JOIN os_of o ON p.impid = o.impid), "
    "per_t AS (SELECT model, os, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg "
    "FROM seg GROUP BY ALL), "
    "cum AS (SELECT *, sum(pos) OVER (PARTITION BY model, os ORDER BY score DESC) AS cum_pos FROM per_t), "
    "auc AS (SELECT model, os, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN "
    "sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM cum GROUP BY ALL) "
    "SELECT s.model, s.os, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS clicks, "
    "CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy, any_value(a.auc) AS auc "
    "FROM seg s JOIN auc a ON s.model = a.model AND s.os = a.os GROUP BY s.model, s.os"
)
