"""Metrics on the ten-pair example, and running totals against a one-task window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickcast.operators import evaluation as ev
from clickcast.operators.ranking import rank_within_groups, running_sums

EXAMPLE = [(.9, 1), (.8, 1), (.8, 0), (.7, 1), (.6, 0), (.4, 1), (.3, 0), (.3, 0), (.2, 0), (.1, 0)]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [("m", float(s), 1.0 if s > 0.5 else 0.0, float(lab)) for s, lab in EXAMPLE]
    return spark.createDataFrame(rows, "model string, score double, prediction double, label double")


def test_outcome_counts(pairs):
    r = ev.outcome_cells(pairs).first()
    assert (r.tp, r.fn, r.fp, r.tn, r.total) == (3, 1, 2, 4, 10)


def test_confusion_and_rates(pairs):
    m = ev.with_confusion_metrics(ev.outcome_cells(pairs)).first()
    assert m.accuracy == pytest.approx(0.7)
    assert m.weighted_precision == pytest.approx(0.72)
    assert m.weighted_recall == pytest.approx(0.7)
    assert m.weighted_fpr == pytest.approx(0.283333, abs=1e-6)
    per = {r.label: r for r in ev.per_label_metrics(ev.outcome_cells(pairs)).collect()}
    assert per[0.0].precision == pytest.approx(0.8) and per[0.0].recall == pytest.approx(0.666667, abs=1e-6)
    assert per[1.0].precision == pytest.approx(0.6) and per[1.0].fpr == pytest.approx(0.333333, abs=1e-6)
    cells = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(ev.outcome_cells(pairs)).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}


def test_curve_metrics(pairs):
    assert ev.roc_auc(pairs).first().auc == pytest.approx(0.854167, abs=1e-6)
    assert ev.roc_auc(pairs, score="prediction").first().auc == pytest.approx(0.708333, abs=1e-6)
    assert ev.squared_error(pairs).first().rmse == pytest.approx(0.547723, abs=1e-6)
    t = {r.threshold: r for r in ev.threshold_metrics(pairs, score="prediction").collect()}
    assert t[1.0].precision == pytest.approx(0.6) and t[1.0].recall == pytest.approx(0.75)
    assert t[0.0].precision == pytest.approx(0.4) and t[0.0].recall == pytest.approx(1.0)
    assert ev.pr_auc(pairs, score="prediction").first().auc_pr == pytest.approx(0.575)
    assert abs(ev.roc_auc_binned(pairs).first().auc_approx - 0.854167) < 0.01


def test_one_class_gives_null_auc(spark):
    one = spark.createDataFrame([("m", 0.3, 0.0, 0.0), ("m", 0.6, 1.0, 0.0)],
                                "model string, score double, prediction double, label double")
    assert ev.roc_auc(one).first().auc is None
    assert ev.with_confusion_metrics(ev.outcome_cells(one)).first().weighted_fpr is None


def test_running_sums_match_a_window(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("string").alias("g"),
        (F.col("id") * 7919 % 1000).alias("s"),
        F.col("id").alias("tie"),
        (F.col("id") % 5).alias("v"),
        F.lit("unused").alias("extra"),
    )
    order = [F.col("s").desc(), F.col("tie")]
    got = running_sums(df, ["g"], order, ["v"], slices=7).select("g", "tie", "cum_v")
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("g", "tie", F.sum("v").over(w).alias("ref"))
    joined = got.join(ref, ["g", "tie"])
    assert joined.count() == 3000
    assert joined.where(F.col("cum_v") != F.col("ref")).count() == 0
    ranks = rank_within_groups(df.select("g", "s", "tie"), ["g"], order, slices=5)
    assert sorted(r.rank for r in ranks.where(F.col("g") == "1").collect()) == list(range(1000))


def test_binned_area_survives_an_outlier(spark):
    from clickcast.operators.evaluation import roc_auc_binned

    rows = [("m", i / 1e6, float(i >= 500)) for i in range(1000)] + [("m", 1.0, 1.0)]
    got = roc_auc_binned(spark.createDataFrame(rows, "model string, score double, label double")).first()
    assert abs(got.auc_approx - 1.0) < 0.01
