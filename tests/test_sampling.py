"""Balancing, sampling and splitting: exact counts, seeds, and no dependence on partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from clickcast.operators.sampling import (
    assign_folds,
    balance_classes,
    balance_classes_sampled,
    class_weights,
    train_test_split,
)


def labelled(spark, clicks, others, copies=1, null_labels=0):
    rows = [(f"c{i}", True) for i in range(clicks)]
    rows += [(f"n{i}", False) for i in range(others)] * copies
    rows += [(f"u{i}", None) for i in range(null_labels)]
    return spark.createDataFrame(rows, "impid string, label boolean")


@pytest.mark.parametrize("clicks,others,expected", [(2, 8, 4), (6, 2, 8), (0, 5, 0), (5, 0, 5)])
def test_balance_counts(spark, clicks, others, expected):
    out = balance_classes(labelled(spark, clicks, others))
    assert out.count() == expected
    assert out.where(F.col("label")).count() == clicks


def test_balance_null_labels_are_non_clicks(spark):
    out = balance_classes(labelled(spark, 3, 0, null_labels=10))
    assert out.count() == 6
    assert out.where(F.col("label").isNull()).count() == 3


def test_balance_ignores_partitioning_and_repeats(spark):
    df = labelled(spark, 300, 2000, copies=2)
    a = sorted(r.impid for r in balance_classes(df.repartition(3), seed=7).collect())
    b = sorted(r.impid for r in balance_classes(df.repartition(11), seed=7).collect())
    assert a == b and len(a) == 600
    c = sorted(r.impid for r in balance_classes(df.repartition(11), seed=8).collect())
    assert c != a


def test_balance_with_one_hot_row_holding_a_third(spark):
    # One repeated non-click row makes up a third of the table.
    rows = [(f"c{i}", True) for i in range(500)] + [(f"n{i}", False) for i in range(500)] + [("hot", False)] * 500
    df = spark.createDataFrame(rows, "impid string, label boolean")
    out = balance_classes(df)
    assert out.count() == 1000 and out.where(~F.col("label")).count() == 500


def test_sampled_is_close_and_stable(spark):
    df = labelled(spark, 400, 4000, copies=2)
    a = balance_classes_sampled(df.repartition(4), seed=3)
    b = balance_classes_sampled(df.repartition(9), seed=3)
    kept = a.where(~F.col("label")).count()
    assert abs(kept - 400) <= 4 * math.sqrt(400)
    assert sorted(r.impid for r in a.collect()) == sorted(r.impid for r in b.collect())


def test_split_depends_on_key_and_seed_only(spark):
    rows = [(f"id{i % 5000}", i) for i in range(12000)] + [(None, i) for i in range(50)]
    df = spark.createDataFrame(rows, "impid string, n int")
    a = train_test_split(df.repartition(3), seed=1).select("impid", "n", "side")
    b = train_test_split(df.repartition(13), seed=1).select("impid", "n", "side")
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    per_key = a.where(F.col("impid").isNotNull()).groupBy("impid").agg(F.countDistinct("side").alias("k"))
    assert per_key.where(F.col("k") > 1).count() == 0
    share = a.where(F.col("side") == "train").count() / a.count()
    assert abs(share - 0.7) < 0.02


def test_folds_cover_every_row_once(spark):
    df = spark.range(5000).select(F.concat(F.lit("i"), F.col("id").cast("string")).alias("impid"))
    folded = assign_folds(df, 5, seed=2)
    counts = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert set(counts) == set(range(5)) and sum(counts.values()) == 5000


def test_class_weights_balance_the_classes(spark):
    out = class_weights(labelled(spark, 2, 8))
    sums = {r.label: r.w for r in out.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert sums[True] == pytest.approx(sums[False])
    none = class_weights(labelled(spark, 0, 4))
    assert {r.weight for r in none.collect()} == {0.0}
