"""Jobs stay exact when one key, or one group of copies, holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from clickcast.operators import evaluation as ev
from clickcast.operators.quality import approx_distinct_per_group, conflicting_ids, distinct_rows

SCHEMA = "impid string, publisher string, user string, label boolean"


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up impressions: a hot publisher with a third of the rows, re-delivered copies of one
    # row, and one impid re-sent many times with changing contents.
    normal = spark.range(6000).select(
        F.concat(F.lit("i"), F.col("id").cast("string")).alias("impid"),
        F.concat(F.lit("p"), (F.col("id") % 50).cast("string")).alias("publisher"),
        F.concat(F.lit("u"), (F.col("id") % 700).cast("string")).alias("user"),
        (F.col("id") % 9 == 0).alias("label"),
    )
    copies = spark.range(3000).select(
        F.lit("copy").alias("impid"), F.lit("hot").alias("publisher"), F.lit("u1").alias("user"),
        F.lit(False).alias("label"),
    )
    resent = spark.range(300).select(
        F.lit("resent").alias("impid"), F.lit("hot").alias("publisher"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("user"), (F.col("id") == 299).alias("label"),
    )
    return normal.unionByName(copies).unionByName(resent).repartition(7)


def test_distinct_rows_collapse_the_copies(skewed):
    assert distinct_rows(skewed).count() == 6000 + 1 + 300


def test_conflicts_of_a_hot_impid(skewed):
    got = {r.impid: (r.rows, r.versions, r.clicked) for r in conflicting_ids(skewed).collect()}
    assert got == {"resent": (300, 300, True)}


def test_distinct_users_of_a_hot_publisher(skewed):
    got = {r.publisher: (r.impressions, r.users_approx) for r in approx_distinct_per_group(skewed, "publisher", "user").collect()}
    assert got["hot"][0] == 3300
    assert abs(got["hot"][1] - 301) <= 0.05 * 301
    assert got["p0"] == (120, 14.0)


def test_scores_on_a_hot_impid(spark, skewed):
    scores = spark.range(2000).select(
        F.lit("m").alias("model"),
        F.when(F.col("id") < 700, F.lit("resent")).otherwise(F.concat(F.lit("i"), F.col("id").cast("string"))).alias("impid"),
        (F.col("id") % 100 / 100).alias("score"),
        (F.col("id") % 2).cast("double").alias("prediction"),
    )
    pairs = ev.scored_pairs(scores, skewed)
    cells = ev.outcome_cells(pairs).first()
    assert cells.total == 2000
    hot = pairs.where(F.col("impid") == "resent")
    assert hot.count() == 700 and hot.where(F.col("label") == 1.0).count() == 700


def test_all_tied_scores_give_half(spark):
    pairs = spark.createDataFrame([("m", 0.5, 1.0, float(i % 2)) for i in range(100)],
                                  "model string, score double, prediction double, label double")
    assert ev.roc_auc(pairs).first().auc == pytest.approx(0.5)
