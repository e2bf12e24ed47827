"""Upsert laws of the keyed table and the tolerances of the approximate summaries."""

import glob
import tempfile

from pyspark.sql import functions as F

from clickcast.operators.quality import (
    KeyedImpressionTable,
    approx_distinct_per_group,
    approx_quantiles,
    conflicting_ids,
)
from clickcast.plans.ingest import load_feed
from clickcast.sources.tables import read_table

SCHEMA = "impid string, label boolean, publisher string, timestamp bigint, os string"
# Made-up impressions: a re-send whose click arrived later, a row without time, a null impid.
ROWS = [
    ("a", False, "p1", 10, "ios"),
    ("a", True, "p1", 20, "ios"),
    ("b", None, "p2", None, "android"),
    ("b", False, "p2", 5, "android"),
    ("c", None, "p3", None, None),
    (None, True, "p4", 1, "ios"),
]


def table_rows(spark, table):
    return sorted(table.current(spark).collect(), key=repr)


def test_merge_rewrites_only_the_buckets_it_touches(spark):
    table = KeyedImpressionTable(tempfile.mkdtemp(prefix="clickcast-test-") + "/t", buckets=8)
    table.merge(spark, spark.createDataFrame([(str(i), False, "p", i, "ios") for i in range(100)], SCHEMA))
    before = table.current(spark)
    again = KeyedImpressionTable(table.root, buckets=3)  # the table keeps its own number
    assert again.merge(spark, spark.createDataFrame([("7", True, "p", 7, "ios")], SCHEMA)) == 2
    assert len(glob.glob(f"{table.root}/v=1/bucket=*")) == 8 and len(glob.glob(f"{table.root}/v=2/bucket=*")) == 1
    assert {r.impid for r in table.current(spark).where("label").collect()} == {"7"} and table.current(spark).count() == 100
    assert before.where("label").count() == 0
    table.merge(spark, spark.createDataFrame([], SCHEMA))
    assert table.current(spark).count() == 100


def test_every_feed_line_is_counted_once(spark):
    # Made-up feed lines and impressions.
    lines = [("f1", '{"impid":"a","label":1}'), ("f1", '{"impid":"n"}'), ("f1", "{broken"), ("f2", '{"impid":"n","label":true}'),
             ("f2", '{"impid":null}'), ("f2", '{"impid":5}'), ("f2", ""), ("f3", '{"impid":"N"}'), ("f2", '{"impid":"m","timestamp":9}')]
    feed = spark.createDataFrame([(i, f, x) for i, (f, x) in enumerate(lines)], "line_no bigint, file string, line string").repartition(3)
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    table = KeyedImpressionTable(f"{base}/t", buckets=4)
    table.merge(spark, spark.createDataFrame(ROWS, SCHEMA))
    got = {r.file: tuple(r)[1:] for r in load_feed(feed, table, f"{base}/first").collect()}
    assert got == {"f1": (3, 1, 0, 1, 1), "f2": (5, 1, 2, 1, 1), "f3": (1, 0, 0, 1, 0)}
    loaded = table_rows(spark, table)
    assert {r.impid: r.label for r in loaded} == {"a": True, "b": False, "c": None, "n": True, "N": None, "m": None}
    again = {r.file: tuple(r)[1:] for r in load_feed(feed, table, f"{base}/second").collect()}
    assert again == {"f1": (3, 1, 0, 0, 2), "f2": (5, 1, 2, 0, 2), "f3": (1, 0, 0, 0, 1)} and table_rows(spark, table) == loaded
    aside = spark.read.parquet(f"{base}/first")
    assert {r.corrupt for r in aside.where("kind = 'corrupt'").collect()} == {"{broken", ""}


def test_merge_is_idempotent_and_order_free(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = KeyedImpressionTable(tempfile.mkdtemp(prefix="clickcast-test-") + "/t")
    once.merge(spark, df)
    first = table_rows(spark, once)
    once.merge(spark, df)
    assert table_rows(spark, once) == first
    labels = {r.impid: r.label for r in first}
    assert labels == {"a": True, "b": False, "c": None}
    assert {r.impid: r.timestamp for r in first}["b"] == 5
    halves = [df.where(F.col("timestamp") >= 10), df.where(~(F.col("timestamp") >= 10) | F.col("timestamp").isNull())]
    for order in (halves, halves[::-1]):
        t = KeyedImpressionTable(tempfile.mkdtemp(prefix="clickcast-test-") + "/t")
        for part in order:
            t.merge(spark, part)
        assert {r.impid: r.label for r in t.current(spark).collect()} == labels
    rejects = spark.read.parquet(once.root + "/rejects/v=1")
    assert rejects.count() == 1


def test_conflicting_ids(spark):
    df = spark.createDataFrame(ROWS + [("c", None, "p3", None, None)], SCHEMA)
    got = {r.impid: (r.rows, r.versions, r.clicked) for r in conflicting_ids(df).collect()}
    assert got == {"a": (2, 2, True), "b": (2, 2, False)}


def test_distinct_users_within_tolerance(spark, sf001):
    imp = read_table(spark, sf001, "impressions")
    approx = {r.publisher: r.users_approx for r in approx_distinct_per_group(imp, "publisher", "user").collect()}
    exact = {
        r.publisher: r.n
        for r in imp.groupBy("publisher").agg(F.countDistinct("user").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    close = sum(1 for p, n in exact.items() if abs(approx[p] - n) <= 0.05 * max(n, 1))
    assert close >= 0.95 * len(exact)
    assert all(approx[p] == n for p, n in exact.items() if n < 100)


def test_quantiles_within_rank_tolerance(spark, sf001):
    imp = read_table(spark, sf001, "impressions")
    values = sorted(r.bidFloor for r in imp.where(F.col("bidFloor").isNotNull()).select("bidFloor").collect())
    n = len(values)
    for r in approx_quantiles(imp, "bidFloor").collect():
        lo = values[max(0, int((r.p - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((r.p + 0.01) * n))]
        assert lo <= r.value <= hi
