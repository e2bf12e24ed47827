"""Streaming jobs stopped and restarted on the same checkpoint lose and repeat nothing."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from clickcast.sources.json_lines import parse_impression_lines
from clickcast.sources.tables import finished_numbers, read_table
from clickcast.streaming import jobs
from clickcast.streaming.update_log import UpdateLog


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_ingest_resumes_without_loss_or_repeats(spark, sf0001):
    lines = read_table(spark, sf0001, "impression_lines")
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    landing = f"{base}/landing"
    land(lines.where(F.col("line_no") < 50), landing, "part1")
    stream = jobs.read_stream(spark, f"{landing}/*", jobs.LINE_SCHEMA)
    jobs.ingest_lines_stream(stream, f"{base}/out", f"{base}/ckpt")
    land(lines.where(F.col("line_no") >= 50), landing, "part2")
    jobs.ingest_lines_stream(jobs.read_stream(spark, f"{landing}/*", jobs.LINE_SCHEMA), f"{base}/out", f"{base}/ckpt")
    jobs.ingest_lines_stream(jobs.read_stream(spark, f"{landing}/*", jobs.LINE_SCHEMA), f"{base}/out", f"{base}/ckpt")
    got = jobs.ingested_rows(spark, f"{base}/out")
    assert got.count() == lines.count()
    assert got.select("line_no").distinct().count() == lines.count()
    expected = parse_impression_lines(lines).select(*jobs.LANDED_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hourly_counts_with_late_rows_and_milliseconds(spark):
    # Made-up impressions over three restarts: 2026-03-02 10:00 UTC is 1772445600 in epoch seconds.
    ten, parts = 1772445600, []
    parts.append([("p", ten, False), ("p", ten + 3599, True), ("q", ten * 1000 + 999, True), (None, ten + 3600, None), ("p", None, True)])
    parts.append([("p", (ten + 60) * 1000, True), ("p", ten - 1, False)])
    parts.append([("p", ten + 5, False), (None, ten + 3700, True)])
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    schema = spark.createDataFrame([], "publisher string, timestamp bigint, label boolean").schema
    for i, rows in enumerate(parts):
        land(spark.createDataFrame(rows, schema), f"{base}/landing", str(i))
        jobs.hourly_counts_stream(jobs.read_stream(spark, f"{base}/landing/*", schema), f"{base}/out", f"{base}/ckpt")
    got = {(f"{r.window_start:%m-%d %H:%M}", r.publisher, r.impressions, r.clicks) for r in jobs.hourly_counts(spark, f"{base}/out").collect()}
    assert got == {("03-02 10:00", "p", 4, 2), ("03-02 10:00", "q", 1, 1), ("03-02 11:00", None, 2, 1), ("03-02 09:00", "p", 1, 0)}


def test_update_log_folds_and_replays(spark):
    schema = "k string, n bigint"
    log = UpdateLog(tempfile.mkdtemp(prefix="clickcast-test-"), schema, lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), fold_every=2)
    assert log.current(spark).count() == 0
    for batch in (0, 1, 1, 2, 3, 3, 4):  # batches 1 and 3 are replayed
        log.write(spark.createDataFrame([("a", 1), (f"b{batch}", batch)], schema), batch)
        if batch == 3:
            assert finished_numbers(spark, log.root, "upto") == [1, 3]
    assert {tuple(r) for r in log.current(spark).collect()} == {("a", 5), *((f"b{i}", i) for i in range(5))}


def test_monitor_corrects_totals_when_clicks_come_late(spark):
    # Made-up scores and impressions. The day's end in UTC tells whether the session's time zone matters.
    day = datetime.datetime(2026, 3, 2, 23, 59, tzinfo=datetime.timezone.utc)
    late = datetime.datetime(2026, 3, 3, 0, 1, tzinfo=datetime.timezone.utc)
    scores = [("a", "m", 0.9, 1.0, day), ("a", "m", 0.9, 1.0, day), ("b", "m", 0.2, 0.0, day), ("b", "n", 0.7, 1.0, late),
              ("c", "m", None, 1.0, day), ("d", "m", 0.5, 0.0, day), (None, "m", 0.5, 0.0, day)]
    views = [("a", False), ("b", False), ("b", False), ("b", True), ("a", None), ("c", True), (None, True)]
    of_scores, of_views = jobs.SCORE_SCHEMA, spark.createDataFrame([], "impid string, label boolean").schema
    d, e = datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)
    want = {("m", d, 3, 1, 2, 0, round(2.0 / 3, 9)), ("n", e, 1, 1, 1, 1, 0.7)}
    for order in (("s", "v0", "v1"), ("v0", "s", "v1"), ("v0", "v1", "s"), ("v1", "s0", "v0", "s1")):
        base = tempfile.mkdtemp(prefix="clickcast-test-")
        for name in ("scores", "views"):
            land(spark.createDataFrame([], of_scores if name == "scores" else of_views), f"{base}/{name}", "none")
        for part in order:
            half = {"0": slice(0, 3), "1": slice(3, None)}.get(part[1:], slice(None))
            rows, schema, name = (scores, of_scores, "scores") if part[0] == "s" else (views, of_views, "views")
            land(spark.createDataFrame(rows[half], schema), f"{base}/{name}", part)
            jobs.model_monitor_stream(jobs.read_stream(spark, f"{base}/scores/*", of_scores), jobs.read_stream(spark, f"{base}/views/*", of_views),
                                      f"{base}/out", f"{base}/ckpt")
        got = {(*r[:6], round(r.mean_score, 9)) for r in jobs.model_monitor_totals(spark, f"{base}/out").collect()}
        assert got == want, order


def test_monitor_keeps_what_arrived_in_tables_instead_of_memory(spark):
    # Made-up scores of one impression, far more than it has models and days.
    day = datetime.datetime(2026, 3, 2, 12, 0, tzinfo=datetime.timezone.utc)
    views = spark.createDataFrame([("a", False), ("a", True)], "impid string, label boolean")
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    land(views.limit(0), f"{base}/views", "none")
    for part in ("first", "second"):
        land(spark.createDataFrame([("a", "m", 0.5, 1.0, day)] * 500, jobs.SCORE_SCHEMA), f"{base}/scores", part)
        if part == "second":
            land(views, f"{base}/views", part)
        jobs.model_monitor_stream(jobs.read_stream(spark, f"{base}/scores/*", jobs.SCORE_SCHEMA),
                                  jobs.read_stream(spark, f"{base}/views/*", views.schema), f"{base}/out", f"{base}/ckpt")
    assert not os.path.exists(f"{base}/ckpt/state")
    assert sorted(r.n for r in spark.read.parquet(f"{base}/out/seen/scores").collect()) == [500, 500]
    (total,) = jobs.model_monitor_totals(spark, f"{base}/out").collect()
    assert (total.pairs, total.clicks, total.predicted_clicks, total.correct, total.mean_score) == (1000, 1000, 1000, 1000, 0.5)


def test_dedupe_passes_each_impid_once_across_restarts(spark):
    # Made-up impressions: "a" arrives in both parts, nulls pass every time.
    schema = "impid string, publisher string, timestamp bigint, label boolean, os string"
    first = [("a", "p1", 1, False, "ios"), ("a", "p2", 2, True, "ios"), ("b", "p1", 3, False, None), (None, "p3", 4, None, None)]
    second = [("a", "p9", 5, True, "android"), ("c", "p1", 6, False, "ios"), (None, "p3", 7, None, None)]
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    landing = f"{base}/landing"
    land(spark.createDataFrame(first, schema), landing, "a")
    jobs.dedupe_stream(jobs.read_stream(spark, f"{landing}/*", spark.createDataFrame([], schema).schema),
                       f"{base}/out", f"{base}/ckpt")
    land(spark.createDataFrame(second, schema), landing, "b")
    jobs.dedupe_stream(jobs.read_stream(spark, f"{landing}/*", spark.createDataFrame([], schema).schema),
                       f"{base}/out", f"{base}/ckpt")
    rows = jobs.deduped_rows(spark, f"{base}/out").collect()
    keyed = sorted((r.impid, r.publisher) for r in rows if r.impid)
    assert keyed == [("a", "p1"), ("b", "p1"), ("c", "p1")]
    assert len([r for r in rows if r.impid is None]) == 2


def test_dedupe_keeps_the_first_row_in_table_order(spark, sf001):
    import duckdb

    from clickcast.plans.streams import stream_dedupe_impressions

    got = stream_dedupe_impressions(spark, sf001).collect()
    keyed = {(r.impid, r.publisher, r.timestamp, r.label, r.os) for r in got if r.impid}
    path = f"{sf001}/impressions.parquet"
    expected = set(duckdb.connect().execute(
        "SELECT impid, publisher, timestamp, label, os FROM (SELECT *, row_number() OVER "
        "(PARTITION BY impid ORDER BY file_row_number) AS rn FROM read_parquet(?, file_row_number = true) "
        "WHERE impid IS NOT NULL) WHERE rn = 1", [path]).fetchall())
    assert keyed == expected
    nulls = duckdb.connect().execute("SELECT count(*) FROM read_parquet(?) WHERE impid IS NULL", [path]).fetchall()[0][0]
    assert len([r for r in got if r.impid is None]) == nulls


def test_tables_stream_whole_whether_file_or_folder(spark, sf0001):
    from clickcast.plans import streams

    base = tempfile.mkdtemp(prefix="clickcast-test-")
    for name in ("impressions", "impression_lines"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    for job, table in ((streams.stream_ingest_lines, "impression_lines"), (streams.stream_click_counts_by_hour, None)):
        one, many = job(spark, sf0001), job(spark, base)
        assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
        assert table is None or one.count() == read_table(spark, sf0001, table).count()


def test_dedupe_keeps_the_row_of_the_earlier_file_even_if_the_later_one_is_larger(spark):
    import os

    # Made-up impressions: the later file is much larger, so Spark reads it first.
    schema = "impid string, publisher string, timestamp bigint, label boolean, os string"
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    land(spark.createDataFrame([("a", "early", 1, False, "ios")], schema), f"{base}/landing", "x")
    land(spark.createDataFrame([("a", "late", 2, True, "ios")] + [(f"i{n}", f"p{n}", n, True, "ios") for n in range(5000)], schema),
         f"{base}/landing", "a")
    for folder, time in (("x", 1_000_000), ("a", 2_000_000)):
        for name in os.listdir(f"{base}/landing/{folder}"):
            os.utime(f"{base}/landing/{folder}/{name}", (time, time))
    stream = jobs.read_stream(spark, f"{base}/landing/*", spark.createDataFrame([], schema).schema)
    for _ in range(2):  # the second run resumes and adds nothing
        jobs.dedupe_stream(stream, f"{base}/out", f"{base}/ckpt")
    rows = jobs.deduped_rows(spark, f"{base}/out")
    assert rows.count() == 5001
    assert [r.publisher for r in rows.where("impid = 'a'").collect()] == ["early"]
