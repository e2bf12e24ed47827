"""Streaming jobs run to completion over a table folder, each returning its final result.

Each job treats the table folder as a landing folder, processes every file available, and returns
what its output holds afterwards. Run again on the same checkpoint, a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.plans.training import train_click_model
from clickcast.sources.tables import read_table, scratch_path, stream_path
from clickcast.streaming import jobs


def stream_ingest_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landing JSON lines parsed continuously into typed rows, corrupt lines quarantined."""
    base = scratch_path(spark, "stream_ingest_lines")
    jobs.ingest_lines_stream(jobs.line_stream(spark, stream_path(table_dir, "impression_lines")), f"{base}/out", f"{base}/checkpoint")
    return jobs.ingested_rows(spark, f"{base}/out")


def stream_score_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bid requests scored continuously with a saved model, appended exactly once."""
    base = scratch_path(spark, "stream_score_impressions")
    train_click_model(read_table(spark, table_dir, "impressions"), f"{base}/model")
    model = jobs.load_scoring_model(f"{base}/model")
    jobs.score_stream(jobs.request_stream(spark, stream_path(table_dir, "bid_requests")), model, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_click_counts_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running impressions and clicks per publisher and UTC hour as impressions stream in."""
    base = scratch_path(spark, "stream_click_counts_by_hour")
    jobs.hourly_counts_stream(jobs.impression_stream(spark, stream_path(table_dir, "impressions")), f"{base}/out", f"{base}/checkpoint")
    return jobs.hourly_counts(spark, f"{base}/out")


def stream_dedupe_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each impid passed on once, the first time it arrives; rows without impid all pass."""
    base = scratch_path(spark, "stream_dedupe_impressions")
    jobs.dedupe_stream(jobs.impression_stream(spark, stream_path(table_dir, "impressions")), f"{base}/out", f"{base}/checkpoint")
    return jobs.deduped_rows(spark, f"{base}/out")


def stream_model_monitor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily quality totals of each stored model, from scores and impressions that both stream in."""
    base = scratch_path(spark, "stream_model_monitor")
    scores = jobs.score_rows_stream(spark, stream_path(table_dir, "model_scores"))
    impressions = jobs.impression_stream(spark, stream_path(table_dir, "impressions"))
    jobs.model_monitor_stream(scores, impressions, f"{base}/out", f"{base}/checkpoint")
    return jobs.model_monitor_totals(spark, f"{base}/out")


# Reference SQL (DuckDB, over the tables as views): the same totals over both whole tables at once.
STREAM_MODEL_MONITOR_SQL = (
    "WITH l AS (SELECT impid, CAST(max(CASE WHEN label THEN 1 ELSE 0 END) AS DOUBLE) AS label FROM impressions "
    "WHERE impid IS NOT NULL GROUP BY impid) SELECT model, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS scored_day, "
    "count(*) AS pairs, count_if(label = 1) AS clicks, count_if(prediction = 1) AS predicted_clicks, "
    "count_if(prediction = label) AS correct, avg(score) AS mean_score FROM model_scores JOIN l USING (impid) "
    "WHERE score IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL"
)
