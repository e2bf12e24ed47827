"""Structured Streaming jobs: ingest, scoring, hourly counts and dedupe over arriving files.

Every job keeps its progress in a checkpoint folder and writes each micro-batch idempotently
(``batch=<id>`` folders replaced on replay, or Spark's exactly-once file sink), so a stop and
restart neither loses nor repeats rows. The ``run_*`` functions start a query, process everything
available (``availableNow``), wait for it and return the job's result read from its output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.functions import features as fx
from clickcast.operators.models import score
from clickcast.sources.json_lines import CORRUPT, parse_impression_lines
from clickcast.sources.model_store import load_model
from clickcast.sources.schema import IMPRESSION_SCHEMA
from clickcast.sources.tables import path_exists
from clickcast.streaming.update_log import UpdateLog

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
LANDED_COLUMNS = (
    "line_no", "file", "appOrSite", "bidFloor", "city", "exchange", "impid", "interests", "media",
    "network", "os", "publisher", "timestamp", "type", "user", "label", "size", CORRUPT,
)
BATCH = "batch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _empty_or_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one before any batch has written it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------------------------------------
# Ingest: landing lines to the typed table, corrupt lines to a quarantine.


def ingest_lines_stream(lines: DataFrame, output: str, checkpoint: str) -> None:
    """Parse a stream of landing lines; typed rows go to ``<output>/impressions``, corrupt lines to
    ``<output>/quarantine``, each micro-batch into its own ``batch=<id>`` folder (replaced if the
    batch is replayed after a failure, so nothing is written twice)."""
    parsed = parse_impression_lines(lines).select(*LANDED_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col(CORRUPT).isNull())
            bad = batch.where(F.col(CORRUPT).isNotNull())
            good.write.mode("overwrite").parquet(f"{output}/impressions/{BATCH}={batch_id}")
            bad.write.mode("overwrite").parquet(f"{output}/quarantine/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    _run(parsed.writeStream.foreachBatch(write_batch), checkpoint)


def _landed_schema(spark: SparkSession) -> T.StructType:
    return parse_impression_lines(spark.createDataFrame([], LINE_SCHEMA)).select(*LANDED_COLUMNS).schema


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """Typed rows and quarantined lines written by :func:`ingest_lines_stream` (empty before the
    first non-empty micro-batch)."""
    schema = _landed_schema(spark)
    good = _empty_or_read(spark, f"{output}/impressions", schema)
    bad = _empty_or_read(spark, f"{output}/quarantine", schema)
    return good.unionByName(bad).select(*LANDED_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Scoring with a saved model.


def score_stream(requests: DataFrame, model: PipelineModel, output: str, checkpoint: str) -> None:
    """Score arriving bid requests with a model loaded once; append the export layout to
    ``output`` with Spark's exactly-once file sink. Codes are the saved ones, so a row's label
    does not depend on the micro-batch that carried it."""
    scored = score(model, requests)
    raw = sorted(c for c in requests.columns if c not in ("size", "label"))
    export = scored.select(
        fx.banner_size_class("size").alias("sizeReset"),
        *raw,
        (F.col("predicted") == F.lit(1.0)).alias("label"),
    )
    _run(export.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


# ---------------------------------------------------------------------------------------------
# Hourly counts per publisher.


COUNT_SCHEMA = "window_start timestamp, publisher string, impressions bigint, clicks bigint"


def _largest_counts(updates: DataFrame) -> DataFrame:
    # Running counts never fall, so the latest one of a group is its largest.
    return updates.groupBy("window_start", "publisher").agg(
        F.max("impressions").alias("impressions"), F.max("clicks").alias("clicks")
    )


def _count_log(output: str) -> UpdateLog:
    return UpdateLog(output, COUNT_SCHEMA, _largest_counts)


def hourly_counts_stream(impressions: DataFrame, output: str, checkpoint: str,
                         watermark: str | None = None) -> None:
    """Running impressions and clicks per (UTC hour, publisher), late rows included.

    ``timestamp`` holds epoch seconds, or milliseconds where it is too large for seconds. The counts
    live in the query's state (one entry per hour and publisher, checkpointed). Each micro-batch writes
    the groups it changed (update mode) to the log at ``output``, and :func:`hourly_counts` gives the
    current table. Without a ``watermark`` every late row is counted, however late, and state grows
    with the hours seen; with one (for example ``"2 days"``) hours older than the watermark are closed,
    their state dropped and rows arriving for them after that ignored.
    """
    rows = impressions.where(F.col("timestamp").isNotNull()).withColumn(
        "window_start", fx.hour_start(fx.epoch_seconds_lenient("timestamp"))
    )
    if watermark:
        rows = rows.withWatermark("window_start", watermark)
    counts = rows.groupBy("window_start", "publisher").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(fx.is_click("label")).alias("clicks")
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_count_log(output).write), checkpoint)


def hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every (hour, publisher) group written by :func:`hourly_counts_stream`."""
    return _count_log(output).current(spark)


# ---------------------------------------------------------------------------------------------
# Daily quality of stored model scores.


MONITOR_SCHEMA = ("model string, scored_day date, pairs bigint, clicks bigint, predicted_clicks bigint, "
                  "correct bigint, score_sum double")
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("impid", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)
SEEN_SCORES = ("impid string, model string, scored_day date, n bigint, said_click bigint, said_none bigint, "
               "score_sum double")
SEEN_FACTS = "impid string, clicked boolean"


def _monitor_log(output: str) -> UpdateLog:
    def add_up(updates: DataFrame) -> DataFrame:
        totals = updates.columns[2:]
        return updates.groupBy("model", "scored_day").agg(*[F.sum(c).alias(c) for c in totals])

    return UpdateLog(output, MONITOR_SCHEMA, add_up)


def model_monitor_stream(scores: DataFrame, impressions: DataFrame, output: str, checkpoint: str) -> None:
    """Match stored scores with impressions and their clicks as both arrive, in either order, and keep
    totals per model and day of scoring (:func:`model_monitor_totals`).

    Two facts about an impression matter: that it exists, and that it was clicked. Each passes once, the
    first time a row says so, and meets all scores of its impid, earlier and later ones. The first fact
    counts a score as a pair without a click; the second corrects that, however late it comes. So every
    match only adds to the totals, and neither order nor restarts change the result.

    What has arrived is kept in tables under ``<output>/seen``, not in memory: the facts, and the scores
    added up per impid, model and day. Each micro-batch adds its own folder, replaced if it is replayed,
    and reads those of earlier batches.
    """
    known = scores.where("impid IS NOT NULL AND score IS NOT NULL AND prediction IS NOT NULL").select(
        "impid", "model", "score", "prediction", fx.utc_date(F.unix_seconds("scored_at")).alias("scored_day"))
    facts = F.when(fx.is_click("label"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    facts = impressions.where("impid IS NOT NULL").select("impid", F.explode(facts).alias("clicked"))
    arrivals = known.unionByName(facts, allowMissingColumns=True)  # a score has no ``clicked``

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(part: str, schema: str) -> DataFrame:
            rows = _empty_or_read(spark, f"{output}/seen/{part}", T.StructType.fromDDL(f"{schema}, {BATCH} bigint"))
            return rows.where(F.col(BATCH) < batch_id).drop(BATCH)

        def keep(rows: DataFrame, part: str, schema: str) -> DataFrame:
            path = f"{output}/seen/{part}/{BATCH}={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(schema).parquet(path)

        old_scores, old_facts = earlier("scores", SEEN_SCORES), earlier("facts", SEEN_FACTS)
        new_scores = keep(batch.where("clicked IS NULL").groupBy("impid", "model", "scored_day").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.lit(1.0)).alias("said_click"),
            F.count_if(F.col("prediction") == F.lit(0.0)).alias("said_none"), F.sum("score").alias("score_sum"),
        ), "scores", SEEN_SCORES)
        said = batch.where("clicked IS NOT NULL").select("impid", "clicked").distinct()
        if batch_id:
            said = said.join(old_facts.join(said, ["impid", "clicked"], "left_semi"), ["impid", "clicked"], "left_anti")
        new_facts = keep(said, "facts", SEEN_FACTS)

        matches = new_scores.join(new_facts, "impid")
        if batch_id:
            matches = matches.union(new_scores.join(old_facts, "impid")).union(old_scores.join(new_facts, "impid"))
        new = ~F.col("clicked")
        totals = matches.groupBy("model", "scored_day").agg(
            F.sum(F.when(new, F.col("n")).otherwise(0)).alias("pairs"),
            F.sum(F.when(new, 0).otherwise(F.col("n"))).alias("clicks"),
            F.sum(F.when(new, F.col("said_click")).otherwise(0)).alias("predicted_clicks"),
            # Until a click is known, 0 is the right prediction; the click turns that round.
            F.sum(F.when(new, F.col("said_none")).otherwise(F.col("said_click") - F.col("said_none"))).alias("correct"),
            F.sum(F.when(new, F.col("score_sum")).otherwise(F.lit(0.0))).alias("score_sum"),
        )
        _monitor_log(output).write(totals, batch_id)

    _run(arrivals.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def model_monitor_totals(spark: SparkSession, output: str) -> DataFrame:
    """Pairs, clicks, predicted clicks, correct predictions and mean score per model and UTC day of
    scoring, as far as :func:`model_monitor_stream` has come."""
    return _monitor_log(output).current(spark).select(
        "model", "scored_day", "pairs", "clicks", "predicted_clicks", "correct", (F.col("score_sum") / F.col("pairs")).alias("mean_score"))


# ---------------------------------------------------------------------------------------------
# Dedupe by impid, first arrival wins.


DEDUPE_COLUMNS = ("impid", "publisher", "timestamp", "label", "os")


def dedupe_stream(impressions: DataFrame, output: str, checkpoint: str) -> None:
    """Pass each impid once, the first time it arrives; rows without impid all pass.

    ``impressions`` must read files. Rows of one micro-batch count in the order of their files' ages,
    then of their places in the file. The query's state holds each impid's first row and the times of
    the first and the latest batch that had it; a batch writes the impids for which the two are equal,
    to ``<output>/keyed/batch=<id>``. Rows without impid go to ``<output>/unkeyed``, in a query of
    their own, as they need no state.
    """
    order = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    rows = impressions.select(*DEDUPE_COLUMNS, order.alias("__order"), F.current_timestamp().alias("__batch_time"))
    first = rows.where(F.col("impid").isNotNull()).groupBy("impid").agg(
        F.min_by(F.struct(*DEDUPE_COLUMNS), "__order").alias("row"),
        F.min("__batch_time").alias("first_seen"), F.max("__batch_time").alias("last_seen"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("row.*")
        new.write.mode("overwrite").parquet(f"{output}/keyed/{BATCH}={batch_id}")

    _run(first.writeStream.outputMode("update").foreachBatch(write_batch), f"{checkpoint}/keyed")
    unkeyed = impressions.where(F.col("impid").isNull()).select(*DEDUPE_COLUMNS)
    _run(unkeyed.writeStream.format("parquet").option("path", f"{output}/unkeyed").outputMode("append"),
         f"{checkpoint}/unkeyed")


def deduped_rows(spark: SparkSession, output: str) -> DataFrame:
    """Rows passed by :func:`dedupe_stream` so far."""
    schema = T.StructType([IMPRESSION_SCHEMA[c] for c in DEDUPE_COLUMNS])
    keyed, unkeyed = (_empty_or_read(spark, f"{output}/{part}", schema) for part in ("keyed", "unkeyed"))
    return keyed.select(*DEDUPE_COLUMNS).unionByName(unkeyed.select(*DEDUPE_COLUMNS))


def impression_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Labelled impressions arriving as Parquet files at ``path``, a folder or a glob."""
    return read_stream(spark, path, IMPRESSION_SCHEMA, max_files)


def request_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Impressions without a label arriving as Parquet files at ``path``, a folder or a glob."""
    schema = T.StructType([f for f in IMPRESSION_SCHEMA.fields if f.name != "label"])
    return read_stream(spark, path, schema, max_files)


def score_rows_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stored model scores arriving as Parquet files at ``path``, a folder or a glob."""
    return read_stream(spark, path, SCORE_SCHEMA, max_files)


def line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landing lines arriving as Parquet files at ``path``, a folder or a glob."""
    return read_stream(spark, path, LINE_SCHEMA, max_files)


def load_scoring_model(path: str) -> PipelineModel:
    """Load codes and classifier once, before the stream starts."""
    return load_model(path)
