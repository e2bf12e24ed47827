"""Ingest and export jobs: the landing feed's JSON lines in, comma-separated text out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.operators.quality import KeyedImpressionTable
from clickcast.plans import sql_fragments as sq
from clickcast.sources.csv import read_csv_strings, write_csv
from clickcast.sources.json_lines import CORRUPT, infer_json_schema, parse_impression_lines
from clickcast.sources.tables import read_table, scratch_path

# Column order of the typed landing table.
LANDED_COLUMNS = (
    "line_no", "file", "appOrSite", "bidFloor", "city", "exchange", "impid", "interests", "media",
    "network", "os", "publisher", "timestamp", "type", "user", "label", "size", CORRUPT,
)
EXPORT_SAMPLE_COLUMNS = ("impid", "city", "interests", "media", "os")


OUTPUT_PART = "output"


def land_impression_lines(lines: DataFrame, output: str) -> tuple[str, str]:
    """Parse landing lines once and write them in one pass: typed rows to
    ``<output>/output=impressions``, corrupt lines with their text to ``<output>/output=quarantine``.
    Returns the two folders."""
    parsed = parse_impression_lines(lines).select(*LANDED_COLUMNS)
    tagged = parsed.withColumn(
        OUTPUT_PART, F.when(F.col(CORRUPT).isNull(), F.lit("impressions")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode("overwrite").partitionBy(OUTPUT_PART).parquet(output)
    return f"{output}/{OUTPUT_PART}=impressions", f"{output}/{OUTPUT_PART}=quarantine"


def ingest_impression_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed impression rows from the landing feed, corrupt lines set aside with their text.

    Returns the typed table and the quarantine together, one row per input line.
    """
    lines = read_table(spark, table_dir, "impression_lines")
    output = scratch_path(spark, "ingest_impression_lines")
    land_impression_lines(lines, output)
    schema = parse_impression_lines(lines).select(*LANDED_COLUMNS).schema
    return spark.read.schema(schema).parquet(output).select(*LANDED_COLUMNS)


def load_feed(lines: DataFrame, table: KeyedImpressionTable, output: str) -> DataFrame:
    """Merge landing lines into a keyed impression table and account for every line of every file.

    Lines are parsed once, into ``<output>/kind=<kind>``: ``keyed`` ones are merged, ``corrupt`` ones keep
    their text in ``corrupt`` and ``no_impid`` ones their fields. Returns, per ``file``, ``lines`` and how
    many of them were ``corrupt``, had ``no_impid``, ``inserted`` an impid that neither the table nor a line
    with a smaller ``line_no`` has, or ``updated`` one.
    """
    spark = lines.sparkSession
    kind = F.when(F.col(CORRUPT).isNotNull(), "corrupt").when(F.col("impid").isNull(), "no_impid").otherwise("keyed")
    parsed = parse_impression_lines(lines).select(*LANDED_COLUMNS)
    parsed.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(output)
    landed = spark.read.schema(parsed.schema.add("kind", "string")).parquet(output)
    keyed = landed.where("kind = 'keyed'")
    firsts = keyed.groupBy("impid").agg(F.min(F.struct("line_no", "file")).alias("first"))
    before = table.current(spark).select("impid")  # stays as it is while the table moves on
    inserted = firsts.join(before, "impid", "left_anti").groupBy(F.col("first.file").alias("file")).agg(F.count("*").alias("inserted"))
    counts = landed.groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if(F.col("kind") == "corrupt").alias("corrupt"),
        F.count_if(F.col("kind") == "no_impid").alias("no_impid"), F.count_if(F.col("kind") == "keyed").alias("keyed"))
    new = F.coalesce("inserted", F.lit(0).cast("bigint"))
    account = counts.withColumnRenamed("file", "of").join(inserted, F.col("of").eqNullSafe(F.col("file")), "left").select(
        F.col("of").alias("file"), "lines", "corrupt", "no_impid", new.alias("inserted"), (F.col("keyed") - new).alias("updated"))
    table.merge(spark, keyed)
    return account


def load_landing_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the landing feed into the keyed table of all impressions; what became of each file's lines."""
    base = scratch_path(spark, "load_landing_feed")
    table = KeyedImpressionTable(f"{base}/impressions")
    table.merge(spark, read_table(spark, table_dir, "impressions"))
    return load_feed(read_table(spark, table_dir, "impression_lines"), table, f"{base}/feed")


def landing_delays(lines: DataFrame) -> DataFrame:
    """``event_day, days_late, impressions, share_landed``: how late each day's impressions land.

    An impression counts once, on the UTC day of its earliest time, and has landed with the earliest file that
    holds it; files are named by their date, as in ``dt=2026-03-02``. ``share_landed`` is the part of the day's
    impressions that has landed ``days_late`` days after it. Corrupt lines and those without an impid, a time
    or a file date are left out.
    """
    landed = F.regexp_extract("file", r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    parsed = parse_impression_lines(lines).where(F.col(CORRUPT).isNull()).select(
        "impid", fx.epoch_milliseconds("timestamp").alias("ms"), landed.alias("landed")).dropna()
    # Per impression first: repeated lines are combined before the shuffle.
    first = parsed.groupBy("impid").agg(fx.utc_date(F.floor(F.min("ms") / 1000)).alias("event_day"), F.min("landed").alias("landed"))
    late = first.groupBy("event_day", F.date_diff("landed", "event_day").alias("days_late")).agg(F.count("*").alias("impressions"))
    day = Window.partitionBy("event_day")  # holds one row per delay
    return late.withColumn("share_landed", F.sum("impressions").over(day.orderBy("days_late")) / F.sum("impressions").over(day))


def landing_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many days after an event day its impressions have landed, to start daily training neither early nor late."""
    return landing_delays(read_table(spark, table_dir, "impression_lines"))


def infer_json_schema_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every top-level key of the landing feed with the narrowest type holding all its values."""
    lines = read_table(spark, table_dir, "impression_lines")
    return infer_json_schema(lines)


def export_predictions_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write five text columns of every impression as CSV with a header, overwriting, and read the
    folder back: every value survives, including commas, quotes, spaces and the text null."""
    imp = read_table(spark, table_dir, "impressions").select(*EXPORT_SAMPLE_COLUMNS)
    path = scratch_path(spark, "export_predictions_csv")
    write_csv(imp, path)
    return read_csv_strings(spark, path, EXPORT_SAMPLE_COLUMNS)


# Reference SQL (DuckDB, over the tables as views) stating what ingest returns, with DuckDB's own
# JSON functions as an independent parser.
def _json_string_sql(key: str) -> str:
    return f"CASE WHEN json_type(js, '$.{key}') = 'VARCHAR' THEN json_extract_string(js, '$.{key}') END"


def _json_double_sql(key: str) -> str:
    return (
        f"CASE WHEN json_type(js, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(js, '$.{key}') AS DOUBLE) "
        f"WHEN json_type(js, '$.{key}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(js, '$.{key}') AS DOUBLE) END"
    )


_LABEL_SQL = (
    "CASE json_type(js, '$.label') "
    "WHEN 'BOOLEAN' THEN CAST(json_extract(js, '$.label') AS BOOLEAN) "
    "WHEN 'VARCHAR' THEN CASE WHEN lower(json_extract_string(js, '$.label')) IN ('true', '1', '1.0') THEN true "
    "WHEN lower(json_extract_string(js, '$.label')) IN ('false', '0') THEN false END "
    "WHEN 'BIGINT' THEN CASE CAST(json_extract(js, '$.label') AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END "
    "WHEN 'UBIGINT' THEN CASE CAST(json_extract(js, '$.label') AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END "
    "WHEN 'DOUBLE' THEN CASE CAST(json_extract(js, '$.label') AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END END"
)
_SIZE_SQL = (
    "CASE WHEN json_type(js, '$.size') = 'ARRAY' AND len(list_filter(json_extract(js, '$.size[*]'), "
    "lambda x: json_type(x) NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0 "
    "THEN CAST(json_extract(js, '$.size') AS BIGINT[]) END"
)
INGEST_IMPRESSION_LINES_SQL = (
    "WITH l AS (SELECT line_no, file, line, coalesce(json_valid(line) AND "
    "CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS ok FROM impression_lines), "
    "j AS (SELECT *, CASE WHEN ok THEN line END AS js FROM l) "
    "SELECT line_no, file, "
    + f"{_json_string_sql('appOrSite')} AS appOrSite, "
    + "CASE WHEN json_exists(js, '$.bidFloor') THEN " + _json_double_sql("bidFloor")
    + " ELSE " + _json_double_sql("bidfloor") + " END AS bidFloor, "
    + ", ".join(f"{_json_string_sql(k)} AS {k}" for k in ("city", "exchange", "impid", "interests", "media",
                                                         "network", "os", "publisher"))
    + ", CASE WHEN json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(js, '$.timestamp') AS BIGINT) END AS timestamp, "
    + f"{_json_string_sql('type')} AS type, {_json_string_sql('user')} AS user, "
    + f"{_LABEL_SQL} AS label, {_SIZE_SQL} AS size, CASE WHEN NOT ok THEN line END AS corrupt FROM j"
)

# Per landing file, what becomes of its lines when they are merged into the impressions by impid.
LOAD_LANDING_FEED_SQL = (
    f"WITH p AS ({INGEST_IMPRESSION_LINES_SQL}), k AS (SELECT *, row_number() OVER (PARTITION BY impid ORDER BY line_no) = 1 "
    "AND impid NOT IN (SELECT impid FROM impressions WHERE impid IS NOT NULL) AS new FROM p) "
    "SELECT file, count(*) AS lines, count_if(corrupt IS NOT NULL) AS corrupt, "
    "count_if(corrupt IS NULL AND impid IS NULL) AS no_impid, count_if(impid IS NOT NULL AND new) AS inserted, "
    "count_if(impid IS NOT NULL AND NOT new) AS updated FROM k GROUP BY file"
)

# Each event day's impressions by the days that they took to land.
LANDING_COMPLETENESS_SQL = (
    f"WITH p AS ({INGEST_IMPRESSION_LINES_SQL}), l AS (SELECT impid, {sq.milliseconds_sql()} AS ms, "
    "TRY_CAST(regexp_extract(file, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS landed FROM p WHERE corrupt IS NULL), "
    "i AS (SELECT impid, CAST(make_timestamp(min(ms) * 1000) AS DATE) AS event_day, min(landed) AS landed FROM l "
    "WHERE impid IS NOT NULL AND ms IS NOT NULL AND landed IS NOT NULL GROUP BY impid) "
    "SELECT a.event_day, CAST(a.landed - a.event_day AS INTEGER) AS days_late, count(DISTINCT a.impid) AS impressions, "
    "count(DISTINCT b.impid) / (SELECT count(*) FROM i c WHERE c.event_day = a.event_day) AS share_landed "
    "FROM i a JOIN i b ON a.event_day = b.event_day AND b.landed <= a.landed GROUP BY a.event_day, a.landed"
)
