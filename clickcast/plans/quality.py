"""Data-quality jobs: duplicates, conflicting re-sends, upserts, validation and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.layout import SEGMENT_COLUMNS
from clickcast.operators.cleaning import clean_impressions
from clickcast.operators import quality as q
from clickcast.plans import sql_fragments as sq
from clickcast.sources.tables import read_table, scratch_path

IMPRESSION_ORDER = (
    "impid", "appOrSite", "bidFloor", "city", "exchange", "interests", "label", "media", "network",
    "os", "publisher", "size", "timestamp", "type", "user",
)


def dedupe_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct impression row (all 15 columns, nulls equal)."""
    imp = read_table(spark, table_dir, "impressions")
    return q.distinct_rows(imp).select(*IMPRESSION_ORDER)


def conflicting_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impids delivered with differing contents: rows, distinct versions, whether any clicked."""
    return q.conflicting_ids(read_table(spark, table_dir, "impressions"))


def validate_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every impression row with at least one problem, with the sorted list of reasons.

    The failing rows are also written to a quarantine table under the shared folder.
    """
    imp = read_table(spark, table_dir, "impressions")
    failing = q.failing_rows(imp)
    quarantine = scratch_path(spark, "validate_impressions")
    failing.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def merge_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert all impressions into an empty keyed table; returns the table's current rows."""
    imp = read_table(spark, table_dir, "impressions")
    table = q.KeyedImpressionTable(scratch_path(spark, "merge_impressions"))
    table.merge(spark, imp)
    return table.current(spark)


def approx_distinct_users_by_publisher(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact impressions and approximate distinct users per publisher (HyperLogLog++, 1% error)."""
    imp = read_table(spark, table_dir, "impressions")
    return q.approx_distinct_per_group(imp, "publisher", "user")


def bid_floor_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate bid-floor percentiles (Greenwald-Khanna sketch, merged across tasks)."""
    imp = read_table(spark, table_dir, "impressions")
    return q.approx_quantiles(imp, "bidFloor", q.DEFAULT_PROBABILITIES)


def frequent_categories_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Values holding at least 1% of rows in each cleaned non-flag feature, with counts."""
    cleaned = clean_impressions(read_table(spark, table_dir, "impressions"))
    return q.frequent_values(cleaned, SEGMENT_COLUMNS, support=0.01)


# Reference SQL (DuckDB, over the tables as views) stating what each job returns.
DEDUPE_IMPRESSIONS_SQL = f"SELECT DISTINCT {', '.join(IMPRESSION_ORDER)} FROM impressions"
CONFLICTING_IMPRESSIONS_SQL = (
    f"WITH v AS (SELECT {', '.join(IMPRESSION_ORDER)}, count(*) AS copies FROM impressions WHERE impid IS NOT NULL "
    "GROUP BY ALL) SELECT impid, sum(copies)::BIGINT AS rows, count(*) AS versions, bool_or(coalesce(label, false)) AS clicked "
    "FROM v GROUP BY impid HAVING count(*) > 1"
)
VALIDATE_IMPRESSIONS_SQL = (
    "WITH r AS (SELECT impid, publisher, timestamp, list_filter([CASE WHEN bidFloor < 0 THEN 'bad_bid' END, "
    "CASE WHEN size IS NULL OR len(size) <> 2 OR list_contains(list_transform(size, lambda x: x IS NULL), true) "
    "THEN 'bad_size' END, CASE WHEN impid IS NULL THEN 'missing_impid' END, "
    "CASE WHEN label IS NULL THEN 'missing_label' END, CASE WHEN timestamp IS NULL THEN 'missing_timestamp' END], "
    "lambda x: x IS NOT NULL) AS reasons FROM impressions) SELECT * FROM r WHERE len(reasons) > 0"
)
FREQUENT_CATEGORIES_APPROX_SQL = (
    f"WITH c AS ({sq.cleaned_sql('impressions')}), v AS ("
    + " UNION ALL ".join(f"SELECT '{col}' AS column_name, CAST({col} AS VARCHAR) AS value FROM c" for col in SEGMENT_COLUMNS)
    + ") SELECT column_name, value, CAST(count(*) AS DOUBLE) AS approx_count FROM v WHERE value IS NOT NULL "
    "GROUP BY ALL HAVING count(*) >= 0.01 * (SELECT count(*) FROM impressions)"
)
