"""Data-quality operators: exact duplicates, conflicting re-sends, validation, an upsertable keyed
table and approximate summaries.

All aggregations here are algebraic (count, sum, max, HyperLogLog, quantile sketches), so Spark
combines them map-side before the shuffle and a hot key or a large group of copies never reaches
one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.sources.tables import finished_numbers

DEFAULT_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10000  # relative rank error 1/10000
DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation
EXACT_BELOW = 200  # groups whose estimate is below this are counted exactly


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, nulls equal to nulls."""
    return df.dropDuplicates()


def conflicting_ids(df: DataFrame, key: str = "impid", label: str = "label") -> DataFrame:
    """Keys whose rows are not all identical: (key, rows, versions, clicked).

    First the distinct rows with their copy counts, then per key; both steps aggregate partially.
    """
    cols = list(df.columns)
    versions = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.coalesce(F.col(label) == F.lit(True), F.lit(False))).alias("clicked"),
    )
    return per_key.where(F.col("versions") > 1).select(key, "rows", "versions", "clicked")


# Validation reasons, in sorted order, with the condition that raises each.
def _reasons(df: DataFrame):
    size = F.col("size")
    bad_size = size.isNull() | (F.size(size) != 2) | F.exists(size, lambda x: x.isNull())
    return [
        ("bad_bid", F.col("bidFloor") < 0),
        ("bad_size", bad_size),
        ("missing_impid", F.col("impid").isNull()),
        ("missing_label", F.col("label").isNull()),
        ("missing_timestamp", F.col("timestamp").isNull()),
    ]


def failing_rows(df: DataFrame) -> DataFrame:
    """(impid, publisher, timestamp, reasons) for every row with at least one problem."""
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _reasons(df)])
    )
    return df.select("impid", "publisher", "timestamp", reasons.alias("reasons")).where(F.size("reasons") > 0)


class KeyedImpressionTable:
    """A Parquet table with one current row per impid, updated by upsert.

    Impids are dealt over ``buckets`` by hash. A merge rewrites only the buckets that incoming rows fall
    into, as folders ``<root>/v=<n>/bucket=<b>``, and then writes ``<root>/buckets/v=<n>``: which version
    holds each bucket. It never edits older folders, so a failed merge leaves the table as it was and can be
    run again. Rows without impid go to ``<root>/rejects/v=<n>``. A bucket is written by one task: for a
    large table give more buckets when making it; later merges keep that number.

    Merge rule, which is associative, commutative and idempotent: label is true when any row says
    true, else false when any says false, else null; the other columns come from the row with the
    greatest (timestamp present, timestamp, publisher, os).
    """

    COLUMNS = ("impid", "label", "publisher", "timestamp", "os")
    SCHEMA = "impid string, label boolean, publisher string, timestamp bigint, os string"

    def __init__(self, root: str, buckets: int = 32):
        self.root, self.buckets = root.rstrip("/"), buckets

    def latest_version(self, spark: SparkSession) -> int:
        return max(finished_numbers(spark, f"{self.root}/buckets", "v"), default=0)

    def _places(self, spark: SparkSession, version: int) -> list:
        """Each bucket with the version that holds it, 0 for one that is still empty."""
        if version == 0:
            return []
        return spark.read.parquet(f"{self.root}/buckets/v={version}").collect()

    def current(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets. Later merges don't change what is returned."""
        wanted = None if buckets is None else set(buckets)
        paths = [f"{self.root}/v={p['version']}/bucket={p['bucket']}" for p in self._places(spark, self.latest_version(spark))
                 if p["version"] and (wanted is None or p["bucket"] in wanted)]
        if not paths:
            return spark.createDataFrame([], self.SCHEMA)
        return spark.read.schema(self.SCHEMA).parquet(*paths)

    @staticmethod
    def _summarise(rows: DataFrame) -> DataFrame:
        label_rank = (
            F.when(F.col("label") == F.lit(True), F.lit(2))
            .when(F.col("label") == F.lit(False), F.lit(1))
            .otherwise(F.lit(0))
        )
        best = F.struct(
            F.col("timestamp").isNotNull().alias("has_ts"),
            F.col("timestamp").alias("timestamp"),
            F.col("publisher").alias("publisher"),
            F.col("os").alias("os"),
        )
        return rows.groupBy("impid").agg(F.max(label_rank).alias("label_rank"), F.max(best).alias("best"))

    def merge(self, spark: SparkSession, incoming: DataFrame) -> int:
        """Upsert ``incoming`` rows, which are read up to three times; returns the new version number."""
        n = self.latest_version(spark)
        places = {p["bucket"]: p["version"] for p in self._places(spark, n)} or dict.fromkeys(range(self.buckets), 0)
        bucket = F.pmod(F.xxhash64("impid"), F.lit(len(places))).cast("int").alias("bucket")
        rows = incoming.select(*self.COLUMNS)
        rows.where(F.col("impid").isNull()).write.mode("overwrite").parquet(f"{self.root}/rejects/v={n + 1}")
        keyed = rows.where(F.col("impid").isNotNull())
        touched = [r["bucket"] for r in keyed.select(bucket).distinct().collect()]
        merged = self._summarise(keyed.unionByName(self.current(spark, touched))).select(
            "impid",
            F.when(F.col("label_rank") == 2, F.lit(True)).when(F.col("label_rank") == 1, F.lit(False)).alias("label"),
            F.col("best.publisher").alias("publisher"),
            F.col("best.timestamp").alias("timestamp"),
            F.col("best.os").alias("os"),
            bucket,
        )
        merged.repartition(len(places), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={n + 1}")
        places.update(dict.fromkeys(touched, n + 1))
        # The new version counts from here on.
        spark.createDataFrame(sorted(places.items()), "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/buckets/v={n + 1}")
        return n + 1


def approx_distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, impressions, users_approx): exact row counts and distinct non-null values.

    Groups are estimated with HyperLogLog++ (mergeable sketches, about 1% error); groups whose
    estimate is small are then counted exactly from their distinct (group, value) pairs, so small
    groups are never off by a collision.
    """
    est = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct(value, DISTINCT_RSD).alias("__approx"),
    )
    small = est.where(F.col("__approx") < EXACT_BELOW).select(F.col(group).alias("__g"))
    exact = (
        df.join(small, F.col(group).eqNullSafe(F.col("__g")), "left_semi")
        .where(F.col(value).isNotNull())
        .groupBy(group, value).agg(F.lit(1).alias("__one"))
        .groupBy(group).agg(F.count(F.lit(1)).alias("__exact"))
    )
    joined = est.join(exact.withColumnRenamed(group, "__g2"), F.col(group).eqNullSafe(F.col("__g2")), "left")
    return joined.select(
        group,
        "impressions",
        F.when(F.col("__approx") < EXACT_BELOW, F.coalesce(F.col("__exact"), F.lit(0)))
        .otherwise(F.col("__approx")).cast("double").alias("users_approx"),
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(p, value) for each probability from one mergeable quantile sketch over non-null values."""
    probs = [float(p) for p in probabilities]
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, F.array(*[F.lit(p) for p in probs]), accuracy).alias("q")
    )
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))).alias("r")
    ).select(F.col("r.p").alias("p"), F.col("r.value").alias("value"))


def frequent_values(df: DataFrame, columns: Sequence[str], support: float = 0.01) -> DataFrame:
    """(column_name, value, approx_count) for values holding at least ``support`` of all rows.

    Counts come from one partially aggregated group-by over stacked (column, value) pairs, so they
    are exact; the row total is one more aggregate.
    """
    total = df.count()
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(support * total)).select(
        "column_name", "value", F.col("n").cast("double").alias("approx_count")
    )
