"""The results of a stream's micro-batches, folded now and then so that a read stays short."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcast.sources.tables import finished_numbers

FOLD_EVERY = 20  # batches


class UpdateLog:
    """One folder ``batch=<id>`` of rows for each micro-batch, and every few batches a folder
    ``upto=<id>`` with all rows so far, folded.

    ``fold`` brings any number of updates to one row per key, and must not depend on their order or on
    whether some were folded before: sums and maxima do. A replayed batch replaces its own folders, so
    nothing counts twice. Folded updates stay on disk but are no longer read.
    """

    def __init__(self, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY):
        self.root, self.schema = root.rstrip("/"), T.StructType.fromDDL(schema)
        self.fold, self.fold_every = fold, fold_every

    def write(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        if (batch_id + 1) % self.fold_every == 0:
            folded = self.current(spark, before=batch_id + 1, folded_before=batch_id)
            folded.write.mode("overwrite").parquet(f"{self.root}/upto={batch_id}")

    def current(self, spark: SparkSession, before: int | None = None, folded_before: int | None = None) -> DataFrame:
        """One row per key, from all batches or only those with an id under ``before``."""
        folds = [n for n in finished_numbers(spark, self.root, "upto") if folded_before is None or n < folded_before]
        start = max(folds, default=-1)
        batches = [n for n in finished_numbers(spark, self.root, "batch") if n > start and (before is None or n < before)]
        paths = [f"{self.root}/upto={start}"] * (start >= 0) + [f"{self.root}/batch={n}" for n in batches]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return self.fold(spark.read.schema(self.schema).parquet(*paths))
