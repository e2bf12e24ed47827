"""Choosing the embedding vectors that can be compared, and reading them into numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable_vectors(df: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """``id, v`` and ``others`` of the rows whose vector has a direction.

    Left out are null ids and vectors that are null, empty, all zero, hold a null or a number that is
    not finite, or have another length than most vectors.
    """
    rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                     *others)
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    return rows.where(F.size("v") == (lengths[0]["n"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
