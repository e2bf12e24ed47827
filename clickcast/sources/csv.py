"""Comma-separated export that reads back to the same values.

Spark's CSV writer trims surrounding spaces and escapes quotes with a backslash by default; both are
switched off here (quotes are doubled instead), so spaces, commas, quotes and the literal text
``null`` survive a round trip. A null is written as an empty field and reads back as null. Files are
written in parallel, one per partition, unless a single file is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as comma-separated text with a header line, replacing ``path``.

    Arrays and other nested values have no CSV form; callers select flat columns first.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_csv` back, every column as a string.

    A value may hold line breaks, so each file is read as a whole; ``multiline=False`` reads files of
    which no value has one in parallel parts.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    return reader.schema(schema).csv(path)
