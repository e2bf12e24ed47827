"""The impression schema and conforming a table to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw impression fields and their types. ``size`` is [width, height]; ``timestamp`` epoch seconds.
IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("appOrSite", T.StringType()),
        T.StructField("bidFloor", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("impid", T.StringType()),
        T.StructField("interests", T.StringType()),
        T.StructField("label", T.BooleanType()),
        T.StructField("media", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("size", T.ArrayType(T.LongType())),
        T.StructField("timestamp", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)

# Fields every job needs; ``label`` is needed only to train or evaluate.
REQUIRED_FIELDS = ("os", "bidFloor", "timestamp", "size", "interests", "media", "appOrSite", "publisher")


def has_label(df: DataFrame, label: str = "label") -> bool:
    return label in df.columns


def require_label(df: DataFrame, label: str = "label") -> None:
    """Raise before any work when a labelled job gets input without a label column."""
    if not has_label(df, label):
        raise ValueError(f"input has no {label!r} column; training and evaluation need labels")


def conform_impressions(df: DataFrame, schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """Cast known fields to the impression schema with ``try_cast`` (bad values become null).

    Unknown columns are kept after the known ones; missing known fields are not invented.
    """
    known = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in known and df.schema[name].dataType != known[name]:
            if name == "label":
                text = F.lower(F.trim(F.col(name).cast("string")))
                cols.append(
                    F.when(text.isin("true", "1", "1.0"), F.lit(True))
                    .when(text.isin("false", "0", "0.0"), F.lit(False))
                    .alias(name)
                )
            else:
                cols.append(F.col(name).try_cast(known[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
