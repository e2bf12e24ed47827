"""Cleaning: raw impressions to the model's categorical columns, one projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions import features as fx

CLEANED_LEADING = ("impid", "label", "os", "appOrSite", "bidFloor", "publisher", "hour", "sizeReset", "media")


def cleaned_columns(df: DataFrame, interest_match: str = "substring", keep=("impid",)) -> list:
    """The cleaned columns of ``df`` as expressions, in the cleaned-table order.

    ``label`` is included only when the input has one; columns named in ``keep`` are copied
    unchanged first (``impid`` by default).
    """
    cols = [F.col(c) for c in keep if c in df.columns]
    if "label" in df.columns:
        cols.append(fx.encode_label("label").alias("label"))
    cols += [
        fx.normalize_os("os").alias("os"),
        F.col("appOrSite"),
        fx.bid_floor_band("bidFloor").alias("bidFloor"),
        F.col("publisher"),
        fx.hour_of_day("timestamp").alias("hour"),
        fx.banner_size_class("size").alias("sizeReset"),
        fx.fill_media("media").alias("media"),
    ]
    cols += [expr.alias(name) for name, expr in fx.interest_flags("interests", interest_match).items()]
    return cols


def clean_impressions(df: DataFrame, interest_match: str = "substring", keep=("impid",)) -> DataFrame:
    """Cleaned impression table: label as number, normalised OS, bid band, hour, banner class,
    filled media and the 26 interest flags. One output row per input row; a single narrow
    projection, so it pipelines into whatever reads it.
    """
    return df.select(*cleaned_columns(df, interest_match, keep))
