"""Choosing bid requests within a daily budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.operators.ranking import running_sums
from clickcast.sources.tables import materialize

# Prices are added as decimals: their sums are exact and the same in any order.
_EXACT = "decimal(38,12)"
_MOST = 1e18


def priced_requests(requests: DataFrame) -> DataFrame:
    """One row per impid that can be bid on: its earliest request, and the cheapest of several at that time.

    Requests without an impid, a time or a price of at least 0 are left out. The remaining columns only
    decide between requests that are alike in time and price, so that every run picks the same one.
    """
    price, ms = F.col("bidFloor"), fx.epoch_milliseconds("timestamp")
    fit = requests.where(F.col("impid").isNotNull() & ms.isNotNull() & (price >= 0) & (price < float("inf")))
    first = F.struct(ms.alias("__ms"), "bidFloor", *[c for c in requests.columns if c != "bidFloor"])
    return fit.groupBy("impid").agg(F.min(first).alias("first")).select(*[F.col(f"first.{c}").alias(c) for c in requests.columns])


def spend_budget(offers: DataFrame, budget: float = 0.2) -> DataFrame:
    """Add ``bid_rank, spent, bid`` to offers with ``impid, bid_day, price, probability``.

    Each day's offers are ranked by clicks for their price, free ones first and ties by impid, and bought in
    that order while ``spent`` is at most ``budget`` times the day's total price. Impids must be unique. A
    whole day is never ranked in one task.
    """
    exact = F.least("price", F.lit(_MOST)).cast(_EXACT)
    offers = materialize(offers.select("impid", "bid_day", "price", "probability", exact.alias("exact"), F.lit(1).cast("bigint").alias("one")))
    worth = F.when(F.col("price") > 0, F.col("probability") / F.col("price")).otherwise(float("inf"))
    ranked = running_sums(offers.withColumn("worth", worth), ["bid_day"], [(F.col("price") > 0).asc(), F.col("worth").desc(), F.col("impid")], ["exact", "one"])
    days = offers.groupBy(F.col("bid_day").alias("day")).agg((F.sum("exact").cast("double") * F.lit(budget)).alias("allowed"))
    spent = F.col("cum_exact").cast("double")
    return ranked.join(days, F.col("bid_day") == F.col("day")).select(
        "impid", "bid_day", "price", "probability", F.col("cum_one").alias("bid_rank"), spent.alias("spent"), (spent <= F.col("allowed")).alias("bid"))
