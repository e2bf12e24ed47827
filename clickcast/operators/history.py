"""What a user or a publisher did shortly before an event, counted at any event's time.

Joining each event with the earlier ones of its publisher would pair a large share of all rows with each
other. Here an impression adds one to its key's running total just after it happens, and takes it away
once it is too old. The total at an event's time is then the number of recent impressions. Running totals
are spread over tasks by time, so a publisher with a tenth of all rows never meets in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.ranking import running_sums


def recent_history(events: DataFrame, past: DataFrame, keys: Sequence[str], window: int, time: str = "time",
                   clicked: str = "clicked") -> DataFrame:
    """Add ``<key>_impressions`` and ``<key>_clicks`` to each row of ``events``, for each of ``keys``.

    They count the rows of ``past`` with the same key, and the ``clicked`` ones among them, from ``window``
    before the event (included) to the event itself (excluded), 0 where there are none. They are null where
    the event has no time or no such key. ``time`` is a whole number in the unit of ``window``. ``events``
    is read once for the totals and once for the result.
    """
    def points(df: DataFrame, at, impressions, clicks) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("key")) for k in keys]))
        return df.where(F.col(time).isNotNull()).select(
            each.alias("of"), at.alias("at"), impressions.cast("bigint").alias("impressions"), clicks.cast("bigint").alias("clicks"),
        ).select("of.*", "at", "impressions", "clicks").where(F.col("key").isNotNull())

    clicks = F.when(F.col(clicked), 1).otherwise(0)
    # The total at an event's time leaves out changes at that very time: the event's own impression, and
    # the end of one that is exactly one window old and still counts.
    changes = points(past, F.col(time), F.lit(1), clicks).union(
        points(past, F.col(time) + F.lit(window), F.lit(-1), -clicks)).union(points(events, F.col(time), F.lit(0), F.lit(0)))
    changes = changes.groupBy("kind", "key", "at").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    totals = running_sums(changes, ["kind", "key"], [F.col("at")], ["impressions", "clicks"], prefix="to_")
    for k in keys:
        own = totals.where(F.col("kind") == k).select(
            F.col("key").alias("__key"), F.col("at").alias("__at"), (F.col("to_impressions") - F.col("impressions")).alias(f"{k}_impressions"),
            (F.col("to_clicks") - F.col("clicks")).alias(f"{k}_clicks"))
        events = events.join(own, (F.col(k) == F.col("__key")) & (F.col(time) == F.col("__at")), "left").drop("__key", "__at")
    return events
