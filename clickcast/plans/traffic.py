"""Jobs around live traffic: what users and publishers did lately, robots among the users, and what to bid on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.operators.bidding import priced_requests, spend_budget
from clickcast.operators.history import recent_history
from clickcast.operators.robots import improbable_clickers, without_users
from clickcast.plans import sql_fragments as sq
from clickcast.plans.training import score_calibrated, train_calibrated_model
from clickcast.sources.tables import read_table, scratch_path

DAY_MS = 24 * 3600 * 1000
HISTORY_DAYS = 7
HISTORY_KEYS = ("user", "publisher")


def history_features(spark: SparkSession, table_dir: str, days: int = HISTORY_DAYS) -> DataFrame:
    """Impressions and clicks of each row's user and publisher in the ``days`` before it.

    Labelled impressions and bid requests are treated alike, so a model sees the same features in training and
    when it scores. Only earlier impressions count, re-delivered ones once.
    """
    ms = fx.epoch_milliseconds("timestamp").alias("time")
    impressions = read_table(spark, table_dir, "impressions")
    past = impressions.groupBy("impid", *HISTORY_KEYS, ms).agg(F.max(fx.is_click("label")).alias("clicked"))
    events = [df.select(F.lit(name).alias("source"), "impid", *HISTORY_KEYS, ms)
              for name, df in (("impressions", impressions), ("bid_requests", read_table(spark, table_dir, "bid_requests")))]
    counted = recent_history(events[0].union(events[1]), past.where(F.col("impid").isNotNull()), HISTORY_KEYS, days * DAY_MS)
    return counted.select("source", "impid", *HISTORY_KEYS, F.timestamp_millis("time").alias("event_time"),
                          *[f"{k}_{what}" for k in HISTORY_KEYS for what in ("impressions", "clicks")])


def screen_robot_users(spark: SparkSession, table_dir: str, limit: float = 1e-6) -> DataFrame:
    """Every user's clicks against what chance allows; the impressions without improbable users are written as a
    table to train on."""
    impressions = read_table(spark, table_dir, "impressions")
    users = improbable_clickers(impressions, limit)
    without_users(impressions, users).write.mode("overwrite").parquet(scratch_path(spark, "screen_robot_users") + "/impressions")
    return users


def plan_bids(spark: SparkSession, table_dir: str, budget: float = 0.2) -> DataFrame:
    """The requests of each day that promise the most clicks for their price, within a share of the day's total price."""
    path = scratch_path(spark, "plan_bids") + "/model"
    train_calibrated_model(read_table(spark, table_dir, "impressions"), path)
    scored = score_calibrated(priced_requests(read_table(spark, table_dir, "bid_requests")), path)
    day = fx.utc_date(F.floor(fx.epoch_milliseconds("timestamp") / 1000))
    planned = spend_budget(scored.select("impid", day.alias("bid_day"), F.col("bidFloor").alias("price"), "probability"), budget)
    return planned.select("impid", "bid_day", "price", "probability", "bid_rank", "spent", "bid")


# Reference SQL (DuckDB, over the tables as views), which compares each row with all earlier impressions.
def _recent_sql(key: str, clicks: str = "") -> str:
    return (f"CASE WHEN r.ms IS NOT NULL AND r.{key} IS NOT NULL THEN (SELECT count(*) FROM past p WHERE p.{key} = r.{key} "
            f"AND p.ms < r.ms AND p.ms >= r.ms - {HISTORY_DAYS * DAY_MS}{clicks}) END")


HISTORY_FEATURES_SQL = (
    f"WITH past AS (SELECT impid, user, publisher, {sq.milliseconds_sql()} AS ms, max(coalesce(label, false)) AS clicked "
    "FROM impressions WHERE impid IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL), "
    f"r AS (SELECT 'impressions' AS source, impid, user, publisher, {sq.milliseconds_sql()} AS ms FROM impressions UNION ALL "
    f"SELECT 'bid_requests', impid, user, publisher, {sq.milliseconds_sql()} FROM bid_requests) "
    "SELECT source, impid, user, publisher, make_timestamp(ms * 1000) AS event_time, "
    + ", ".join(_recent_sql(k, clicks) for k in HISTORY_KEYS for clicks in ("", " AND p.clicked")) + " FROM r"
)

# The chance of i clicks, added up over all i at or beyond the user's own number.
_CHANCE_SQL = "exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * ln(r) + (n - i) * ln(1 - r))"
SCREEN_ROBOT_USERS_SQL = (
    "WITH e AS (SELECT user, impid, max(coalesce(label, false)) AS clicked FROM impressions "
    "WHERE user IS NOT NULL AND impid IS NOT NULL GROUP BY ALL), "
    "u AS (SELECT user, count(*) AS n, count_if(clicked) AS k, (SELECT count_if(clicked) / count(*) FROM e) AS r FROM e GROUP BY user), "
    "pairs AS (SELECT DISTINCT n, k, r FROM u), "
    f"chances AS (SELECT n, k, sum({_CHANCE_SQL}) FILTER (WHERE i <= k) AS few, sum({_CHANCE_SQL}) FILTER (WHERE i >= k) AS many "
    "FROM (SELECT *, unnest(range(0, n + 1)) AS i FROM pairs) GROUP BY ALL) "
    "SELECT user, n AS exposures, k AS clicks, n * r AS expected_clicks, "
    "CASE WHEN few < 1e-6 THEN 'few_clicks' WHEN many < 1e-6 THEN 'many_clicks' END AS reason FROM u JOIN chances USING (n, k)"
)
