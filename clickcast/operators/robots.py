"""Users whose clicks can't be those of a person: far fewer or far more than chance allows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.sources.tables import materialize

FEW_CLICKS, MANY_CLICKS = "few_clicks", "many_clicks"
MOST_LIMIT = 0.25  # above it, ordinary users would count as robots


def tail_below(n: np.ndarray, k: np.ndarray, rate: float, limit: float) -> np.ndarray:
    """Whether ``k`` or fewer successes in ``n`` trials of chance ``rate`` have a probability below ``limit``.

    The terms from ``k`` downwards shrink ever faster below the mean, and adding stops at the limit. At the
    mean and above, the probability is near a half or more. ``limit`` is at most :data:`MOST_LIMIT`.
    """
    out = np.zeros(len(n), bool)
    at = np.flatnonzero(k < n * rate)
    if rate >= 1 or not len(at):
        out[at] = True  # every trial succeeds, so fewer can't happen
        return out
    n, k = n[at].astype(float), k[at].astype(float)
    log_gamma = np.frompyfunc(math.lgamma, 1, 1)
    ways = (log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)).astype(float)
    term = np.exp(ways + k * math.log(rate) + (n - k) * math.log1p(-rate))
    total = term.copy()
    while len(at):
        term = term * k * (1 - rate) / ((n - k + 1) * rate)
        k = k - 1
        total = total + term
        over, done = total >= limit, term <= total * 1e-17
        out[at[done & ~over]] = True
        going = ~(over | done)
        at, n, k, term, total = (x[going] for x in (at, n, k, term, total))
    return out


def improbable_clickers(impressions: DataFrame, limit: float = 1e-6) -> DataFrame:
    """``user, exposures, clicks, expected_clicks, reason`` for every user with an impression id.

    An exposure is a distinct impression of a user, clicked when any of its deliveries was. ``reason`` is
    ``few_clicks`` or ``many_clicks`` when so few or so many would come about with a chance below ``limit``
    if the user clicked at the rate of all exposures, else null. The result is a written table.
    """
    if not 0 < limit <= MOST_LIMIT:
        raise ValueError(f"limit must be above 0 and at most {MOST_LIMIT}")
    exposures = impressions.where(F.col("user").isNotNull() & F.col("impid").isNotNull()).groupBy("user", "impid").agg(
        F.max(fx.is_click("label")).alias("clicked"))
    users = materialize(exposures.groupBy("user").agg(F.count("*").alias("exposures"), F.count_if("clicked").alias("clicks")))
    shown, clicked = users.agg(F.sum("exposures"), F.sum("clicks")).first()
    rate = clicked / shown if shown else 0.0

    @F.pandas_udf("string")
    def reason(exposures: pd.Series, clicks: pd.Series) -> pd.Series:
        # Many users have the same numbers.
        pairs, which = np.unique(np.stack([exposures, clicks]), axis=1, return_inverse=True)
        n, k = pairs
        found = np.full(len(n), None, object)
        found[tail_below(n, k, rate, limit)] = FEW_CLICKS
        found[tail_below(n, n - k, 1 - rate, limit)] = MANY_CLICKS
        return pd.Series(found[which.ravel()])

    return materialize(users.select("user", "exposures", "clicks", (F.col("exposures") * F.lit(rate)).alias("expected_clicks"),
                                    reason("exposures", "clicks").alias("reason")))


def without_users(impressions: DataFrame, flagged: DataFrame) -> DataFrame:
    """All impressions but those of users whom ``flagged`` gives a reason; rows without a user stay."""
    return impressions.join(flagged.where(F.col("reason").isNotNull()).select("user"), "user", "left_anti").select(*impressions.columns)
