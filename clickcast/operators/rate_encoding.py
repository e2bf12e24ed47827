"""Categories as click rates: a number that trees and regressions can use for any amount of values.

A rate that counts a row's own click would give its label away, so training rows take theirs from the rows of
other folds only. Rows to be scored take theirs from all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.operators.sampling import DEFAULT_SEED, content_hash

FOLDS = 5
PRIOR_ROWS = 20.0  # rows at the overall click rate that each value's own rows are averaged with


def label_free_fold(rows: DataFrame, folds: int, seed: int = DEFAULT_SEED, key: str = "impid", label: str = "label") -> Column:
    """A fold from 0 on that re-sends of an impression share and that tells nothing about the label: from
    ``key``, or from all other columns but the label where it is null."""
    others = content_hash(rows, seed, "rates", [c for c in rows.columns if c not in (key, label)])
    own = F.xxhash64(F.lit("rates"), F.lit(seed), F.col(key))
    return F.pmod(F.when(F.col(key).isNotNull(), own).otherwise(others), F.lit(folds)).cast("int")


def _smoothed(clicks: Column, rows: Column, rate: Column, prior_rows: float) -> Column:
    return (clicks + F.lit(prior_rows) * rate) / (rows + F.lit(prior_rows))


def _join_rates(rows: DataFrame, rates: DataFrame, column: str, on_fold: str | None) -> DataFrame:
    """Look up a column's rates. A value has one row in ``rates``, or one a fold, so rows are never doubled."""
    same = F.col(column).eqNullSafe(F.col("__value"))
    if on_fold:
        same &= F.col(on_fold) == F.col("__fold")
    return rows.join(rates, same, "left").drop("__value", "__fold")


def out_of_fold_rates(rows: DataFrame, columns: Sequence[str], folds: int = FOLDS, prior_rows: float = PRIOR_ROWS,
                      seed: int = DEFAULT_SEED, label: str = "label") -> DataFrame:
    """Add ``fold`` and, for each of ``columns``, ``<column>_rate``: the click rate of its value in the other
    folds, averaged with ``prior_rows`` rows at the rate of all rows there. Nulls are a value of their own. The
    rates are null where the other folds are empty."""
    rows = rows.withColumn("fold", label_free_fold(rows, folds, seed, label=label))
    clicks, count = F.count_if(fx.is_click(label)).alias("__clicks"), F.count(F.lit(1)).alias("__rows")
    of_fold = {r["fold"]: r for r in rows.groupBy("fold").agg(clicks, count).collect()}
    all_clicks, all_rows = (sum(r[c] for r in of_fold.values()) for c in ("__clicks", "__rows"))
    elsewhere = F.lit(None).cast("double")
    for fold, r in of_fold.items():
        if all_rows > r["__rows"]:
            elsewhere = F.when(F.col("__fold") == fold, F.lit((all_clicks - r["__clicks"]) / (all_rows - r["__rows"]))).otherwise(elsewhere)
    value = Window.partitionBy("__value")  # a row for each fold at most
    for column in columns:
        counts = rows.groupBy(F.col(column).alias("__value"), F.col("fold").alias("__fold")).agg(clicks, count)
        others = [F.sum(c).over(value) - F.col(c) for c in ("__clicks", "__rows")]
        rates = counts.select("__value", "__fold", _smoothed(*others, elsewhere, prior_rows).alias(f"{column}_rate"))
        rows = _join_rates(rows, rates, column, "fold")
    return rows


def training_rates(rows: DataFrame, training: DataFrame, columns: Sequence[str], prior_rows: float = PRIOR_ROWS,
                   label: str = "label") -> DataFrame:
    """Add ``<column>_rate`` to rows that a model is to score, from the labels of ``training`` alone. Values
    that training never had take the overall rate."""
    clicks, count = F.count_if(fx.is_click(label)).alias("__clicks"), F.count(F.lit(1)).alias("__rows")
    total = training.agg(clicks, count).first()
    overall = F.lit(total["__clicks"] / total["__rows"] if total["__rows"] else None).cast("double")
    for column in columns:
        counts = training.groupBy(F.col(column).alias("__value")).agg(clicks, count)
        rates = counts.select("__value", _smoothed(F.col("__clicks"), F.col("__rows"), overall, prior_rows).alias(f"{column}_rate"))
        rows = _join_rates(rows, rates, column, None).withColumn(f"{column}_rate", F.coalesce(f"{column}_rate", overall))
    return rows
