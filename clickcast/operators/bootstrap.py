"""Confidence intervals of the ROC area by bootstrap, all resamples in one pass over the scores.

A resample weighs each impression by how often it was drawn. The weights come from a hash of the
impression, the resample's number and a seed, as draws from a Poisson distribution of mean one: that is what
drawing with replacement comes to for more than a few impressions, and no task needs to know the others'
draws. Tasks hold neighbouring scores and report, for every resample, the weights of their clicks and
non-clicks and the pairs in the right order among them; these add up to the areas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.sources.tables import materialize

RESAMPLES = 1000
ROWS_AT_ONCE = 2048  # times the resamples is the size of the working arrays
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])  # chance of at most k draws


def draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key is drawn in each resample: one row per key."""
    h = keys.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return np.searchsorted(_DRAWS, (h >> np.uint64(11)).astype(float) / 2**53, "right").astype(float)


class _Slice:
    """One model's scores in one task, from the highest down."""

    def __init__(self, resamples: int):
        self.clicks, self.others, self.ordered = (np.zeros(resamples) for _ in range(3))
        self.score, self.tied_clicks, self.tied_others = None, np.zeros(resamples), np.zeros(resamples)

    def add(self, score: float, clicks: np.ndarray, others: np.ndarray) -> None:
        if score != self.score:
            self.close()
            self.score = score
        self.tied_clicks, self.tied_others = self.tied_clicks + clicks, self.tied_others + others

    def close(self) -> None:
        """Count the pairs of the last score's rows with those above; tied ones count half."""
        self.ordered += self.tied_others * (self.clicks + self.tied_clicks / 2)
        self.clicks, self.others = self.clicks + self.tied_clicks, self.others + self.tied_others
        self.tied_clicks, self.tied_others = np.zeros_like(self.clicks), np.zeros_like(self.clicks)


def roc_auc_interval(pairs: DataFrame, level: float = 0.95, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """``model, pairs, auc, lower, upper`` for rows of ``model, impid, score, label``.

    The bounds are quantiles of the area over resamples of the impressions; all pairs of an impression are
    drawn together. Resamples without clicks or non-clicks are left out. The areas are null for a model
    that has only one class. The same rows and seed give the same result whatever their partitions.
    """
    keyed = pairs.select("model", "score", (F.col("label") == F.lit(1.0)).alias("clicked"), F.xxhash64(F.lit(seed), "impid").alias("key"))
    order = [F.col("model"), F.col("score").desc()]

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models: dict[str, _Slice] = {}
        highest: dict[str, float] = {}
        count: dict[str, int] = {}
        for frame in frames:
            for lo in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[lo: lo + ROWS_AT_ONCE]
                # The first column is the plain area, in which each row counts once.
                weight = np.concatenate([np.ones((len(part), 1)), draws(part["key"].to_numpy(), resamples)], axis=1)
                clicked, score, model = part["clicked"].to_numpy(), part["score"].to_numpy(), part["model"].to_numpy()
                first = np.flatnonzero(np.concatenate([[True], (score[1:] != score[:-1]) | (model[1:] != model[:-1])]))
                clicks = np.add.reduceat(weight * clicked[:, None], first)
                others = np.add.reduceat(weight * ~clicked[:, None], first)
                for i, at in enumerate(first):
                    models.setdefault(model[at], _Slice(resamples + 1)).add(score[at], clicks[i], others[i])
                    highest.setdefault(model[at], score[at])
                for name, n in part["model"].value_counts().items():
                    count[name] = count.get(name, 0) + n
        for name, s in models.items():
            s.close()
            yield pd.DataFrame([(name, highest[name], count[name], s.clicks.tolist(), s.others.tolist(), s.ordered.tolist())],
                               columns=["model", "highest", "pairs", "clicks", "others", "ordered"])

    slices = materialize(keyed).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        weigh, "model string, highest double, pairs bigint, clicks array<double>, others array<double>, ordered array<double>")
    return slices.groupBy("model").applyInPandas(_interval(level), "model string, pairs bigint, auc double, lower double, upper double")


def _interval(level: float):
    def run(slices: pd.DataFrame) -> pd.DataFrame:
        """Join a model's slices, one row per task."""
        slices = slices.sort_values("highest", ascending=False)
        clicks, others, ordered = (np.stack(slices[c]) for c in ("clicks", "others", "ordered"))
        above = np.cumsum(clicks, axis=0) - clicks
        both = clicks.sum(0) * others.sum(0)
        areas = np.divide((ordered + others * above).sum(0), both, out=np.full(len(both), np.nan), where=both > 0)
        drawn, out = areas[1:][both[1:] > 0], [None, None]
        if both[0] > 0 and len(drawn):
            out = np.quantile(drawn, [(1 - level) / 2, (1 + level) / 2]).tolist()
        return pd.DataFrame([(slices["model"].iloc[0], int(slices["pairs"].sum()), areas[0] if both[0] > 0 else None, *out)],
                            columns=["model", "pairs", "auc", "lower", "upper"])

    return run
