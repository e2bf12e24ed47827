"""Click probabilities that match real click rates, by isotonic regression over distributed scores.

The calibration is the never-falling step function of the score that lies closest to the labels. Groups of
neighbouring scores whose click rates fall are pooled until none do. Pooling slices of the scores first
and their groups afterwards gives the same function, so each task pools its own slice, and only the groups
that are left reach the driver. Their number grows far more slowly than the scores'.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.evaluation import score_counts
from clickcast.sources.tables import materialize

GROUPS = "from_score double, group_rows bigint, group_clicks bigint"
CALIBRATION_FOLDER = "calibration"  # inside a model's folder


def pool(groups: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Pool (lowest score, rows, clicks) in ascending order of score until click rates rise throughout."""
    out: list[tuple[float, int, int]] = []
    for low, rows, clicks in groups:
        while out and out[-1][2] * rows >= clicks * out[-1][1]:
            low, more_rows, more_clicks = out.pop()
            rows, clicks = rows + more_rows, clicks + more_clicks
        out.append((low, rows, clicks))
    return out


def _pool_slice(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    groups: list[tuple[float, int, int]] = []
    for frame in frames:
        groups = pool(groups + list(zip(frame["threshold"].tolist(), (frame["pos"] + frame["neg"]).tolist(), frame["pos"].tolist())))
    if groups:
        yield pd.DataFrame(groups, columns=["from_score", "group_rows", "group_clicks"])


def fit_calibration(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``from_score, group_rows, group_clicks``: the groups of scores between which the click rate rises.

    A group reaches from ``from_score`` up to the next one's. Rows without a score are left out; without
    any others there is nothing to fit, which is an error.
    """
    # Dealing the counts into slices reads them twice.
    counts = materialize(score_counts(scored.where(F.col(score).isNotNull()), [], score, label))
    slices = counts.repartitionByRange("threshold").sortWithinPartitions("threshold").mapInPandas(_pool_slice, GROUPS)
    groups = pool(sorted(tuple(r) for r in slices.collect()))
    if not groups:
        raise ValueError("calibration needs scored rows; there are none")
    return scored.sparkSession.createDataFrame(groups, GROUPS)


def calibrate(scored: DataFrame, calibration: DataFrame, score: str = "score") -> DataFrame:
    """Add ``probability, group_rows, group_clicks`` of the group that each score falls into. Scores below
    all groups take the lowest one."""
    groups = sorted(tuple(r) for r in calibration.collect())
    splits = [-float("inf"), *(g[0] for g in groups), float("inf")]
    numbered = scored.sparkSession.createDataFrame([(i, r, c) for i, (_, r, c) in enumerate(groups, 1)],
                                                   "__group int, group_rows bigint, group_clicks bigint")
    placed = Bucketizer(splits=splits, inputCol=score, outputCol="__place", handleInvalid="keep").transform(scored)
    placed = placed.withColumn("__group", F.greatest(F.col("__place").cast("int"), F.lit(1)))
    return placed.join(numbered, "__group", "left").select(
        *scored.columns, (F.col("group_clicks") / F.col("group_rows")).alias("probability"), "group_rows", "group_clicks")


def save_calibration(calibration: DataFrame, model_path: str) -> None:
    calibration.coalesce(1).write.mode("overwrite").parquet(f"{model_path}/{CALIBRATION_FOLDER}")


def load_calibration(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.schema(GROUPS).parquet(f"{model_path}/{CALIBRATION_FOLDER}")
