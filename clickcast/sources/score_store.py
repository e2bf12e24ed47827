"""Stored model scores: one table, one folder per model, so that a model's scores can be replaced alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCORE_COLUMNS = ("impid", "model", "score", "prediction", "scored_at")


def store_scores(scores: DataFrame, path: str) -> str:
    """Write scores to the table at ``path``. They replace all earlier ones of the models that they are of;
    other models' scores stay untouched."""
    rows = scores.select(*SCORE_COLUMNS)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model").parquet(path)
    return path


def stored_scores(spark: SparkSession, path: str) -> DataFrame:
    """The table written by :func:`store_scores`; a filter on ``model`` reads only that model's folder."""
    schema = "impid string, score double, prediction double, scored_at timestamp, model string"
    return spark.read.schema(schema).parquet(path).select(*SCORE_COLUMNS)
