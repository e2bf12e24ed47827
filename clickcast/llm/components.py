"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.workspace import Workspace


def _point_to_smallest(links: DataFrame, only_lower: bool) -> DataFrame:
    """Link the neighbours of each vertex to the smallest of them and itself."""
    around = links if only_lower else links.union(links.select(F.col("v"), F.col("u"))).toDF("u", "v")
    # The minimum is aggregated before the shuffle; a vertex with very many links is split in the join.
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("hub"), F.least("u", "m").alias("m")
    )
    met = around.join(smallest, F.col("u") == F.col("hub"))
    if only_lower:
        return met.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("hub", "m"))
    return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """``id, component_id`` for every vertex of ``links`` (its first two columns, whole numbers).

    ``component_id`` is the smallest vertex reachable. Links with a null end and links from a vertex
    to itself are ignored; an empty table gives an empty result. Each step shrinks the graph towards
    stars, so the number of steps grows with the logarithm of the longest chain.
    """
    a, b = links.columns[:2]
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) != F.col(b)).alias("__two"))
    now = work.save(ends.where("__two").select("u", "v").distinct(), "links")
    mark = None
    while True:
        row = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if row == mark or row[0] == 0:
            break
        mark = row
        wide = _point_to_smallest(now, only_lower=False)
        step = _point_to_smallest(wide.distinct(), only_lower=True).where("u != v").distinct()
        after = work.save(step, "links")
        work.drop(now)
        now = after
    return now.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        now.select("v", "v").distinct()
    )
