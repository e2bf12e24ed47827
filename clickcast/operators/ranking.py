"""Running totals and ranks within groups, spread over many tasks.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task. For the groups in
this library -- all distinct scores of one model, all distinct values of one feature column -- a
group can be as large as the data, so one task would hold it. The helpers here compute the same
running sums in parallel:

1. range-partition the rows by (group, order) into balanced slices;
2. compute running sums inside each (slice, group) -- each part is small;
3. add, per (group, slice), the totals of the earlier slices of that group. The slice totals are a
   summary of at most ``slices + number of groups`` rows.

Steps 2 and 3 must see the same slice number for a row, but each branch of a plan may run its own
range exchange with its own sampled bounds. So the sliced rows are written once to the shared
checkpoint folder (``DataFrame.checkpoint``) and both steps read them from there; this also cuts
the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.sources.tables import materialize

_SLICE = "__slice"


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
    slices: int | None = None,
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over the rows of the same group that come at or before
    this row in ``order_cols`` order (a ROWS frame). Give a total order within each group (break
    ties in ``order_cols``) for a deterministic result.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    keys = [*[F.col(g) for g in group_cols], *order_cols]
    # Without a slice count, adaptive execution sizes the slices from the data; the checkpoint
    # below pins whatever slicing it chose.
    spread = df.repartitionByRange(int(slices), *keys) if slices else df.repartitionByRange(*keys)
    ranged = materialize(spread.withColumn(_SLICE, F.spark_partition_id()))

    local_w = (
        Window.partitionBy(_SLICE, *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(F.col(v)).over(local_w).alias(f"__local_{v}") for v in value_cols]
    )

    totals = ranged.groupBy(*group_cols, _SLICE).agg(
        *[F.sum(F.col(v)).alias(f"__total_{v}") for v in value_cols]
    )
    earlier_w = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *[F.col(g).alias(f"__key_{g}") for g in group_cols],
        F.col(_SLICE).alias("__key_slice"),
        *[
            F.coalesce(F.sum(F.col(f"__total_{v}")).over(earlier_w), F.lit(0)).alias(f"__offset_{v}")
            for v in value_cols
        ],
    )
    cond = [F.col(g).eqNullSafe(F.col(f"__key_{g}")) for g in group_cols]
    cond.append(F.col(_SLICE) == F.col("__key_slice"))
    joined = local.join(offsets, on=cond, how="inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols += [
        (F.col(f"__local_{v}") + F.col(f"__offset_{v}")).alias(f"{prefix}{v}") for v in value_cols
    ]
    return joined.select(*out_cols)


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order_cols`` order
    (``row_number() - 1``), computed without putting a whole group in one task."""
    ones = df.withColumn("__one", F.lit(1).cast("bigint"))
    ranked = running_sums(ones, group_cols, order_cols, ["__one"], prefix="__cum", slices=slices)
    return ranked.withColumn(out, (F.col("__cum__one") - 1).cast("int")).drop("__one", "__cum__one")
