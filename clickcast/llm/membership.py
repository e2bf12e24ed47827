"""A fixed-size filter of ids that a scan of texts can test before doing any work on a row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # 2 MB however many ids there are; a fuller filter lets more rows through


def slot(column: str) -> Column:
    """The bit that stands for an id."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(BITS)).cast("int")


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """One boolean per slot: whether some id of ``ids`` falls in it. Never misses an id; the join
    that follows removes the few others that pass."""
    bit = slot(column)
    words = ids.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(31))).alias("bits")
    ).toPandas()
    packed = np.zeros(BITS // 32, "<u4")
    packed[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64).astype("<u4")
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)
