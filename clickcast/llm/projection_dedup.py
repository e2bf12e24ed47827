"""Near-duplicate embeddings by sorted projection passes.

Each pass gives a vector a key: on which side of several random planes it lies, one bit each. Close
vectors agree on most bits, so after sorting by the key they tend to stand near each other, and each
vector is compared with a fixed number of neighbours. Passes use different planes, and the verified
pairs of all passes are united. The links inside each component are then counted exactly, block by
block, so a vector with more close copies than the window is wide keeps its true number of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.components import connected_components
from clickcast.llm.vectors import comparable_vectors, matrix
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

PASSES = 12
WINDOW = 64  # neighbours that each vector is compared with, on either side
KEY_BITS = 48
BLOCK = 512  # vectors compared at a time
STRIPE = 16  # blocks that meet as many others in one task


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _keys(passes: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(KEY_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            if not batch.num_rows:
                continue
            v = matrix(batch.column("v"))
            for turn in range(passes):
                planes = np.random.default_rng([seed, turn]).standard_normal((v.shape[1], KEY_BITS))
                key = ((v @ planes) > 0) @ weights
                yield pa.record_batch({"turn": pa.array(np.full(len(v), turn, np.int32)), "key": pa.array(key),
                                       **{c: batch.column(c) for c in ("part", "id", "v")}})

    return run


def _smallest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the first place that the pairs ``a, b`` connect it with."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[a], first[b])
        after = first.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def _window_links(cosine: float):
    """Link each vector with the first of those that close neighbours connect it with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (_unit(matrix(batch.column("v"))), batch.column("id").to_numpy(),
                    np.stack([batch.column("turn").to_numpy(), batch.column("part").to_numpy()]))
            if held is not None:
                rows = tuple(np.concatenate(x, axis=x[0].ndim - 1 if i == 2 else 0) for i, x in enumerate(zip(held, rows)))
            v, ids, group = rows
            a, b = [], []
            for lo in range(0, len(v), BLOCK):
                near = v[lo: lo + BLOCK] @ v[lo: lo + BLOCK + WINDOW].T >= cosine
                i, j = np.nonzero(near)
                ok = (j > i) & (j - i <= WINDOW) & (group[:, lo + i] == group[:, lo + j]).all(0)
                a.append(lo + i[ok])
                b.append(lo + j[ok])
            first = _smallest_linked(len(v), np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(first != np.arange(len(v)))
            yield pa.record_batch({"a": pa.array(ids[linked]), "b": pa.array(ids[first[linked]])})
            held = tuple(x[..., -WINDOW:] if i == 2 else x[-WINDOW:] for i, x in enumerate(rows))

    return run


def _block_links(cosine: float):
    """Count, for two blocks of one component, the links of each vector in the other block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one, two = (batch.column(c)[i].values for c in ("one", "two"))
                same = batch.column("same")[i].as_py()
                near = _unit(matrix(one.field("v"))) @ _unit(matrix(two.field("v"))).T >= cosine
                if same:
                    np.fill_diagonal(near, False)
                yield pa.record_batch({"id": one.field("id"), "n": pa.array(near.sum(1))})
                if not same:
                    yield pa.record_batch({"id": two.field("id"), "n": pa.array(near.sum(0))})

    return run


def near_duplicate_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", cosine: float = 0.98, passes: int = PASSES,
                           seed: int = 7) -> DataFrame:
    """``<id_column>, n_links, component_id, kept`` for every row of ``df``.

    Only vectors of one label are compared. A link means a cosine of at least ``cosine`` in double
    precision. ``component_id`` is the smallest id reachable by links and ``kept`` marks its row.
    Rows with a null label and vectors without a direction (see ``comparable_vectors``) link with
    nothing. A null id is its own component and not kept. Ids are expected to be unique. Other columns
    are ignored, and an empty table gives an empty result.
    """
    work = Workspace(df.sparkSession, "near-duplicate-vectors")
    vectors = comparable_vectors(df, id_column, vector_column, F.col(label_column).cast("bigint").alias("part"))
    vectors = vectors.where("part is not null")
    keyed = vectors.mapInArrow(_keys(passes, seed), "turn int, key bigint, part bigint, id bigint, v array<double>")
    ordered = keyed.repartitionByRange("turn", "part", "key", "id").sortWithinPartitions("turn", "part", "key", "id")
    links = work.save(ordered.mapInArrow(_window_links(cosine), "a bigint, b bigint").distinct(), "links")
    component = work.save(connected_components(work, links), "components")

    sizes = component.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = vectors.join(component.join(sizes, "component_id"), "id")
    blocks = members.groupBy("component_id", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "v")).alias("rows"))
    blocks = work.save(blocks, "blocks")
    # Stripes of blocks meet pair by pair, so the pairs of a large component are spread over many tasks.
    stripe = F.floor(F.col("block") / STRIPE)
    last = F.floor((F.col("blocks") - 1) / STRIPE)
    ones = blocks.select("component_id", "block", F.col("rows").alias("one"), stripe.alias("row"), F.explode(F.sequence(stripe, last)).alias("column"))
    twos = blocks.select("component_id", F.col("block").alias("next"), F.col("rows").alias("two"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), stripe)).alias("row"), stripe.alias("column"))
    met = ones.join(twos, ["component_id", "row", "column"]).where("block <= next")
    counted = met.select("one", "two", (F.col("block") == F.col("next")).alias("same")).mapInArrow(
        _block_links(cosine), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = component.join(counted, "id").select(F.col("id").alias("__id"), "component_id", "n")
    own = F.col("id")
    return df.select(F.col(id_column).cast("bigint").alias("id")).join(found, own == F.col("__id"), "left").select(
        own.alias(id_column), F.coalesce("n", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", own).alias("component_id"),
        F.coalesce(own == F.coalesce("component_id", own), F.lit(False)).alias("kept"))


def embedding_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of embeddings with one label that point almost the same way, for keeping one of each."""
    return near_duplicate_vectors(read_table(spark, table_dir, "embeddings"))
