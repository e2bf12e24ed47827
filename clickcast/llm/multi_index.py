"""Nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised to its own set of centroids, so a pair of centroids names a cell.
A query visits cells by the summed distance of its halves to the two centroids. A heap yields the
pairs in that order without sorting them all. Everything in the visited cells is then ranked
by its exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.vectors import comparable_vectors, matrix
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

SAMPLE = 16_384  # most vectors that the centroids are fitted on, drawn by a hash of the id
CELL_ROWS = 50  # vectors a cell should hold on average; sets the number of centroids
MOST_CENTROIDS = 128  # in each half
QUERY_BLOCK = 2_048  # queries that share one pass over the vectors they visit
LANES = 4  # least number of tasks that one block's vectors are spread over
LANE_ROWS = 250_000  # vectors that one of these tasks should meet at most
ROUNDING = 1e-9  # wider than any rounding difference between two ways of summing a product


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(11)
    found = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = _distances(x, found).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, x)
        count = np.bincount(near, minlength=len(found))
        found[count > 0] = sums[count > 0] / count[count > 0, None]
    return found


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(1)


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each half and ``counts`` the
    vectors in each cell (one row per centroid of the first half).
    """
    rows, cols = first.argsort(kind="stable"), second.argsort(kind="stable")
    a, b = first[rows].tolist(), second[cols].tolist()
    held = counts[rows][:, cols].tolist()
    heap, cells, seen = [(a[0] + b[0], 0, 0)], [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append((i, j))
        seen += held[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    at = np.array(cells).reshape(-1, 2)
    return (rows[at[:, 0]] * len(b) + cols[at[:, 1]]).tolist()


class _Nearest:
    """The best ``k`` vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, seen: np.ndarray, k: int):
        self.ids, self.v, self.seen, self.k = ids, v, seen, k
        self.floor = np.full(len(ids), -np.inf)
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def add(self, ids: np.ndarray, v: np.ndarray, cells: np.ndarray) -> None:
        score = self.v @ v.T
        score[~self.seen[:, cells] | (self.ids[:, None] == ids)] = -np.inf
        cut = self.floor
        if len(ids) > self.k:
            cut = np.maximum(cut, -np.partition(-score, self.k - 1, axis=1)[:, self.k - 1])
        slack = np.where(np.isfinite(cut), ROUNDING * (1 + np.abs(cut)), 0)
        q, i = np.nonzero((score >= (cut - slack)[:, None]) & (score > -np.inf))
        exact = (self.v[q] * v[i]).sum(1)
        q, i, s = (np.concatenate(x) for x in zip(self.best, (q, ids[i], exact)))
        order = np.lexsort((i, -s, q))
        q, i, s = q[order], i[order], s[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < self.k
        self.best = q[keep], i[keep], s[keep]
        last = rank == self.k - 1
        self.floor[q[last]] = s[last]

    def rows(self) -> pa.RecordBatch:
        q, i, s = self.best
        return pa.record_batch({"query_id": pa.array(self.ids[q]), "vec_id": pa.array(i), "score": pa.array(s)})


def _search_batches(k: int):
    """Rank the vectors of each block and lane, which follow the row that holds the block's queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            heads = np.flatnonzero(batch.column("queries").is_valid().to_numpy(zero_copy_only=False))
            for lo, hi in zip([0, *heads], [*heads, batch.num_rows]):
                part = batch.slice(lo, hi - lo)
                if lo in heads and hi > lo:
                    if now:
                        yield now.rows()
                    ids = part.column("queries")[0].values.to_numpy()
                    v = part.column("v")[0].values.to_numpy().reshape(len(ids), -1)
                    seen = np.frombuffer(part.column("seen")[0].as_buffer(), np.uint8).reshape(len(ids), -1)
                    now = _Nearest(ids, v, np.unpackbits(seen, axis=1).astype(bool), k)
                    part = part.slice(1)
                for at in range(0, part.num_rows, 1024):
                    some = part.slice(at, 1024)
                    now.add(some.column("id").to_numpy(), matrix(some.column("v")), some.column("cell").to_numpy())
        if now:
            yield now.rows()

    return run


def nearest_neighbours(df: DataFrame, queries: Column, k: int = 20, share: float = 0.8,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product.

    ``queries`` is a condition on ``df`` that picks the queries; every other row is a candidate. Each
    query visits cells until they hold ``share`` of all vectors. Vectors without structure, or of very
    different lengths, need a large share for a high recall, clustered ones a small one. Ties go to the smaller id. Vectors
    without a direction (see ``comparable_vectors``) take no part; no usable vector gives no rows.
    Ids are expected to be unique; other columns are ignored.
    """
    spark = df.sparkSession
    work = Workspace(spark, "nearest-neighbours")
    vectors = work.save(comparable_vectors(df, id_column, vector_column, F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    rows = vectors.count()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(rows, 1)) * (1 << 30))
    sample = vectors.where(drawn).select("id", "v").toPandas().sort_values("id")
    if not len(sample):
        sample = vectors.select("id", "v").limit(1).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    x = np.stack(sample["v"])
    half = x.shape[1] // 2
    k_half = int(min(MOST_CENTROIDS, max(1, round((rows / CELL_ROWS) ** 0.5))))
    books = spark.sparkContext.broadcast((_centroids(x[:, :half], k_half), _centroids(x[:, half:], k_half)))
    width = len(books.value[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = books.value
        for batch in batches:
            v = matrix(batch.column("v")) if batch.num_rows else np.zeros((0, one.shape[1] + two.shape[1]))
            cell = _distances(v[:, :half], one).argmin(1) * width + _distances(v[:, half:], two).argmin(1)
            yield batch.append_column("cell", pa.array(cell.astype(np.int32)))

    placed = work.save(vectors.mapInArrow(place, "id bigint, v array<double>, asks boolean, cell int"), "placed")
    work.drop(vectors)
    per_cell = placed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).toPandas()
    counts = np.zeros(len(books.value[0]) * width, np.int64)
    counts[per_cell["cell"]] = per_cell["n"]
    blocks = max(1, -(-int(per_cell["asks"].sum()) // QUERY_BLOCK))
    wanted = int(np.ceil(share * rows))
    lanes = max(LANES, -(-rows // LANE_ROWS))
    # Queries of one cell and its neighbours share a block, as they visit much the same cells. There are at
    # most MOST_CENTROIDS squared cells.
    per_cell = per_cell.sort_values("cell")
    before = per_cell["asks"].cumsum() - per_cell["asks"]
    runs = F.broadcast(spark.createDataFrame(list(zip(per_cell["cell"].tolist(), before.tolist(), per_cell["asks"].tolist())),
                                             "cell int, before bigint, together bigint"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = books.value
        for batch in batches:
            for i in range(batch.num_rows):
                asks = batch.column("asks")[i].values
                v = matrix(asks.field("v"))
                first, second = _distances(v[:, :half], one), _distances(v[:, half:], two)
                seen = np.zeros((len(v), len(counts)), bool)
                for q in range(len(v)):
                    seen[q, visit(first[q], second[q], counts.reshape(-1, width), wanted)] = True
                yield pa.record_batch({
                    "block": batch.column("block").slice(i, 1), "queries": pa.array([asks.field("id").to_pylist()], pa.list_(pa.int64())),
                    "v": pa.array([v.ravel()], pa.list_(pa.float64())), "seen": pa.array([np.packbits(seen, axis=1).tobytes()], pa.binary()),
                    "cells": pa.array([np.flatnonzero(seen.any(0))], pa.list_(pa.int32()))})

    own = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)  # the query's place among those of its cell
    block = F.floor((F.col("before") + own * F.col("together")) / QUERY_BLOCK)
    asked = placed.where("asks").join(runs, "cell").groupBy(block.alias("block")).agg(
        F.collect_list(F.struct("id", "v")).alias("asks"))
    plans = work.save(asked.repartition(blocks, "block").mapInArrow(
        plan, "block bigint, queries array<bigint>, v array<double>, seen binary, cells array<int>"), "plans")
    lane = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(lanes))
    met = plans.select("block", F.explode("cells").alias("cell")).join(placed, "cell").select(
        "block", lane.alias("lane"), "id", "v", "cell", F.lit(None).cast("array<bigint>").alias("queries"),
        F.lit(None).cast("binary").alias("seen"))
    heads = plans.select("block", F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")).alias("lane"),
                         F.lit(None).cast("bigint").alias("id"), "v", F.lit(None).cast("int").alias("cell"), "queries", "seen")
    found = met.union(heads).repartition(blocks * lanes, "block", "lane").sortWithinPartitions(
        "block", "lane", F.col("queries").isNull()).mapInArrow(_search_batches(k), "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id", "score"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, for judging how they cluster."""
    return nearest_neighbours(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 20 == 0)
