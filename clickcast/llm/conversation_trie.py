"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Every prefix of a conversation has a digest. A count-min sketch of all digests, small enough for every
task, tells which prefixes may be shared: an estimate of one proves that no other conversation starts
that way, as the sketch never counts too few. The rest of such a conversation belongs to it alone and
its nodes are finished on the spot. Only prefixes that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree. A conversation represents a node if it has the
smallest id there. On its way down from the root it does so from some depth on, and that one number says
what it adds to each of its prefixes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.workspace import Workspace

MOST_SLOTS = 1 << 26  # of each row of the sketch; its two rows then take 16 MB in every task
CHUNK = 1 << 20  # slots that are merged as one
HOT_SHARE = 1000  # at most so many nodes hold more than this part of all prefixes
ENDS_BYTES = 1 << 20  # of a list of ids written as text at a time
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()

_PREFIXES = "conv_id bigint, depth bigint, node binary, parent binary, size bigint, before bigint, last boolean"


def _digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to prefixes. ``before`` is the text of all earlier turns in bytes, and ``last``
    marks the prefix that is the whole conversation."""
    conv = held = None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
        names = ("conv_id", "depth", "node", "parent", "size", "before", "last")
        return pa.record_batch({n: pa.array(x, k) for n, k, x in zip(names, kinds, zip(*rows))})

    for batch in batches:
        rows = []
        for c, turn, size in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn_digest", "size"))):
            if c != conv:
                if held:
                    rows.append((*held, True))
                conv, held = c, (c, 0, ROOT, None, 0, 0)
            if turn is not None:
                rows.append((*held, False))
                _, depth, node, _, own, before = held
                held = (c, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), node, size, before + own)
        if rows:
            yield table(rows)
    if held:
        yield table([(*held, True)])


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # Only digests of the texts are shuffled. The length keeps role and text apart.
    whole = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").alias("turn"),
                        F.substring(F.unhex(whole), 1, 16).alias("turn_digest"), F.octet_length(text).cast("bigint").alias("size"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id")
    order = ["conv_id", F.col("turn_digest").isNotNull(), F.col("turn").asc_nulls_first(), "turn_digest"]
    return rows.sortWithinPartitions(*order).mapInArrow(_digest_prefixes, _PREFIXES)


def _slots(nodes: pa.Array, width: int) -> np.ndarray:
    """The slot of each digest in the two rows of the sketch."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(width)).astype(np.int64).T


def _repeated_slots(prefixes: DataFrame) -> np.ndarray:
    """The count-min sketch of all prefixes, as two rows of bits: whether a slot counts two or more.

    Each task counts up to two per slot and passes on the slots it used, in compressed chunks. Beyond
    ``MOST_SLOTS`` slots the sketch doesn't grow, so that more prefixes look shared; results stay exact.
    """
    width = CHUNK
    while width < min(8 * prefixes.count(), MOST_SLOTS):
        width *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, slots in zip(total, _slots(batch.column("node"), width)):
                used, n = np.unique(slots, return_counts=True)
                row[used] = np.minimum(row[used] + n, 2)
        chunks = total.reshape(-1, CHUNK)
        for i in np.flatnonzero(chunks.any(1)):
            yield pa.record_batch({"chunk": pa.array([int(i)]), "counts": pa.array([zlib.compress(chunks[i].tobytes(), 1)])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                more = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
                chunks[i] = np.minimum(chunks[i] + more, 2) if i in chunks else more
        for i, counts in chunks.items():
            yield pa.record_batch({"chunk": pa.array([i]), "bits": pa.array([np.packbits(counts > 1).tobytes()])})

    counted = prefixes.select("node").mapInArrow(count, "chunk bigint, counts binary")
    merged = counted.repartition(2 * width // CHUNK, "chunk").mapInArrow(merge, "chunk bigint, bits binary")
    bits = np.zeros((2 * width // CHUNK, CHUNK // 8), np.uint8)
    for row in merged.collect():  # 16 MB at most
        bits[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(2, -1)


def _screen(prefixes: DataFrame, bits: np.ndarray) -> DataFrame:
    """Add ``shared`` and ``below_shared``: whether the prefix, and the one before it, may be shared."""
    width = bits.shape[1] * 8

    def may_repeat(nodes: pa.Array) -> np.ndarray:
        one, two = (row[s >> 3] >> (7 - (s & 7)).astype(np.uint8) & 1 for row, s in zip(bits, _slots(nodes, width)))
        return (one & two).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                above = may_repeat(batch.column("parent").fill_null(ROOT))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(may_repeat(batch.column("node"))), pa.array(above)],
                                                 [*batch.schema.names, "shared", "below_shared"])

    return prefixes.mapInArrow(run, _PREFIXES + ", shared boolean, below_shared boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids that end at each node, ascending and joined by commas.

    However many ids a node has, many tasks write them as text; one task then only digests that text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, size = None, [], 0

        def text() -> pa.RecordBatch:
            return pa.record_batch({"node": pa.array([node], pa.binary()), "first": pa.array([ids[0]], pa.int64()),
                                    "ids": pa.array([",".join(map(str, ids))])})

        for batch in batches:
            for n, i in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (n != node or size > ENDS_BYTES):
                    yield text()
                    ids, size = [], 0
                node, size = n, size + 20
                ids.append(i)
        if ids:
            yield text()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = sha = None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if n == node:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((node, sha.hexdigest()))
                node, sha = n, hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch({"node": pa.array([d[0] for d in done], pa.binary()), "ends": pa.array([d[1] for d in done])})
        if sha:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends": pa.array([sha.hexdigest()])})

    texts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        write, "node binary, first bigint, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends string")


def _with_parents(work: Workspace, own: DataFrame, nodes: DataFrame, prefixes: int) -> DataFrame:
    """Add the id that represents the parent of the first node that each conversation represents."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Very many conversations may branch off one node. Of such nodes there are few.
    hot = F.broadcast(parents.join(nodes.where(F.col("n_convs") * HOT_SHARE > prefixes).select(F.col("node").alias("parent")), "parent",
                                   "left_semi"))
    own = own.select("conv_id", "own.depth", "own.parent")
    return own.join(hot, "parent").unionByName(own.join(hot, "parent", "left_anti").join(parents, "parent", "left")).select(
        "conv_id", F.col("depth").alias("own_depth"), "parent_conv_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns that some conversation starts with.

    ``turns`` has the columns ``conv_id, turn, role, text``. Turns go by ``turn``, nulls first, and equal
    ones in a fixed order; repeated rows are turns of their own. A null role or text counts as empty, rows
    without ``conv_id`` and other columns are ignored. ``conversations`` may name ids that have no turns.
    The result is empty when there are no conversations. Columns:

    * ``conv_id, depth``: the smallest id that starts so, and the number of turns; the root has none
    * ``parent_conv_id``: ``conv_id`` of the sequence without its last turn, null for the root
    * ``n_convs, n_children, n_leaves``: conversations that start so, distinct next turns, and sequences
      from here on that nothing continues
    * ``saved_tokens``: bytes of text that need not be stored or processed again from here on, when each
      shared turn is kept once
    * ``ends_sha256``: digest of the ids of the conversations that end here
    """
    spark = turns.sparkSession
    work = Workspace(spark, "conversation-trie")
    raw = work.save(_prefixes(turns, conversations), "prefixes")
    rows = work.save(_screen(raw, _repeated_slots(raw)), "screened")
    work.drop(raw)
    shared, alone = rows.where("shared"), rows.where("not shared")
    nodes = work.save(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.max("before").alias("before"), F.every("last").alias("leaf")), "nodes")

    # Where each conversation starts to represent its nodes. One that never does is given its end.
    firsts = nodes.select("conv_id", "depth", "before", "parent", "leaf").union(
        alone.select("conv_id", "depth", "before", "parent", "last")).union(
        shared.where("last").select("conv_id", F.col("depth") + 1, F.col("before") + F.col("size"), "node", F.lit(False)))
    own = work.save(firsts.groupBy("conv_id").agg(F.min(F.struct("depth", "before", "parent")).alias("own"),
                                                  F.max("leaf").alias("leaf")), "own")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, 1).otherwise(0))

    met = shared.select("conv_id", "node", "depth", "before", "last").join(own, "conv_id")
    sums = met.groupBy("node").agg(
        total(~F.col("last") & (F.col("own.depth") <= F.col("depth") + 1)).alias("n_children"), total(F.col("leaf")).alias("n_leaves"),
        F.sum(F.greatest(F.col("own.before") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    ends = _end_digests(shared.where("last").select("node", "conv_id"))
    grouped = nodes.drop("leaf", "before", "parent").join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
    one = F.lit(1).cast("bigint")
    single = [F.col("conv_id"), F.col("depth"), one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("bigint").alias("n_children"),
              one.alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
              F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NO_ENDS)).alias("ends_sha256")]
    heads = alone.where("below_shared").select(*single)
    parents = _with_parents(work, own, nodes, shared.count())
    # Below the first node that a conversation represents it represents the parents, too.
    joined = grouped.union(heads).join(parents, "conv_id", "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 0, None).when(F.col("depth") > F.col("own_depth"), F.col("conv_id"))
        .otherwise(F.col("parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tails = alone.where("not below_shared").select(
        *single, F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"))
    return joined.select(*columns).union(tails.select(*columns))
