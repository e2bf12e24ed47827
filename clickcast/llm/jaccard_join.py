"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their shingle sets overlap enough. Sets are ordered from rare to common
shingles, and two sets that link must share at least ``l`` shingles among the first few of each:
the longer that prefix, the more must be shared. Each document takes the prefix length whose
estimated number of candidates is the cheapest.

The join runs in these steps, all spread over the cluster:

1. Count shingles in a table of fixed width, which gives the order.
2. Write each set's size, fingerprint and longest prefix. Equal sets collapse to one representative.
3. Keep prefix shingles that several sets share, each with a leader: the set where it stands first.
4. Verify every set against its leaders. This already connects most members of a large group of
   copies, at one comparison for each entry.
5. Join the entries of sets that are not yet connected, by adaptive prefixes, and verify those pairs.
   Links within a component can't change the result, so groups are never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.components import connected_components
from clickcast.llm.membership import id_filter, slot
from clickcast.llm.words import hash_words, pieces, shingles
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

COUNT_SLOTS = 1 << 18  # width of the shingle count table
LEVELS = 4  # longest prefix: this many shared shingles can be asked for
VERIFY_COST = 4.0  # cost of verifying a candidate, in joined entries


def _slots(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(8)).astype(np.int64) % COUNT_SLOTS


def _frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """For each slot of the count table, how much commoner it is than chance, on a log scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNT_SLOTS, np.int64)
        for batch in pieces(batches, "text"):
            hashes, at, _, _ = hash_words(batch.column("text"))
            seen += np.bincount(_slots(shingles(hashes, at, words)[0]), minlength=COUNT_SLOTS)
        used = np.flatnonzero(seen)
        yield pa.record_batch({"slot": pa.array(used, pa.int32()), "n": pa.array(seen[used], pa.int64())})

    counted = docs.select("text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most COUNT_SLOTS rows
    counts = np.zeros(COUNT_SLOTS)
    counts[table["slot"].to_numpy(int)] = table["n"]
    chance = counts.mean() + 4 * np.sqrt(counts.mean())
    return np.minimum(127, 4 * np.log2(1 + np.maximum(0, counts - chance))).astype(np.uint64)


def _ordered_set(shingle: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A text's distinct shingles as whole numbers that sort from rare to common."""
    return np.unique(((classes[_slots(shingle)] << np.uint64(56)) | (shingle >> np.uint64(8))).view(np.int64))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.int64)])))


def _needed(a, b, num: int, den: int):
    """Smallest overlap at which sets of sizes ``a`` and ``b`` link: num / den of their union."""
    return (num * (a + b) + num + den - 1) // (num + den)


def _needed_column(a: str, b: str, num: int, den: int) -> Column:
    return F.expr(f"({num} * ({a} + {b}) + {num + den - 1}) div {num + den}")


def _set_batches(classes, words: int, num: int, den: int):
    """Each document's set size, fingerprint and longest prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, at, _, _ = hash_words(batch.column("text"))
            values, ends = shingles(hashes, at, words)
            sizes, marks, prefixes = [], [], []
            for lo, hi in zip(ends[:-1], ends[1:]):
                tokens = _ordered_set(values[lo:hi], classes.value)
                n = len(tokens)
                spread = tokens.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                marks.append((int(tokens.sum()), int((spread ^ (spread >> np.uint64(32))).sum().view(np.int64))))
                sizes.append(n)
                prefixes.append(tokens[: n - -(-num * n // den) + LEVELS])
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array(sizes, pa.int64()),
                "mark_a": pa.array([m[0] for m in marks], pa.int64()),
                "mark_b": pa.array([m[1] for m in marks], pa.int64()), "prefix": _lists(prefixes),
            })

    return run


def _verified(work: Workspace, docs: DataFrame, pairs: DataFrame, classes, words: int, num: int, den: int) -> DataFrame:
    """The pairs ``x, y`` whose whole sets overlap enough."""
    members = pairs.select(F.col("x").alias("id")).union(pairs.select("y")).distinct()
    wanted = work.spark.sparkContext.broadcast(id_filter(members, "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[batch.column("slot").to_numpy(zero_copy_only=False)]))
            for part in pieces(iter([batch]), "text"):
                hashes, at, _, _ = hash_words(part.column("text"))
                values, ends = shingles(hashes, at, words)
                sets = [_ordered_set(values[lo:hi], classes.value) for lo, hi in zip(ends[:-1], ends[1:])]
                yield pa.record_batch({"id": part.column("id"), "tokens": _lists(sets)})

    sets = docs.where("id is not null").select("id", "text", slot("id").alias("slot")).mapInArrow(
        run, "id bigint, tokens array<bigint>")
    sets = work.save(sets, "sets")
    left = sets.select(F.col("id").alias("x"), F.col("tokens").alias("a"))
    right = sets.select(F.col("id").alias("y"), F.col("tokens").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    linked = pairs.join(left, "x").join(right, "y").where(
        shared >= _needed_column("size(a)", "size(b)", num, den)).select("x", "y")
    linked = work.save(linked, "linked")
    work.drop(sets)
    return linked


def _open_pairs(work: Workspace, entries: DataFrame, classes_of: DataFrame, num: int, den: int) -> DataFrame:
    """Candidate pairs between sets that no verified link connects yet, by adaptive prefixes."""
    own = classes_of.select(F.col("id").alias("member"), "component_id")
    placed = entries.join(own, F.col("id") == F.col("member"), "left").select(
        "token", "id", "n", "pos", F.coalesce("component_id", "id").alias("part"))
    # An entry's level is the number of shared shingles from which on it belongs to the prefix.
    level = F.greatest(F.lit(1), F.col("pos") - F.col("n") + _needed_column("n", "n", num, den)).cast("int")
    placed = placed.withColumn("level", level)
    parted = placed.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q")
    placed = work.save(placed.join(parted.select("token"), "token"), "open-entries")

    levels = range(1, LEVELS + 1)
    in_part = placed.groupBy("token", "part").agg(*[F.count_if(F.col("level") <= i).alias(f"own{i}") for i in levels])
    in_all = in_part.groupBy("token").agg(*[F.sum(f"own{i}").alias(f"all{i}") for i in levels])
    joined = placed.join(in_part, ["token", "part"]).join(in_all, "token")
    cost = [F.sum(F.when(F.col("pos") <= F.expr(f"n - ({num} * n + {den - 1}) div {den} + {i}"),
                         F.col(f"all{i}") - F.col(f"own{i}")).otherwise(0)) * (1 + VERIFY_COST / i) for i in levels]
    least = F.least(*cost)
    share = F.coalesce(*[F.when((c == least) & (F.expr(f"({num} * first(n) + {den - 1}) div {den}") >= i), i)
                         for i, c in zip(levels, cost)], F.lit(1))
    chosen = joined.groupBy("id").agg(share.alias("l"))

    x = placed.join(chosen, "id").select("token", F.col("id").alias("x"), F.col("n").alias("nx"),
                                         F.col("pos").alias("i"), F.col("part").alias("px"), "l")
    y = placed.select("token", F.col("id").alias("y"), F.col("n").alias("ny"), F.col("pos").alias("j"),
                      F.col("part").alias("py"))
    need = _needed_column("nx", "ny", num, den)
    met = x.join(y, "token").where(
        (F.col("px") != F.col("py")) & (F.struct("ny", "y") < F.struct("nx", "x"))
        & (F.col("i") <= F.col("nx") - need + F.col("l")) & (F.col("j") <= F.col("ny") - need + F.col("l"))
        & (need <= F.col("ny")))
    pairs = met.groupBy("x", "y").agg(F.count("*").alias("shared"), F.first("l").alias("l")).where("shared >= l")
    pairs = work.save(pairs.select("x", "y"), "pairs")
    work.drop(placed)
    return pairs


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    num: int = 4, den: int = 5) -> DataFrame:
    """``<id_column>, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when they share at least ``num / den`` of the distinct ``words``-word shingles
    that either has; ``component_id`` is the smallest id reachable by links. A text with fewer words
    is one shingle. A null or empty text has none and links with nothing, and so does a row whose id
    is null, whose ``component_id`` is null. Rows that repeat an id stay, in one component. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    classes = spark.sparkContext.broadcast(_frequency_classes(docs, words))
    sets = work.save(docs.mapInArrow(
        _set_batches(classes, words, num, den),
        "id bigint, n bigint, mark_a bigint, mark_b bigint, prefix array<bigint>"), "sets")

    some = sets.where("n > 0 and id is not null")
    first = some.groupBy("n", "mark_a", "mark_b").agg(F.min("id").alias("first"))
    copies = work.save(some.select("id", "n", "mark_a", "mark_b").join(first, ["n", "mark_a", "mark_b"]).select(
        "id", "first").where("id != first"), "copies")

    others = copies.select("id").distinct()
    entries = some.join(others, "id", "left_anti").select("id", "n", F.posexplode("prefix").alias("pos", "token"))
    entries = entries.select("token", "id", "n", (F.col("pos") + 1).alias("pos"))
    leaders = entries.groupBy("token").agg(
        F.count("*").alias("sets"), F.min(F.struct("pos", "n", "id")).alias("lead")).where("sets > 1")
    entries = work.save(entries.join(leaders.select("token", "lead"), "token"), "entries")

    need = _needed_column("n", "lead.n", num, den)
    led = entries.where(
        (F.col("id") != F.col("lead.id")) & (need <= F.least("n", "lead.n"))
        & (F.col("pos") <= F.col("n") - need + LEVELS) & (F.col("lead.pos") <= F.col("lead.n") - need + LEVELS))
    led = work.save(led.select(F.col("id").alias("x"), F.col("lead.id").alias("y")).distinct(), "led")
    near = _verified(work, docs, led, classes, words, num, den)
    known = work.save(connected_components(work, near), "known")
    pairs = _open_pairs(work, entries, known, num, den)
    far = _verified(work, docs, pairs, classes, words, num, den)
    links = known.toDF("x", "y").union(far).union(copies.toDF("x", "y"))
    component = connected_components(work, links)
    component = component.select(F.col("id").alias("member"), "component_id")
    return sets.join(component, F.col("id") == F.col("member"), "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles, for choosing one of each."""
    return near_duplicates(read_table(spark, table_dir, "documents"), words=3, num=9, den=10)
