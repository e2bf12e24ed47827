"""Choosing documents that resemble a target collection, by importance resampling of hashed n-grams.

Runs of one to three words are counted in a fixed number of buckets, over the whole corpus and over the
target texts. A bucket's gain says how much commoner it is in the target; a document's weight is the sum
of gains over its runs. Weights plus keyed Gumbel noise give scores, and taking the highest scores draws
documents without replacement, in proportion to their weights.

The cut between drawn and other documents is found without a sort of all scores: each partition reports
the median of its remaining keys, and the median of these, weighted by the keys behind each, splits off
at least a quarter of the remaining keys in every pass.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.words import pieces, text_buffer
from clickcast.llm.workspace import Workspace
from clickcast.operators.ranking import running_sums
from clickcast.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3  # words in a feature at most
SHORT_WORD = 48  # bytes up to which checksums of words are computed side by side
SCALE = 1000  # gains and noise are whole thousandths

_BYTE_CRC = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)
_WORD = np.ones(256, bool)
_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _add_byte(crc: np.ndarray, byte) -> np.ndarray:
    """The CRC-32 of texts with one more byte at their ends."""
    state = crc ^ np.uint32(0xFFFFFFFF)
    return _BYTE_CRC[(state ^ byte) & np.uint32(255)] ^ (state >> np.uint32(8)) ^ np.uint32(0xFFFFFFFF)


def _shift_tables() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a checksum becomes after ``n`` zero bytes."""
    one = np.array([[b << 8 * k for b in range(256)] for k in range(4)], np.uint32)
    tables = [one]
    for _ in range(SHORT_WORD):
        last = tables[-1]
        tables.append(_BYTE_CRC[last & np.uint32(255)] ^ (last >> np.uint32(8)))
    return np.stack(tables)


_SHIFT = _shift_tables()


def _join(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts put together, from their own ones and the second texts' bytes."""
    first, left = first.copy(), length.copy()
    at = np.arange(len(first))
    while len(at):
        n, x = np.minimum(left[at], SHORT_WORD), first[at]
        first[at] = (_SHIFT[n, 0, x & 255] ^ _SHIFT[n, 1, (x >> 8) & 255] ^ _SHIFT[n, 2, (x >> 16) & 255] ^ _SHIFT[n, 3, x >> 24])
        left[at] -= n
        at = at[left[at] > 0]
    return first ^ second


def _word_checksums(raw: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    order = np.argsort(np.minimum(length, SHORT_WORD + 1).astype(np.uint8), kind="stable")[::-1]
    start, size = start[order], length[order]
    crc = np.zeros(len(start), np.uint32)
    long = int(np.searchsorted(-size, -SHORT_WORD))
    for i in range(long):
        crc[i] = zlib.crc32(raw[start[i]: start[i] + size[i]])
    active = np.searchsorted(-size[long:], -np.arange(SHORT_WORD), "left") + long
    for k, stop in enumerate(active):
        crc[long:stop] = _add_byte(crc[long:stop], raw[start[long:stop] + k])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each feature of a batch its bucket and the number of its text, and the words of each text.

    Words are the longest runs of a-z, digits and characters outside ASCII, A-Z taken as a-z. Features
    are all runs of one to three words of a text, joined by single spaces, repeats included.
    """
    raw, at = text_buffer(texts)
    raw = _LOWER[raw]
    inside = _WORD[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    after = np.concatenate([inside[1:], [False]]) if len(raw) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    length = np.flatnonzero(inside & (~after | edge[1:])) + 1 - start
    text = np.searchsorted(at, start, "right") - 1
    word = _word_checksums(raw, start, length)
    run, found, owner = word, [word % np.uint32(buckets)], [text]
    for n in range(1, LONGEST_RUN):
        run = _join(_add_byte(run[:-1], np.uint32(32)), word[n:], length[n:])
        same = text[n:] == text[: len(text) - n]
        found.append(run[same] % np.uint32(buckets))
        owner.append(text[n:][same])
    return np.concatenate(found), np.concatenate(owner), np.bincount(text, minlength=len(at) - 1)


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches, "text"):
            total += np.bincount(feature_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            bucket, text, words = feature_buckets(batch.column("text"), len(gains))
            # Sums of whole numbers below 2^53 are exact in doubles.
            weight = np.bincount(text, gains[bucket], minlength=len(words)).astype(np.int64)
            yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(words, pa.int64()), "weight": pa.array(weight),
                                   "n_features": pa.array(np.bincount(text, minlength=len(words)), pa.int64())})

    return docs.mapInArrow(run, "id bigint, n_words bigint, weight bigint, n_features bigint")


def _noise(seed: int):
    """Thousandths of Gumbel noise, from a hash of the seed and the id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0)))).cast("bigint")


def _survey(keys: DataFrame, low: tuple | None, high: tuple | None, pivot: tuple | None) -> list:
    """For each partition's keys between ``low`` and ``high``: how many lie before, at and after the
    pivot, and the medians of those before and after. Without a pivot all lie after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("fall").to_numpy(), b.column("id").to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        fall, ids = (np.concatenate(x) for x in zip(*parts))

        def before(key: tuple) -> np.ndarray:
            return (fall < key[0]) | ((fall == key[0]) & (ids < key[1]))

        inside = np.ones(len(fall), bool)
        if low:
            inside &= ~before(low) & ~((fall == low[0]) & (ids == low[1]))
        if high:
            inside &= before(high)
        fall, ids = fall[inside], ids[inside]
        first = before(pivot) if pivot else np.zeros(len(fall), bool)
        same = (fall == pivot[0]) & (ids == pivot[1]) if pivot else first
        row = {"same": int(same.sum())}
        for name, side in (("before", first), ("after", ~first & ~same)):
            f, i = fall[side], ids[side]
            row[name] = len(f)
            middle = np.lexsort((i, f))[(len(f) - 1) // 2] if len(f) else None
            row[f"{name}_fall"], row[f"{name}_id"] = (int(f[middle]), int(i[middle])) if len(f) else (0, 0)
        yield pa.RecordBatch.from_pylist([row])

    if low:
        keys = keys.where(F.col("fall") >= low[0])
    if high:
        keys = keys.where(F.col("fall") <= high[0])
    return keys.mapInArrow(run, "same bigint, before bigint, before_fall bigint, before_id bigint, "
                                "after bigint, after_fall bigint, after_id bigint").collect()  # one row a partition


def _weighted_median(medians: list[tuple[tuple, int]]) -> tuple:
    half, behind = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        behind += n
        if behind >= half:
            return key
    raise ValueError("no keys are left")


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest ``(fall, id)`` of ``keys``, counted from 1; repeats count each time.

    ``keys`` is read once per pass, so give a written table. A quarter of the remaining keys or more
    leave in each pass, and the driver gets one row a partition.
    """
    low = high = pivot = None
    while True:
        rows = _survey(keys, low, high, pivot)
        before, same = sum(r["before"] for r in rows), sum(r["same"] for r in rows)
        if pivot and before < n <= before + same:
            return pivot
        side = "before" if pivot and n <= before else "after"
        if side == "before":
            high = pivot
        else:
            n, low = n - before - same, pivot
        pivot = _weighted_median([((r[f"{side}_fall"], r[f"{side}_id"]), r[side]) for r in rows if r[side]])


def resample(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (5, 100), min_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text",
             target_text: str = "text") -> DataFrame:
    """``<id_column>, n_features, weight, score, rank`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, the ``share`` (numerator and denominator, rounded
    down) with the highest scores are drawn and ranked from 1, ties by smaller id; ``rank`` is null for
    all others. Null and empty texts have no features and weight 0. Rows without an id are weighed but
    get no score and are not drawn. A row that occurs twice counts twice. Other columns are ignored, an
    empty table gives an empty result, and an empty target leaves only the corpus counts in the gains.
    """
    work = Workspace(docs.sparkSession, "target-resampling")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(docs, buckets=buckets), bucket_counts(target, target_text, buckets))
    scored = _weigh(docs, gains).withColumn("score", F.col("weight") + _noise(seed))
    # Keys ascend from the best document on, so they hold the score's negative.
    scored = work.save(scored.withColumn("fall", -F.col("score")), "scores")
    able = (F.col("n_words") >= min_words) & F.col("fall").isNotNull()
    keys = scored.where(able).select("fall", "id")
    wanted = keys.count() * share[0] // share[1]
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    if wanted == 0:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    fall, last = nth_key(keys, wanted)
    upto = able & ((F.col("fall") < fall) | ((F.col("fall") == fall) & (F.col("id") <= last)))
    first = running_sums(scored.where(upto).withColumn("one", F.lit(1).cast("bigint")), [], [F.col("fall"), F.col("id")], ["one"])
    # Copies of the last row drawn may reach beyond the number wanted.
    ranked = first.select(*columns, F.when(F.col("cum_one") <= wanted, F.col("cum_one")).cast("bigint").alias("rank"))
    return ranked.union(scored.where(~F.coalesce(upto, F.lit(False))).select(*columns, F.lit(None).cast("bigint")))


def document_resampling(spark: SparkSession, table_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that best resembles the benchmark texts, to see what a corpus
    made for them would hold."""
    return resample(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
