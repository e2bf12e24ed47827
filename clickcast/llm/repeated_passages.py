"""Passages that repeat across documents, edits included, found by chaining shared word runs.

1. Each text gives seeds: hashes of runs of five words, one run in four and one at least in every
   sixteen. Whether a run is a seed hardly depends on the words around it, so edits nearby don't matter.
   The forty words from such a run on are a seed as well: earlier texts that hold only fragments of a
   passage have all its short runs, but not these.
2. A seed that several documents hold is matched with the first of them, or the first of those that one
   task reads together, so a passage held by thousands of documents costs one match per document and
   seed, not one per pair.
3. The matches of two documents are joined into chains: in order in both texts, less a cost for the
   words skipped. A Fenwick tree finds each match's best predecessor.
4. Chains are aligned word by word, which extends them to the passage's true ends. Only then are
   passages left out that lie inside a longer one of the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.llm.membership import id_filter, slot
from clickcast.llm.words import hash_words, mix, pieces, runs
from clickcast.llm.workspace import Workspace
from clickcast.sources.tables import read_table

SEED_WORDS = 5  # of an edited passage at 80 % identity, few have no such run in common
LONG_WORDS = 40  # of a long seed, a multiple of the short one's
SEED_SHARE = 4  # one run in so many is a seed by its hash alone
WINDOW = 16  # of this many neighbouring runs, the one with the smallest hash is a seed too
FLANK = 96  # words read on both sides of a chain to find the passage's ends
SKIP_COST = 0.25  # for each word that a chain skips, in either text


def _seeds(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which a seed starts, and the hash of the run at each word."""
    none = np.uint64(2**64 - 1)
    run = np.full(len(hashes), none)
    run[: max(0, len(hashes) - SEED_WORDS + 1)] = runs(hashes, SEED_WORDS)
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(hashes))
    run[left < SEED_WORDS] = none
    # Smallest of each window, then the largest of those over the windows that hold a run: it equals
    # the run's own hash exactly when the run is the smallest of some window.
    low = np.concatenate([np.full(WINDOW - 1, none), run, np.full(WINDOW - 1, none)])
    step = 1
    while step < WINDOW:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    high, step = low, 1
    while step < WINDOW:
        high = np.maximum(high[:-step], high[step:])
        step *= 2
    return np.flatnonzero(((run == high) | (run < np.uint64(2**64 // SEED_SHARE))) & (run != none)), run


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        hashes, at, _, _ = hash_words(batch.column("text"))
        where, run = _seeds(hashes, at)
        doc = np.searchsorted(at, where, "right") - 1
        long = (where + LONG_WORDS <= at[doc + 1]) & (run[where] < np.uint64(2**64 // SEED_SHARE))
        wide = np.full(int(long.sum()), LONG_WORDS, np.uint64)
        for i in range(0, LONG_WORDS, SEED_WORDS):
            wide = mix(wide * np.uint64(2**63 + 29) + run[where[long] + i])
        seed = np.concatenate([run[where], wide])
        where, doc = np.concatenate([where, where[long]]), np.concatenate([doc, doc[long]])
        # A run's second place in a text matches second places elsewhere, so text that repeats itself
        # lines up once instead of at every shift.
        order = np.lexsort((seed, doc))
        same = np.concatenate([[False], np.diff(seed[order].view(np.int64)) == 0]) if len(order) else order
        same[1:] &= np.diff(doc[order]) == 0
        count = np.arange(len(order))
        time = np.empty(len(order), np.uint64)
        time[order] = count - np.maximum.accumulate(np.where(same, 0, count))
        seed = mix(seed + time * np.uint64(2**63 + 29))
        ids, where = batch.column("id").to_numpy()[doc], where - at[doc]
        # Of the documents at hand that hold a seed, only the first goes on to look for an earlier one, so
        # a seed that very many documents hold does not fill a task.
        # Rows stay in the order of the texts, in which neighbours share an id and take less room in the shuffle.
        order = np.lexsort((ids, seed))
        lead = np.empty_like(order)
        if len(order):
            change = np.concatenate([[True], np.diff(seed[order].view(np.int64)) != 0])
            lead[order] = order[np.maximum.accumulate(np.where(change, np.arange(len(order)), 0))]
        met = ids != ids[lead]
        lead_id, lead_pos = pa.array(ids[lead], mask=~met), pa.array(where[lead].astype(np.int32), mask=~met)
        seed = np.where(met, mix(seed + ids.astype(np.uint64)), seed)  # these are done; spread them
        yield pa.record_batch({"seed": pa.array(seed.view(np.int64)), "id": pa.array(ids), "pos": pa.array(where.astype(np.int32)),
                               "lead_id": lead_id, "lead_pos": lead_pos})


def chain(p: np.ndarray, q: np.ndarray, n: np.ndarray) -> list[list[int]]:
    """Chains of the blocks that run over words ``p .. p + n`` of one text and ``q .. q + n`` of another.

    A chain's score is its words less ``SKIP_COST`` for each word skipped. Each block is in one chain.
    """
    size = len(p)
    order, by_end = np.lexsort((q, p)).tolist(), np.argsort(p + n, kind="stable").tolist()
    ends = np.unique(q + n)
    rank, before = np.searchsorted(ends, q + n).tolist(), np.searchsorted(ends, q, "right").tolist()
    p, q, n = p.tolist(), q.tolist(), n.tolist()
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ends) + 1)
    score, back, ready = [0.0] * size, [-1] * size, 0
    for i in order:
        while ready < size and p[by_end[ready]] + n[by_end[ready]] <= p[i]:
            j = by_end[ready]
            ready += 1
            entry, k = (score[j] + SKIP_COST * (p[j] + q[j] + 2 * n[j]), j), rank[j] + 1
            while k < len(tree):
                if entry > tree[k]:
                    tree[k] = entry
                k += k & -k
        best, k = (0.0, -1), before[i]
        while k:
            best, k = max(best, tree[k]), k & (k - 1)
        gain = best[0] - SKIP_COST * (p[i] + q[i])
        score[i], back[i] = (n[i] + gain, best[1]) if best[1] >= 0 and gain > 0 else (n[i], -1)
    chains, used = [], [False] * size
    for i in sorted(range(size), key=lambda j: (-score[j], p[j])):
        one = []
        while i >= 0 and not used[i]:
            used[i] = True
            one.append(i)
            i = back[i]
        if one:
            chains.append(one[::-1])
    return chains


def _chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches sorted by document pair and position become chains of blocks."""
    held = np.zeros((4, 0), np.int64)
    for batch in _with_end(batches):
        if batch is not None:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "lead_id", "pos", "lead_pos")])
            held = np.concatenate([held, rows], axis=1)
        new = np.flatnonzero(held[0, 1:] != held[0, :-1]) + 1
        cut = held.shape[1] if batch is None else int(new[-1]) if len(new) else 0
        rows, held = held[:, :cut], held[:, cut:]
        if cut:
            yield _chains_of(*rows)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _chains_of(doc: np.ndarray, lead: np.ndarray, p: np.ndarray, q: np.ndarray) -> pa.RecordBatch:
    pair = np.concatenate([[True], (doc[1:] != doc[:-1]) | (lead[1:] != lead[:-1])])
    # Neighbouring matches at one offset are one block.
    start = pair | np.concatenate([[True], (np.diff(q - p) != 0) | (np.diff(p) > 2 * WINDOW)])
    first = np.flatnonzero(start)
    last = np.concatenate([first[1:], [len(p)]]) - 1
    bp, bq, bn = p[first], q[first], p[last] - p[first] + SEED_WORDS
    groups = np.concatenate([np.flatnonzero(pair[first]), [len(first)]]).tolist()
    blocks, ends = [], [0]
    for lo, hi in zip(groups[:-1], groups[1:]):
        for one in [[0]] if hi - lo == 1 else chain(bp[lo:hi], bq[lo:hi], bn[lo:hi]):
            blocks += [lo + i for i in one]
            ends.append(len(blocks))
    blocks, ends = np.array(blocks), np.array(ends)
    owner = first[blocks[ends[:-1]]]
    lists = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x[blocks].astype(np.int32)))
    return pa.record_batch({"id": pa.array(doc[owner]), "lead_id": pa.array(lead[owner]),
                            "p": lists(bp), "q": lists(bq), "n": lists(bn)})


def _profile(a: np.ndarray, b: np.ndarray, p: list[int], q: list[int], n: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The word of ``b`` that lies beside each word of ``a`` along a chain, and whether they match.

    Blocks are exact. The stretch between two blocks is aligned from both of its ends, and the texts
    before the first block and after the last run on at the same offset.
    """
    beside = np.full(len(a), -1)
    beside[: p[0] + n[0]] = np.arange(p[0] + n[0]) - p[0] + q[0]
    for i in range(1, len(p)):
        pe, qe = p[i - 1] + n[i - 1], q[i - 1] + n[i - 1]
        short = min(p[i] - pe, q[i] - qe)
        same = a[pe: pe + short] == b[qe: qe + short]
        front = short if same.all() else int(same.argmin())
        beside[pe: pe + front] = np.arange(qe, qe + front)
        beside[p[i] - (short - front): p[i] + n[i]] = np.arange(q[i] - (short - front), q[i] + n[i])
    tail = p[-1] + n[-1]
    beside[tail:] = np.arange(len(a) - tail) + q[-1] + n[-1]
    inside = (beside >= 0) & (beside < len(b))
    match = np.zeros(len(a), bool)
    match[inside] = a[inside] == b[beside[inside]]
    return beside, match


def align(a: np.ndarray, b: np.ndarray, p: list[int], q: list[int], n: list[int], min_words: int,
          identity: float) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain: bounds in ``a`` and in ``b``, and the number of matching words.

    A mismatch costs as many matches as ``identity`` allows for it, and a passage is a stretch whose
    matches less that price can't be made higher; so a long difference ends it. Where edits are spread so
    evenly that such a stretch is short, it is the one with the most matches that still pays their price.
    """
    beside, match = _profile(np.asarray(a), np.asarray(b), p, q, n)
    price = identity / (1 - identity)
    worth = np.where(match, 1.0, -price)
    jump = np.flatnonzero(match)
    jump = jump[1:][np.diff(beside[jump]) > np.diff(jump)]  # words that only b has
    worth[jump] -= price * (beside[jump] - beside[jump - 1] - 1).clip(1) * (beside[jump - 1] >= 0)
    found, open_ = [], [(0, len(worth))]
    while open_:
        lo, hi = open_.pop()
        if hi - lo < min_words:
            continue
        count = np.concatenate([[0], np.cumsum(match[lo:hi])])
        if count[-1] < min_words:
            continue
        total = np.concatenate([[0.0], np.cumsum(worth[lo:hi])])
        rise = total - np.minimum.accumulate(total)
        end = int(rise.argmax())
        start = end - int(total[:end + 1][::-1].argmin())
        if count[end] - count[start] < min_words:
            highest = np.maximum.accumulate(total[::-1])[::-1]  # from each word on
            last = np.searchsorted(-highest, 1e-6 - total, "right") - 1
            start = int((count[last] - count).argmax())
            end = int(last[start])
            if count[end] - count[start] < min_words:
                continue
            inside = np.flatnonzero(match[lo + start: lo + end])
            start, end = start + int(inside[0]), start + int(inside[-1]) + 1
        found.append((lo + start, lo + end, int(beside[lo + start]), int(beside[lo + end - 1]) + 1, int(count[end] - count[start])))
        open_ += [(lo, lo + start), (lo + end, hi)]
    return found


def _align_batches(min_words: int, identity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            lists = {c: (batch.column(c).offsets.to_numpy(), batch.column(c).values.to_numpy()) for c in "abpqn"}
            part = lambda c, i: lists[c][1][lists[c][0][i]: lists[c][0][i + 1]]
            rows = zip(*[batch.column(c).to_pylist() for c in ("id", "lo", "lead_id", "lead_lo")])
            for i, (doc, lo, lead, lead_lo) in enumerate(rows):
                for s, e, t, f, m in align(part("a", i), part("b", i), (part("p", i) - lo).tolist(),
                                           (part("q", i) - lead_lo).tolist(), part("n", i).tolist(), min_words, identity):
                    out.append((doc, s + lo, e + lo, lead, t + lead_lo, f + lead_lo, m))
            columns = np.array(out, np.int64).reshape(-1, 7).T
            yield pa.record_batch([pa.array(c) for c in columns],
                                  ["id", "start", "end", "lead_id", "lead_start", "lead_end", "matched"])

    return run


def _word_batches(wanted):
    """Word hashes of the texts that a match names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[batch.column("slot").to_numpy(zero_copy_only=False)]))
            for part in pieces(iter([batch]), "text"):
                hashes, at, _, _ = hash_words(part.column("text"))
                yield pa.record_batch({"id": part.column("id"), "words": pa.ListArray.from_arrays(
                    pa.array(at, pa.int32()), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))})

    return run


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_words: int = 50, identity: float = 0.8) -> DataFrame:
    """One row for each passage that an earlier document holds too.

    Columns: ``<id_column>, start_word, end_word`` (end excluded), ``source_id, source_start,
    source_end`` for the document with a smaller id that holds the passage, and ``matched_words``.
    A passage has at least ``min_words`` matching words, at least ``identity`` of all its words; one inside another
    passage of the document has no row of its own unless more of its words match. Documents with a null id, null or short texts give no
    rows; rows that repeat an id count as one document. Other columns are ignored, and an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    docs = docs.where("id is not null and text is not null")
    seeds = docs.mapInArrow(_seed_batches, "seed bigint, id bigint, pos int, lead_id bigint, lead_pos int")
    # One shuffle brings the holders of a seed together, the first one in front.
    first = F.first(F.struct("id", "pos")).over(Window.partitionBy("seed").orderBy("id", "pos"))
    matches = seeds.withColumn("first", first).select(
        "id", F.coalesce("lead_id", "first.id").alias("lead_id"), "pos", F.coalesce("lead_pos", "first.pos").alias("lead_pos")).where("id != lead_id")
    chains = matches.repartition("id").sortWithinPartitions("id", "lead_id", "pos", "lead_pos").mapInArrow(
        _chain_batches, "id bigint, lead_id bigint, p array<int>, q array<int>, n array<int>")
    chains = work.save(chains, "chains", free_shuffles=True)  # the seeds take far more room than all that follows

    named = chains.select("id").union(chains.select("lead_id")).distinct()
    wanted = work.spark.sparkContext.broadcast(id_filter(named, "id"))
    words = work.save(docs.withColumn("slot", slot("id")).mapInArrow(
        _word_batches(wanted), "id bigint, words array<int>").dropDuplicates(["id"]), "words", free_shuffles=True)

    def stretch(starts: str) -> tuple:
        lo = F.greatest(F.lit(0), F.element_at(starts, 1) - FLANK)
        return lo, F.slice("words", lo + 1, F.element_at(starts, -1) + F.element_at("n", -1) + FLANK - lo)

    for side, starts, low, cut in (("id", "p", "lo", "a"), ("lead_id", "q", "lead_lo", "b")):
        lo, inside = stretch(starts)
        own = words.withColumnRenamed("id", side)
        chains = chains.join(own, side).withColumn(low, lo).withColumn(cut, inside).drop("words")
    passages = chains.select("id", "lead_id", "p", "q", "n", "lo", "lead_lo", "a", "b").mapInArrow(
        _align_batches(min_words, identity), "id bigint, start bigint, end bigint, lead_id bigint, "
        "lead_start bigint, lead_end bigint, matched bigint").distinct()
    earlier = Window.partitionBy("id").orderBy("start", F.desc("end"), F.desc("matched"), "lead_id", "lead_start", "lead_end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    best = F.max("matched").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    passages = passages.withColumn("reach", reach).withColumn("best", best)
    passages = passages.where("reach is null or end > reach or matched > best").drop("reach", "best")
    passages = work.save(passages, "passages")
    work.drop(words)
    return passages.toDF(id_column, "start_word", "end_word", "source_id", "source_start", "source_end", "matched_words")


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("__text").to_pylist(), batch.column("__spans").to_pylist()):
            if spans:
                raw = text.encode()
                _, _, starts, ends = hash_words(pa.array([text]))
                keep = np.ones(len(raw), bool)
                for s in spans:
                    stop = starts[s["end_word"]] if s["end_word"] < len(starts) else len(raw)
                    keep[starts[s["start_word"]]: stop] = False
                text = np.frombuffer(raw, np.uint8)[keep].tobytes().decode()
            out.append(text)
        place = batch.schema.get_field_index("__text")
        yield batch.set_column(place, "__text", pa.array(out, pa.string()))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             min_words: int = 50, identity: float = 0.8) -> DataFrame:
    """``docs`` without the passages of :func:`repeated_passages`; the earliest copy of each stays.

    Keeps all rows, columns and their order; a document made up of such passages keeps an empty text.
    """
    found = repeated_passages(docs, id_column, text_column, min_words, identity)
    spans = found.groupBy(F.col(id_column).alias("__id")).agg(
        F.collect_set(F.struct("start_word", "end_word")).alias("__spans"))
    joined = docs.join(spans, F.col(id_column) == F.col("__id"), "left").drop("__id")
    joined = joined.withColumnRenamed(text_column, "__text")
    cut = joined.mapInArrow(_cut_batches, joined.schema).drop("__spans").withColumnRenamed("__text", text_column)
    return cut.select(*docs.columns)


def document_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Passages of fifty or more words that documents share, for removing all but the first copy."""
    return repeated_passages(read_table(spark, table_dir, "documents"))
