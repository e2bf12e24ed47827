"""Token counts of every prefix of a text under a SentencePiece model of merge type.

The pieces of a prefix are those of a shorter prefix and one more, its last piece: the one piece that
ends there and would stay apart from the piece before it. Going through a text from left to right,
that gives the last piece and the number of pieces of each prefix from those of shorter ones. With
the counts at hand, no text is encoded again to learn where a limit on tokens would cut it.

Pieces never reach over a space that follows another character, so different words are counted once
and texts add up the counts of their words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.words import pieces
from clickcast.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
LIMIT = 4096
SIDE_BY_SIDE = 40  # characters up to which words are counted side by side, longer ones one by one
BLOCK = 1 << 15  # pieces of a long word that are compared at a time
_NEVER = np.int64(1 << 40)
_SLOTS = 21  # bits of the slot number that a key hashes to


class _Lookup:
    """A fixed map from whole numbers to whole numbers; absent keys give ``absent``."""

    def __init__(self, items: dict[int, int], absent: int):
        self.keys = np.array(sorted(items), np.int64)
        self.values = np.array([items[k] for k in self.keys.tolist()], np.int64)
        self.absent = absent
        # Each slot holds the place of one key; only keys that share a slot are searched for.
        slot = self._slot(self.keys)
        self.place = np.full(1 << _SLOTS, -1, np.int32)
        self.place[slot] = np.arange(len(self.keys))
        self.shared = np.bincount(slot, minlength=1 << _SLOTS) > 1

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), self.absent, np.int64)
        slot = self._slot(keys)
        place = self.place[slot]
        maybe = np.flatnonzero(place >= 0)
        place = place[maybe]
        hit = self.keys[place] == keys[maybe]
        out[maybe[hit]] = self.values[place[hit]]
        rest = maybe[~hit]
        rest = rest[self.shared[slot[rest]]]
        at = np.searchsorted(self.keys, keys[rest]).clip(max=len(self.keys) - 1)
        hit = self.keys[at] == keys[rest]
        out[rest[hit]] = self.values[at[hit]]
        return out


class PrefixCounter:
    """Counts the pieces of all prefixes of words. Pieces go by their merge order, best first."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kept = [i for i in range(model.vocab_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        score = {model.id_to_piece(i): model.get_score(i) for i in kept}
        # Pieces of several spaces merge after all others, so runs of spaces are counted apart.
        spaces = [t for t in score if len(t) > 1 and not t.strip(SPACE)]
        order = sorted((t for t in score if t not in spaces), key=lambda t: -score[t])
        if any(SPACE in t[1:] for t in order):
            raise ValueError("pieces must not hold a space after another character")
        if spaces and max(score[t] for t in spaces) >= min(score[t] for t in order if len(t) > 1):
            raise ValueError("pieces of several spaces must come last in the merge order")
        self.rank = {t: i for i, t in enumerate(order)}
        if not {c for t in order for c in t} <= self.rank.keys():
            raise ValueError("every character of a piece must be a piece")
        self._set_parts(order)
        self._set_trie(order)
        self._period = max(map(len, spaces), default=1)
        # The model puts one more space in front of a text.
        self._runs = np.array([0, 1, *(len(model.encode(" " * (n - 1))) for n in range(2, 4 * self._period + 1))])
        whole = self._runs[self._period]
        if any(self._runs[n] != n // self._period * whole + self._runs[n % self._period] for n in range(len(self._runs))):
            raise ValueError("runs of spaces must split into longest pieces")

    def spaces(self, n: np.ndarray) -> np.ndarray:
        """Pieces of ``n`` spaces in a row."""
        return n // self._period * self._runs[self._period] + self._runs[n % self._period]

    def _set_parts(self, order: list[str]) -> None:
        """The two pieces that each piece is merged from, and when it is made: -1 for characters."""
        size = len(order)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made = np.full(size, -1, np.int64)
        joined: dict[int, int] = {}
        for i, text in enumerate(order):
            for k in range(1, len(text)):
                a, b = self.rank.get(text[:k]), self.rank.get(text[k:])
                if a is not None and b is not None:
                    joined[a * size + b] = i
            if len(text) == 1:
                continue
            parts, latest = [self.rank[c] for c in text], -1
            while len(parts) > 1:
                best, k = min((joined.get(a * size + b, size), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == size or best < latest:
                    raise ValueError(f"piece {text!r} can't be merged in the order of the pieces")
                if len(parts) == 2:
                    self.left[i], self.right[i], self.made[i] = *parts, i
                parts[k: k + 2], latest = [best], best
        self._size, self._joined = size, _Lookup(joined, int(_NEVER))

    def _set_trie(self, order: list[str]) -> None:
        """Nodes stand for beginnings of pieces; ``piece`` is the piece that a node spells, or -1."""
        nodes, edges = {"": 0}, {}
        for text in order:
            for k in range(1, len(text) + 1):
                if text[:k] not in nodes:
                    nodes[text[:k]] = len(nodes)
                    edges[nodes[text[: k - 1]] << 21 | ord(text[k - 1])] = nodes[text[:k]]
        self._edges = _Lookup(edges, 0)
        self._first = np.zeros(0x110000, np.int64)
        for text, node in nodes.items():
            if len(text) == 1:
                self._first[ord(text)] = node
        self.piece = np.array([self.rank.get(t, -1) for t in nodes])
        self._neighbours = _Lookup({ord(a) << 21 | ord(b): 1 for t in order for a, b in zip(t, t[1:])}, 0)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``a`` followed by piece ``b`` is how the model splits the two together.

        Both are taken apart again, the latest merge first. They stay apart if at no time the pieces at
        their border would have merged before one of them went into a larger piece of its own side.
        """
        apart, at = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(at):
            both = self._joined(a * self._size + b)
            # Of equal merges the left one comes first.
            merges = (both < until_a) & (both <= until_b) & (both < _NEVER)
            apart[at[merges]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~merges & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            until_a, until_b = np.where(undo_a, made_a, until_a)[go], np.where(undo_a, until_b, made_b)[go]
            a, b, at = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], at[go]
        return apart

    def _occurrences(self, points: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every place of a piece; ``stop`` is where each character's word ends."""
        start, node, length, found = np.arange(len(points)), self._first[points], 1, []
        while len(start):
            is_piece = self.piece[node] >= 0
            found.append((start[is_piece], start[is_piece] + length, self.piece[node[is_piece]]))
            more = start + length < stop[start]
            start, node = start[more], node[more]
            node = self._edges(node << 21 | points[start + length])
            start, node, length = start[node > 0], node[node > 0], length + 1
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def count(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words end to end in ``points``, word ``i`` from ``starts[i]`` on and each led by a space:
        the pieces of the prefix that ends with each character, and whether its first piece is the space alone.
        """
        count = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)  # bytes of a character without a piece
        last, alone = np.full(len(points), -1), np.zeros(len(points), bool)
        # Where two characters stand together in no piece, a word is counted as two parts.
        begins = np.ones(len(points) + 1, bool)
        begins[1:-1] = self._neighbours(points[:-1] << 21 | points[1:]) == 0
        begins[starts] = True
        cuts = np.flatnonzero(begins)
        size = np.diff(cuts)
        begin, stop = np.repeat(cuts[:-1], size), np.repeat(cuts[1:], size)
        start, end, piece = self._occurrences(points, stop)
        long = stop[start] - begin[start] > SIDE_BY_SIDE

        def settle(start: np.ndarray, end: np.ndarray, piece: np.ndarray, first: np.ndarray) -> None:
            last[end - 1] = piece
            count[end - 1] = np.where(first, 1, count[start - 1] + 1)
            alone[end - 1] = np.where(first, end - start == 1, alone[start - 1])

        reach = np.where(long, 0, end - begin[start]).astype(np.uint8)
        order = np.argsort(reach, kind="stable")
        bounds = np.searchsorted(reach[order], np.arange(1, SIDE_BY_SIDE + 2))
        for lo, hi in zip(bounds, bounds[1:]):
            now = order[lo:hi]
            s, p = start[now], piece[now]
            first = s == begin[s]
            fits = first.copy()
            fits[~first] = self.stay_apart(last[s[~first] - 1], p[~first])
            settle(s[fits], end[now][fits], p[fits], first[fits])
        if long.any():
            order = np.flatnonzero(long)
            order = order[np.argsort(end[order], kind="stable")]
            self._count_long(start[order], end[order], piece[order], begin, last, count, alone)
        # The parts of a word add up.
        total = np.concatenate([[0], np.cumsum(count[cuts[1:] - 1])])
        word = np.repeat(starts, np.diff(np.append(starts, len(points))))
        part_of = np.cumsum(begins[:-1]) - 1
        head = part_of[word]
        return count + total[part_of] - total[head], np.where(part_of == head, alone, alone[cuts[1:][head] - 1])

    def _count_long(self, start, end, piece, begin, last, count, alone) -> None:
        """Fill in the prefixes of long parts, given the places of pieces in them by where they end."""
        by_end = {}
        for lo in range(0, len(start), BLOCK):
            s, e, p = start[lo: lo + BLOCK], end[lo: lo + BLOCK], piece[lo: lo + BLOCK]
            first = s == begin[s]
            # All places of pieces that end where this one starts.
            since, until = np.searchsorted(end, s), np.searchsorted(end, s, "right")
            since = np.where(first, until, since)
            n = until - since
            mine = np.repeat(np.arange(len(s)), n)
            other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(since, n)
            apart = self.stay_apart(piece[other], p[mine])
            before = [[] for _ in range(len(s))]
            for i, a in zip(mine[apart].tolist(), piece[other[apart]].tolist()):
                before[i].append(a)
            for s1, e1, p1, first1, fitting in zip(s.tolist(), e.tolist(), p.tolist(), first.tolist(), before):
                if first1:
                    by_end[e1] = (p1, 1, e1 - s1 == 1)
                elif by_end[s1][0] in fitting:
                    by_end[e1] = (p1, by_end[s1][1] + 1, by_end[s1][2])
        at = np.array(list(by_end), np.int64) - 1
        last[at], count[at], alone[at] = (np.array(x) for x in zip(*by_end.values()))


class TextCounts:
    """The counts of a batch of texts: totals at once, all prefixes of a text when asked for."""

    def __init__(self, counter: PrefixCounter, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.replace_substring(texts, SPACE, " ")  # the model takes the two as one
        self.counter = counter
        split = pc.split_pattern(texts, " ")
        self.at = split.offsets.to_numpy().copy()
        coded = split.flatten().dictionary_encode()
        self.which, words = coded.indices.to_numpy(), coded.dictionary
        lengths = pc.utf8_length(words).to_numpy()
        led = pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), words, pa.scalar("", pa.large_string()))
        self.points = np.frombuffer("".join(led.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int64)
        self.counts, self.alone = counter.count(self.points, self.starts[:-1])
        # Words of no character stand for further spaces before the next word or at the end of a text.
        empty = (lengths == 0)[self.which]
        place = np.arange(len(self.which))
        head = np.repeat(self.at[:-1], np.diff(self.at))
        full = np.maximum.accumulate(np.where(empty, -1, place))
        self.spaces = place - np.maximum(full, head - 1)  # for an empty word, the spaces in a row up to it
        more = np.where(empty, 0, np.concatenate([[0], np.where(empty, self.spaces, 0)[:-1]]))
        more[self.at[:-1][np.diff(self.at) > 0]] = 0
        self.more = more  # spaces before a word's own
        ends = self.starts[1:][self.which] - 1
        own = self.counts[ends] + self._with_more(more, self.alone[ends])
        tail = np.zeros(len(place), bool)
        tail[self.at[1:][np.diff(self.at) > 0] - 1] = True
        own = np.where(empty, np.where(tail, counter.spaces(self.spaces), 0), own)
        self.total = np.concatenate([[0], np.cumsum(own)])
        blank = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        self.tokens = np.where(blank, 0, self.total[self.at[1:]] - self.total[self.at[:-1]])

    def _with_more(self, more: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Pieces that ``more`` spaces before a word add: its own space joins them if it stands alone."""
        return np.where(alone, self.counter.spaces(more + 1) - 1, self.counter.spaces(more))

    def prefixes(self, i: int) -> np.ndarray:
        """The tokens of text ``i`` cut after 0, 1, 2 ... characters."""
        lo, hi = self.at[i], self.at[i + 1]
        if self.tokens[i] == 0:
            return np.zeros(1, np.int64)
        which, more = self.which[lo:hi], self.more[lo:hi]
        first, size = self.starts[which], np.diff(self.starts)[which]
        word = np.repeat(np.arange(hi - lo), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
        # Only whole words before a word count; of empty ones the last speaks for all.
        before = self.total[lo:hi] - self.total[lo]
        out = before[word] + self.counts[at] + self._with_more(more[word], self.alone[at])
        # A word's own space alone ends a run of spaces.
        lead = at == first[word]
        run = np.where(size == 1, self.spaces[lo:hi], more + 1)
        out[lead] = before + self.counter.spaces(run)
        out[0] = 0
        return out

    def longest_within(self, limit: int) -> np.ndarray:
        """Characters of the longest prefix of each text that has at most ``limit`` tokens."""
        characters = np.add.reduceat(np.append(np.diff(self.starts)[self.which], 0), self.at[:-1]) - 1
        for i in np.flatnonzero(self.tokens > limit):
            characters[i] = np.flatnonzero(self.prefixes(i) <= limit)[-1]
        return characters


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_counts(docs: DataFrame, model: str, limits: Sequence[int] = (), prefixes: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, n_bytes, n_tokens`` for every row of ``docs``, without begin or end tokens.

    ``within`` lists, for each of ``limits``, the characters of the text's longest prefix that has at
    most so many tokens. With ``prefixes``, a column of that name holds the tokens of the text cut after 0, 1,
    2 ... characters. Null texts count as empty, with no tokens; repeated rows and null ids are kept,
    other columns ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    of_id = docs.schema["id"].dataType.simpleString()
    limits = [int(x) for x in limits]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in pieces(batches, "text"):
            texts = batch.column("text")
            counts = TextCounts(counter, texts)
            within = np.array([counts.longest_within(x) for x in limits], np.int64).reshape(len(limits), len(texts))
            out = {"id": batch.column("id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()).fill_null(0),
                   "n_tokens": pa.array(counts.tokens, pa.int64()), "within": pa.array(list(within.T), pa.list_(pa.int64()))}
            if prefixes:
                out["prefixes"] = pa.array([counts.prefixes(i) for i in range(len(texts))], pa.list_(pa.int64()))
            yield pa.record_batch(out)

    kinds = f"id {of_id}, n_bytes bigint, n_tokens bigint, within array<bigint>" + (", prefixes array<bigint>" if prefixes else "")
    return docs.mapInArrow(run, kinds).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, table_dir: str, model: str | None = None) -> DataFrame:
    """How many tokens each document has, whether it exceeds a context of 4,096 tokens, and after how
    many characters it would have to be cut to fit.

    ``model`` is the path of a SentencePiece model; by default one in ``$TOKENIZER_DIR``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read_table(spark, table_dir, "documents"), model, limits=[LIMIT])
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"),
                         F.col("within")[0].alias("chars_within_limit"))
