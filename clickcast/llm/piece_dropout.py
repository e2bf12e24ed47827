"""Varied SentencePiece segmentations: byte-pair merges with keyed dropout, and exact decoding.

A text is split into characters, and the best-scored pair of neighbours that forms a piece is merged
until none is left. With dropout, each candidate merge is skipped when a hash of the seed, the text's
id, the word's place in it and the candidate's place says so. The same seed thus gives the same segmentation on any
machine, and another seed gives another one. All words of a batch are merged side by side.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.words import mix, pieces, text_buffer
from clickcast.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
MERGED_WORDS = 1 << 17  # merged side by side at a time; bounds the working arrays
LONG_WORD = 256  # characters from which on a word is merged alone, with a heap
_NONE = np.int64(2**62)
_PLACE_BITS = 24  # of a merge's order key; the rest is the piece's rank
_SLOTS_A_PAIR = 16  # of the table that finds pairs; few of its slots are then wanted twice


def _mix(h: int) -> int:
    """``words.mix`` of one number."""
    return int(mix(np.array([h & (2**64 - 1)], np.uint64))[0])


class _PairTable:
    """Finds whole numbers among ``keys`` by a hash table, several times faster than by a binary search."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(len(keys) * _SLOTS_A_PAIR).bit_length())
        self._keys, self._shift = keys, np.uint64(64 - bits)
        self._slots = np.full((1 << bits) + len(keys), -1, np.int32)  # a full slot's key goes to the next one
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self._slots[slot] < 0
            self._slots[slot[free]] = left[free]
            waits = self._slots[slot] != left
            left, slot = left[waits], slot[waits] + 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each number's place in ``keys`` and whether it is there; the place means nothing if not."""
        slot = self._slot(wanted)
        at = self._slots[slot]
        found = (self._keys[at] == wanted) & (at >= 0)
        again = np.flatnonzero(~found & (at >= 0))
        while len(again):
            slot[again] += 1
            at[again] = self._slots[slot[again]]
            found[again] = (self._keys[at[again]] == wanted[again]) & (at[again] >= 0)
            again = again[~found[again] & (at[again] >= 0)]
        return at, found


class PieceCodec:
    """Encodes and decodes with a SentencePiece model of merge type with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        text = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(size)]
        ids = {t: i for i, t in enumerate(text) if plain[i]}
        if any(SPACE in t.lstrip(SPACE) or (t.startswith(SPACE * 2) and t.strip(SPACE)) for t in ids):
            raise ValueError("pieces must not hold a space after other characters, or several before them")
        self.byte_ids = np.zeros(256, np.int32)
        raw = [b""] * size
        for i, t in enumerate(text):
            if model.is_byte(i):
                value = int(t[3:-1], 16)
                self.byte_ids[value], raw[i] = i, bytes([value])
            elif plain[i]:
                raw[i] = t.replace(SPACE, " ").encode()
        self._raw_ends = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
        self._raw = np.frombuffer(b"".join(raw), np.uint8)
        # A character without a piece is held as a negative number until it becomes bytes.
        self._first = -np.arange(1, 0x110001, dtype=np.int32)
        for t, i in ids.items():
            if len(t) == 1:
                self._first[ord(t)] = i
        self._first[ord(SPACE)], self._space = -ord(SPACE) - 1, ids[SPACE]
        self._size = size
        order = {i: r for r, i in enumerate(sorted(ids.values(), key=lambda i: (-model.get_score(i), i)))}
        merges = sorted((ids[t[:k]] * size + ids[t[k:]], i, order[i]) for t, i in ids.items()
                        for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
        pairs, merged, rank = zip(*merges)
        self._pairs, self._merged, self._rank = _PairTable(np.array(pairs)), np.array(merged, np.int32), np.array(rank)
        self._by_pair = {pair: (rank, i) for pair, i, rank in merges}

    def _candidates(self, left, right, word_key, start, stop, dropout):
        """Order key and merged piece of neighbouring symbols; the key is :data:`_NONE` for no merge."""
        pair = left.astype(np.int64) * self._size + right
        at, found = self._pairs.find(pair)
        found &= (left >= 0) & (right >= 0)
        if dropout > 0:
            place = (start.astype(np.uint64) << np.uint64(32)) | stop.astype(np.uint64)
            found &= (mix(mix(word_key + place) ^ pair.astype(np.uint64)) >> np.uint64(11)) >= np.uint64(dropout * 2**53)
        return np.where(found, (self._rank[at] << _PLACE_BITS) | start, _NONE), self._merged[at]

    def _merge_long(self, symbol: np.ndarray, word_key: np.uint64, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Merge one long word: where its pieces start, and the pieces. Takes time in proportion to its length,
        where a pass over the word for each merge would take it squared."""
        size = len(symbol)
        at = np.arange(size)
        order, merged = self._candidates(symbol[:-1], symbol[1:], word_key, at[:-1], at[:-1] + 2, dropout)
        found = np.flatnonzero(order < _NONE)
        # A candidate: its order key, its two pieces' bounds and the piece that they form.
        heap = list(zip(order[found].tolist(), found.tolist(), (found + 1).tolist(), (found + 2).tolist(), merged[found].tolist()))
        heapq.heapify(heap)
        piece, stop, before = symbol.tolist(), list(range(1, size + 1)), list(range(-1, size))
        key, limit = int(word_key), int(dropout * 2**53)

        def look(left: int, right: int) -> None:
            pair = piece[left] * self._size + piece[right]
            hit = self._by_pair.get(pair) if piece[left] >= 0 and piece[right] >= 0 else None
            if hit is None or (dropout > 0 and _mix(_mix(key + (left << 32 | stop[right])) ^ pair) >> 11 < limit):
                return
            heapq.heappush(heap, (hit[0] << _PLACE_BITS | left, left, right, stop[right], hit[1]))

        while heap:
            _, left, right, end, new = heapq.heappop(heap)
            if stop[left] != right or stop[right] != end:
                continue  # one of the two has merged since
            piece[left], stop[left], stop[right] = new, end, -1
            if end < size:
                before[end] = left
                look(left, end)
            if left:
                look(before[left], left)
        starts = np.flatnonzero(np.array(stop) > 0)
        return starts, np.array(piece)[starts]

    def merge(self, words: pa.Array, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words end to end, and the n + 1 offsets. ``words`` have plain spaces in front."""
        length = pc.utf8_length(words).to_numpy().astype(np.int64)
        points = np.frombuffer(text_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
        symbol = np.where(points == 32, np.int32(self._space), self._first[points])
        word = np.repeat(np.arange(len(words), dtype=np.int32), length)
        place = np.arange(len(points), dtype=np.int32)
        start = place - np.repeat((np.cumsum(length) - length).astype(np.int32), length)
        stop = start + 1
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def look(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            j = np.minimum(i + 1, len(symbol) - 1)
            key, merged = self._candidates(symbol[i], symbol[j], keys[word[i]], start[i], stop[j], dropout)
            return np.where((j > i) & (word[i] == word[j]), key, _NONE), merged

        for i in np.flatnonzero(length >= LONG_WORD):
            lo = int(length[:i].sum())
            starts, found = self._merge_long(symbol[lo: lo + length[i]], keys[i], dropout)
            done.append((lo + starts, found))
        short = length[word] < LONG_WORD
        if not short.all():
            symbol, word, start, stop, place = (x[short] for x in (symbol, word, start, stop, place))
        key, merged = look(np.arange(len(symbol))) if len(symbol) else (symbol, symbol)
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(key, first)
            size = np.diff(np.concatenate([first, [len(symbol)]]))
            busy = np.repeat(best < _NONE, size)
            done.append((place[~busy], symbol[~busy]))
            hit = (key == np.repeat(best, size)) & busy
            i = np.flatnonzero(hit)
            symbol[i], stop[i] = merged[i], stop[i + 1]
            keep = busy.copy()
            keep[i + 1] = False
            kept = np.flatnonzero(keep)
            symbol, word, start, stop, place, key, merged = (x.take(kept) for x in (symbol, word, start, stop, place, key, merged))
            now = np.flatnonzero(hit.take(kept))
            for around in (now, now[now > 0] - 1):
                key[around], merged[around] = look(around)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        place, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        place, symbol = place[order], symbol[order]
        ends = np.searchsorted(place, np.concatenate([[0], np.cumsum(length)]))
        return self._with_bytes(symbol, ends)

    def _with_bytes(self, symbol: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that have no piece by the pieces of their bytes."""
        odd = np.flatnonzero(symbol < 0)
        if not len(odd):
            return symbol.astype(np.int32), ends
        point = -symbol[odd] - 1
        size = np.ones(len(symbol), np.int64)
        size[odd] = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
        begin = np.concatenate([[0], np.cumsum(size)])
        out = np.repeat(symbol, size)
        raw = np.frombuffer(point.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out[out < 0] = self.byte_ids[raw]
        return out.astype(np.int32), begin[ends]

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts end to end, and the n + 1 offsets; ``keys`` vary the texts' dropout."""
        texts = texts.cast(pa.large_string()).fill_null("")
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        led = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        runs = pc.match_substring(led, "  ").to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(runs), none, led), " ")
        at, units = split.offsets.to_numpy(), split.flatten()
        # Every text begins with a space, so its first part is empty and all others follow a space.
        first = np.zeros(len(units), bool)
        first[at[:-1]] = True
        units = pc.if_else(pa.array(first), none, pc.binary_join_element_wise(space, units, none))
        if runs.any():  # spaces in a row belong to one word
            lists = [re.findall(" +[^ ]*", t) if r else None for t, r in zip(led.to_pylist(), runs)]
            units = pa.concat_arrays([pa.array(own, pa.large_string()) if own is not None else units.slice(at[i], at[i + 1] - at[i])
                                      for i, own in enumerate(lists)])
            at = np.cumsum([0, *(len(own) if own is not None else at[i + 1] - at[i] for i, own in enumerate(lists))])
        if dropout > 0:  # each occurrence of a word is split in its own way
            count = np.arange(len(units), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
            own = mix(np.repeat(keys, np.diff(at)) + count)
            parts = [self.merge(units.slice(i, MERGED_WORDS), own[i: i + MERGED_WORDS], dropout)
                     for i in range(0, max(1, len(units)), MERGED_WORDS)]
            total = np.concatenate([[0], *(np.diff(ends) for _, ends in parts)]).cumsum()
            return np.concatenate([found for found, _ in parts]), total[at]
        coded = units.dictionary_encode()
        which = coded.indices.to_numpy()
        found, ends = self.merge(coded.dictionary, np.zeros(len(coded.dictionary), np.uint64), 0.0)
        size = np.diff(ends)[which]
        total = np.concatenate([[0], np.cumsum(size)])
        return found[np.arange(total[-1]) + np.repeat(ends[which] - total[:-1], size)], total[at]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The texts whose pieces lie end to end in ``ids``, text ``i`` from ``at[i]`` on."""
        size = np.diff(self._raw_ends)[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        raw = self._raw[np.arange(ends[-1]) + np.repeat(self._raw_ends[ids] - ends[:-1], size)]
        some = np.diff(at) > 0  # these begin with the space that encoding put there
        keep = np.ones(len(raw), bool)
        keep[ends[at[:-1][some]]] = False
        offsets = ends[at] - np.concatenate([[0], np.cumsum(some)])
        return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw[keep])])


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``<id_column>, n_pieces, pieces, lossless`` for every row of ``docs``.

    ``dropout`` is the share of candidate merges skipped; 0 gives the model's own segmentation. Which
    ones are skipped depends on the seed, the id and the place in the text, so equal texts under
    different ids differ. ``lossless`` says whether the pieces decode to the text, byte for byte. A
    null or empty text has no pieces. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(F.lit(seed), F.col(id_column).cast("bigint")).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in pieces(batches, "text"):
            texts = batch.column("text")
            ids, at = codec.encode(texts, batch.column("key").to_numpy().view(np.uint64), dropout)
            again, wanted = text_buffer(codec.decode(ids, at)), text_buffer(texts)
            if all(map(np.array_equal, again, wanted)):
                same = pa.array(np.ones(len(texts), bool))
            else:
                same = pc.equal(codec.decode(ids, at), texts.cast(pa.large_string()).fill_null(""))
            yield pa.record_batch({"id": batch.column("id"), "n": pa.array(np.diff(at).astype(np.int64)),
                                   "pieces": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), "same": same})

    return docs.mapInArrow(run, "id bigint, n bigint, pieces array<int>, same boolean").toDF(
        id_column, "n_pieces", "pieces", "lossless")


def document_pieces(spark: SparkSession, table_dir: str, model: str | None = None) -> DataFrame:
    """All documents in varied segmentations, so that a model in training sees words in several forms.

    ``model`` is the path of a SentencePiece model; by default one in ``$TOKENIZER_DIR``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, table_dir, "documents"), model)
