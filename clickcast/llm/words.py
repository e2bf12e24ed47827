"""Word and shingle hashes of whole texts, computed over Arrow batches with numpy.

Words are the longest runs of bytes other than ASCII white space; A-Z count as a-z. A word's hash
is a polynomial over its UTF-8 bytes, so all words of a batch come out of a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # bytes hashed at a time; bounds the working arrays, not the texts
BATCH_BYTES = 4 << 20  # bytes of text handed to an operator at a time, unless one text is longer
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_PRIME))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _PRIME, np.uint64), np.full(n + 1, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the n + 1 offsets of the texts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the n + 1 word offsets of the texts, and each word's byte span."""
    raw, at = text_buffer(texts)
    edge = np.zeros(len(raw) + 1, dtype=bool)  # a text starts here
    edge[at] = True
    hashes, starts, ends = [], [], []
    lo = 0
    while lo < len(raw):
        hi = min(lo + PIECE_BYTES, len(raw))
        if hi < len(raw):
            breaks = np.flatnonzero(_WHITE[raw[lo:hi]] | edge[lo + 1: hi + 1])
            if len(breaks):
                hi = lo + int(breaks[-1]) + 1
            else:  # one word fills the piece: take all of it
                while hi < len(raw) and not (_WHITE[raw[hi - 1]] or edge[hi]):
                    more = np.flatnonzero(_WHITE[raw[hi: hi + PIECE_BYTES]] | edge[hi + 1: hi + 1 + len(raw[hi: hi + PIECE_BYTES])])
                    hi = hi + int(more[0]) + 1 if len(more) else min(hi + PIECE_BYTES, len(raw))
        part = raw[lo:hi]
        white = _WHITE[part]
        first, last = ~white, ~white
        first[1:] &= white[:-1] | edge[lo + 1: hi]
        last[:-1] &= white[1:] | edge[lo + 1: hi]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(PIECE_BYTES if len(part) <= PIECE_BYTES else len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + lo)
        ends.append(e + lo)
        lo = hi
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64), none, none
    s = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(s, at), s, np.concatenate(ends)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, at the run's first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_PRIME) + hashes[i: i + n])
    return out


def shingles(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The run hashes of all texts, end to end, and their n + 1 offsets, repeats included.

    A text with fewer than ``size`` words is one run; an empty one has none.
    """
    values = np.zeros(len(hashes), np.uint64)
    every = runs(hashes, size)
    values[: len(every)] = every
    lengths = np.diff(at)
    keep = np.repeat(at[1:], lengths) - np.arange(len(hashes)) >= size
    for i in np.flatnonzero((lengths > 0) & (lengths < size)):
        keep[at[i]] = True
        values[at[i]] = runs(hashes[at[i]: at[i + 1]], int(lengths[i]))[0]
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice take about ``limit`` bytes; no text is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_buffer(batch.column(text))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi
