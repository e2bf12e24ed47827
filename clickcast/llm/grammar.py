"""Grammar compression of token ids: frequent pairs become new symbols, again and again.

The first round counts all neighbouring pairs of a shard and gives the most frequent ones a new symbol.
Later rounds look around the symbols of the one before, as only there new pairs arise, until no pair is
frequent or no symbol is left. A rule's expansion is as long as those of its two symbols together. Pairs
never cross the end of a document, so each document is a run of symbols that can be decoded on its own.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

import numpy as np

MAGIC = b"TOKGRAM1"
SPENT = 0.6  # of the symbols left, at most so many go to one round
SYMBOLS = 1 << 16  # terminals and rules together, so that a symbol takes two bytes
FEWEST = 24  # places that a pair needs to be worth a rule
_SLOTS = 1 << 20


@dataclass
class Shard:
    """Documents' token ids as symbols below ``terminals`` and rules from there on."""

    terminals: int
    rules: np.ndarray  # left and right symbol of each rule
    lengths: np.ndarray  # tokens that each rule expands to
    doc_ids: np.ndarray
    offsets: np.ndarray  # first symbol of each document, and the number of symbols
    starts: np.ndarray  # tokens before each document, and the number of tokens
    symbols: np.ndarray

    def __post_init__(self):
        sizes = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        tokens = np.zeros(ends[-1], np.uint32)
        tokens[: self.terminals] = np.arange(self.terminals)
        for i, (left, right) in enumerate(self.rules.tolist(), self.terminals):
            middle = ends[i] + sizes[left]
            tokens[ends[i]: middle] = tokens[ends[left]: ends[left + 1]]
            tokens[middle: ends[i + 1]] = tokens[ends[right]: ends[right + 1]]
        self._sizes, self._ends, self._tokens = sizes, ends, tokens

    def decode(self, doc: int) -> np.ndarray:
        """The token ids of the shard's document number ``doc``; no other document is touched."""
        s = self.symbols[self.offsets[doc]: self.offsets[doc + 1]]
        sizes = self._sizes[s]
        before = np.cumsum(sizes) - sizes
        return self._tokens[np.arange(sizes.sum()) + np.repeat(self._ends[s] - before, sizes)]


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair * np.uint32(2654435761)) >> np.uint32(12)


def _frequent_pairs(pair: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs with the most places, commonest first, and the places of ``pair`` that may hold them."""
    slot = _slot(pair)
    maybe = np.flatnonzero((np.bincount(slot, minlength=_SLOTS) >= FEWEST)[slot])
    found = np.sort(pair[maybe])
    start = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else maybe
    count = np.diff(np.append(start, len(found)))
    often = count >= FEWEST
    found, count = found[start[often]], count[often]
    return found[np.argsort(-count, kind="stable")][:most], maybe


def compress(doc_ids: np.ndarray, tokens: np.ndarray, starts: np.ndarray, terminals: int) -> Shard:
    """Compress documents whose ids lie end to end in ``tokens``, document ``i`` from ``starts[i]`` on."""
    if terminals > SYMBOLS:
        raise ValueError(f"token ids must be below {SYMBOLS}; there are {terminals}")
    symbols = tokens.astype(np.uint16)
    last = np.zeros(len(symbols), bool)  # the symbol ends its document
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    rules, lengths = np.zeros((0, 2), np.int64), np.ones(terminals, np.int64)
    places = np.flatnonzero(~last[:-1])  # where a pair that may be frequent begins
    while SYMBOLS > len(lengths):
        pair = symbols[places].astype(np.uint32) << np.uint32(16) | symbols[places + 1]
        pairs, maybe = _frequent_pairs(pair, math.ceil((SYMBOLS - len(lengths)) * SPENT))
        if not len(pairs):
            break
        order = np.argsort(pairs)
        busy = np.zeros(_SLOTS, bool)
        busy[_slot(pairs)] = True
        maybe = maybe[busy[_slot(pair[maybe])]]
        where = np.searchsorted(pairs[order], pair[maybe]).clip(max=len(pairs) - 1)
        hit = pairs[order][where] == pair[maybe]
        at, rule = places[maybe[hit]], order[where[hit]]
        # Of places that overlap, every other one is replaced, from the left.
        new_run = np.concatenate([[True], np.diff(at) > 1])
        begun = np.maximum.accumulate(np.where(new_run, at, 0))
        use = (at - begun) % 2 == 0
        at, rule = at[use], rule[use]
        symbols[at] = len(lengths) + rule
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        added = np.stack([pairs >> np.uint32(16), pairs & np.uint32(65535)], axis=1).astype(np.int64)
        rules = np.concatenate([rules, added])
        lengths = np.concatenate([lengths, lengths[added].sum(1)])
        at -= np.arange(len(at))  # one symbol went at each place before
        around = np.zeros(len(symbols) + 1, bool)
        around[at] = around[at - 1] = True
        places = np.flatnonzero(around[:-2] & ~last[:-1])
    offsets = np.zeros(len(starts), np.int64)
    ends = np.cumsum(lengths[symbols])
    offsets[:] = np.searchsorted(ends, starts, "right")
    return Shard(terminals, rules, lengths[terminals:], doc_ids, offsets, starts, symbols)


def to_bytes(shard: Shard) -> bytes:
    """The file: a header, then rules, expansion lengths, document table and symbols."""
    header = MAGIC + struct.pack("<4q", shard.terminals, len(shard.rules), len(shard.doc_ids), len(shard.symbols))
    parts = (shard.rules.astype("<u2"), shard.lengths.astype("<u4"), shard.doc_ids.astype("<i8"),
             shard.offsets.astype("<i8"), shard.starts.astype("<i8"), shard.symbols.astype("<u2"))
    return header + b"".join(p.tobytes() for p in parts)


def from_bytes(data: bytes) -> Shard:
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token grammar file")
    terminals, rules, docs, symbols = struct.unpack_from("<4q", data, len(MAGIC))
    at, parts = len(MAGIC) + 32, []
    for kind, size in (("<u2", 2 * rules), ("<u4", rules), ("<i8", docs), ("<i8", docs + 1), ("<i8", docs + 1), ("<u2", symbols)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    if at != len(data):
        raise ValueError("the file's length differs from its header")
    return Shard(terminals, parts[0].reshape(-1, 2).astype(np.int64), parts[1].astype(np.int64), *parts[2:])
