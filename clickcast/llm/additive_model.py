"""A generalised additive model with pairwise interactions for two classes.

The score of a row is the logistic of a sum: one looked-up value for each feature's bin and one for
each chosen pair's cell. Boosting goes round the features in turn, each time fitting a tree of at
most three splits to the current errors and adding its leaves to that feature's table. Pairs follow
in the same way, once the single features have settled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 64
PAIR_BINS = 8
SMALLEST_LEAF = 5.0  # weight (sum of second derivatives) that keeps a leaf from following single rows


@dataclass
class AdditiveModel:
    """Lookup tables; ``edges[f]`` are the upper bounds of feature ``f``'s bins."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``, from bin additions alone."""
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[at[:, f]]
        for f, g, table in self.pairs:
            total += table[_coarse(at[:, f]), _coarse(at[:, g])]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins with gradients ``g`` and weights ``h``."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain = np.where((hl >= SMALLEST_LEAF) & (hr >= SMALLEST_LEAF), gain, 0)
    if not len(gain) or gain.max() <= 0:
        return 0.0, 0
    return float(gain.max()), int(gain.argmax()) + 1


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return float(g.sum() / (h.sum() + 1))


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values, by bin, of a tree of depth two."""
    out = np.zeros(len(g))
    _, cut = _best_cut(g, h)
    for lo, hi in ((0, cut), (cut, len(g))) if cut else ((0, len(g)),):
        _, inner = _best_cut(g[lo:hi], h[lo:hi])
        for a, b in ((lo, lo + inner), (lo + inner, hi)) if inner else ((lo, hi),):
            out[a:b] = _leaf(g[a:b], h[a:b])
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that splits the first feature, then the second in each half."""
    best, values = 0.0, np.zeros(g.shape)
    whole = g.sum() ** 2 / (h.sum() + 1)
    for cut in range(1, PAIR_BINS):
        out, total = np.zeros(g.shape), -whole
        for rows in (slice(0, cut), slice(cut, None)):
            gs, hs = g[rows].sum(0), h[rows].sum(0)
            _, inner = _best_cut(gs, hs)
            for cols in (slice(0, inner), slice(inner, None)) if inner else (slice(None),):
                out[rows, cols] = _leaf(gs[cols], hs[cols])
                total += gs[cols].sum() ** 2 / (hs[cols].sum() + 1)
        if total > best:
            best, values = total, out
    return best, values


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.15) -> AdditiveModel:
    """Fit on rows ``x`` with labels ``y`` (0 or 1). With no rows, or one class only, every score is
    the smoothed share of class 1."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
             for f in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges])
    if len(np.unique(y)) < 2:
        return model
    at, total = model.bins(x), np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(x.shape[1]):
            g, h = slopes()
            step = rate * _tree(np.bincount(at[:, f], g, BINS), np.bincount(at[:, f], h, BINS))
            model.tables[f] += step
            total += step[at[:, f]]

    def cells(f: int, g: int) -> np.ndarray:
        return _coarse(at[:, f]) * PAIR_BINS + _coarse(at[:, g])

    def histograms(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(cell, s, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for s in slopes())

    every = [(f, g) for f in range(x.shape[1]) for g in range(f + 1, x.shape[1])]
    chosen = sorted(every, key=lambda p: -_pair_tree(*histograms(cells(*p)))[0])[:pairs]
    model.pairs = [(f, g, np.zeros((PAIR_BINS, PAIR_BINS))) for f, g in chosen]
    for _ in range(rounds // 3):
        for f, g, table in model.pairs:
            cell = cells(f, g)
            step = rate * _pair_tree(*histograms(cell))[1]
            table += step
            total += step.ravel()[cell]
    return model
