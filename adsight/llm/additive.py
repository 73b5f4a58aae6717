"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Every feature is cut into bins.  Shallow trees take turns: each sees one
feature, or one pair of features, and what the others leave unexplained.  A
tree's output depends on bins alone, so all trees of a feature add up to one
lookup table; a score is the sum of one entry per table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
PAIR_BINS = 8


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]
    base: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, column], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], features[:, b], "right")]
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _best_cut(slope: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """(gain, position) of the best cut of ordered bins into two."""
    if len(slope) < 2:
        return 0.0, 0
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    all_s, all_w = slope.sum(), weight.sum()
    gain = left_s ** 2 / (left_w + ridge) + (all_s - left_s) ** 2 / (all_w - left_w + ridge) - all_s ** 2 / (all_w + ridge)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(slope: np.ndarray, weight: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """A depth-limited tree over ordered bins, or over a grid of them, as a table of leaf values."""
    cuts = [(*_best_cut(slope.sum(tuple(x for x in range(slope.ndim) if x != axis)),
                        weight.sum(tuple(x for x in range(slope.ndim) if x != axis)), ridge), axis) for axis in range(slope.ndim)]
    gain, at, axis = max(cuts)
    if not depth or gain <= 1e-9:
        return np.full(slope.shape, slope.sum() / (weight.sum() + ridge))
    parts = zip(np.split(slope, [at], axis), np.split(weight, [at], axis))
    return np.concatenate([_tree(s, w, ridge, depth - 1) for s, w in parts], axis)


def fit_additive(features: np.ndarray, labels: np.ndarray, *, rounds: int = 150, pair_rounds: int = 60,
                 pairs: int = 6, rate: float = 0.15, ridge: float = 5.0) -> AdditiveModel:
    """Fit on rows of features and labels 0 or 1.  With no rows, or one label only, every score is near its share."""
    width = features.shape[1]
    quantiles = lambda n: [np.unique(np.quantile(features[:, c], np.linspace(0, 1, n + 1)[1:-1])) if len(features) else np.zeros(0) for c in range(width)]
    edges, pair_edges = quantiles(BINS), quantiles(PAIR_BINS)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], [], pair_edges, [], float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(edges)]
    coarse = [np.searchsorted(e, features[:, c], "right") for c, e in enumerate(pair_edges)]
    total = np.full(len(labels), model.base)

    def step(cells: np.ndarray, table: np.ndarray) -> None:
        chance = _sigmoid(total)
        slope = np.bincount(cells, labels - chance, table.size).reshape(table.shape)
        weight = np.bincount(cells, chance * (1 - chance), table.size).reshape(table.shape)
        tree = rate * _tree(slope, weight, ridge)
        table += tree
        total[:] += tree.ravel()[cells]

    for _ in range(rounds):
        for column in range(width):
            step(bins[column], model.tables[column])
    # Interactions: the pairs whose joint bins explain most of what single features leave.
    left = labels - _sigmoid(total)
    strength = {}
    for a in range(width):
        for b in range(a + 1, width):
            cells = coarse[a] * (len(pair_edges[b]) + 1) + coarse[b]
            strength[a, b] = (np.bincount(cells, left) ** 2 / (np.bincount(cells) + ridge)).sum()
    model.pairs = sorted(strength, key=strength.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for a, b in model.pairs]
    joint = [coarse[a] * (len(pair_edges[b]) + 1) + coarse[b] for a, b in model.pairs]
    for _ in range(pair_rounds):
        for cells, table in zip(joint, model.pair_tables):
            step(cells, table)
    return model
