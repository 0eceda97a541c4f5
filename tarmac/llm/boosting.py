"""Small boosted-tree learners over binned features, for bounded training tables.

Training runs on a sample of fixed size; scoring is table lookups and vectorised comparisons,
so it can run inside any task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

from tarmac.llm.tables import ship


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def cut_points(features: np.ndarray, bins: int) -> list[np.ndarray]:
    """Per feature, at most bins - 1 thresholds at evenly spaced ranks of its distinct values."""
    cuts = []
    for values in features.T:
        distinct = np.unique(values)
        middle = (distinct[1:] + distinct[:-1]) / 2
        quantiles = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))
        cuts.append(middle if len(middle) < bins else quantiles)
    return cuts


def binned(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, features.T, strict=True)], 1).astype(np.int32)


@dataclass
class Tree:
    """A binary tree in arrays: rows with bin <= split go left; feature -1 marks a leaf."""

    feature: list[int] = field(default_factory=list)
    split: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    gain: float = 0.0

    def predict(self, rows: np.ndarray) -> np.ndarray:
        feature, split = np.array(self.feature), np.array(self.split)
        left, right = np.array(self.left), np.array(self.right)
        node = np.zeros(len(rows), np.int64)
        while (inner := np.flatnonzero(feature[node] >= 0)).size:
            at = node[inner]
            node[inner] = np.where(rows[inner, feature[at]] <= split[at], left[at], right[at])
        return np.array(self.value)[node]


def fit_tree(rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int, features=None,
             min_rows: int = 5, ridge: float = 1.0) -> Tree:
    """One tree that fits -gradient/hessian, split where the gain is largest."""
    tree = Tree()
    features = range(rows.shape[1]) if features is None else features

    def grow(own: np.ndarray, level: int) -> int:
        node = len(tree.feature)
        g, h = gradient[own].sum(), hessian[own].sum()
        for column, value in ((tree.feature, -1), (tree.split, 0), (tree.left, 0), (tree.right, 0), (tree.value, -g / (h + ridge))):
            column.append(value)
        best = (1e-9, -1, 0)
        for f in features if level < depth and len(own) >= 2 * min_rows else ():
            bins = rows[own, f]
            gs, hs = np.cumsum(np.bincount(bins, gradient[own])), np.cumsum(np.bincount(bins, hessian[own]))
            count = np.cumsum(np.bincount(bins))
            gain = gs ** 2 / (hs + ridge) + (g - gs) ** 2 / (h - hs + ridge) - g ** 2 / (h + ridge)
            gain[(count < min_rows) | (len(own) - count < min_rows)] = 0
            if (top := int(gain.argmax())) >= 0 and gain[top] > best[0]:
                best = (float(gain[top]), f, top)
        if best[1] >= 0:
            tree.gain += best[0]
            goes_left = rows[own, best[1]] <= best[2]
            tree.feature[node], tree.split[node] = best[1], best[2]
            tree.left[node] = grow(own[goes_left], level + 1)
            tree.right[node] = grow(own[~goes_left], level + 1)
        return node

    grow(np.arange(len(rows)), 0)
    return tree


@dataclass
class AdditiveModel:
    """Log-odds as a sum of one lookup table per feature and one per chosen feature pair."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        rows = binned(features, self.cuts)
        total = np.full(len(rows), self.base)
        for table, bins in zip(self.tables, rows.T, strict=True):
            total += table[bins]
        for (a, b), table in self.pairs.items():
            total += table[rows[:, a], rows[:, b]]
        return sigmoid(total)


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 64, rounds: int = 60, pair_rounds: int = 20,
                 pairs: int = 5, rate: float = 0.3) -> AdditiveModel:
    """A generalised additive model with pairwise interactions.

    Cyclic boosting: in every round each feature in turn gets a shallow tree on the current
    gradients, which is added to that feature's table. Then the pairs whose tree gains most on
    what is left get tables of their own in the same way.
    """
    cuts = cut_points(features, bins)
    rows = binned(features, cuts)
    mean = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    model = AdditiveModel(cuts, float(np.log(mean / (1 - mean))), [np.zeros(len(c) + 1) for c in cuts], {})
    total = np.full(len(labels), model.base)

    def step(chosen: tuple[int, ...], depth: int) -> Tree:
        p = sigmoid(total)
        return fit_tree(rows, p - labels, p * (1 - p), depth, chosen)

    def grid(a: int, b: int) -> np.ndarray:
        """All bin combinations of two features."""
        cells = np.zeros((len(cuts[a]) + 1, len(cuts[b]) + 1, rows.shape[1]), np.int32)
        cells[:, :, a] = np.arange(len(cuts[a]) + 1)[:, None]
        cells[:, :, b] = np.arange(len(cuts[b]) + 1)[None, :]
        return cells

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            cells = np.zeros((len(table), rows.shape[1]), np.int32)
            cells[:, f] = np.arange(len(table))
            change = rate * step((f,), 2).predict(cells)
            table += change
            total += change[rows[:, f]]
    gains = {pair: step(pair, 2).gain for pair in combinations(range(rows.shape[1]), 2)}
    model.pairs = {pair: np.zeros((len(cuts[pair[0]]) + 1, len(cuts[pair[1]]) + 1))
                   for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            cells = grid(a, b)
            change = rate * step((a, b), 3).predict(cells.reshape(-1, rows.shape[1])).reshape(table.shape)
            table += change
            total += change[rows[:, a], rows[:, b]]
    return model


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and non-decreasing values that fit the labels best (pooled adjacent violators)."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # highest score, sum of labels, rows
    for score, label in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([score, label, 1])
        while len(blocks) > 1 and (blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2] or blocks[-2][0] == blocks[-1][0]):
            high, total, rows = blocks.pop()
            blocks[-1] = [high, blocks[-1][1] + total, blocks[-1][2] + rows]
    return np.array([b[0] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


@dataclass
class BoostedTrees:
    """Gradient-boosted trees whose log-odds an isotonic step function turns into probabilities."""

    cuts: list[np.ndarray]
    base: float
    trees: list[Tree]
    rate: float
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        rows = binned(features, self.cuts)
        return self.base + self.rate * sum((t.predict(rows) for t in self.trees), np.zeros(len(rows)))

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = self.log_odds(features)
        if self.steps is None:
            return sigmoid(raw)
        return np.interp(raw, *self.steps)


def fit_boosted(features: np.ndarray, labels: np.ndarray, calibration: tuple[np.ndarray, np.ndarray], trees: int = 80,
                depth: int = 3, rate: float = 0.2, bins: int = 64) -> BoostedTrees:
    """Boosted trees, calibrated on the features and labels of rows that nothing else was learned from."""
    cuts = cut_points(features, bins)
    rows = binned(features, cuts)
    mean = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    model = BoostedTrees(cuts, float(np.log(mean / (1 - mean))), [], rate)
    total = np.full(len(labels), model.base)
    for _ in range(trees):
        p = sigmoid(total)
        model.trees.append(fit_tree(rows, p - labels, p * (1 - p), depth))
        total += rate * model.trees[-1].predict(rows)
    if len(np.unique(calibration[1])) == 2:
        model.steps = isotonic(model.log_odds(calibration[0]), calibration[1])
    return model


ship(sys.modules[__name__])
