"""Gradient-boosted trees on feature histograms, for two classes, in NumPy.

Features are cut into bins once, so each split is chosen from sums of
gradients per bin.  A fitted model is three flat arrays in heap order, and
scoring walks every tree for every row at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    base: float
    feature: np.ndarray  # (trees, 2^depth - 1)
    threshold: np.ndarray  # the same shape; a row goes right when its value is greater
    leaf: np.ndarray  # (trees, 2^depth)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        if trees == 0:
            return np.full(len(x), self.base)
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            right = x[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return self.base + self.leaf[tree, node - inner].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15,
    bins: int = 64, ridge: float = 1.0, least_weight: float = 1.0,
) -> BoostedTrees:
    """Fit on rows ``x`` and labels ``y`` (0 or 1).

    Without rows of both classes there is nothing to split: the model then
    returns the smoothed share of label 1 for every row.
    """
    positives = float(y.sum())
    base = float(np.log((positives + 1) / (len(y) - positives + 1)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if positives in (0, len(y)):
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    model = BoostedTrees(base, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, column in enumerate(binned):
                cell = (node - first) * bins + column
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, weight, width * bins).reshape(width, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
                gain[(h < least_weight) | (h_all - h < least_weight)] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                for k in np.flatnonzero(better):
                    best[k], cut[k] = gain[k, at[k]], at[k]
                    model.feature[t, first + k] = f
                    model.threshold[t, first + k] = edges[f][at[k]]
            right = binned[model.feature[t, node], np.arange(len(y))] > cut[node - first]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        model.leaf[t] = rate * g / (h + ridge)
        score += model.leaf[t, leaf]
    return model
