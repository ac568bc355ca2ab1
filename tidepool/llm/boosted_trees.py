"""Histogram gradient-boosted trees for a 0/1 label, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth; node k has its children at 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, ridge: float = 1.0, least: int = 10) -> BoostedTrees:
    """Fit by second-order boosting of the log loss over binned features.

    With one class only, or no rows, every prediction is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    n_inner, n_features = 2**depth - 1, x.shape[1]
    feature = np.zeros((trees, n_inner), dtype=np.int64)
    threshold = np.full((trees, n_inner), np.inf)
    leaf = np.zeros((trees, n_inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature, threshold, leaf)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            for f in range(n_features):
                cell = (node - first) * bins + binned[:, f]
                g, h, n = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1)
                           for w in (grad, hess, None))
                gain = (g**2 / (h + ridge) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + ridge)
                        - g[:, -1:]**2 / (h[:, -1:] + ridge))
                gain[(n < least) | (n[:, -1:] - n < least)] = 0
                gain[:, len(edges[f]):] = 0
                cut = gain.argmax(axis=1)
                top = gain[np.arange(width), cut]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[t, first + better] = f
                threshold[t, first + better] = edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t][node]] > threshold[t][node])
        node -= n_inner
        g, h = np.bincount(node, grad, n_inner + 1), np.bincount(node, hess, n_inner + 1)
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t][node]
    return BoostedTrees(base, feature, threshold, leaf)
