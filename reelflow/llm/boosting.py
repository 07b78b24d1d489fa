"""Histogram gradient-boosted trees for binary labels, in numpy.

Training bins every feature once and grows complete trees level by level from
gradient histograms. A fitted model is a handful of flat arrays (children of
node ``i`` are ``2i + 1`` and ``2i + 2``), so scoring a batch is ``depth``
vectorized steps per tree with no Python recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``cut`` have one row per tree over its inner nodes, ``leaf`` one over its leaves."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
               bins: int = 64, ridge: float = 1.0, min_weight: float = 1.0) -> Forest:
    """Fit on features ``x`` (rows, features) and labels ``y`` in {0, 1}.

    With no rows, or one label only, the forest has no trees and predicts the
    smoothed share of label 1.
    """
    inner = 2 ** depth - 1
    prior = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(prior / (1 - prior)))
    if len(y) == 0 or y.min() == y.max():
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    margin = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            split_bin = np.full(width, bins)
            for f, column in enumerate(binned):
                slot = (node - first) * bins + column
                g = np.bincount(slot, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(slot, weight, width * bins).reshape(width, bins).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge)
                        - g_all ** 2 / (h_all + ridge))
                gain[(h < min_weight) | (h_all - h < min_weight)] = 0
                gain = gain[:, :len(cuts[f])]
                if gain.shape[1] == 0:
                    continue
                at = gain.argmax(1)
                value = gain[np.arange(width), at]
                better = value > best
                best[better] = value[better]
                split_bin[better] = at[better]
                feature[first:first + width][better] = f
                cut[first:first + width][better] = cuts[f][at[better]]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > split_bin[node - first])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf = rate * g / (h + ridge)
        margin += leaf[node - inner]
        features.append(feature)
        thresholds.append(cut)
        leaves.append(leaf)
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), base)
