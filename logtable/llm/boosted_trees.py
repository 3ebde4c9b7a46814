"""Gradient-boosted trees over binned features, stored as flat arrays.

Every tree is complete: the children of node ``i`` are ``2i + 1`` and ``2i + 2``,
so all trees are walked for all rows at once, one NumPy step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Split features and limits by (tree, inner node), values by (tree, leaf)."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        across = np.arange(len(rows))[:, None]
        for _ in range(self.leaves.shape[1].bit_length() - 1):
            node = 2 * node + 1 + (rows[across, self.features[trees, node]] > self.limits[trees, node])
        total = self.base + self.leaves[trees, node - self.features.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 ``labels`` by logistic loss; ``least`` is the least weight (hessian) of a leaf."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], 1)
    flat = binned + np.arange(width) * bins
    inner = (1 << depth) - 1
    chance = (labels.sum() + 0.5) / (n + 1)
    out = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                       np.zeros((trees, inner + 1)), float(np.log(chance / (1 - chance))))
    total = np.full(n, out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count = 1 << level
            at = (node[:, None] * (width * bins) + flat).ravel()
            shape = (count, width, bins)
            g, h = (np.bincount(at, np.repeat(x, width), count * width * bins).reshape(shape).cumsum(2)
                    for x in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            feature, cut = best // bins, best % bins
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            for k in np.flatnonzero(split):
                out.features[t, count - 1 + k] = feature[k]
                out.limits[t, count - 1 + k] = edges[feature[k]][cut[k]]
            right = split[node] & (binned[np.arange(n), feature[node]] > cut[node])
            node = 2 * node + right
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, weight, inner + 1)
        out.leaves[t] = rate * g / (h + ridge)
        total += out.leaves[t][node]
    return out
