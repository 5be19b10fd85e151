"""Gradient-boosted trees for two classes, in numpy, with monotonic constraints.

Every tree is complete: node k has children 2k+1 and 2k+2, and a node that does not split sends all
rows left. All trees together are three arrays, so scoring takes one step per level for all
rows and trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """feature and threshold: [tree, inner node]; value: [tree, leaf]; bias: log-odds without trees."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        trees, inner = self.feature.shape
        node, tree = np.zeros((len(rows), trees), np.int64), np.arange(trees)
        for _ in range(int(np.log2(inner + 1))):
            above = np.take_along_axis(rows, self.feature[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + above
        return 1 / (1 + np.exp(-self.bias - self.value[tree, node - inner].sum(axis=1)))


def _leaf(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    return -gradient / (weight + penalty)


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, monotonic: dict[int, int] | None = None,
    n_trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0, bins: int = 64,
) -> BoostedTrees:
    """Fit on features [row, feature] and labels of 0 or 1.

    ``monotonic`` maps a feature to +1 or -1: the prediction then never falls, or never rises, as the
    feature grows. A split that would break this is not made, and the midpoint of its two sides
    bounds everything below them.
    """
    n, width, inner = len(rows), rows.shape[1], 2**depth - 1
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    sign = np.array([(monotonic or {}).get(f, 0) for f in range(width)])[:, None]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    total, features, thresholds, values = np.full(n, bias), [], [], []
    cells = np.arange(width) * bins + binned
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = chance - labels, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            left_side = np.ones(len(here), bool)
            low[[2 * k + 1, 2 * k + 2]], high[[2 * k + 1, 2 * k + 2]] = low[k], high[k]
            if len(here) > 1:
                at = cells[here].ravel()
                sums = [np.bincount(at, np.repeat(x[here], width), width * bins).reshape(width, bins).cumsum(axis=1) for x in (gradient, weight)]
                g, w, g_all, w_all = *sums, gradient[here].sum(), weight[here].sum()
                a, b = (np.clip(_leaf(*x, penalty), low[k], high[k]) for x in ((g, w), (g_all - g, w_all - w)))
                gain = -(2 * g * a + (w + penalty) * a**2) - (2 * (g_all - g) * b + (w_all - w + penalty) * b**2)
                gain[(sign * (b - a) < 0) | (w < 1) | (w_all - w < 1)] = -np.inf
                f, cut = np.unravel_index(gain.argmax(), gain.shape)
                whole = np.clip(_leaf(g_all, w_all, penalty), low[k], high[k])
                if gain[f, cut] > -(2 * g_all * whole + (w_all + penalty) * whole**2) + 1e-6 and cut < len(cuts[f]):
                    feature[k], threshold[k] = f, cuts[f][cut]
                    left_side = binned[here, f] <= cut
                    if sign[f, 0]:
                        middle = (a[f, cut] + b[f, cut]) / 2
                        (high if sign[f, 0] > 0 else low)[2 * k + 1] = middle
                        (low if sign[f, 0] > 0 else high)[2 * k + 2] = middle
            node[here] = np.where(left_side, 2 * k + 1, 2 * k + 2)
        leaf = node - inner
        value = _leaf(np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1), penalty)
        value = rate * np.clip(value, low[inner:], high[inner:])
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(values), bias)
