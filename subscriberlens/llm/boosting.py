"""Gradient-boosted decision trees as flat numpy node arrays.

Trees are complete and of equal depth, so a forest is three arrays: the feature
and the threshold of every inner node and the value of every leaf. Scoring walks
all rows down one tree at a time with array lookups. A feature can be constrained
so that the score never falls (+1) or never rises (-1) as the feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_split(gradient: np.ndarray, hessian: np.ndarray, signs: np.ndarray, low: float, high: float,
                penalty: float) -> tuple[int, int] | None:
    """Feature and bin after which to split, from per-feature, per-bin sums; None if nothing is gained."""
    left_g, left_h = gradient.cumsum(1)[:, :-1], hessian.cumsum(1)[:, :-1]
    right_g, right_h = gradient.sum(1, keepdims=True) - left_g, hessian.sum(1, keepdims=True) - left_h
    left, right = (np.clip(-g / (h + penalty), low, high) for g, h in ((left_g, left_h), (right_g, right_h)))

    def loss(g: np.ndarray, h: np.ndarray, value: np.ndarray) -> np.ndarray:
        return g * value + 0.5 * (h + penalty) * value ** 2

    whole_g, whole_h = gradient[0].sum(), hessian[0].sum()
    stay = loss(whole_g, whole_h, np.clip(-whole_g / (whole_h + penalty), low, high))
    gain = stay - loss(left_g, left_h, left) - loss(right_g, right_h, right)
    allowed = (signs[:, None] * (right - left) >= 0) & (left_h > 1) & (right_h > 1)
    gain = np.where(allowed, gain, 0)
    best = int(gain.argmax())
    return divmod(best, gain.shape[1]) if gain.flat[best] > 1e-9 else None


def fit_forest(rows: np.ndarray, labels: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3,
               rate: float = 0.2, bins: int = 32, penalty: float = 1.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss; with one class or no rows the score is constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if not 0 < labels.sum() < len(labels):
        trees = 0
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    values, signs_of = np.zeros((trees, inner + 1)), np.array(signs)
    if not trees:
        return Forest(features, thresholds, values, base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)])
    flat, total = binned + np.arange(rows.shape[1]) * bins, np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, hessian = chance - labels, chance * (1 - chance)
        node, bounds = np.zeros(len(rows), np.int64), {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            bounds[2 * at + 1] = bounds[2 * at + 2] = (low, high)
            mine = np.flatnonzero(node == at)
            cells = flat[mine].ravel()
            sums = [np.bincount(cells, np.repeat(x[mine], rows.shape[1]), rows.shape[1] * bins).reshape(-1, bins)
                    for x in (gradient, hessian)]
            split = _best_split(*sums, signs_of, low, high, penalty) if len(mine) else None
            if split is None:
                node[mine] = 2 * at + 1
                continue
            feature, last = split
            features[tree, at], thresholds[tree, at] = feature, cuts[feature][last]
            right = binned[mine, feature] > last
            node[mine] = 2 * at + 1 + right
            if signs_of[feature]:
                sides = [np.clip(-gradient[x].sum() / (hessian[x].sum() + penalty), low, high)
                         for x in (mine[~right], mine[right])]
                middle = sum(sides) / 2
                below, above = (low, middle), (middle, high)
                bounds[2 * at + 1], bounds[2 * at + 2] = (below, above) if signs_of[feature] > 0 else (above, below)
        for leaf in range(inner + 1):
            mine, (low, high) = node == leaf + inner, bounds[leaf + inner]
            value = -gradient[mine].sum() / (hessian[mine].sum() + penalty)
            values[tree, leaf] = rate * np.clip(value, low, high)
        total += values[tree, node - inner]
    return Forest(features, thresholds, values, base)
