"""Shapley values of boosted trees: contributions that add up to the score.

A feature that is not known is averaged over: a split on it takes the mean of both
branches, weighted by the training rows in each. A leaf then counts for a set of
known features by a product with one factor per feature on its path: whether the
row meets all splits on it if it is known, else the share of training rows that do.
The Shapley values of such a product depend only on which features' splits the row
meets, so they are worked out once per leaf and case, and rows look them up.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import factorial

import numpy as np

from churnscope.operators.boosted_trees import BoostedTrees

#: Rows explained at once; each takes a number per leaf and path feature.
ROWS = 64


@dataclass
class LeafGames:
    """A path feature's splits together ask for low < x <= high. Paths with fewer
    features than others are filled up with one that every row meets."""

    feature: np.ndarray  # (leaf, place)
    low: np.ndarray
    high: np.ndarray
    shapley: np.ndarray  # (leaf, case, place); bit i of the case: place i is met
    value: np.ndarray  # (leaf,)
    base: float
    n_features: int

    def contributions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contribution of every feature for each row of ``x``, and its score."""
        places = self.feature.shape[1]
        of_feature = np.eye(self.n_features)[self.feature.ravel()]
        found, scores = [np.zeros((0, self.n_features))], [np.zeros(0)]
        for start in range(0, len(x), ROWS):
            rows = x[start : start + ROWS][:, self.feature]
            case = ((rows > self.low) & (rows <= self.high)) @ (1 << np.arange(places))
            found.append(self.shapley[np.arange(len(self.feature)), case].reshape(len(rows), -1) @ of_feature)
            scores.append((case == (1 << places) - 1) @ self.value)
        return np.concatenate(found), np.concatenate(scores)


def _paths(trees: BoostedTrees, rows: np.ndarray):
    """(value, {feature: (low, high, share of training rows)}) of every leaf."""
    pending = [(root, {}) for root in trees.roots]
    while pending:
        node, met = pending.pop()
        left, right = trees.left[node], trees.right[node]
        if left == right:
            yield trees.value[node], met
            continue
        feature, threshold = int(trees.feature[node]), trees.threshold[node]
        low, high, share = met.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((left, (low, min(high, threshold))), (right, (max(low, threshold), high))):
            pending.append((child, {**met, feature: (*bounds, share * rows[child] / rows[node])}))


def leaf_games(trees: BoostedTrees, rows: np.ndarray, n_features: int) -> LeafGames:
    """``rows`` has the number of training rows in each node of ``trees``."""
    leaves = list(_paths(trees, rows))
    places = max(1, max(len(met) for _, met in leaves))
    filled = [[*((f, *m) for f, m in met.items()), *[(0, -np.inf, np.inf, 1.0)] * (places - len(met))] for _, met in leaves]
    feature, low, high, share = np.moveaxis(np.array(filled, float), 2, 0)
    value = np.array([v for v, _ in leaves])
    met = (np.arange(1 << places)[:, None] >> np.arange(places) & 1).astype(float)
    shapley = np.zeros((len(leaves), 1 << places, places))
    for i in range(places):
        others = [j for j in range(places) if j != i]
        for size in range(places):
            weight = factorial(size) * factorial(places - 1 - size) / factorial(places)
            for known in combinations(others, size):
                unknown = [j for j in others if j not in known]
                shapley[:, :, i] += weight * met[:, list(known)].prod(axis=1) * share[:, unknown].prod(axis=1)[:, None]
        shapley[:, :, i] *= value[:, None] * (met[:, i] - share[:, i, None])
    return LeafGames(feature.astype(int), low, high, shapley, value, float(value @ share.prod(axis=1)), n_features)
