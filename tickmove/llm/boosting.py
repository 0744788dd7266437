"""Gradient boosted trees for a few numeric features, small enough to send to every worker."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, ROUNDS, RATE, CUTS, PRIOR = 3, 40, 0.3, 16, 1.0


@dataclass
class Trees:
    """Complete trees of DEPTH levels: per inner node a feature and a cut, per leaf a log-odds step."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> Trees:
    """Trees that predict the 0/1 labels ``y``; each round fits one to the gradient of the log loss.

    A row may stand for ``weight`` equal ones, with the mean of their labels.
    """
    inner = 2**DEPTH - 1
    weight = np.ones(len(x)) if weight is None else weight
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    trees = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    levels = list(map(np.unique, x.T))
    options = [known if len(known) <= CUTS else np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1])) for known, column in zip(levels, x.T)]
    above = [np.searchsorted(cuts, column) for cuts, column in zip(options, x.T)]  # how many cuts each value exceeds
    for _ in range(ROUNDS):
        p = trees.probability(x)
        slope, bend = weight * (y - p), weight * p * (1 - p)
        node, feature, cut = np.zeros(len(x), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)

        def gains(here: np.ndarray, f: int) -> np.ndarray:
            """What each cut of a feature gains."""
            low = [np.cumsum(np.bincount(above[f][here], part[here], len(options[f]) + 1)) for part in (slope, bend)]
            return sum(s[:-1] ** 2 / (b[:-1] + PRIOR) for s, b in (low, [part[-1] - part for part in low]))

        for n in range(inner):
            here = np.flatnonzero(node == n)
            if len(here):
                _, feature[n], cut[n] = max((gain, f, c) for f, cuts in enumerate(options) for gain, c in zip(gains(here, f), cuts))
            node[here] = 2 * n + 1 + (x[here, feature[n]] > cut[n])
        leaf = np.array([RATE * slope[node == n].sum() / (bend[node == n].sum() + PRIOR) for n in range(inner, 2 * inner + 1)])
        trees = Trees(trees.start, np.vstack([trees.features, feature]), np.vstack([trees.cuts, cut]), np.vstack([trees.leaves, leaf]))
    return trees
