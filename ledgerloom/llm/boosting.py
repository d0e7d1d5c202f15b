"""Gradient-boosted decision trees for two classes, on numpy arrays."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth, each fitted to what the earlier ones leave of the logistic loss."""

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.25, ridge: float = 1.0) -> None:
        self.size, self.depth, self.rate, self.ridge = trees, depth, rate, ridge
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
        total = np.zeros(len(y))
        for _ in range(self.size):
            p = 1 / (1 + np.exp(-total))
            tree, places = self._grow(binned, cuts, p - y, p * (1 - p))
            self.trees.append(tree)
            total += tree[2][places]
        return self

    def _grow(self, binned: np.ndarray, cuts: list, gradient: np.ndarray, weight: np.ndarray):
        features = np.zeros(2**self.depth - 1, dtype=int)
        limits = np.full(2**self.depth - 1, np.inf)
        place = np.zeros(len(gradient), dtype=int)
        for level in range(self.depth):
            nodes, first = 2**level, 2**level - 1
            best = np.full(nodes, 1e-9)
            choice = np.full(nodes, -1)
            split = np.zeros(nodes, dtype=int)
            for f, column in enumerate(binned):
                key = place * BINS + column
                g, h = (np.cumsum(np.bincount(key, v, nodes * BINS).reshape(nodes, BINS), axis=1) for v in (gradient, weight))
                score = lambda a, b: a * a / (b + self.ridge)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                top = gain.argmax(axis=1)
                better = gain[np.arange(nodes), top] > best
                best = np.where(better, gain[np.arange(nodes), top], best)
                choice, split = np.where(better, f, choice), np.where(better, top, split)
            for node in np.flatnonzero(choice >= 0):
                cut = cuts[choice[node]]
                features[first + node] = choice[node]
                limits[first + node] = cut[split[node]] if split[node] < len(cut) else np.inf
            right = (choice[place] >= 0) & (binned[np.maximum(choice[place], 0), np.arange(len(place))] > split[place])
            place = place * 2 + right
        sums = [np.bincount(place, v, 2**self.depth) for v in (gradient, weight)]
        return (features, limits, -self.rate * sums[0] / (sums[1] + self.ridge)), place

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for features, limits, leaves in self.trees:
            at = np.zeros(len(x), dtype=int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
            total += leaves[at - len(features)]
        return 1 / (1 + np.exp(-total))
