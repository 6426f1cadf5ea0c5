"""Gradient-boosted decision trees for two classes, small enough to send along with tasks."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, BINS = 4, 60, 0.3, 32


class BoostedTrees:
    """Trees of one fixed depth, each stored as a feature and threshold per inner node."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH):
        self.depth, self.start = depth, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)], axis=1)
        score = np.full(len(labels), self.start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = labels - chance, chance * (1 - chance)
            which, limits = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
            place = np.zeros(len(labels), int)
            for level in range(depth):
                first, nodes = 2 ** level - 1, 2 ** level
                best = np.zeros(nodes)
                for f, c in enumerate(cuts):
                    cell = (place - first) * BINS + binned[:, f]
                    g, h = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for x in (slope, curve))
                    gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    top = gain[:, :len(c)].argmax(axis=1) if len(c) else np.zeros(nodes, int)
                    better = np.flatnonzero(gain[np.arange(nodes), top] > best + 1e-9) if len(c) else []
                    for node in better:
                        best[node], which[first + node], limits[first + node] = gain[node, top[node]], f, c[top[node]]
                place = 2 * place + 1 + (features[np.arange(len(labels)), which[place]] > limits[place])
            leaf = place - (2 ** depth - 1)
            values = RATE * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, curve, 2 ** depth) + 1)
            score += values[leaf]
            self.splits.append((which, limits, values))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for each row."""
        score, rows = np.full(len(features), self.start), np.arange(len(features))
        for which, limits, values in self.splits:
            place = np.zeros(len(features), int)
            for _ in range(self.depth):
                place = 2 * place + 1 + (features[rows, which[place]] > limits[place])
            score += values[place - (2 ** self.depth - 1)]
        return score
