"""Gradient-boosted trees for small, bounded training sets.

Training happens in one process on rows that the caller has bounded, or on the
counts of all distinct rows where their values are few; the fitted trees are a
few arrays that tasks apply to all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of equal depth: split columns and values, leaf values, and the start value."""
    columns: np.ndarray
    values: np.ndarray
    leaves: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        depth = int(np.log2(self.leaves.shape[1])) if len(self.leaves) else 0
        for columns, values, leaves in zip(self.columns, self.values, self.leaves):
            node = np.zeros(len(rows), int)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), columns[node]] > values[node])
            total += leaves[node - len(columns)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 16) -> Trees:
    """Boost logistic loss.  Without rows or with one kind of label the result is constant."""
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 0)), base)
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[:-1])) for j in range(width)]
    total, found = np.full(n, base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        columns, values = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        node = np.zeros(n, int)
        for at in range(2**depth - 1):
            inside = node == at
            best = 1e-6
            for j in range(width):
                for cut in cuts[j]:
                    right = inside & (rows[:, j] > cut)
                    left = inside & ~right
                    gain = sum(slope[s].sum() ** 2 / (bend[s].sum() + 1) for s in (left, right)) - slope[inside].sum() ** 2 / (bend[inside].sum() + 1)
                    if gain > best:
                        best, columns[at], values[at] = gain, j, cut
            node[inside] = 2 * at + 1 + (rows[inside, columns[at]] > values[at])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        total = total + leaves[leaf]
        found.append((columns, values, leaves))
    return Trees(*map(np.array, zip(*found)), base)


def fit_counted(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3) -> Trees:
    """Boost logistic loss on distinct rows of small whole numbers, each standing for ``counts`` rows.

    Both labels weigh the same, however rare one of them is.  Without rows or
    with one kind of label the result is constant.
    """
    n, width = rows.shape
    if n == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 0)), 0.0)
    sums = np.bincount(labels, counts, 2)
    weights = counts * (sums.min() / sums)[labels]
    bins = int(rows.max()) + 1
    places = rows + bins * np.arange(width)
    total, found = np.zeros(n), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        slope, bend = weights * (labels - p), weights * p * (1 - p)
        columns, values = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        node = np.zeros(n, int)
        for at in range(2**depth - 1):
            inside = np.flatnonzero(node == at)
            # Sums over the rows up to each value of each column.
            left, bent = (np.bincount(places[inside].ravel(), np.repeat(v[inside], width), width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, bend))
            whole, all_bent = left[:, -1:], bent[:, -1:]
            gain = left**2 / (bent + 1) + (whole - left)**2 / (all_bent - bent + 1) - whole**2 / (all_bent + 1)
            best = int(gain.argmax())
            if gain.flat[best] > 1e-6:
                columns[at], values[at] = divmod(best, bins)
            node[inside] = 2 * at + 1 + (rows[inside, columns[at]] > values[at])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        total = total + leaves[leaf]
        found.append((columns, values, leaves))
    return Trees(*map(np.array, zip(*found)), 0.0)
