"""Boosted trees for a few numeric measures, with directions that a measure may not break.

A monotone measure can only push the score one way, however rare its values are
in the sample, so an even worse document never scores better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees as flat arrays: the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, label: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
    rate: float = 0.2, smooth: float = 5.0, bins: int = 64,
) -> Trees:
    """Fit logistic loss; ``direction`` is 1, -1 or 0 (free) for each column of ``rows``."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    share = (label.sum() + 1) / (len(label) + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), start)
    total = np.full(len(label), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        pull, weight = label - chance, chance * (1 - chance)
        node = np.zeros(len(label), dtype=np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for at in range(inner):
            mine = node == at
            split = _best_split(binned[:, mine], pull[mine], weight[mine], direction, low[at], high[at], smooth, bins)
            low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
            right = np.zeros(len(label), dtype=bool)
            if split:
                column, bin_, left_value, right_value = split
                out.feature[tree, at], out.threshold[tree, at] = column, cuts[column][bin_]
                right = binned[column] > bin_
                middle = (left_value + right_value) / 2
                if direction[column] > 0:
                    high[2 * at + 1] = low[2 * at + 2] = middle
                elif direction[column] < 0:
                    low[2 * at + 1] = high[2 * at + 2] = middle
            node[mine] = 2 * at + 1 + right[mine]
        place = node - inner
        value = np.bincount(place, pull, leaves) / (np.bincount(place, weight, leaves) + smooth)
        out.leaf[tree] = rate * np.clip(value, low[inner:], high[inner:])
        total += out.leaf[tree][place]
    return out


def _best_split(binned, pull, weight, direction, low, high, smooth, bins):
    """The column, bin and child values that lower the loss most, or None."""
    best, found = 1e-6, None
    for column, values in enumerate(binned):
        left, mass = np.cumsum(np.bincount(values, pull, bins)), np.cumsum(np.bincount(values, weight, bins))
        right, rest = left[-1] - left, mass[-1] - mass
        a = np.clip(left / (mass + smooth), low, high)
        b = np.clip(right / (rest + smooth), low, high)

        def gain(value, pulled, held):
            return value * pulled - value**2 * (held + smooth) / 2

        whole = np.clip(left[-1] / (mass[-1] + smooth), low, high)
        better = gain(a, left, mass) + gain(b, right, rest) - gain(whole, left[-1], mass[-1])
        better[(mass <= 1e-9) | (rest <= 1e-9) | (direction[column] * (b - a) < 0)] = 0
        at = int(np.argmax(better[:-1]))
        if better[at] > best:
            best, found = better[at], (column, at, a[at], b[at])
    return found
