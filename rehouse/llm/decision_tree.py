"""A binary decision tree classifier (CART with Gini impurity) for small labelled datasets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf with a ``label``, or a split that routes rows with ``feature`` <= ``threshold`` to the ``low`` child."""

    label: bool
    feature: int | None = None
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        labels = np.full(len(rows), self.label)
        if self.feature is not None:
            is_low = rows[:, self.feature] <= self.threshold
            labels[is_low], labels[~is_low] = self.low.predict(
                rows[is_low]
            ), self.high.predict(rows[~is_low])
        return labels


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
) -> DecisionTree:
    """Split recursively while impurity decreases. Tied splits use the earlier feature; tied leaves predict true."""
    label = bool(2 * labels.sum() >= len(labels))
    n_true = labels.sum()
    n_rows = len(labels)
    if not max_depth or n_true in (0, n_rows):
        return DecisionTree(label)
    min_impurity = n_true * (n_rows - n_true) / n_rows
    split = None
    n_low = np.arange(1, n_rows)
    n_high = n_rows - n_low
    for feature, values in enumerate(rows.T):
        order = np.argsort(values)
        low_true = np.cumsum(labels[order])[:-1]
        high_true = n_true - low_true
        impurities = (
            low_true * (n_low - low_true) / n_low
            + high_true * (n_high - high_true) / n_high
        )
        impurities[
            (np.diff(values[order]) == 0) | (np.minimum(n_low, n_high) < min_leaf_rows)
        ] = np.inf
        best_idx = impurities.argmin()
        if impurities[best_idx] < min_impurity - 1e-9:
            min_impurity = impurities[best_idx]
            split = (feature, values[order[best_idx : best_idx + 2]].mean())
    if split is None:
        return DecisionTree(label)
    is_low = rows[:, split[0]] <= split[1]
    low, high = (
        fit_tree(rows[mask], labels[mask], max_depth - 1, min_leaf_rows)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else DecisionTree(label, *split, low, high)
