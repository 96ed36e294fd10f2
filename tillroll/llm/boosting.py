"""Gradient-boosted trees, fitted on a bounded sample and applied as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1.0


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    num_trees: int = 24,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> str:
    """Fit a binary classifier and return a SQL expression for the positive-class probability.

    The expression references the columns in ``feature_names``. Each tree takes a Newton step on
    the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
    """
    margins = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> str:
        split = (
            _find_best_split(features[rows], gradients[rows], hessians[rows])
            if remaining_depth
            else None
        )
        if split is None:
            leaf_value = (
                -learning_rate
                * gradients[rows].sum()
                / (hessians[rows].sum() + _L2_REGULARIZATION)
            )
            margins[rows] += leaf_value
            return f"{leaf_value:.6f}D"
        feature_index, threshold = split
        is_left = features[rows, feature_index] <= threshold
        left, right = (
            grow_tree(rows[mask], gradients, hessians, remaining_depth - 1)
            for mask in (is_left, ~is_left)
        )
        return f"if(`{feature_names[feature_index]}` <= {threshold}, {left}, {right})"

    tree_exprs = []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        tree_exprs.append(
            grow_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), max_depth
            )
        )
    return f"1 / (1 + exp(-({' + '.join(tree_exprs)})))"


def _find_best_split(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, float] | None:
    """Return the best split's feature index and threshold, or None if the gain is too small."""

    def leaf_score(grad, hess):
        return grad**2 / (hess + _L2_REGULARIZATION)

    total_grad = gradients.sum()
    total_hess = hessians.sum()
    best_split = None
    best_score = leaf_score(total_grad, total_hess) + _MIN_GAIN
    for feature_index in range(features.shape[1]):
        values, bins = np.unique(features[:, feature_index], return_inverse=True)
        if len(values) < 2:
            continue
        left_grad = np.bincount(bins, gradients).cumsum()[:-1]
        left_hess = np.bincount(bins, hessians).cumsum()[:-1]
        scores = leaf_score(left_grad, left_hess) + leaf_score(
            total_grad - left_grad, total_hess - left_hess
        )
        if scores.max() > best_score:
            best_split = (feature_index, values[scores.argmax()].item())
            best_score = scores.max()
    return best_split
