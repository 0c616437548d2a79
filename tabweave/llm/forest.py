"""Gradient-boosted classification trees with monotonic constraints, stored as flat node arrays.

Splits and leaf values use second-order gradients (Chen and Guestrin, *XGBoost: A Scalable Tree Boosting System*,
2016). A split on a constrained feature is allowed only if its child values satisfy the constraint. Their midpoint then
bounds all values in the two subtrees, so each tree, and therefore the ensemble, is monotonic in that feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

L2_PENALTY = 1.0
MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A row goes left if its feature value is at most the threshold.

    A leaf is its own left and right child, so all rows can traverse all trees in ``depth`` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1 with add-one smoothing, which is 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a binary classifier on 0/1 labels using logistic loss.

    ``monotone_constraints`` has one entry per feature: 1 if the probability must be non-decreasing in that feature, -1
    if it must be non-increasing, and 0 for no constraint.
    """
    builder = _TreeBuilder(
        features,
        np.asarray(monotone_constraints),
        prior_log_odds(labels),
        learning_rate,
    )
    sorted_indices = np.argsort(features, axis=0, kind="stable").T
    roots = []
    for _ in range(num_trees):
        predicted = sigmoid(builder.log_odds)
        grad_hess = np.stack([predicted - labels, predicted * (1 - predicted)])
        roots.append(builder.grow(sorted_indices, grad_hess, depth, -np.inf, np.inf))
    return Forest(
        *map(np.array, zip(*builder.nodes)),
        np.array(roots),
        depth,
        prior_log_odds(labels),
    )


class _TreeBuilder:
    """Appends trees to a shared node list and updates the log odds of the training rows."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        bias: float,
        learning_rate: float,
    ):
        self.columns = features.T
        self.directions = monotone_constraints
        self.learning_rate = learning_rate
        self.log_odds = np.full(len(features), bias)
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def grow(
        self,
        sorted_indices: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Grow a subtree with leaf values bounded by ``lower`` and ``upper``, and return the index of its root.

        ``sorted_indices`` holds the subtree's row indices, sorted once per feature.
        """
        node = len(self.nodes)
        value, _ = _best_leaf_value(
            grad_hess[:, sorted_indices[0]].sum(axis=1), lower, upper
        )
        self.nodes.append((0, 0.0, node, node, self.learning_rate * value))
        split = (
            self._best_split(sorted_indices, grad_hess, lower, upper)
            if depth and sorted_indices.shape[1] > 1
            else None
        )
        if split is None:
            self.log_odds[sorted_indices[0]] += self.learning_rate * value
            return node
        feature, threshold, midpoint = split
        child_bounds = (
            [(lower, midpoint), (midpoint, upper)]
            if self.directions[feature]
            else [(lower, upper)] * 2
        )
        if self.directions[feature] < 0:
            child_bounds.reverse()
        goes_left = self.columns[feature][sorted_indices] <= threshold
        left, right = (
            self.grow(
                sorted_indices[mask].reshape(len(sorted_indices), -1),
                grad_hess,
                depth - 1,
                *bounds,
            )
            for mask, bounds in zip((goes_left, ~goes_left), child_bounds)
        )
        self.nodes[node] = (feature, threshold, left, right, 0.0)
        return node

    def _best_split(
        self,
        sorted_indices: np.ndarray,
        grad_hess: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple | None:
        values = np.take_along_axis(self.columns, sorted_indices, axis=1)
        prefix_sums = np.cumsum(grad_hess[:, sorted_indices], axis=2)
        left_sums = prefix_sums[:, :, :-1]
        total_sums = prefix_sums[:, :, -1:]
        left_value, left_gain = _best_leaf_value(left_sums, lower, upper)
        right_value, right_gain = _best_leaf_value(total_sums - left_sums, lower, upper)
        is_valid = (values[:, :-1] < values[:, 1:]) & (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(
            is_valid,
            left_gain + right_gain - _best_leaf_value(total_sums, lower, upper)[1],
            0.0,
        )
        feature, split_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, split_idx] < MIN_GAIN:
            return None
        return (
            feature,
            values[feature, split_idx : split_idx + 2].mean(),
            (left_value[feature, split_idx] + right_value[feature, split_idx]) / 2,
        )


def _best_leaf_value(
    grad_hess_sums: np.ndarray, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds and its loss reduction, given gradient and Hessian sums."""
    gradient = grad_hess_sums[0]
    hessian = grad_hess_sums[1] + L2_PENALTY
    value = np.clip(-gradient / hessian, lower, upper)
    return value, -value * (gradient + 0.5 * hessian * value)
