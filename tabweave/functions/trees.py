"""Task-local decision tree traversal and loss functions for gradient boosting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OBJECTIVES = SQUARED_ERROR, LOGISTIC = "squared_error", "logistic"

# Beyond this margin a probability would round to 1.
MAX_MARGIN = 35.0

# For this many top levels, evaluating every split on all binned rows is cheaper than looking up each row's split.
BITMAP_LEVELS = 5


class Tree(NamedTuple):
    """An array-backed binary decision tree rooted at index 1.

    Node n routes values at or below its threshold to 2n and the rest to 2n + 1. A leaf above the maximum depth routes
    all its rows left down to the last level, where its ``value`` is stored.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def bare(cls, depth: int, max_threshold: np.number) -> Tree:
        """Create a tree with no splits. ``max_threshold`` must be an upper bound on all feature values."""
        return cls(
            np.zeros(2 << depth, np.int32),
            np.full(2 << depth, max_threshold),
            np.zeros(2 << depth),
        )

    def descend(self, columns: np.ndarray, levels: int | None = None) -> np.ndarray:
        """Return the node each row of a features-by-rows matrix reaches after ``levels`` levels (default: all)."""
        num_rows = columns.shape[1]
        levels = len(self.value).bit_length() - 2 if levels is None else levels
        top_levels = min(levels, BITMAP_LEVELS) if columns.dtype == np.uint8 else 0
        node = self._by_bitmaps(columns, top_levels)
        row = np.arange(num_rows)
        starts = self.feature * np.intp(num_rows)
        for _ in range(top_levels, levels):
            node = 2 * node + (
                columns.take(starts.take(node) + row) > self.threshold.take(node)
            )
        return node

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(self.descend(columns))

    def _by_bitmaps(self, columns: np.ndarray, levels: int) -> np.ndarray:
        """Traverse the tree like ``descend``, using one row-membership bitmap per node."""
        node = np.ones(columns.shape[1], np.uint8)
        bitmaps = np.packbits(node)[None]
        for level in range(levels):
            split_masks = (
                columns[self.feature[i]] > self.threshold[i]
                for i in range(1 << level, 2 << level)
            )
            right = bitmaps & list(map(np.packbits, split_masks))
            node += node + np.unpackbits(np.bitwise_or.reduce(right), count=len(node))
            bitmaps = np.stack([bitmaps ^ right, right], axis=1).reshape(
                2 << level, bitmaps.shape[1]
            )
        return node.astype(np.intp)


def margins_to_predictions(objective: str, margins: np.ndarray) -> np.ndarray:
    """Convert margins (summed leaf values) to probabilities in (0, 1) for logistic loss, or return them unchanged."""
    return (
        1 / (1 + np.exp(-np.clip(margins, -MAX_MARGIN, MAX_MARGIN)))
        if objective == LOGISTIC
        else margins
    )


def loss_derivatives(
    objective: str, margins: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the per-row gradient and Hessian of the loss. The Hessian is omitted when it is always 1."""
    preds = margins_to_predictions(objective, margins)
    return (
        [preds - labels, preds * (1 - preds)]
        if objective == LOGISTIC
        else [preds - labels]
    )
