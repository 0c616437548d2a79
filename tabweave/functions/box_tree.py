"""A k-d tree that partitions the feature space into boxes with roughly equal row counts, regardless of density."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabweave.functions.ball_tiles import euclidean_norms


class BoxTree(NamedTuple):
    """An array-backed k-d tree rooted at node 0.

    A node routes rows with ``x[axis] <= cut`` to ``child`` and all other rows to ``child + 1``. Leaves have a ``child``
    of 0. ``low`` and ``high`` are the corners of each node's bounding box, populated by ``enclosing``.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, rows_per_leaf: float) -> BoxTree:
        """Split at the median of the highest-variance feature until each leaf is small or has only identical rows."""
        partitions, nodes = [np.arange(len(sample))], []
        for rows in partitions:
            x = sample[rows]
            if (
                len(rows) <= rows_per_leaf
                or not (is_splittable := x.max(axis=0) > x.min(axis=0)).any()
            ):
                nodes.append((0, 0.0, 0))
                continue
            with np.errstate(over="ignore", invalid="ignore"):
                values = x[
                    :, axis := np.argmax(np.where(is_splittable, x.std(axis=0), -1))
                ]
            threshold = min(
                np.sort(values)[(len(rows) - 1) // 2],
                values[values < values.max()].max(),
            )
            nodes.append((axis, threshold, len(partitions)))
            partitions += rows[values <= threshold], rows[values > threshold]
        return cls(*map(np.array, zip(*nodes)))

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        node = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        while len(rows := rows[self.child[node[rows]] > 0]):
            current = node[rows]
            node[rows] = self.child[current] + (
                x[rows, self.axis[current]] > self.cut[current]
            )
        return node

    def enclosing(
        self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> BoxTree:
        """Return a copy of the tree with a bounding box for every node, computed from those of the non-empty leaves."""
        low = np.full((len(self.child), lows.shape[1]), np.inf)
        high = -low
        low[leaves], high[leaves] = lows, highs
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return self._replace(low=low, high=high)

    def visits(
        self, x: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the rows whose search radius reaches its bounding box."""
        stack = [(0, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            with np.errstate(over="ignore"):
                axis_dists = np.maximum(
                    np.maximum(self.low[node] - x[rows], x[rows] - self.high[node]), 0
                )
                rows = rows[euclidean_norms(axis_dists) <= radii[rows]]
            if len(rows) and self.child[node]:
                stack += (self.child[node], rows), (self.child[node] + 1, rows)
            elif len(rows):
                yield node, rows
