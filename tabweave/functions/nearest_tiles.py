"""Task-local k-nearest-neighbour search within bounded tiles, using branch and bound over bounding balls."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabweave.functions.ball_tiles import (
    PAIRS_PER_STEP,
    STEPS_PER_UNIT,
    TIE_MARGIN,
    BoundingBalls,
    TileBlock,
    ball_distance_bounds,
    estimate_squared_distances,
    group_candidates_by_ball,
    euclidean_norms,
)
from tabweave.functions.batches import as_matrix, blocks, rebatch_by_key
from tabweave.functions.box_tree import BoxTree

# Above this many candidates per top-k slot, it is cheaper to prune by estimated distance before computing exact ones.
CANDIDATES_PER_PLACE = 4

VALUES_PER_DISPATCH = 1_000_000


def select_candidate_balls(
    radius: float, k: int, rows: pa.Table, balls: pa.Table
) -> pa.Table:
    """Pair each row with its candidate balls. Queries prune balls that lie beyond any ball holding k references."""
    search_radii = _search_radii(rows, radius)
    is_query = rows["is_query"].to_numpy()
    for size, (_, upper_bound) in zip(
        balls["size"].to_pylist(), ball_distance_bounds(rows, balls)
    ):
        if size >= k:
            np.fmin(
                search_radii, upper_bound + TIE_MARGIN, out=search_radii, where=is_query
            )
    candidates = [
        np.flatnonzero(lower_bound <= search_radii)
        for lower_bound, _ in ball_distance_bounds(rows, balls)
    ]
    return group_candidates_by_ball(
        rows,
        balls,
        candidates,
        [np.full(len(idx), -1) for idx in candidates],
        ["reach"],
    )


def route_queries_to_tiles(
    boxes: BoxTree, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query for every box within its search radius (``reach``), setting ``tile`` to that box."""

    def replicate_queries() -> Iterator[pa.RecordBatch]:
        for block in map(pa.Table.combine_chunks, blocks(batches, VALUES_PER_DISPATCH)):
            for leaf, rows in boxes.visits(
                as_matrix(block["x"]), block["reach"].to_numpy()
            ):
                yield from block.take(rows).append_column(
                    "tile", [np.full(len(rows), leaf, np.int64)]
                ).to_batches()

    for output_block in blocks(replicate_queries(), VALUES_PER_DISPATCH):
        yield from output_block.combine_chunks().to_batches()


def compute_knn_bounds(
    radius: float, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``id`` and k-NN distance bound ``reach`` for queries with k neighbours. Expects rows sorted by ``tile``."""
    for search in _run_block_searches(radius, k, batches):
        rows = np.flatnonzero(search.distances[:, -1] < radius)
        yield pa.record_batch(
            {"id": search.ids.take(rows), "reach": search.reach(rows)}
        )


def search_tiles(
    radius: float, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each query ``src`` with the k nearest references ``dst`` in its tile that are within the radius.

    Expects rows sorted by ``tile``.
    """
    for search in _run_block_searches(radius, k, batches):
        row, rank = np.nonzero(search.distances < radius)
        distance, endpoints = search.distances[row, rank], {
            "src": row,
            "dst": search.partners[row, rank],
        }
        id_columns = {
            name: search.ids.take(indices) for name, indices in endpoints.items()
        }
        yield pa.record_batch(
            id_columns | {"distance": distance, "steps": _quantize_distances(distance)}
        )


def _run_block_searches(
    radius: float, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[_KnnSearch]:
    for block in rebatch_by_key(batches, "tile"):
        search = _KnnSearch(block, radius, k)
        with np.errstate(over="ignore", invalid="ignore"):
            for rows, columns in search.undecided():
                search.offer(rows, columns)
        yield search


def _search_radii(rows: pa.Table, radius: float) -> np.ndarray:
    """Return each row's search radius: its ``reach`` capped at ``radius``, or ``radius`` if ``reach`` is missing."""
    known_radii = (
        rows["reach"].to_numpy()
        if "reach" in rows.column_names
        else np.full(rows.num_rows, np.nan)
    )
    return np.fmin(known_radii, radius)


class _KnnSearch(TileBlock):
    """k-NN search state for a block of complete tiles.

    ``partners`` and ``distances`` hold each row's current top-k neighbours. Unfilled slots have infinite distance.
    """

    def __init__(self, block: pa.Table, radius: float, k: int):
        super().__init__(block)
        self.radius = radius
        self.k = k
        self.limits = _search_radii(block, radius)
        self.id_order = pc.rank(self.ids).to_numpy()
        self.partners, self.distances = np.zeros((len(self.x), k), np.intp), np.full(
            (len(self.x), k), np.inf
        )

    def offer(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Update the top k, estimating distances by a matrix product and computing exact ones only for candidates."""
        squared_distances, error_bound = estimate_squared_distances(
            self.x[rows], self.x[columns], self.radius
        )
        same_tile = self.share_tile(rows, columns)

        def may_be_within(radii: np.ndarray) -> np.ndarray:
            return ~(squared_distances > radii[:, None] ** 2 + error_bound)

        candidates = may_be_within(self.reach(rows)) & same_tile
        if np.count_nonzero(candidates) > CANDIDATES_PER_PLACE * self.k * len(rows):
            kth_squared = np.partition(
                np.where(candidates, squared_distances, np.inf), self.k - 1
            )[:, self.k - 1]
            candidates &= may_be_within(np.sqrt(kth_squared + error_bound) + TIE_MARGIN)
        row, column = np.divmod(np.flatnonzero(candidates), len(columns))
        distances = euclidean_norms(self.x[rows[row]] - self.x[columns[column]])
        in_radius = distances < self.radius
        self._place(
            rows[row[in_radius]], columns[column[in_radius]], distances[in_radius]
        )

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's pruning radius, beyond which no reference can enter its top k."""
        return np.minimum(self.limits[rows], self.distances[rows, -1] + TIE_MARGIN)

    def _place(
        self, rows: np.ndarray, partners: np.ndarray, distances: np.ndarray
    ) -> None:
        updated = np.unique(rows)
        rows = np.append(rows, np.repeat(updated, self.k))
        partners = np.append(partners, self.partners[updated])
        distances = np.append(distances, self.distances[updated])
        order = np.lexsort(
            (self.id_order[partners], _quantize_distances(distances), rows)
        )
        top_k = order[
            np.searchsorted(rows[order], updated)[:, None] + np.arange(self.k)
        ]
        self.partners[updated], self.distances[updated] = (
            partners[top_k],
            distances[top_k],
        )

    def _compare_balls(
        self, queries: np.ndarray, references: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Visit the nearest balls first, so the search radius shrinks early and distant balls can be pruned."""
        leaves = list(self._leaves(references))
        balls = BoundingBalls(
            *map(
                np.array, zip(*(BoundingBalls.around(self.x[leaf]) for leaf in leaves))
            )
        )
        sizes = np.array(list(map(len, leaves)))
        for leaf in self._leaves(queries):
            lower_bounds, _ = balls.bounds(
                query_ball := BoundingBalls.around(self.x[leaf])
            )
            order = np.lexsort(
                (euclidean_norms(balls.centre - query_ball.centre), lower_bounds)
            )
            refs = np.concatenate([leaves[i] for i in order])
            ref_bounds = np.repeat(lower_bounds[order], sizes[order])
            start, step = 0, PAIRS_PER_STEP // len(leaf) + 1
            while start < (
                end := min(
                    start + step,
                    np.searchsorted(ref_bounds, self.reach(leaf).max(), "right"),
                )
            ):
                yield leaf, refs[start:end]
                start = end


def _quantize_distances(distances: np.ndarray) -> np.ndarray:
    return np.floor(distances * STEPS_PER_UNIT + 0.5)
