"""Executor-side radius search that counts and links neighbours in bounded-size tiles, pruning with bounding balls."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabweave.functions.batches import (
    as_matrix,
    local_connected_components,
    rebatch_by_key,
)

# Comparison modes: neighbour counts and edges, only edges between different ids, or non-neighbour pairs.
COUNTS, LINKS, GAPS = "counts", "links", "gaps"
# Like COUNTS, but also returns the vectors of references that are nearest-neighbour candidates for some query.
SHORTLIST = "shortlist"

ROWS_PER_LEAF = 256
PAIRS_PER_STEP = 1 << 18

# Relative tolerance for floating-point error in triangle inequality bounds.
ROUNDING_TOLERANCE = 1e-9

# Distances are quantized before comparison so that floating-point error cannot decide which neighbour is nearer.
STEPS_PER_UNIT = 1e9
TIE_MARGIN = 2 / STEPS_PER_UNIT


class BoundingBalls(NamedTuple):
    """One or more bounding balls, each with a ``centre``, a radius (``extent``) and a bounding box."""

    centre: np.ndarray
    extent: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> BoundingBalls:
        """Compute a bounding ball for the given vectors."""
        centre = vectors.mean(axis=0)
        return cls(
            centre,
            euclidean_norms(vectors - centre).max(),
            vectors.min(axis=0),
            vectors.max(axis=0),
        )

    def bounds(self, other: BoundingBalls) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance between a row in these balls and a row in ``other``."""
        centre_dist = euclidean_norms(self.centre - other.centre)
        extent_sum = self.extent + other.extent
        min_box_dist = euclidean_norms(
            np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        )
        max_box_dist = euclidean_norms(
            np.maximum(self.high - other.low, other.high - self.low)
        )
        tol = ROUNDING_TOLERANCE * (centre_dist + extent_sum)
        return np.fmax(min_box_dist, centre_dist - extent_sum - tol), np.fmin(
            max_box_dist, centre_dist + extent_sum + tol
        )


def euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, summing features sequentially so that rounding matches Spark's."""
    return np.sqrt(np.cumsum(vectors * vectors, axis=-1)[..., -1])


def estimate_squared_distances(
    vectors: np.ndarray, other: np.ndarray, radius: float
) -> tuple[np.ndarray, float]:
    """Return pairwise squared distances from a matrix product, and an error bound for pairs within ``radius``."""
    left = vectors - vectors[0]
    right = other - vectors[0]
    left_norms = np.einsum("ij,ij->i", left, left)
    right_norms = np.einsum("ij,ij->i", right, right)
    left = np.column_stack([-2 * left, left_norms, np.ones(len(vectors))])
    sq_dists = left @ np.column_stack([right, np.ones(len(other)), right_norms]).T
    return sq_dists, (vectors.shape[1] + 8) * 1e-15 * (
        left_norms.max() + right_norms.max() + radius**2
    )


def within_radius_masks(
    vectors: np.ndarray,
    other: np.ndarray,
    radii: Sequence[float],
    eligible: np.ndarray | np.bool_ = np.True_,
) -> Iterator[np.ndarray]:
    """Yield a mask of the eligible pairs within each radius.

    Distances are estimated with a matrix product. Pairs within its error bound of the radius are recomputed directly.
    """
    sq_dists, error_bound = estimate_squared_distances(vectors, other, radii[-1])
    for radius in radii:
        is_neighbour = sq_dists < radius**2 - error_bound
        is_resolved = sq_dists > radius**2 + error_bound
        if eligible.ndim:
            is_neighbour &= eligible
            is_resolved |= ~eligible
        if not (is_resolved := is_resolved | is_neighbour).all():
            row_idx, col_idx = np.nonzero(~is_resolved)
            is_neighbour[row_idx, col_idx] = (
                euclidean_norms(vectors[row_idx] - other[col_idx]) < radius
            )
        yield is_neighbour


def ball_distance_bounds(
    rows: pa.Table, balls: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lower and upper distance bounds from every row to each ball's members, or nothing if there are no rows."""
    if rows.num_rows and balls.num_rows:
        x = as_matrix(rows["x"])
        extent = balls["extent"].to_numpy()
        centre, low, high = (
            as_matrix(balls[name]) for name in ("centre", "low", "high")
        )
        for ball in zip(centre, extent, low, high):
            with np.errstate(over="ignore", invalid="ignore"):
                bounds = BoundingBalls(x, 0.0, x, x).bounds(BoundingBalls(*ball))
            yield bounds


def classify_row_ball_pairs(
    radii: Sequence[float], mode: str, rows: pa.Table, balls: pa.Table
) -> pa.Table:
    """Return the candidate (row, ball) pairs for the given mode.

    ``ring`` is the index of the smallest radius that contains the whole ball, or null if the bounds are inconclusive.
    """
    candidates, rings = [], []
    for first_id, last_id, bounds in zip(
        balls["first"], balls["last"], ball_distance_bounds(rows, balls)
    ):
        min_ring, max_ring = np.searchsorted(radii, bounds, "right")
        is_candidate = max_ring == len(radii) if mode == GAPS else min_ring < len(radii)
        if mode == LINKS and first_id == last_id:
            is_candidate &= pc.not_equal(rows["id"], first_id).to_numpy()
        candidates.append(np.flatnonzero(is_candidate))
        rings.append(
            np.where((min_ring == max_ring) & (max_ring < len(radii)), min_ring, -1)[
                is_candidate
            ]
        )
    return group_candidates_by_ball(
        rows, balls, candidates, rings, all_vectors=mode == SHORTLIST
    )


def group_candidates_by_ball(
    rows: pa.Table,
    balls: pa.Table,
    candidates: Sequence[np.ndarray],
    rings: Sequence[np.ndarray],
    keep: Sequence[str] = (),
    all_vectors: bool = False,
) -> pa.Table:
    """Build a table that pairs each ball with its candidate rows and their ``ring``.

    The vector ``x`` is included only for unresolved pairs (-1 in ``rings``), unless ``all_vectors`` is set.
    """
    row_idx, ring = (
        np.concatenate([np.empty(0, np.int64), *parts]) for parts in (candidates, rings)
    )
    ball_idx = np.repeat(
        np.arange(len(candidates)), np.array(list(map(len, candidates)), np.intp)
    )
    vectors = rows["x"].cast(pa.list_(pa.float64()))
    vector_idx = row_idx if all_vectors else pa.array(row_idx, mask=ring >= 0)
    return pa.table(
        {name: balls[name].take(ball_idx) for name in ("ball", "first", "size")}
        | {name: rows[name].take(row_idx) for name in ("is_query", "id", "draw")}
        | {"ring": pa.array(ring, mask=ring < 0), "x": vectors.take(vector_idx)}
        | {name: rows[name].take(row_idx) for name in keep}
    )


def compare_tiles(
    radii: Sequence[float], mode: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``id`` with its local component root (``other``) and the number of references within each radius.

    The input must be sorted by ``tile``.
    """
    for block in rebatch_by_key(batches, "tile"):
        acc = _NeighbourAccumulator(block, np.array(radii), mode)
        with np.errstate(over="ignore", invalid="ignore"):
            for rows, columns in acc.undecided():
                acc.record(rows, columns)
            acc.finish_shortlist()
        counts = {f"within_{ring}": column for ring, column in enumerate(acc.counts.T)}
        result = pa.record_batch(
            {"id": acc.ids, "other": acc.ids.take(acc.root), **counts}
        )
        if mode == SHORTLIST:
            vectors = block["x"].combine_chunks().cast(pa.list_(pa.float64()))
            result = result.append_column(
                "x",
                vectors.take(pa.array(np.arange(len(vectors)), mask=~acc.shortlisted)),
            )
        yield result.filter(
            acc.counts.any(axis=1) | (acc.root != acc.first_with_id) | acc.shortlisted
        )


def find_non_neighbour_pairs(
    radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of query ``src`` and reference ``dst`` in the same tile that are not within ``radius``.

    Only pairs with ``src < dst`` are returned. The input must be sorted by ``tile``.
    """
    for block in rebatch_by_key(batches, "tile"):
        acc = _NeighbourAccumulator(block, np.array([radius]), GAPS)
        with np.errstate(over="ignore", invalid="ignore"):
            for rows, columns in acc.undecided():
                row_idx, col_idx = np.nonzero(
                    ~next(acc.near(rows, columns)) & acc.share_tile(rows, columns)
                )
                pairs = pa.record_batch(
                    {
                        "src": acc.ids.take(rows[row_idx]),
                        "dst": acc.ids.take(columns[col_idx]),
                    }
                )
                yield pairs.filter(pc.less(*pairs.columns))


class TileBlock(ABC):
    """A block of complete tiles, processed in chunks of bounded size."""

    def __init__(self, block: pa.Table):
        self.ids = block["id"].combine_chunks()
        self.x = as_matrix(block["x"])
        self.tile = block["tile"].to_numpy()
        self.is_query = block["is_query"].to_numpy()

    def undecided(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and reference indices to compare pairwise, batching small tiles and splitting large ones."""
        tile_starts = np.flatnonzero(np.append(True, self.tile[1:] != self.tile[:-1]))
        is_large = np.diff(tile_starts, append=len(self.tile)) > 2 * ROWS_PER_LEAF
        new_chunk = is_large | (
            np.diff(tile_starts // (2 * ROWS_PER_LEAF), prepend=-1) > 0
        )
        for rows, large in zip(
            np.split(np.arange(len(self.tile)), tile_starts[new_chunk][1:]),
            is_large[new_chunk],
        ):
            queries = rows[self.is_query[rows]]
            references = rows[~self.is_query[rows]]
            if len(queries) and len(references):
                yield from (
                    self._compare_balls(queries, references)
                    if large
                    else [(queries, references)]
                )

    def share_tile(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray | np.bool_:
        """Return a mask of the pairs that belong to the same tile, or a scalar True if they all do."""
        tiles = {*self.tile[rows[[0, -1]]], *self.tile[columns[[0, -1]]]}
        return (
            self.tile[rows, None] == self.tile[columns] if len(tiles) > 1 else np.True_
        )

    def _leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split rows into leaves by repeatedly bisecting the widest dimension. Equal values on it stay together."""
        stack = [rows]
        while stack:
            rows = stack.pop()
            if len(rows) > ROWS_PER_LEAF:
                low = self.x[rows].min(axis=0)
                high = self.x[rows].max(axis=0)
                axis = np.argmax(high - low)
                is_left = self.x[rows, axis] <= low[axis] / 2 + high[axis] / 2
                if is_left.any() and not is_left.all():
                    stack += rows[~is_left], rows[is_left]
                    continue
            yield rows

    @abstractmethod
    def _compare_balls(
        self, queries: np.ndarray, references: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (queries, references) chunks of a large tile that bounding balls alone cannot resolve."""


class _NeighbourAccumulator(TileBlock):
    """Accumulates neighbour counts per row and radius, and a union-find forest of the edges found so far."""

    def __init__(self, block: pa.Table, radii: np.ndarray, mode: str):
        super().__init__(block)
        self.radii, self.goal = radii, mode
        id_codes = self.ids.dictionary_encode().indices.to_numpy()
        self.root = self.first_with_id = np.unique(id_codes, return_index=True)[1][
            id_codes
        ]
        self.counts = np.zeros((len(self.x), len(radii)), np.int64)
        self.shortlisted, self.reach = np.zeros(len(self.x), bool), np.full(
            len(self.x), np.inf
        )
        self.contests = []

    def near(self, rows: np.ndarray, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask of the same-tile neighbour pairs for each radius."""
        return within_radius_masks(
            self.x[rows], self.x[columns], self.radii, self.share_tile(rows, columns)
        )

    def record(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Update the neighbour counts and merge the components of neighbouring rows."""
        for ring, adjacency in enumerate(self.near(rows, columns)):
            if self.goal in (COUNTS, SHORTLIST):
                self.counts[rows, ring] += np.bitwise_count(
                    np.packbits(adjacency, axis=1)
                ).sum(axis=1, dtype=np.int64)
        if self.goal == SHORTLIST and adjacency.any():
            self.contests.append(
                self._contenders(
                    rows[adjacency.any(axis=1)], columns[adjacency.any(axis=0)]
                )
            )
        self._link(rows, columns, adjacency)

    def finish_shortlist(self) -> None:
        """Shortlist the references that are still nearest-neighbour candidates after all chunks are processed."""
        for rows, columns in self.contests:
            if len(rows):
                self.shortlisted[self._contenders(rows, columns)[1]] = True

    def _compare_balls(
        self, queries: np.ndarray, references: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        leaves = list(self._leaves(references))
        balls = BoundingBalls(
            *map(
                np.array, zip(*(BoundingBalls.around(self.x[leaf]) for leaf in leaves))
            )
        )
        references = np.concatenate(leaves)
        sizes = np.array(list(map(len, leaves)))
        for leaf in self._leaves(queries):
            min_ring, max_ring = np.searchsorted(
                self.radii, balls.bounds(BoundingBalls.around(self.x[leaf])), "right"
            )
            contained = (min_ring == max_ring) & (max_ring < len(self.radii))
            if contained.any() and self.goal != GAPS:
                self.counts[leaf] += sizes[contained] @ (
                    max_ring[contained, None] <= np.arange(len(self.radii))
                )
                connected = np.append(leaf, references[np.repeat(contained, sizes)])
                self._unite(connected, np.full_like(connected, leaf[0]))
                if self.goal == SHORTLIST:
                    self.shortlisted[connected[len(leaf) :]] = True
            unresolved = references[
                np.repeat(
                    ~contained if self.goal == GAPS else min_ring != max_ring, sizes
                )
            ]
            if self.goal == LINKS:
                unresolved = unresolved[self._may_join(leaf, unresolved)]
            chunk_size = PAIRS_PER_STEP // len(leaf) + 1
            yield from (
                (leaf, unresolved[i : i + chunk_size])
                for i in range(0, len(unresolved), chunk_size)
            )

    def _contenders(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and references of the current nearest-neighbour candidate pairs.

        Ties and estimates that overflow are retained. A query's ``reach`` is an upper bound on the distance to its
        nearest reference, and is shared by its replicas in other tiles.
        """
        sq_dists, error_bound = estimate_squared_distances(
            self.x[rows], self.x[columns], self.radii[-1]
        )
        queries = self.first_with_id[rows]
        np.fmin.at(
            self.reach,
            queries,
            np.sqrt(sq_dists.min(axis=1) + error_bound) + TIE_MARGIN,
        )
        is_candidate = ~(sq_dists > self.reach[queries, None] ** 2 + error_bound)
        return rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)]

    def _link(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union each row and column with one neighbour in another component, until no edge spans two components."""
        while (is_mergeable := self._may_join(rows, columns)).any():
            columns = columns[is_mergeable]
            adjacency = adjacency[:, is_mergeable]
            adjacency &= self.root[rows, None] != self.root[columns]
            if not (col_has_edge := adjacency.any(axis=0)).any():
                return
            columns, adjacency, row_has_edge = (
                columns[col_has_edge],
                adjacency[:, col_has_edge],
                adjacency.any(axis=1),
            )
            neighbours = np.append(
                rows[adjacency.argmax(axis=0)],
                columns[adjacency.argmax(axis=1)[row_has_edge]],
            )
            self._unite(np.append(columns, rows[row_has_edge]), neighbours)

    def _may_join(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        roots = self.root[rows]
        return (self.root[columns] != roots[0]) | (roots != roots[0]).any()

    def _unite(self, nodes: np.ndarray, other: np.ndarray) -> None:
        if (roots_differ := self.root[nodes] != self.root[other]).any():
            roots, endpoints = np.unique(
                self.root[[nodes[roots_differ], other[roots_differ]]],
                return_inverse=True,
            )
            root_map = np.arange(len(self.root))
            root_map[roots] = roots[
                local_connected_components(len(roots), *endpoints.reshape(2, -1))
            ]
            self.root = root_map[self.root]
