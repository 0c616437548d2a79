"""Grid partitioning that restricts a distance join to nearby rows.

A subset of the features is bucketed into cells several radii wide. Each row is assigned to its home cell and
replicated to the next cell along every axis where it is within one radius of the upper boundary, so two close rows
always share a cell. The choice of axes and width affects only the cost of the join, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabweave.functions.columns import double_literal_sql, quoted
from tabweave.functions.hashing import SEED

WIDTHS_IN_RADII = (2, 4, 8, 16, 32)
MAX_AXES = 20

# Approximate cost of shuffling and sorting one extra copy of a row, measured in distance comparisons.
COPY_COST = 30

# Below this many same-cell pairs, the sample is too small to measure the selectivity of another axis. Its standalone
# selectivity is used instead, damped by the exponent below because it may be correlated with the earlier axes.
MIN_MEASURED_PAIRS = 10
UNMEASURED_GAIN_FACTOR = 0.75

CURVE_BITS = 62

CellIdBuilder = Callable[[Sequence[str]], str]


def hashed(indexes: Sequence[str]) -> str:
    """Return SQL that hashes the cell indexes into an evenly distributed cell id."""
    return f"xxhash64({', '.join(indexes)})"


def on_curve(indexes: Sequence[str]) -> str:
    """Return SQL for a cell's position on the Z-order curve, which mostly preserves locality.

    Indexes wrap around, which only causes collisions between distant cells. Index 0 is offset to a third of the way
    along each axis, away from the curve's largest discontinuities.
    """
    bits = CURVE_BITS // len(indexes)
    shifted = [
        f"((({index}) & {(1 << bits) - 1}L) + {(1 << bits) // 3}L)" for index in indexes
    ]
    return " | ".join(
        f"shiftleft(shiftright({index}, {bit}) & 1, {(bit + 1) * len(indexes) - 1 - axis})"
        for axis, index in enumerate(shifted)
        for bit in range(bits)
    )


@dataclass(frozen=True)
class Grid:
    """Cells of equal ``width`` on feature indexes ``axes``. Rows within ``reach`` of the next cell are replicated."""

    axes: tuple[int, ...]
    width: float
    reach: float

    def assign(
        self,
        points: DataFrame,
        coordinates: Sequence[str],
        by: Sequence[str] = (),
        name: CellIdBuilder = hashed,
    ) -> DataFrame:
        """Return one row per point and cell, with ``_cell`` and ``_spilled``, a bitmask of the axes it was copied along.

        Among the cells that two points share, there is exactly one where their bitmasks do not overlap.
        """
        index = partial(self._index, coordinates)
        reach = self._safe_reach
        near_border = " + ".join(
            f"IF({index(axis, reach)} > {index(axis, 0)}, {1 << bit}, 0)"
            for bit, axis in enumerate(self.axes)
        )
        # Map the bits of the copy number onto the axes where the point is near a cell boundary.
        spilled = " + ".join(
            f"(_near_border & shiftleft(shiftright(_copy, bit_count(_near_border & {(1 << bit) - 1})) & 1, {bit}))"
            for bit in range(len(self.axes))
        )
        cell = [
            f"{index(axis, 0)} + (shiftright(_spilled, {bit}) & 1)"
            for bit, axis in enumerate(self.axes)
        ]
        return (
            points.selectExpr("*", f"{near_border} AS _near_border")
            .selectExpr(
                "*",
                "explode(sequence(0, shiftleft(1, bit_count(_near_border)) - 1)) AS _copy",
            )
            .selectExpr(*map(quoted, points.columns), f"{spilled} AS _spilled")
            .selectExpr("*", f"{name([*map(quoted, by), *cell])} AS _cell")
        )

    def home(
        self,
        points: DataFrame,
        coordinates: Sequence[str],
        name: CellIdBuilder = hashed,
    ) -> DataFrame:
        """Give each point a single ``_cell``, to which ``assign`` maps every point less than half the reach away."""
        cell = [
            self._index(coordinates, axis, self._safe_reach / 2) for axis in self.axes
        ]
        return points.selectExpr("*", f"{name(cell)} AS _cell")

    @property
    def _safe_reach(self) -> float:
        return self.reach * (1 + 1e-9)

    def _index(self, coordinates: Sequence[str], axis: int, offset: float) -> str:
        position = f"({coordinates[axis]} + {double_literal_sql(offset)}) / {double_literal_sql(self.width)}"
        return f"floor({position} + {double_literal_sql(generate_border_offsets(len(coordinates))[axis])})"


def choose_grid(sample: np.ndarray, num_rows: int, radius: float) -> Grid:
    """Return the grid with the lowest estimated join cost for ``num_rows`` rows distributed like the sample."""
    sample = np.unique(sample, axis=0)
    best_grid = Grid((0,), WIDTHS_IN_RADII[-1] * radius, radius)
    lowest_cost = math.inf
    if len(sample) < 2:
        return best_grid
    for width in (radii * radius for radii in reversed(WIDTHS_IN_RADII)):
        for axes, selectivity in _iter_refinements(sample, width):
            replication_factor = (1 + radius / width) ** len(axes)
            cost = replication_factor * (
                COPY_COST + replication_factor * num_rows * selectivity
            )
            if cost < lowest_cost:
                best_grid = Grid(axes, width, radius)
                lowest_cost = cost
            if replication_factor * COPY_COST > lowest_cost:
                break
    return best_grid


def _iter_refinements(
    sample: np.ndarray, width: float
) -> Iterator[tuple[tuple[int, ...], float]]:
    """Greedily add the most selective axis, yielding the axes so far and the fraction of pairs that share a cell."""
    size, num_features = sample.shape
    total_pairs = size * (size - 1) / 2
    indexes = np.floor(sample / width + generate_border_offsets(num_features))
    unused = {
        axis: np.unique(indexes[:, axis], return_inverse=True)[1]
        for axis in range(num_features)
    }
    axis_selectivity = {
        axis: max(_count_same_cell_pairs(codes), 1) / total_pairs
        for axis, codes in unused.items()
    }
    axes, cells, selectivity = (), np.zeros(size, dtype=np.int64), 1.0

    def estimate_selectivity(axis: int) -> float:
        pairs = (
            _count_same_cell_pairs(cells * size + unused[axis])
            if selectivity * total_pairs >= MIN_MEASURED_PAIRS
            else 0
        )
        if pairs >= MIN_MEASURED_PAIRS:
            return pairs / total_pairs
        return min(
            selectivity * axis_selectivity[axis] ** UNMEASURED_GAIN_FACTOR,
            (MIN_MEASURED_PAIRS - 1) / total_pairs,
        )

    while unused and len(axes) < MAX_AXES:
        selectivity, best_axis = min(
            (estimate_selectivity(axis), axis) for axis in unused
        )
        axes, cells = (*axes, best_axis), np.unique(
            cells * size + unused.pop(best_axis), return_inverse=True
        )[1]
        yield axes, selectivity


def _count_same_cell_pairs(cells: np.ndarray) -> int:
    sizes = np.unique(cells, return_counts=True)[1]
    return int((sizes * (sizes - 1)).sum() // 2)


def generate_border_offsets(num_features: int) -> np.ndarray:
    """Return a seeded random offset per feature, so common values such as 0 do not fall on cell boundaries."""
    return np.random.default_rng(SEED).random(num_features)
