"""Approximate distance join using multi-probe locality-sensitive hashing (LSH) of random projections.

Rows are hashed by their grid cell along random orthogonal directions (Datar et al., *Locality-Sensitive Hashing Scheme
Based on p-Stable Distributions*, 2004). With d features, two close rows differ along such a direction by only about
``radius / sqrt(d)``, regardless of their orientation. A row therefore probes an adjacent bucket only if it is about that
close to the boundary, and a single hash table is enough (Lv et al., *Multi-Probe LSH*, 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabweave.functions.batches import as_matrix
from tabweave.functions.columns import double_array_sql, quoted
from tabweave.functions.hashing import SEED
from tabweave.operators.grid import MAX_AXES, generate_border_offsets, choose_grid
from tabweave.operators.similarity import (
    Points,
    self_join_within_cells,
    sample_for_grid,
)

# Buckets above this fraction of the rows are treated as heavy, since the pairs across a boundary would all be missed together.
HEAVY_SHARE = 0.01


def find_approximate_pairs(
    points: Points, radius: float, max_miss: float = 0.01
) -> DataFrame:
    """Approximate ``find_close_pairs``, missing each pair with a probability of at most ``max_miss``.

    Closer pairs are less likely to be missed. The result has no false positives or duplicates, and pairs of identical
    rows or of rows in heavy buckets are always found.
    """
    buckets = LshBuckets.fit(sample_for_grid(points), points.num_rows, radius, max_miss)
    rows = points.rows.selectExpr(
        f"{quoted(points.key)} AS id", f"{double_array_sql(points.features)} AS x"
    )
    features = [f"x{axis}" for axis in range(len(points.features))]
    schema_ddl = ", ".join(
        [rows.select("id").schema.toDDL(), *(f"{name} double" for name in features)]
    )
    probes = rows.mapInArrow(
        buckets.probe, f"{schema_ddl}, _cell bigint, _spilled bigint"
    )
    return self_join_within_cells(Points.store(probes, features, "id"), radius)


@dataclass(frozen=True)
class LshBuckets:
    """LSH buckets defined by grid cells along ``directions``, which are scaled so that each cell has width 1.

    A row also probes the next cell if it is within ``reach`` of the boundary. Rows in ``heavy`` buckets use the full
    ``radius`` instead.
    """

    directions: np.ndarray
    reach: float
    radius: float
    heavy: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_rows: int, radius: float, max_miss: float
    ) -> LshBuckets:
        """Choose the lowest-cost buckets for the sample and the smallest probe reach that satisfies ``max_miss``."""
        if not 0 < max_miss < 1:
            raise ValueError(
                f"The chance of a miss must lie strictly between 0 and 1, not {max_miss}."
            )
        num_features = sample.shape[1]
        directions = np.linalg.qr(
            np.random.default_rng(SEED).normal(size=(num_features, MAX_AXES))
        )[0]
        with np.errstate(over="ignore", invalid="ignore"):
            grid = choose_grid(sample @ directions, num_rows, radius / 2)
        sigma = radius / math.sqrt(num_features)

        def estimate_miss_probability(reach: float) -> float:
            """Estimate the probability that, on any axis, a boundary splits a pair beyond the probe reach.

            The projected difference between the two rows is modelled as normally distributed.
            """
            z = reach / sigma
            expected_excess = math.sqrt(2 / math.pi) * math.exp(
                -z * z / 2
            ) - z * math.erfc(z / math.sqrt(2))
            return len(grid.axes) * sigma * expected_excess / grid.width

        reach = next(
            (
                reach
                for reach in np.linspace(0, radius, 100)
                if estimate_miss_probability(reach) <= max_miss
            ),
            radius,
        )
        base_lsh = cls(
            directions[:, grid.axes] / grid.width,
            reach / grid.width,
            radius / grid.width,
            np.empty(0, int),
        )
        buckets, sizes = np.unique(base_lsh._locate(sample)[0], return_counts=True)
        return replace(base_lsh, heavy=buckets[sizes > HEAVY_SHARE * len(sample)])

    def probe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row to every bucket it probes, adding ``_cell`` and ``_spilled`` as in ``Grid.assign``."""
        for batch in batches:
            x = as_matrix(batch["x"])
            cell, boundary_distance = self._locate(x)
            near_boundary = (
                boundary_distance
                <= np.where(np.isin(cell, self.heavy), self.radius, self.reach)[:, None]
            )
            row_idx, spill_mask = np.arange(len(x)), np.zeros(len(x), np.int64)
            for axis, step in enumerate(self._steps):
                needs_probe = near_boundary[row_idx, axis]
                row_idx, cell = np.append(row_idx, row_idx[needs_probe]), np.append(
                    cell, cell[needs_probe] + step
                )
                spill_mask = np.append(spill_mask, spill_mask[needs_probe] | 1 << axis)
            features = {f"x{axis}": values[row_idx] for axis, values in enumerate(x.T)}
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_idx),
                    **features,
                    "_cell": cell,
                    "_spilled": spill_mask,
                }
            )

    @property
    def _steps(self) -> np.ndarray:
        """The bucket hash increment for moving one cell along each axis."""
        return (
            np.random.default_rng(SEED).integers(2**63, size=self.directions.shape[1])
            | 1
        )

    def _locate(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bucket hash and its distance to the upper cell boundary on each axis.

        The summation order is fixed so that identical rows get identical floating-point rounding.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            positions = sum(
                map(np.outer, x.T, self.directions),
                generate_border_offsets(self.directions.shape[1]),
            )
            cell_indices = np.floor(positions)
            return cell_indices.astype(np.int64) @ self._steps, 1 - (
                positions - cell_indices
            )
