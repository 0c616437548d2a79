"""Distance-based similarity joins: find all row pairs within a Euclidean radius using an equi-join on grid cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint_with_count, fits_broadcast
from tabweave.functions.batches import as_matrix
from tabweave.functions.columns import (
    KEY,
    TARGET,
    all_finite,
    double_sql,
    double_array_sql,
    resolve_feature_columns,
    select_columns,
    quoted,
)
from tabweave.functions.hashing import uniform
from tabweave.operators.grid import Grid, choose_grid

MIN_SIMILARITY = 0.5

GRID_SAMPLE_ROWS = 3000

# Cells with more rows than this are salted into tiles, which limits each comparison to about this many rows per side.
MAX_TILE_ROWS = 2000
SAMPLED_ROWS_PER_TILE = 100

_SIDES = ("src", "dst")


@dataclass(frozen=True)
class Points:
    """Rows with a unique key and finite features, checkpointed because the joins read them more than once."""

    rows: DataFrame
    num_rows: int
    features: Sequence[str]
    key: str = KEY

    @classmethod
    def of(
        cls, table: DataFrame, features: Sequence[str] | None = None, key: str = KEY
    ) -> Points:
        """Build points from the rows whose features are all finite, deduplicated by key."""
        features = resolve_feature_columns(table, features, exclude=(key, TARGET))
        return cls.store(select_valid_rows(table, features, key), features, key)

    @classmethod
    def store(cls, rows: DataFrame, features: Sequence[str], key: str = KEY) -> Points:
        """Checkpoint rows that are already known to have unique keys and finite features."""
        return cls(*checkpoint_with_count(rows), features, key)

    @cached_property
    def sample(self) -> np.ndarray:
        """The result of ``sample_for_grid``, cached for reuse by every grid fitted to these points."""
        return sample_for_grid(self)

    def distinct(self) -> Points:
        """Deduplicate by feature vector, keeping the smallest key and the row count as ``copies``.

        This avoids generating a quadratic number of pairs among identical rows.
        """
        grouped = self.rows.groupBy(*map(quoted, self.features))
        deduplicated = grouped.agg(
            F.min(self.key).alias(self.key), F.count("*").alias("copies")
        )
        return Points.store(deduplicated, self.features, self.key)

    def without(self, keys: DataFrame, num_keys: int) -> Points:
        """Return the points whose key is not in ``keys``."""
        if not num_keys:
            return self
        remaining = self.rows.join(
            broadcast_if_small(keys, num_keys), self.key, "left_anti"
        )
        return Points.store(
            select_columns(remaining, self.rows.columns), self.features, self.key
        )


def select_valid_rows(
    table: DataFrame, columns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Return the rows that are finite in all the given columns, deduplicated by key."""
    return table.filter(all_finite(columns)).dropDuplicates([key])


def similarity_to_radius(min_similarity: float) -> float:
    """Return the distance below which the similarity ``1 / (1 + distance)`` exceeds ``min_similarity``."""
    if not 0 < min_similarity < 1:
        raise ValueError(
            f"The least similarity must lie strictly between 0 and 1, not {min_similarity}."
        )
    return 1 / min_similarity - 1


def similarity_to_exact_radius(min_similarity: float) -> float:
    """Bisect for the smallest distance whose double-precision similarity does not exceed ``min_similarity``."""
    low = 0.0
    high = 2 * similarity_to_radius(min_similarity) + 1
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if 1 / (1 + mid) > min_similarity else (low, mid)
    return high


def similarity() -> Column:
    """Return the similarity of a pair, ``1 / (1 + distance)``."""
    return 1 / (1 + F.col("distance"))


def find_close_pairs(
    points: Points, radius: float, by: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of points closer than ``radius`` once, as ``src`` (the smaller key), ``dst`` and ``distance``.

    Args:
        points: The points to self-join.
        radius: Exclusive upper bound on the unscaled Euclidean distance.
        by: Grouping columns that must match for both points; included in the result.
        carry: Pass-through columns to return for both points, as ``src_<name>`` and ``dst_<name>``.
    """
    grid = fit_grid(points, radius)
    joined = _self_join(
        *(_assign_cells(points, grid, side, by, carry) for side in _SIDES),
        points.num_rows,
    )
    same_group = [f"{quoted('src_' + name)} <=> {quoted('dst_' + name)}" for name in by]
    return _filter_close_pairs(
        joined.filter(" AND ".join(["src < dst", *same_group])),
        radius,
        len(points.features),
    ).selectExpr(
        *(f"{quoted('src_' + name)} AS {quoted(name)}" for name in by),
        *_SIDES,
        "distance",
        *(quoted(f"{side}_{name}") for side in _SIDES for name in carry),
    )


def self_join_within_cells(assigned_points: Points, radius: float) -> DataFrame:
    """Like ``find_close_pairs``, for rows that already have the ``_cell`` and ``_spilled`` columns from a grid."""
    sides = (
        assigned_points.rows.selectExpr(
            *_alias_side_columns(side, assigned_points.key, assigned_points.features),
            "_cell",
            f"_spilled {side}_spilled",
        )
        for side in _SIDES
    )
    joined = _self_join(*sides, assigned_points.num_rows).filter("src < dst")
    return _filter_close_pairs(joined, radius, len(assigned_points.features)).select(
        *_SIDES, "distance"
    )


def find_close_pairs_between(
    left: Points, right: Points, radius: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs of a left (``src``) and a right (``dst``) point closer than ``radius``, with their ``distance``.

    ``carry`` lists right-side columns to return as ``dst_<name>``. If the left side is small, as a batch of new rows
    usually is, it is broadcast, and the right side is shuffled only when there are skewed cells.
    """
    grid = fit_grid(right, radius)
    joined = _join_sides(
        _assign_cells(left, grid, "src"), _assign_cells(right, grid, "dst", carry=carry)
    )
    carry_columns = (quoted(f"dst_{name}") for name in carry)
    return _filter_close_pairs(joined, radius, len(left.features)).select(
        *_SIDES, "distance", *carry_columns
    )


def join_within_cells(
    left: DataFrame, right: DataFrame, features: Sequence[str], key: str, radius: float
) -> DataFrame:
    """Like ``find_close_pairs_between``, for rows already assigned a ``_cell``; compares only within each cell."""
    src, dst = (
        rows.selectExpr(
            *_alias_side_columns(side, key, features), "_cell", f"0 AS {side}_spilled"
        )
        for side, rows in zip(_SIDES, (left, right))
    )
    return _filter_close_pairs(_join_sides(src, dst), radius, len(features)).select(
        *_SIDES, "distance"
    )


def fit_grid(points: Points, radius: float) -> Grid:
    """Fit the grid to a sample of bounded size."""
    return choose_grid(points.sample, points.num_rows, radius)


def sample_for_grid(points: Points) -> np.ndarray:
    """Collect the feature vectors of about ``GRID_SAMPLE_ROWS`` sampled points."""
    sampled_rows = points.rows.filter(
        uniform(points.key) * points.num_rows < GRID_SAMPLE_ROWS
    )
    sample = sampled_rows.selectExpr(double_array_sql(points.features)).toArrow()
    return (
        as_matrix(sample[0]) if sample.num_rows else np.empty((0, len(points.features)))
    )


def _assign_cells(
    points: Points,
    grid: Grid,
    side: str,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign grid cells to one join side. The key is aliased to ``side``, which prefixes all others but ``_cell``."""
    carry_exprs = (
        f"{quoted(name)} AS {quoted(f'{side}_{name}')}" for name in (*by, *carry)
    )
    rows = points.rows.selectExpr(
        *_alias_side_columns(side, points.key, points.features), *carry_exprs
    )
    coordinates = [f"{side}_x{index}" for index in range(len(points.features))]
    cells = grid.assign(rows, coordinates, [f"{side}_{name}" for name in by])
    return cells.withColumnRenamed("_spilled", f"{side}_spilled")


def _alias_side_columns(side: str, key: str, features: Sequence[str]) -> list[str]:
    return [
        f"{quoted(key)} AS {side}",
        *(
            f"{double_sql(name)} AS {side}_x{index}"
            for index, name in enumerate(features)
        ),
    ]


def _self_join(src: DataFrame, dst: DataFrame, num_rows: int) -> DataFrame:
    salt_counts = _estimate_salts_per_cell(src, "src").withColumn(
        "dst_stripes", F.col("src_stripes")
    )
    return (
        _salted_join(src, dst, *_find_skewed_cells(salt_counts))
        if num_rows > MAX_TILE_ROWS
        else src.join(dst, "_cell")
    )


def _join_sides(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Join on ``_cell``. A small ``src`` is broadcast, but cells that are skewed on either side are always salted."""
    src, num_src = checkpoint_with_count(src)
    if is_small := fits_broadcast(src, num_src):
        dst = dst.join(F.broadcast(src.select("_cell")), "_cell", "left_semi")
    skewed_cells, num_skewed = _find_skewed_cells(
        _estimate_salts_per_cell(src, "src").join(
            _estimate_salts_per_cell(dst, "dst"), "_cell", "full"
        )
    )
    if is_small and not num_skewed:
        return dst.join(F.broadcast(src), "_cell")
    return _salted_join(src, dst, skewed_cells, num_skewed)


def _find_skewed_cells(salt_counts: DataFrame) -> tuple[DataFrame, int]:
    return checkpoint_with_count(
        salt_counts.filter("src_stripes > 1 OR dst_stripes > 1")
    )


def _estimate_salts_per_cell(cells: DataFrame, side: str) -> DataFrame:
    """Estimate the number of salt buckets per cell from a sample. The estimate only affects performance."""
    fraction = min(1.0, SAMPLED_ROWS_PER_TILE / MAX_TILE_ROWS)
    grouped_sample = cells.filter(uniform(side) < fraction).groupBy("_cell")
    return grouped_sample.agg(
        F.ceil(F.count("*") / (fraction * MAX_TILE_ROWS)).alias(f"{side}_stripes")
    )


def _salted_join(
    src: DataFrame, dst: DataFrame, skewed_cells: DataFrame, num_skewed: int
) -> DataFrame:
    """Join on ``_cell``, salting both sides of skewed cells. Each pair of salt buckets (stripes) forms one tile."""
    if not num_skewed:
        return src.join(dst.hint("merge"), "_cell")

    join_keys = ["_cell", "src_stripe", "dst_stripe"]
    # Tiles are small in bytes but expensive to compute, so their partitions must not be coalesced by size.
    num_partitions = int(src.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(broadcast_if_small(skewed_cells, num_skewed), "_cell", "left")
            .selectExpr(
                *map(quoted, rows.columns),
                f"pmod(xxhash64({side}), coalesce({side}_stripes, 1)) AS {side}_stripe",
                f"explode(sequence(0L, coalesce({other_side}_stripes, 1) - 1)) AS {other_side}_stripe",
            )
            .repartition(num_partitions, *join_keys)
        )

    return add_salt(src, "src", "dst").join(
        add_salt(dst, "dst", "src").hint("merge"), join_keys
    )


def _filter_close_pairs(
    joined: DataFrame, radius: float, num_features: int
) -> DataFrame:
    """Keep the pairs closer than ``radius``, deduplicating pairs that share more than one cell."""
    diffs = (f"(src_x{index} - dst_x{index})" for index in range(num_features))
    return (
        joined.filter("(src_spilled & dst_spilled) = 0")
        .withColumn(
            "distance",
            F.expr(f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"),
        )
        .filter(F.col("distance") < radius)
    )
