"""Pearson correlation of all feature pairs in one scan.

Each task uses a matrix product to reduce its rows to one set of moments per pair, and Spark merges these partial
aggregates by pair. Shuffle size therefore depends on the number of columns and tasks, not on the number of rows. For
very wide tables, pairs are split into tiles of two column blocks, so no task holds more than one tile's pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabweave.execution import choose_num_partitions, materialize
from tabweave.functions.batches import (
    VALUES_PER_SMALL_BLOCK,
    as_matrix,
    blocks,
    first_occurrence_indices,
)
from tabweave.functions.columns import (
    double_sql,
    resolve_feature_columns,
    name_array,
    quoted,
)
from tabweave.operators.moments import merge_moments

THRESHOLD = 0.5
STRONG, MODERATE = 0.7, 0.3

COLUMNS_PER_BLOCK = 512
ROWS_PER_CHUNK = 8
MIN_ROWS_PER_TILE_TASK = 20_000
MAX_ROWS_PER_TILE_TASK = 500_000

MOMENT_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, m2_a double, m2_b double, product double"

_MOMENTS = ("n", "mean_a", "mean_b", "m2_a", "m2_b", "product")
_PRODUCTS = {
    "m2_a": ("mean_a", "mean_a"),
    "m2_b": ("mean_b", "mean_b"),
    "product": ("mean_a", "mean_b"),
}
_EPSILON = float(np.finfo(float).eps)

_Pairs = tuple[np.ndarray, np.ndarray]


def compute_correlations(
    table: DataFrame,
    features: Sequence[str] | None = None,
    missing: str = "drop",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Pearson correlation of every feature pair.

    Returns one row per group and pair, with ``feature_a`` (the earlier feature), ``feature_b``, ``correlation`` and
    ``num_rows``. ``correlation`` is null when undefined, i.e. for a constant feature or fewer than two rows.

    Args:
        table: The input DataFrame.
        features: Columns to correlate. Defaults to all numeric columns except ``row_id`` and ``target``.
        missing: How to handle missing values. 'drop' uses only rows whose features are all finite. 'zero' first
            replaces nulls with 0. 'pairwise' uses, for each pair, every row in which both features are finite.
        by: Grouping columns; correlations are computed separately for each group.
    """
    features = [
        name for name in resolve_feature_columns(table, features) if name not in by
    ]
    return correlations_from_moments(
        compute_pair_moments(table, features, missing, by), features, by
    )


def reaches(threshold: float | Column = THRESHOLD) -> Column:
    """Return a predicate matching pairs whose absolute correlation is non-null and at least ``threshold``."""
    return F.abs("correlation") >= threshold


def summarise_correlations(pairs: DataFrame, num_columns: int = 16) -> DataFrame:
    """Aggregate the absolute correlations into one row of summary statistics, all zero if there are no pairs.

    ``correlation_density`` is the pair count divided by the number of possible pairs of ``num_columns`` columns,
    including the label column.
    """
    return pairs.select(F.abs("correlation").alias("r")).selectExpr(
        "coalesce(avg(r), 0D) AS avg_correlation",
        "coalesce(max(r), 0D) AS max_correlation",
        "coalesce(min(r), 0D) AS min_correlation",
        "coalesce(stddev_pop(r), 0D) AS std_correlation",
        f"count_if(r > {STRONG}D) AS num_strong_correlations",
        f"count_if(r > {MODERATE}D AND r <= {STRONG}D) AS num_moderate_correlations",
        f"count(r) / {max(num_columns * (num_columns - 1) // 2, 1)}D AS correlation_density",
    )


def compute_edge_stability(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Aggregate per-dataset correlations by feature pair.

    Returns the number of datasets in which the correlation is defined, the number and share of those in which it
    meets the threshold, and the mean correlation.
    """
    num_linked = F.count_if(reaches(threshold))
    return (
        pairs.filter(F.col("correlation").isNotNull())
        .groupBy("feature_a", "feature_b")
        .agg(
            F.count("*").alias("num_datasets"),
            num_linked.alias("num_linked"),
            (num_linked / F.count("*")).alias("linked_share"),
            F.avg("correlation").alias("avg_correlation"),
        )
    )


def compute_pair_moments(
    table: DataFrame,
    features: Sequence[str],
    missing: str = "drop",
    by: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Compute the mergeable per-pair moments used by ``compute_correlations``.

    Pass a previous result as ``earlier`` to update it incrementally with the table's rows.
    """
    if missing not in ("drop", "zero", "pairwise"):
        raise ValueError(
            f"Unknown treatment of missing values '{missing}'; choose 'drop', 'zero' or 'pairwise'."
        )
    template = "coalesce({}, 0D)" if missing == "zero" else "{}"
    vector_sql = (
        f"array({', '.join(template.format(double_sql(name)) for name in features)})"
    )
    vectors = table.selectExpr(*map(quoted, by), f"{vector_sql} AS _vector")
    pairwise = missing == "pairwise"
    if by:
        # Rebalancing co-locates each small group in one task and splits large ones, whose partials are merged below.
        schema = StructType(
            [*vectors.schema[: len(by)], *StructType.fromDDL(MOMENT_SCHEMA)]
        )
        rebalanced = vectors.hint("rebalance", *by).sortWithinPartitions(*by)
        partials = rebalanced.mapInArrow(
            partial(
                _compute_group_moments, list(by), _build_tiles(len(features)), pairwise
            ),
            schema,
        )
    elif len(features) > COLUMNS_PER_BLOCK:
        partials = _compute_tiled_moments(vectors, len(features), pairwise)
    else:
        partials = vectors.mapInArrow(
            partial(
                _compute_partition_moments, _get_pair_indices(len(features)), pairwise
            ),
            MOMENT_SCHEMA,
        )
    return merge_moments(
        partials if earlier is None else partials.unionByName(earlier),
        [*by, "a", "b"],
        _PRODUCTS,
    )


def correlations_from_moments(
    moments: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Convert the output of ``compute_pair_moments`` to the rows returned by ``compute_correlations``."""
    # Treat a feature as constant if its standard deviation is within the rounding error of its mean.
    has_variance = " AND ".join(
        f"m2_{side} > n * pow(mean_{side} * {_EPSILON}D, 2)" for side in "ab"
    )
    r = "product / (sqrt(m2_a) * sqrt(m2_b))"
    feature_names = name_array(features)
    return moments.select(
        *by,
        feature_names[F.col("a")].alias("feature_a"),
        feature_names[F.col("b")].alias("feature_b"),
        F.expr(
            f"IF({has_variance}, IF(isnan({r}), NULL, greatest(-1D, least(1D, {r}))), NULL) AS correlation"
        ),
        F.col("n").cast("bigint").alias("num_rows"),
    )


def _get_pair_indices(num_columns: int) -> _Pairs:
    return tuple(index.astype(np.int32) for index in np.triu_indices(num_columns, 1))


def _get_column_blocks(num_columns: int) -> list[range]:
    return [
        range(start, min(start + COLUMNS_PER_BLOCK, num_columns))
        for start in range(0, num_columns, COLUMNS_PER_BLOCK)
    ]


def _build_tiles(num_columns: int) -> list[list[range]]:
    """Return one tile for each column block and one for each pair of distinct blocks."""
    return [
        list(dict.fromkeys(block_pair))
        for block_pair in combinations_with_replacement(
            _get_column_blocks(num_columns), 2
        )
    ]


def _get_tile_pairs(tile: list[range]) -> tuple[np.ndarray, _Pairs]:
    """Return the global indices of a tile's columns and the tile-local indices of the pairs assigned only to it."""
    column_indices, (a, b) = np.concatenate(tile, dtype=np.int32), _get_pair_indices(
        sum(map(len, tile))
    )
    pair_mask = (a < len(tile[0])) & (b >= len(column_indices) - len(tile[-1]))
    return column_indices, (a[pair_mask], b[pair_mask])


def _compute_tiled_moments(
    vectors: DataFrame, num_columns: int, pairwise: bool
) -> DataFrame:
    """Compute partial moments per tile without a shuffle.

    The rows are materialized once with one packed column per block, so each tile reads at most two columns.
    """
    spans = _get_column_blocks(num_columns)
    tiles = _build_tiles(num_columns)
    packed_schema = ", ".join(
        ["size bigint", *(f"from_{span.start} binary" for span in spans)]
    )
    packed = materialize(
        vectors.mapInArrow(partial(_pack_columns, spans, pairwise), packed_schema)
    )
    num_rows = packed.agg(F.sum("size")).first()[0] or 0
    num_partitions = choose_num_partitions(
        vectors.sparkSession,
        num_rows,
        MIN_ROWS_PER_TILE_TASK,
        MAX_ROWS_PER_TILE_TASK,
        len(tiles),
    )
    partials = (
        packed.select([f"from_{span.start}" for span in tile])
        .coalesce(num_partitions)
        .mapInArrow(partial(_compute_tile_moments, tile, pairwise), MOMENT_SCHEMA)
        for tile in tiles
    )
    return reduce(DataFrame.union, partials)


def _pack_columns(
    spans: list[range], pairwise: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = as_matrix(batch["_vector"])
        values = values if pairwise else values[np.isfinite(values).all(axis=1)]
        chunks = [
            values[start : start + ROWS_PER_CHUNK]
            for start in range(0, len(values), ROWS_PER_CHUNK)
        ]
        if chunks:
            packed = [
                [chunk[:, span.start : span.stop].tobytes() for chunk in chunks]
                for span in spans
            ]
            names = ["size", *(f"from_{span.start}" for span in spans)]
            yield pa.record_batch([list(map(len, chunks)), *packed], names)


def _compute_tile_moments(
    tile: list[range], pairwise: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_indices, pairs = _get_tile_pairs(tile)
    total = np.zeros((len(_MOMENTS), len(pairs[0])))
    for block in blocks(batches):
        flat_arrays = (
            np.frombuffer(b"".join(column.to_pylist())) for column in block.columns
        )
        values = np.hstack(
            [array.reshape(-1, len(span)) for array, span in zip(flat_arrays, tile)]
        )
        total = _combine_moments(total, _compute_moments(values, pairs, pairwise))
    yield _build_moment_batch(
        {}, (column_indices[pairs[0]], column_indices[pairs[1]]), [total]
    )


def _compute_partition_moments(
    pairs: _Pairs, pairwise: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrices = (
        as_matrix(block["_vector"]) for block in blocks(batches, VALUES_PER_SMALL_BLOCK)
    )
    partials = (_compute_moments(values, pairs, pairwise) for values in matrices)
    total = reduce(_combine_moments, partials, np.zeros((len(_MOMENTS), len(pairs[0]))))
    yield _build_moment_batch({}, pairs, [total])


def _compute_group_moments(
    by: list[str],
    tiles: list[list[range]],
    pairwise: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield moments for each run of equal keys in each input batch, one tile at a time, in batches of bounded size."""
    for batch in batches:
        values, group_starts = as_matrix(batch["_vector"]), first_occurrence_indices(
            batch, by
        )
        if len(tiles) > 1 and not pairwise:
            values = np.where(
                np.isfinite(values).all(axis=1, keepdims=True), values, np.nan
            )
        for column_indices, pairs in map(_get_tile_pairs, tiles):
            groups = np.split(values.take(column_indices, axis=1), group_starts[1:])
            groups_per_batch = max(1, 100_000 // max(1, len(pairs[0])))
            for offset in range(0, len(group_starts), groups_per_batch):
                group_slice = slice(offset, offset + groups_per_batch)
                group_keys = {
                    name: batch[name].take(
                        group_starts[group_slice].repeat(len(pairs[0]))
                    )
                    for name in by
                }
                moments = [
                    _compute_moments(group, pairs, pairwise)
                    for group in groups[group_slice]
                ]
                yield _build_moment_batch(
                    group_keys,
                    (column_indices[pairs[0]], column_indices[pairs[1]]),
                    moments,
                )


def _build_moment_batch(
    keys: dict[str, pa.Array], pairs: _Pairs, group_moments: list[np.ndarray]
) -> pa.RecordBatch:
    moments = dict(zip(_MOMENTS, np.hstack(group_moments)))
    pair_indices = {
        side: np.tile(index, len(group_moments)) for side, index in zip("ab", pairs)
    }
    return pa.record_batch({**keys, **pair_indices, **moments}).filter(moments["n"] > 0)


def _compute_moments(values: np.ndarray, pairs: _Pairs, pairwise: bool) -> np.ndarray:
    """Return an array with one row per entry of ``_MOMENTS`` and one column per pair."""
    is_finite = np.isfinite(values)
    if pairwise:
        is_complete = is_finite.all(axis=1)
        incomplete_moments = _compute_pairwise_moments(
            values[~is_complete], is_finite[~is_complete], pairs
        )
        return _combine_moments(
            _compute_listwise_moments(values[is_complete], pairs), incomplete_moments
        )
    return _compute_listwise_moments(values[is_finite.all(axis=1)], pairs)


def _compute_listwise_moments(values: np.ndarray, pairs: _Pairs) -> np.ndarray:
    a, b = pairs
    if not len(values):
        return np.zeros((len(_MOMENTS), len(a)))
    centred = values - values[0]
    shift = centred.mean(axis=0)
    centred -= shift
    mean = values[0] + shift
    gram = centred.T @ centred
    return np.array(
        [
            np.full(len(a), len(values)),
            mean[a],
            mean[b],
            gram[a, a],
            gram[b, b],
            gram[a, b],
        ]
    )


def _compute_pairwise_moments(
    values: np.ndarray, is_finite: np.ndarray, pairs: _Pairs
) -> np.ndarray:
    """Compute moments using pairwise deletion of non-finite values.

    Entry ``[i, j]`` of each moment matrix describes column i over the rows where columns i and j are both finite.
    """
    a, b = pairs
    if not len(values):
        return np.zeros((len(_MOMENTS), len(a)))
    sorted_values = np.sort(np.where(is_finite, values, np.nan), axis=0)
    median = np.nan_to_num(
        sorted_values[is_finite.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centred = np.where(is_finite, values - median, 0.0)
    indicator = is_finite.astype(float)
    n = indicator.T @ indicator
    sums = centred.T @ indicator
    sum_squares = np.square(centred).T @ indicator
    shift = sums / np.maximum(n, 1)
    m2 = sum_squares - sums * shift
    m2[m2 <= 4 * _EPSILON * n * sum_squares] = 0.0
    mean = median[:, None] + shift
    product = centred.T @ centred - sums * shift.T
    return np.array(
        [n[a, b], mean[a, b], mean[b, a], m2[a, b], m2[b, a], product[a, b]]
    )


def _combine_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    mean_deltas = right[1:3] - left[1:3]
    correction = (
        left[0] * right_weight * mean_deltas[[0, 1, 0]] * mean_deltas[[0, 1, 1]]
    )
    merged = np.vstack(
        [n, left[1:3] + right_weight * mean_deltas, left[3:] + right[3:] + correction]
    )
    return np.where(left[0] == 0, right, merged)
