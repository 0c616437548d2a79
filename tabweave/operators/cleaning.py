"""Remove incomplete rows and outliers from a single table or per group."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import (
    broadcast_if_small,
    cached,
    checkpoint,
    checkpoint_with_count,
)
from tabweave.functions.batches import (
    as_matrix,
    first_occurrence_indices,
    rebatch_by_key,
)
from tabweave.functions.columns import (
    all_present,
    double_sql,
    double_array_sql,
    resolve_feature_columns,
    finite_or_null,
    name_array,
    double_literal_sql,
    select_columns,
    quoted,
)
from tabweave.operators.bounds import (
    SIGMAS,
    Bound,
    fit_joint_bounds,
    fit_sequential_bounds,
    compute_inlier_mask,
)
from tabweave.operators.profiling import MEAN_SQL, STD_SQL

# About 100 MB, the size of a typical input partition.
MAX_VALUES_PER_TASK = 12_000_000

# Cleaning a large group individually takes two scans. Beyond a few groups, one shared pass per feature is cheaper.
MAX_GROUPS_CLEANED_SINGLY = 3

# Read options for scanning cleaned rows. Parquet dictionary filtering prefetches each feature's dictionary and
# decodes it for every bound, but prunes almost no row groups beyond those already pruned by min/max statistics.
SCAN_OPTIONS = {"parquet.filter.dictionary.enabled": False}

REPORT_SCHEMA = (
    "num_columns int, rows_before bigint, rows_missing bigint, rows_outlying bigint, "
    "rows_removed bigint, rows_after bigint"
)


class CleaningReport(NamedTuple):
    """Row counts before and after cleaning, with removed rows broken down by reason."""

    num_columns: int
    rows_before: int
    rows_missing: int
    rows_outlying: int
    rows_removed: int
    rows_after: int


@dataclass(frozen=True)
class CleaningResult:
    """The result of cleaning a table. ``rows`` is a plain filter on the input, so it supports predicate pushdown."""

    rows: DataFrame
    bounds: list[Bound]
    report: CleaningReport


def drop_missing(table: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any required column. All columns are required by default."""
    return table.filter(
        all_present(table, table.columns if required is None else required)
    )


def clean(
    table: DataFrame,
    features: Sequence[str] | None = None,
    required: Sequence[str] | None = None,
    sigmas: float = SIGMAS,
) -> CleaningResult:
    """Drop incomplete rows, then filter outliers one feature at a time.

    For each feature, keep the rows within ``sigmas`` sample standard deviations of the mean. Both statistics are
    computed from the finite values in the remaining rows, so feature order matters. Rows with an infinite feature
    value are always dropped.

    Args:
        table: Input with columns of any type; all columns pass through unchanged.
        features: Columns to check for outliers. Defaults to all numeric columns except ``row_id`` and ``target``.
        required: Non-feature columns that must not be null or NaN. Defaults to all of them.
        sigmas: Half-width of the bounds, in standard deviations.
    """
    features = resolve_feature_columns(table, features)
    required = _get_required_non_features(table, features, required)
    fitted = fit_sequential_bounds(table, features, required, sigmas)
    num_outliers = sum(bound.rows_removed for bound in fitted.bounds)
    num_removed = fitted.rows_missing + num_outliers
    report = CleaningReport(
        len(table.columns),
        fitted.rows_before,
        fitted.rows_missing,
        num_outliers,
        num_removed,
        fitted.rows_before - num_removed,
    )
    return CleaningResult(
        drop_missing(table, required).filter(fitted.accepts()), fitted.bounds, report
    )


def count_joint_outliers(
    table: DataFrame,
    features: Sequence[str] | None = None,
    required: Sequence[str] | None = None,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Return the complete rows with ``num_outliers``. Bounds are fitted jointly, so column order does not matter."""
    features = resolve_feature_columns(table, features)
    required = _get_required_non_features(table, features, required)
    fitted = fit_joint_bounds(table, features, required, sigmas)
    return drop_missing(table, [*features, *required]).withColumn(
        "num_outliers", fitted.num_outliers()
    )


def apply_bounds(table: DataFrame, bounds: Sequence[Bound]) -> DataFrame:
    """Classify the rows of a batch or streaming DataFrame using previously fitted bounds.

    Adds ``status`` ('missing', 'outlier' or 'kept') and ``feature``, the first feature that causes that status. A
    feature without bounds accepts every finite value.
    """

    def first_matching_feature(conditions: Sequence[str]) -> Column:
        position = F.expr(
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {index}"
                for index, condition in enumerate(conditions)
            )
            + " END"
        )
        return F.get(name_array(bound.feature for bound in bounds), position)

    def is_outlier_sql(bound: Bound) -> str:
        if bound.mean is None:
            return f"abs({double_sql(bound.feature)}) = CAST('inf' AS DOUBLE)"
        return f"NOT {bound.accepts_sql()}"

    value_exprs = [double_sql(bound.feature) for bound in bounds]
    reason_columns = {
        "_missing": first_matching_feature(
            [f"isnull({value}) OR isnan({value})" for value in value_exprs]
        ),
        "_outlier": first_matching_feature([is_outlier_sql(bound) for bound in bounds]),
    }
    return table.withColumns(reason_columns).selectExpr(
        *map(quoted, table.columns),
        "IF(isnotnull(_missing), 'missing', IF(isnotnull(_outlier), 'outlier', 'kept')) AS status",
        "coalesce(_missing, _outlier) AS feature",
    )


def clean_by_group(
    table: DataFrame,
    by: str,
    features: Sequence[str] | None = None,
    required: Sequence[str] | None = None,
    sigmas: float = SIGMAS,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Apply ``clean`` independently to each group with a non-null ``by`` key.

    Group sizes are computed first. A group that fits ``max_values_per_task`` is cleaned in a single task after one
    shuffle. Larger groups are never shuffled into one partition: their bounds come from distributed aggregations.
    """
    features = [name for name in resolve_feature_columns(table, features) if name != by]
    complete_rows = drop_missing(
        table, [by, *features, *_get_required_non_features(table, features, required)]
    )
    group_sizes = drop_missing(table, [by]).groupBy(by).agg(F.count("*").alias("_rows"))
    large_groups, num_large = checkpoint_with_count(
        group_sizes.filter(
            F.col("_rows") * len(table.columns) > max_values_per_task
        ).select(by)
    )
    if not num_large:
        return _clean_small_groups(complete_rows, by, features, sigmas)
    large_keys = broadcast_if_small(large_groups, num_large)
    small_group_rows, large_group_rows = (
        complete_rows.join(large_keys, by, how) for how in ("left_anti", "left_semi")
    )
    cleaned_dfs = [_clean_small_groups(small_group_rows, by, features, sigmas)]
    if num_large <= MAX_GROUPS_CLEANED_SINGLY:
        cleaned_dfs += [
            clean(complete_rows.filter(F.col(by) == key), features, [], sigmas).rows
            for (key,) in large_groups.collect()
        ]
    else:
        cleaned_dfs.append(
            _clean_large_groups(
                large_group_rows, large_groups, num_large, features, sigmas
            )
        )
    return select_columns(reduce(DataFrame.unionByName, cleaned_dfs), table.columns)


def build_group_report(
    table: DataFrame, cleaned: DataFrame, by: str, required: Sequence[str]
) -> DataFrame:
    """Return each group's input row count and its breakdown into missing, outlier and retained rows."""
    counts_before = (
        drop_missing(table, [by])
        .groupBy(by)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(~all_present(table, required)).alias("rows_missing"),
        )
    )
    counts_after = cleaned.groupBy(by).agg(F.count("*").alias("rows_after"))
    return (
        counts_before.join(counts_after, by, "left")
        .fillna(0, ["rows_after"])
        .withColumn("rows_outlying", F.expr("rows_before - rows_missing - rows_after"))
        .select(by, "rows_before", "rows_missing", "rows_outlying", "rows_after")
    )


def _get_required_non_features(
    table: DataFrame, features: Sequence[str], required: Sequence[str] | None
) -> list[str]:
    return [
        name
        for name in (table.columns if required is None else required)
        if name not in features
    ]


def _clean_small_groups(
    rows: DataFrame, by: str, features: Sequence[str], sigmas: float
) -> DataFrame:
    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, by):
            groups = np.split(
                as_matrix(block["_vector"]), first_occurrence_indices(block, [by])[1:]
            )
            inlier_mask = np.concatenate(
                [compute_inlier_mask(group, sigmas) for group in groups]
            )
            yield from block.drop_columns("_vector").filter(inlier_mask).to_batches()

    partitioned = rows.repartition(by).sortWithinPartitions(by)
    return partitioned.withColumn(
        "_vector", F.expr(double_array_sql(features))
    ).mapInArrow(filter_batches, rows.schema)


def _clean_large_groups(
    rows: DataFrame,
    group_keys: DataFrame,
    num_groups: int,
    features: Sequence[str],
    sigmas: float,
) -> DataFrame:
    """Filter outliers using per-group arrays of bounds, extended by one feature per aggregation.

    Every iteration runs the same code.
    """
    by = group_keys.columns
    value_exprs = [double_sql(name) for name in features]
    num_bounds = num_groups * len(features)
    outlier_conditions = (
        f"{value} < get(_lower, {index}) OR {value} > get(_upper, {index})"
        for index, value in enumerate(value_exprs)
    )
    is_inlier = (
        f"array_contains(array({', '.join(outlier_conditions)}), true) IS NOT TRUE"
    )
    # Bounds stay finite even if the stddev overflows or there are no finite values, so infinities are always outliers.
    half_width = f"{double_literal_sql(sigmas)} * coalesce({STD_SQL}, 0D)"
    max_double = double_literal_sql(sys.float_info.max)
    lower = F.expr(
        f"greatest(nanvl({MEAN_SQL} - {half_width}, NULL), -{max_double}) AS lower"
    )
    upper = F.expr(
        f"least(nanvl({MEAN_SQL} + {half_width}, NULL), {max_double}) AS upper"
    )

    def filter_within_bounds(table: DataFrame, bounds: DataFrame) -> DataFrame:
        return table.join(broadcast_if_small(bounds, num_bounds), by).filter(is_inlier)

    bounds = group_keys.selectExpr(
        "*", "array_repeat(0D, 0) AS _lower", "array_repeat(0D, 0) AS _upper"
    )
    with cached(select_columns(rows, [*by, *features])) as projected:
        for _ in features:
            feature_bounds = (
                filter_within_bounds(projected, bounds)
                .selectExpr(*by, f"{double_array_sql(features)}[size(_lower)] AS value")
                .withColumn("value", finite_or_null("value"))
                .groupBy(by)
                .agg(lower, upper)
            )
            append_exprs = (
                f"array_append(_{side}, {side}) AS _{side}"
                for side in ("lower", "upper")
            )
            bounds = checkpoint(
                feature_bounds.join(
                    broadcast_if_small(bounds, num_bounds), by
                ).selectExpr(*by, *append_exprs)
            )
    return select_columns(filter_within_bounds(rows, bounds), rows.columns)
