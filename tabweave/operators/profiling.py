"""Per-column statistics over finite values, computed with one scan and one shuffle of partial aggregates.

Tables are first unpivoted to one row per value, so the query plan is the same size for 8 columns as for 800. Null, NaN
and infinite values are excluded per column; the rest of the row still counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.functions.columns import (
    KEY,
    double_array_sql,
    resolve_feature_columns,
    finite_or_null,
    name_array,
    quoted,
)

# Aggregate expressions over the ``value`` column. Constant columns are detected by their range, since rounding error
# would otherwise give them a slightly wrong mean and spurious variance, skewness and kurtosis.
_IS_NON_CONSTANT_SQL = "min(value) < max(value)"
MEAN_SQL = f"IF({_IS_NON_CONSTANT_SQL}, avg(value), min(value))"
STD_SQL = (
    f"IF({_IS_NON_CONSTANT_SQL}, stddev_samp(value), IF(count(value) > 1, 0D, NULL))"
)

_SUMMARY_STATISTICS = {
    "count": "count(value)",
    "mean": MEAN_SQL,
    "stddev": STD_SQL,
    "min": "min(value)",
    "max": "max(value)",
}

PROFILE_STATISTICS = {
    "mean": MEAN_SQL,
    "std": STD_SQL,
    "min": "min(value)",
    "max": "max(value)",
    "range": "max(value) - min(value)",
    "skewness": f"IF({_IS_NON_CONSTANT_SQL}, skewness(value), NULL)",
    "kurtosis": f"IF({_IS_NON_CONSTANT_SQL}, kurtosis(value), NULL)",
    "cv": f"try_divide({STD_SQL}, abs({MEAN_SQL}))",
}


def describe(
    table: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``count``, ``mean``, sample ``stddev``, ``min`` and ``max`` per column, including the label.

    Undefined statistics are null.
    """
    return _aggregate_per_column(
        table,
        resolve_feature_columns(table, columns, exclude=(KEY, *by)),
        by,
        _SUMMARY_STATISTICS,
    )


def profile(
    table: DataFrame,
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    statistics: Sequence[str] = tuple(PROFILE_STATISTICS),
) -> DataFrame:
    """Return ``count`` and the requested statistics per feature. Undefined statistics are 0.

    ``std`` is the sample standard deviation, ``skewness`` and excess ``kurtosis`` are population statistics, and ``cv``
    is the coefficient of variation, ``std/|mean|``.
    """
    unknown = [name for name in statistics if name not in PROFILE_STATISTICS]
    if unknown:
        raise ValueError(
            f"Unknown statistics {unknown}; choose from {list(PROFILE_STATISTICS)}."
        )
    agg_exprs = {
        name: f"coalesce({PROFILE_STATISTICS[name]}, 0D)" for name in statistics
    }
    features = [
        name for name in resolve_feature_columns(table, features) if name not in by
    ]
    return _aggregate_per_column(
        table, features, by, {"count": "count(value)", **agg_exprs}
    )


def compute_quantiles(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles, one row per column and probability.

    Each quantile is an actual value from the column, with a relative rank error of at most ``rank_error``.
    """
    probabilities_sql = f"array({', '.join(f'{float(probability)!r}D' for probability in probabilities)})"
    # Merging sketches from many tasks adds error, so use a higher accuracy than requested.
    percentile_sql = (
        f"percentile_approx(value, {probabilities_sql}, {int(4 / rank_error)})"
    )
    per_column = _aggregate_per_column(
        table,
        resolve_feature_columns(table, columns, exclude=(KEY,)),
        (),
        {"quantiles": percentile_sql},
    )
    return per_column.selectExpr(
        "feature",
        f"inline(arrays_zip({probabilities_sql}, quantiles)) AS (probability, quantile)",
    )


def _aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    statistics: dict[str, str],
) -> DataFrame:
    group_keys = [quoted(name) for name in by]
    rows = table.selectExpr(*group_keys, f"{double_array_sql(columns)} AS _values")
    if not by and not table.isStreaming:
        # Append an all-null row so that every column appears even if the table is empty. It affects no statistic.
        rows = rows.union(
            table.sparkSession.sql(
                f"SELECT array_repeat(CAST(NULL AS DOUBLE), {len(columns)})"
            )
        )
    return (
        rows.selectExpr(*group_keys, "posexplode(_values) AS (_position, value)")
        .withColumn("value", finite_or_null("value"))
        .groupBy(*group_keys, "_position")
        .agg(*(F.expr(f"{sql} AS {quoted(name)}") for name, sql in statistics.items()))
        .select(
            *group_keys,
            name_array(columns)[F.col("_position")].alias("feature"),
            *statistics,
        )
    )
