"""Enrich a table with graph-level features and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabweave.functions.columns import (
    resolve_feature_columns,
    double_literal_sql,
    quoted,
)
from tabweave.operators.profiling import PROFILE_STATISTICS, profile


def feature_matrix(
    table: DataFrame,
    graph_features: DataFrame | None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``graph_<name>`` for each graph feature and ``<feature>_<statistic>`` for each column statistic.

    The added columns are constant, so they distinguish tables rather than rows. They are added as literals, which
    avoids a join. For 15 features and a target, the matrix has 16 + 8 + 120 columns.

    Args:
        table: The input DataFrame.
        graph_features: A single-row DataFrame of graph-level features. If None, ``table`` is returned unchanged.
        features: Columns to profile. Defaults to all numeric columns except ``row_id`` and ``target``.
    """
    if graph_features is None:
        return table
    features = resolve_feature_columns(table, features)
    profiles = {row.feature: row for row in profile(table, features).collect()}
    constants = {
        **{
            f"graph_{name}": value
            for name, value in graph_features.first().asDict().items()
        },
        **{
            f"{name}_{statistic}": profiles[name][statistic]
            for name in features
            for statistic in PROFILE_STATISTICS
        },
    }
    conflicting_columns = sorted(constants.keys() & set(table.columns))
    if conflicting_columns:
        raise ValueError(f"The table already has columns named {conflicting_columns}.")
    return table.selectExpr(
        "*",
        *(
            f"{double_literal_sql(value)} AS {quoted(name)}"
            for name, value in constants.items()
        ),
    )
