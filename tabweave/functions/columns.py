"""Key, target and feature column conventions, and multi-column expressions.

Expressions over all columns of a table are built as SQL strings, because parsing one string is much cheaper than
sending hundreds of chained ``Column`` calls to Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

KEY = "row_id"
TARGET = "target"


def resolve_feature_columns(
    df: DataFrame,
    features: Sequence[str] | None = None,
    exclude: Iterable[str] = (KEY, TARGET),
) -> list[str]:
    """Validate and return the requested features, defaulting to all non-excluded numeric columns in schema order."""
    if df is None:
        raise ValueError("No input was given. Load a table first.")
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if features is None:
        excluded_cols = set(exclude)
        features = [name for name in numeric_cols if name not in excluded_cols]
    invalid_cols = [name for name in features if name not in numeric_cols]
    if invalid_cols:
        raise ValueError(
            f"Features must be numeric columns of the table, and these are not: {invalid_cols}"
        )
    if not features:
        raise ValueError("The table has no numeric feature columns.")
    return list(features)


def quoted(name: str) -> str:
    """Quote a column name for use in SQL or ``select``, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, names))


def double_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double."""
    return f"CAST({quoted(name)} AS DOUBLE)"


def double_array_sql(names: Iterable[str]) -> str:
    """Return SQL that combines numeric columns into an array of doubles."""
    return f"array({', '.join(map(double_sql, names))})"


def double_literal_sql(value: float | None) -> str:
    """Return SQL for a double literal with no loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def all_finite(names: Iterable[str]) -> Column:
    """Return a predicate that is true when no column is null, NaN or infinite. It never evaluates to null."""
    # Multiplying by zero turns infinities into NaN.
    return F.expr(_no_null_or_nan_sql(f"{double_sql(name)} * 0D" for name in names))


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null so that aggregates skip them."""
    return F.expr(
        f"IF(abs({double_sql(name)}) < CAST('inf' AS DOUBLE), {double_sql(name)}, NULL)"
    )


def all_present(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a predicate that is true when no column is null or NaN. Infinities and all strings count as present."""
    float_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    }
    conditions = [
        f"isnotnull({quoted(name)})" for name in names if name not in float_cols
    ]
    if double_exprs := [double_sql(name) for name in names if name in float_cols]:
        conditions.append(_no_null_or_nan_sql(double_exprs))
    return F.expr(" AND ".join(conditions) or "true")


def name_array(names: Iterable[str]) -> Column:
    """Return an array literal of column names, for looking up a name by its index."""
    escaped = (name.replace("\\", "\\\\").replace("'", "\\'") for name in names)
    return F.expr("array(" + ", ".join(f"'{name}'" for name in escaped) + ")")


def _no_null_or_nan_sql(double_exprs: Iterable[str]) -> str:
    """Return SQL that checks that none of the expressions is null or NaN.

    Uses a single array predicate because Spark takes seconds to optimize and compile hundreds of separate conditions.
    """
    return f"array_contains(array({', '.join(double_exprs)}), CAST('NaN' AS DOUBLE)) <=> false"
