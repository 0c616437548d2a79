"""Column expressions for splitting CSV lines, parsing fields and inferring their types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal with optional sign and exponent, or NaN, Inf or -Inf, with optional surrounding spaces.
NUMBER_PATTERN = r"^ *+(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|-?Inf) *+\z"

# Matches the contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Ordered from narrowest to widest. Type inference picks the first type compatible with all values in a column.
COLUMN_TYPES = (
    "int",
    "bigint",
    "decimal",
    "double",
    "boolean",
    "date",
    "timestamp",
    "string",
)


def is_blank(line: Column) -> Column:
    """Return a predicate that is true when the line is empty or contains only spaces."""
    return F.trim(line) == ""


def parsed_number_sql(field: str) -> str:
    """Return SQL that parses a string field as a double, or null if it is not numeric.

    The regex is checked first because a plain cast would also accept values like ``1d``, ``0x1p3`` or ``infinity``.
    """
    return f"IF({field} RLIKE r'{NUMBER_PATTERN}', try_cast({field} AS DOUBLE), NULL)"


def split_fields(line: Column) -> Column:
    """Split a line into all of its raw fields. An unterminated quoted field extends to the end of the line."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'), 1
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    stripped = F.regexp_replace(field, f'^"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_fields(line: Column, limit: int | Column | None = None) -> Column:
    """Parse a line into unquoted fields, keeping only the first ``limit`` fields if a limit is given."""
    limit = F.lit(2**31 - 2 if limit is None else limit)
    fields = F.split(line, ",", limit + 1)
    return F.slice(
        F.when(line.contains('"'), F.transform(split_fields(line), unquoted)).otherwise(
            fields
        ),
        1,
        limit,
    )


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the ``COLUMN_TYPES`` compatible with a trimmed field, or null if the field is empty."""

    def mask_for(*type_names: str) -> int:
        return sum(1 << COLUMN_TYPES.index(name) for name in (*type_names, "string"))

    def can_cast(data_type: str) -> Column:
        return field.try_cast(data_type).isNotNull()

    date_pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    integer_mask = (
        F.when(can_cast("int"), mask_for("int", "bigint", "decimal", "double"))
        .when(can_cast("bigint"), mask_for("bigint", "decimal", "double"))
        .when(field.rlike(r"^[+-]?0*+[0-9]{0,38}\z"), mask_for("decimal", "double"))
        .otherwise(mask_for("double"))
    )
    return (
        F.when(field == "", None)
        .when(~field.contains(".") & field.rlike(r"^[+-]?[0-9]++\z"), integer_mask)
        .when(field.rlike(NUMBER_PATTERN), mask_for("double"))
        .when(field.rlike(r"(?i)^(?:true|false)\z"), mask_for("boolean"))
        .when(
            field.rlike(rf"^{date_pattern}\z") & can_cast("date"),
            mask_for("date", "timestamp"),
        )
        .when(
            field.rlike(rf"^{date_pattern} \d\d:\d\d:\d\d\z")
            & can_cast("timestamp_ntz"),
            mask_for("timestamp"),
        )
        .otherwise(mask_for())
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in the bitmask, defaulting to 'string' for a column with no values."""
    candidates = [
        F.when(type_mask.bitwiseAND(1 << bit) != 0, name)
        for bit, name in enumerate(COLUMN_TYPES)
    ]
    return F.coalesce(*candidates, F.lit("string"))
