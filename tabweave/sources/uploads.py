"""Parsing and schema inference for uploaded CSV files stored in tables.

``uploads`` has one row per file (``file_id``, ``folder``, ``has_header``) and ``lines`` one row per line of text
(``file_id``, ``line_no``, ``line_text``). Lines are processed without reassembling their files, so one huge file
scales as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint_with_count
from tabweave.functions import csv_text
from tabweave.sources.tables import VALUE_COLUMNS


def is_data_line() -> Column:
    """Return a predicate for fixed-schema files that excludes blank lines and the header (line 1), if any."""
    return ~csv_text.is_blank(F.col("line_text")) & F.expr(
        "NOT (has_header AND line_no = 1)"
    )


def filter_data_lines(
    uploads: DataFrame, lines: DataFrame, folder: str = "input"
) -> DataFrame:
    """Return the data lines of the files in ``folder``."""
    folder_files = uploads.filter(F.col("folder") == folder).select(
        "file_id", "has_header"
    )
    return (
        lines.join(folder_files, "file_id")
        .filter(is_data_line())
        .select("file_id", "line_no", "line_text")
    )


def parse_data_lines(
    lines: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse the fields of each data line as doubles (null if not numeric), passing through the ``keep`` columns."""
    fields = lines.select(
        *keep, csv_text.parse_fields(F.col("line_text"), len(columns)).alias("fields")
    )
    numeric_exprs = (
        csv_text.parsed_number_sql(f"get(fields, {position})")
        for position in range(len(columns))
    )
    return fields.selectExpr(*keep, *numeric_exprs).toDF(*keep, *columns)


def split_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files of any schema into their column ``names`` and their data lines with the column count (``width``).

    ``lines`` must include ``has_header``. A file's first non-blank line determines its column count, and also its
    column names if the file has a header.
    """
    lines = lines.filter(~csv_text.is_blank(F.col("line_text")))
    column_names = F.expr(
        "IF(has_header, fields, transform(fields, (field, position) -> concat('_c', position)))"
    )
    headers, num_files = checkpoint_with_count(
        lines.groupBy("file_id", "has_header")
        .agg(
            F.min("line_no").alias("first_line"),
            F.min_by("line_text", "line_no").alias("line_text"),
        )
        .withColumn("fields", csv_text.parse_fields(F.col("line_text")))
        .select("file_id", "first_line", column_names.alias("names"))
    )
    column_counts = broadcast_if_small(
        headers.select("file_id", "first_line", F.size("names").alias("width")),
        num_files,
    )
    data_lines = lines.join(column_counts, "file_id").filter(
        "NOT has_header OR line_no > first_line"
    )
    return headers.drop("first_line"), data_lines.select(
        "file_id", "width", "line_text"
    )


def infer_column_types(data_lines: DataFrame) -> DataFrame:
    """Infer the ``data_type`` per file and column ``position``, omitting columns that have no values."""
    exploded_fields = F.posexplode_outer(
        csv_text.parse_fields(F.col("line_text"), F.col("width"))
    ).alias("position", "field")
    return (
        data_lines.select("file_id", exploded_fields)
        .withColumn("text", F.trim("field"))
        .filter("text != ''")
        .groupBy("file_id", "position")
        .agg(
            csv_text.narrowest_type(
                F.bit_and(csv_text.compatible_type_mask(F.col("text")))
            ).alias("data_type")
        )
    )


def describe_columns(headers: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``column_name`` and ``data_type`` (null if empty) from ``split_headers`` output."""
    columns_df = headers.select(
        "file_id", F.posexplode("names").alias("position", "column_name")
    )
    return columns_df.join(
        infer_column_types(data_lines), ["file_id", "position"], "left"
    )


def infer_schemas(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each file's schema from all of its lines, as ``position``, ``column_name`` and ``data_type`` per column."""
    upload_lines = lines.join(uploads.select("file_id", "has_header"), "file_id")
    return describe_columns(*split_headers(upload_lines)).fillna(
        "string", ["data_type"]
    )
