"""Read CSV files as raw lines or typed tables.

A *landing folder* contains only CSV files, nested to any depth. Files under a ``no_header`` subfolder have no header;
all others have one. A numeric file name prefix, as in ``17-march.csv``, is used as the ``file_id``. Files without one
use a hash of their path. A CSV file whose name starts with an underscore raises an error, since Spark cannot read it.

Each line is one record, so large files are read in parallel splits and a long or malformed line cannot affect others.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabweave.execution import (
    broadcast_if_small,
    checkpoint_with_count,
    rebind_to_session,
    create_isolated_session,
)
from tabweave.functions import csv_text
from tabweave.sources import files, uploads
from tabweave.sources.tables import VALUE_COLUMNS

log = logging.getLogger(__name__)

NO_HEADER = "no_header"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_FILE_NUMBER_EXPR = "try_cast(regexp_extract(path, '/(-?[0-9]+)[^/]*$', 1) AS BIGINT)"
_FILE_COLUMNS = (
    f"coalesce({_FILE_NUMBER_EXPR}, xxhash64(path)) AS file_id",
    "xxhash64(path) AS file_key",
)


class UnreadableInput(OSError):
    """Raised when the CSV input cannot be read; the message gives the cause."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file or a landing folder: ``file_id``, ``has_header``, ``line_no`` and ``line_text``.

    ``line_no`` is 1 for a file's first line and rises from there, with gaps between the pieces of a large file.
    ``file_key`` tells apart files that have the same id.
    """
    return _add_line_numbers(_read_text(spark, path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a unique ``file_id``, ``file_key`` and ``path`` for each non-empty file."""
    return resolve_file_id_collisions(
        _read_text(spark, path)
        .select("path")
        .distinct()
        .selectExpr(*_FILE_COLUMNS, "path")
    )


def resolve_file_id_collisions(files_df: DataFrame) -> DataFrame:
    """Replace each non-unique ``file_id`` with the file's ``file_key``. Expects one row per file."""
    return files_df.withColumn(
        "file_id",
        F.expr("IF(count(*) OVER (PARTITION BY file_id) > 1, file_key, file_id)"),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files that share an arbitrary schema into one DataFrame.

    If no schema is given, the first non-blank line defines the columns, and their types are inferred from all lines.
    Extra fields are ignored. Fields that are missing, empty or cannot be cast to the column type become null.
    """
    lines = read_lines(spark, path).selectExpr(
        "file_key AS file_id", "line_no", "line_text"
    )
    headers, data_lines = uploads.split_headers(
        lines.withColumn("has_header", F.lit(header))
    )
    if schema is None:
        if (first_header := headers.orderBy("file_id").first()) is None:
            raise UnreadableInput(
                f"Cannot read CSV input {path}: it has no line to take the columns from."
            )
        types_df = uploads.infer_column_types(
            data_lines.withColumns(
                {"file_id": F.lit(0), "width": F.lit(len(first_header.names))}
            )
        )
        types = {
            row.position: row.data_type.replace("decimal", "decimal(38, 0)")
            for row in types_df.collect()
        }
        fields = [
            StructField(name, StructType.fromDDL(types.get(i, "string")))
            for i, name in enumerate(first_header.names)
        ]
    else:
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields

    def cast_field(position: int, field: StructField) -> Column:
        text = F.get("fields", position)
        value = (
            F.nullif(text, F.lit(""))
            if field.dataType == StringType()
            else F.trim(text).try_cast(field.dataType)
        )
        return value.alias(field.name)

    log.info(
        "Opened %s with %d columns: %s",
        path,
        len(fields),
        [field.name for field in fields],
    )
    parsed_df = data_lines.select(
        csv_text.parse_fields(F.col("line_text"), len(fields)).alias("fields")
    )
    return parsed_df.select([cast_field(*entry) for entry in enumerate(fields)])


def read_landing_folder(
    spark: SparkSession, path: str, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Read each non-blank, non-header line as ``file_id`` plus ``columns``, parsed by position as doubles."""
    return parse_landing_batch(_read_text(spark, path), columns).drop("file_key")


def stream_landing_folder(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """The text of a landing folder as a stream, for ``typed_lines``. Files and subfolders may appear later."""
    if not files.exists(spark, str(path)):
        raise UnreadableInput(
            f"Cannot read CSV input {path}: the folder does not exist."
        )
    return _add_file_metadata(
        spark.readStream.options(
            **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
        ).text(str(path)),
        path,
    )


def parse_landing_batch(
    text_df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Parse a batch of raw lines into the ``read_landing_folder`` schema plus ``file_key``."""
    return uploads.parse_data_lines(
        _add_line_numbers(text_df).filter(uploads.is_data_line()),
        columns,
        keep=["file_id", "file_key"],
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in an isolated session with fixed settings, so every scan produces the same file splits."""
    if not path:
        raise ValueError("No input was given. Name a CSV file or folder.")
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    try:
        text_df = (
            create_isolated_session(spark, {_MIN_PARTITIONS_KEY: min_partitions})
            .read.options(**_TEXT_OPTIONS)
            .text(str(path))
        )
    except AnalysisException as exc:
        raise UnreadableInput(f"Cannot read CSV input {path}: {exc}") from exc
    return rebind_to_session(_add_file_metadata(text_df, path), spark)


def _add_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Add the file ``path``, split ``offset`` and input folder ``depth`` to each line."""
    root = files.qualify_path(text_df.sparkSession, str(root))
    if hidden_file := files.find_first_match(
        text_df.sparkSession, unquote(root), "_*.[cC][sS][vV]"
    ):
        raise UnreadableInput(
            f"Cannot read CSV input {hidden_file}: Spark skips names that start with '_'. Rename it."
        )
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        f"{urlsplit(root).path.rstrip('/').count('/')} AS depth",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Derive line numbers from per-partition row ids, since Spark's text reader does not provide them.

    An initial scan, which decodes no text, finds the first row id of each file split. Lines in a split are then
    numbered consecutively from its starting byte offset plus one.
    """
    lines = text_df.withColumns(
        {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    subfolders = "slice(split(parse_url(path, 'PATH'), '/'), depth + 2, length(path))"
    has_header = f"NOT array_contains({subfolders}, '{NO_HEADER}') AS has_header"
    split_starts = lines.groupBy("path", "depth", "offset", "task").agg(
        F.min("serial").alias("first")
    )
    splits_and_count = checkpoint_with_count(
        split_starts.selectExpr(*_FILE_COLUMNS, has_header, "offset", "task", "first")
    )
    line_no = "coalesce(offset + 1 + serial - first, raise_error('The CSV files changed while they were read.'))"
    return (
        lines.withColumn("file_key", F.xxhash64("path"))
        .join(
            broadcast_if_small(*splits_and_count),
            ["file_key", "offset", "task"],
            "left",
        )
        .selectExpr(
            "file_id", "file_key", "has_header", f"{line_no} AS line_no", "line_text"
        )
    )
