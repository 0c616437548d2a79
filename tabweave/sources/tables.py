"""Batch and streaming readers for the jobs' Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabweave.functions.columns import TARGET
from tabweave.sources import files

FEATURES = tuple(f"feature_{number}" for number in range(1, 16))
VALUE_COLUMNS = (*FEATURES, TARGET)

_MEASUREMENT_SCHEMA = (
    "row_id bigint, dataset_id bigint, observed_at timestamp, loaded_at timestamp, "
    + ", ".join(f"{name} double" for name in FEATURES)
)
STREAM_SCHEMAS = {
    "observations": f"{_MEASUREMENT_SCHEMA}, {TARGET} double",
    "new_observations": _MEASUREMENT_SCHEMA,
    "graph_edges": "src bigint, dst bigint, relationship string, weight double, loaded_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files added to its folder."""
    path = _table_path(data_dir, name)
    if not files.is_folder(spark, path):
        # The file stream source needs a directory or a glob, so use a glob that matches only this file.
        path = path.removesuffix("parquet") + "{parquet}"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame whose size is known to Spark from a few local rows, such as one per column or setting."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _table_path(data_dir: str, name: str) -> str:
    if not data_dir:
        raise ValueError(
            f"No input was given. Name the folder that holds the table '{name}'."
        )
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
