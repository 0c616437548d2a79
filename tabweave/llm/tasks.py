"""Running Python inside tasks on a bounded amount of data at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabweave.functions.batches import rebatch_by_key
from tabweave.functions.columns import quoted
from tabweave.llm.texts import Texts, block_slices

BYTES_PER_BLOCK = 1 << 19
BYTES_PER_BATCH = 1 << 20
ROW_OVERHEAD = 256

T = TypeVar("T")


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    fields: str,
    size: Column,
    *inputs: Column,
) -> DataFrame:
    """Add the columns ``fields``, which ``compute`` makes from blocks of the inputs, each an Arrow array.

    Blocks are cut by the ``size`` of their rows in bytes, so working memory follows the longest row and not the
    partition. Only the inputs travel to Python; all other columns stay in the JVM, whatever their names and types.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def by_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, *columns = batch.flatten()
            for block in block_slices(sizes.fill_null(0).to_numpy(), BYTES_PER_BLOCK):
                results = compute(*(column[block] for column in columns))
                typed = [
                    pa.array(result, field.type)
                    for result, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(typed, fields=arrow_fields)

    by_block.__name__ = f"compute_{schema.names[0]}"
    # Spark would run a deterministic function once more for every filter on its result.
    function = F.arrow_udf(by_block, schema).asNondeterministic()
    packed = F.struct(
        *(
            column.alias(f"input_{index}")
            for index, column in enumerate((size, *inputs))
        )
    )
    scratch = temp_column_name()
    unpacked = {name: F.col(scratch)[name] for name in schema.names}
    return (
        rows.withColumn(scratch, function(packed)).withColumns(unpacked).drop(scratch)
    )


def with_text_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    fields: str,
    text: str = "text",
    *extras: Column,
) -> DataFrame:
    """``with_computed`` for a function whose first argument is a block of ``Texts``."""
    content = F.col(quoted(text)).cast("binary")
    return with_computed_columns(
        rows,
        lambda texts, *rest: compute(Texts(texts), *rest),
        fields,
        F.octet_length(content),
        content,
        *extras,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.Table],
    fields: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to groups of bounded size, many whole groups at a time, sorted by ``key`` and ``order``."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(_split_batches(batches), key):
            yield from function(block).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    by_block.__name__ = f"map_each_{key}"
    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(by_block, schema)
    )


def map_partition_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], fields: str
) -> DataFrame:
    """Turn each partition's stream of rows into another one, for work that is sequential by nature."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def by_row(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            row for batch in _split_batches(batches) for row in batch.to_pylist()
        )
        for run in batch_by_size(results, _row_bytes, BYTES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(run, arrow_schema)

    by_row.__name__ = f"stream_{schema.names[-1]}"
    return rows.mapInArrow(by_row, schema)


def batch_by_size(
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Gather items into lists, each of which ends with the item that brings its size to the limit."""
    run, size = [], 0
    for item in items:
        run.append(item)
        size += size_of(item)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def temp_column_name() -> str:
    """A name for a working column that no input has."""
    return f"working_{uuid.uuid4().int}"


def _row_bytes(row: dict) -> int:
    return ROW_OVERHEAD + sum(
        len(value) for value in row.values() if isinstance(value, str | bytes)
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, batch.num_rows * BYTES_PER_BATCH // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, step) for start in range(0, batch.num_rows, step)
        )
