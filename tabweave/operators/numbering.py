"""Distributed row numbering that avoids moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint
from tabweave.functions.columns import KEY
from tabweave.sources.tables import create_small_table


def with_row_ids(table: DataFrame, key: str = KEY) -> DataFrame:
    """Add a unique key column if it is missing. Ids increase in row order but are not consecutive.

    The rows are checkpointed with their ids, so the ids are stable across later actions.
    """
    return (
        table
        if key in table.columns
        else checkpoint(table.withColumn(key, F.monotonically_increasing_id()))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a column of consecutive row numbers in the given sort order, which must have no ties.

    The rows are range-partitioned and numbered within each partition; only per-partition statistics are collected. The
    numbered rows are checkpointed, so the numbers are stable across later actions, even after executor loss.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets, next_number = [], start
    for partition_id, num_rows, min_serial in sorted(partition_stats):
        offsets.append((partition_id, next_number - min_serial))
        next_number += num_rows
    offsets_df = create_small_table(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    return (
        sorted_df.join(broadcast_if_small(offsets_df, len(offsets)), "_partition")
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop(*position_cols, "_shift")
    )
