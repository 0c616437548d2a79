"""Deterministic fixed-size sampling.

A sample of size k contains the first k distinct keys in hash order. It is independent of the input's order and
partitioning, and a smaller sample is a subset of a larger one. Rows with the same key are treated as duplicates and
returned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint_with_count
from tabweave.functions.columns import KEY, select_columns
from tabweave.functions.hashing import SEED, sampling_hash
from tabweave.operators.numbering import number_rows

# Up to this size, Spark keeps only each task's top k rows before the shuffle. Larger samples use a distributed sort.
MAX_TOP_K = 1000


def sample_rows(
    table: DataFrame, size: int | None, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows, deduplicated by key. Return the input unchanged if ``size`` is None."""
    if size is None:
        return table
    keys = table.select(key).distinct()
    order_by = [sampling_hash(F.col(key), seed), key]
    if size <= MAX_TOP_K:
        sampled_keys = keys.orderBy(*order_by).limit(max(size, 0))
    else:
        sampled_keys = (
            number_rows(keys, order_by, "_rank")
            .filter(F.col("_rank") <= size)
            .select(key)
        )
    return select_columns(
        table.join(
            broadcast_if_small(sampled_keys, size), key, "left_semi"
        ).dropDuplicates([key]),
        table.columns,
    )


def sample_by_group(
    table: DataFrame, by: str, size: int, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows for each non-null value of ``by``."""
    deduplicated = table.filter(F.col(by).isNotNull()).dropDuplicates([key])
    return select_columns(
        _take_first_per_group(deduplicated, by, size, key, seed), table.columns
    )


def sample_to_sizes(
    table: DataFrame, by: str, sizes: DataFrame, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Downsample each non-null group of ``by`` to its ``sample_size`` in ``sizes``.

    Groups that are missing from ``sizes`` or have a null size keep all their rows; a size of 0 or less drops the group.
    """
    sizes = sizes.filter(F.col("sample_size").isNotNull()).select(
        by, F.col("sample_size").alias("_size")
    )
    num_sizes, max_size = sizes.agg(F.count("*"), F.max("_size")).first()
    with_sizes = table.filter(F.col(by).isNotNull()).join(
        broadcast_if_small(sizes, num_sizes), by, "left"
    )
    uncapped, capped = (
        with_sizes.filter(condition).dropDuplicates([key])
        for condition in ("isnull(_size)", "_size > 0")
    )
    sampled = _take_first_per_group(capped, by, max_size or 0, key, seed).filter(
        "_rank <= _size"
    )
    return select_columns(uncapped, table.columns).union(
        select_columns(sampled, table.columns)
    )


def _take_first_per_group(
    df: DataFrame, by: str, size: int, key: str, seed: int
) -> DataFrame:
    """Return the first ``size`` rows of each group in hash order, with their ``_rank``.

    A large group is never shuffled into a single task.
    """
    order_by = [sampling_hash(F.col(key), seed), key]
    if size <= MAX_TOP_K:
        ranked = df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
        )
    else:
        numbered = number_rows(df, [by, *order_by], "_number")
        group_offsets = broadcast_if_small(
            *checkpoint_with_count(
                numbered.groupBy(by).agg(F.min("_number").alias("_start"))
            )
        )
        ranked = numbered.join(group_offsets, by).withColumn(
            "_rank", F.expr("_number - _start + 1")
        )
    return ranked.filter(F.col("_rank") <= size)
