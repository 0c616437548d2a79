"""Parquet tables sorted by an integer key, so that lookups can skip nearly all row groups and pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabweave.execution import broadcast_if_small, checkpoint_with_count
from tabweave.functions.columns import quoted

SORT_KEY = "_place"

# Parquet stores min/max statistics per row group and page, so their sizes set the granularity of data skipping.
SMALL_PAGE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.row.count.limit": "256",
}

MAX_RANGES = 256
MAX_COLLECTED_RANGES = 100_000


def has_integral_key(rows: DataFrame, key: str) -> bool:
    """Return whether the key has an integral type, in which case its ``SORT_KEY`` values cannot collide."""
    return isinstance(rows.schema[key].dataType, IntegralType)


def add_sort_key(rows: DataFrame, key: str) -> DataFrame:
    """Add the ``SORT_KEY`` column: the key itself if integral, which co-locates recent keys, otherwise its hash."""
    is_integral = has_integral_key(rows, key)
    return rows.withColumn(
        SORT_KEY,
        F.col(quoted(key)).cast("bigint") if is_integral else F.xxhash64(quoted(key)),
    )


def sort_for_write(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by ``SORT_KEY``. Also partitioning by the first column splits hot keys across files."""
    return rows.repartitionByRange(
        SORT_KEY, quoted(rows.columns[0])
    ).sortWithinPartitions(SORT_KEY)


def look_up(table: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of a sorted table whose sort key appears in ``lookup_df``.

    The filter pushed down to the scan has at most ``MAX_RANGES`` ranges that cover those keys and skip the widest gaps.
    """
    sort_keys, num_keys = checkpoint_with_count(lookup_df.select(SORT_KEY).distinct())
    # Dropping nulls any earlier would compute every sort key twice.
    lows, highs = _covering_ranges(sort_keys.dropna(), num_keys)
    if not len(lows):
        return table.limit(0)
    pruned_df = table.filter(
        f"{SORT_KEY} >= {lows[0]}L AND {SORT_KEY} <= {highs[-1]}L AND {_build_range_predicate(lows, highs)}"
    )
    return pruned_df.join(
        broadcast_if_small(sort_keys, num_keys), SORT_KEY, "left_semi"
    )


def _covering_ranges(
    sort_keys: DataFrame, num_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    ranges = sort_keys.selectExpr(f"{SORT_KEY} AS low", f"{SORT_KEY} AS high")
    shift_bits = 0
    while num_ranges > MAX_COLLECTED_RANGES:
        shift_bits += 7
        buckets = ranges.groupBy(F.shiftright("low", shift_bits))
        ranges, num_ranges = checkpoint_with_count(
            buckets.agg(F.min("low").alias("low"), F.max("high").alias("high"))
        )
    lows, highs = map(np.sort, ranges.select("low", "high").toArrow().columns)
    gaps = lows[1:].view(np.uint64) - highs[:-1].view(np.uint64)
    widest_gap_indices = np.argsort(gaps)[::-1][: MAX_RANGES - 1]
    split_indices = np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1])
    return np.append(lows[:1], lows[split_indices + 1]), np.append(
        highs[split_indices], highs[-1:]
    )


def _build_range_predicate(lows: Sequence[int], highs: Sequence[int]) -> str:
    """Build a binary search predicate from simple comparisons that Parquet can evaluate against its statistics."""
    if not (mid := len(lows) // 2):
        return "true"
    left = _build_range_predicate(lows[:mid], highs[:mid])
    right = _build_range_predicate(lows[mid:], highs[mid:])
    return f"({SORT_KEY} <= {highs[mid - 1]}L AND {left} OR {SORT_KEY} >= {lows[mid]}L AND {right})"
