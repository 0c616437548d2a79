"""Compute the k-skyband of terms: those dominated by fewer than k other terms.

One term *dominates* another if its group count is at least as high, its language count is at most as high, and it sorts
earlier in UTF-8 order. It then ranks higher under any score that increases with the first count and decreases with the
second, regardless of rounding, so the skyband contains the top k terms. A term with k dominators also has k dominators
in the skyband, so partial skybands can be merged into the global one. See Papadias et al., *Progressive Skyline
Computation in Database Systems* (2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.llm.texts import run_start_mask, dense_ids

TERMS_PER_MERGE = 200_000
BANDS_PER_MERGE = 16
TERMS_PER_STEP = 256


def skyband(
    terms: DataFrame, group: Sequence[str], k: int, max_group_terms: int
) -> DataFrame:
    """Return the rows (``term``, ``count``, ``lang_count``, ...) in the k-skyband of each group.

    Each partition is pruned to its local skyband before the shuffle. The results are merged in a tree whose depth
    depends on ``max_group_terms``. A task holds only one skyband and one batch in memory at a time.
    """
    prune_fn = partial(_compute_partition_skybands, group, k)
    bands = terms.sortWithinPartitions(*group, "term").mapInArrow(
        prune_fn, terms.schema
    )
    num_buckets = max(1, math.ceil(max_group_terms / TERMS_PER_MERGE))
    while True:
        shuffled = bands.repartition(
            *group, F.pmod(F.xxhash64("term"), F.lit(num_buckets))
        )
        bands = shuffled.sortWithinPartitions(*group, "term").mapInArrow(
            prune_fn, terms.schema
        )
        if num_buckets == 1:
            return bands
        num_buckets = math.ceil(num_buckets / BANDS_PER_MERGE)


class Skyband:
    """The incremental skyband of one group. Terms must arrive in UTF-8 order, so none can dominate an earlier one."""

    def __init__(self, k: int):
        self.k = k
        self.counts = self.lang_counts = np.empty(0, np.int64)

    def admit(self, counts: np.ndarray, lang_counts: np.ndarray) -> np.ndarray:
        """Update the skyband with the next terms and return a mask of those that belong to it."""
        admitted = np.empty(len(counts), bool)
        for start in range(0, len(counts), TERMS_PER_STEP):
            chunk = slice(start, start + TERMS_PER_STEP)
            count = counts[chunk, None]
            lang_count = lang_counts[chunk, None]
            band_dominators = np.count_nonzero(
                (self.counts >= count) & (self.lang_counts <= lang_count), axis=1
            )
            chunk_dominators = np.count_nonzero(
                np.tril((count.T >= count) & (lang_count.T <= lang_count), -1), axis=1
            )
            admitted[chunk] = keep_mask = band_dominators + chunk_dominators < self.k
            self.counts = np.append(self.counts, count[keep_mask])
            self.lang_counts = np.append(self.lang_counts, lang_count[keep_mask])
        return admitted


def _compute_partition_skybands(
    group: Sequence[str], k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key, band = None, None
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(*(dense_ids(batch[name]) for name in group))
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            rows = batch[start:end]
            if (key := [rows[name][0].as_py() for name in group]) != current_key:
                current_key, band = key, Skyband(k)
            yield rows.filter(
                band.admit(rows["count"].to_numpy(), rows["lang_count"].to_numpy())
            )
