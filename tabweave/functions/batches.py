"""Helpers for converting and batching numeric data between Spark, Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VALUES_PER_BLOCK = 4_000_000

# Computing statistics copies each block several times and does not benefit from larger blocks.
VALUES_PER_SMALL_BLOCK = 250_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length double arrays to a 2-D matrix, with nulls as NaN.

    Features are passed as a single array column because renaming many columns after filtering on all of them makes
    Spark's constraint inference take exponential time.
    """
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def blocks(
    batches: Iterable[pa.RecordBatch], max_values: int = VALUES_PER_BLOCK
) -> Iterator[pa.Table]:
    """Combine batches into non-empty blocks of bounded size, so task memory is independent of partition size."""
    buffer, num_values = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            num_values += batch.nbytes // 8
        if num_values >= max_values:
            yield pa.Table.from_batches(buffer)
            buffer, num_values = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def first_occurrence_indices(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the row index of each key's first occurrence, in ascending order."""
    indexed = pa.table(table.select(keys)).append_column(
        "_row", [np.arange(table.num_rows)]
    )
    return np.sort(
        indexed.group_by(keys, use_threads=False)
        .aggregate([("_row", "min")])["_row_min"]
        .to_numpy()
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    buffer = None
    for batch in batches:
        table = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        last_group_start = pc.index(table[key], table[key][-1]).as_py()
        if last_group_start:
            yield table[:last_group_start]
        buffer = table[last_group_start:]
    if buffer is not None:
        yield buffer


def local_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the component label of each zero-indexed vertex, computed in memory from the ``src``-``dst`` edges.

    Each iteration hooks every tree under its smallest neighbouring root and compresses paths, until no edge connects
    two trees.
    """
    root = np.arange(num_vertices, dtype=src.dtype)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return root
