"""Executor-side helpers for building and multiplying bit-packed tiles of an adjacency matrix.

Entry (``i``, ``j``) of tile (``low``, ``high``) is set if row ``i`` of block ``low`` has an edge to the later row ``j``
of block ``high``. Results contain one ``value`` per ``position``, the global row index across all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tabweave.functions.ball_tiles import PAIRS_PER_STEP, within_radius_masks
from tabweave.functions.batches import as_matrix


def build_adjacency_tile(radius: float, sides: pa.Table) -> pa.Table:
    """Build the tile (``height``, ``width``, ``bits``) for two blocks of ``vectors``, or no rows if it has no edges."""
    sides = sides.sort_by("side")
    rows, columns = (as_matrix(vectors.values) for vectors in sides["vectors"])
    chunks = np.array_split(rows, math.ceil(len(rows) * len(columns) / PAIRS_PER_STEP))
    with np.errstate(over="ignore", invalid="ignore"):
        adj = np.vstack(
            [next(within_radius_masks(chunk, columns, [radius])) for chunk in chunks]
        )
    if sides["low"][0] == sides["high"][0]:
        adj = np.triu(adj, 1)
    meta = {
        "low": sides["low"][:1],
        "high": sides["high"][:1],
        "first": sides["first"][1:],
        "last": sides["last"][:1],
    }
    tile = pa.table(
        {
            **meta,
            "height": adj.shape[:1],
            "width": adj.shape[1:],
            "bits": [np.packbits(adj).tobytes()],
        }
    )
    return tile if adj.any() else tile[:0]


def assemble_tile_from_words(block_rows: int, words: pa.Table) -> pa.Table:
    """Assemble a tile from indexed 64-bit words whose ``bits`` cover a full-size tile in row-major order."""
    packed = np.zeros(math.ceil(block_rows**2 / 64), "<i8")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    adj = np.unpackbits(
        packed.view(np.uint8), count=block_rows**2, bitorder="little"
    ).reshape(block_rows, block_rows)
    adj = adj[: words["height"][0].as_py(), : words["width"][0].as_py()]
    meta = words.select(["low", "high", "first", "last", "height", "width"])[:1]
    return meta.append_column("bits", [[np.packbits(adj).tobytes()]])


def pass_on(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply each tile's ``sent`` vector by its adjacency matrix, yielding the sum of incoming values per column."""
    for batch in batches:
        for i in range(batch.num_rows):
            (tile,) = batch.slice(i, 1).to_pylist()
            yield _to_position_batch(
                tile["high"] * block_rows,
                np.einsum("i,ij->j", tile["sent"], _unpack_tile(tile)),
            )


def count_tile_triangles(block_rows: int, tiles: pa.Table) -> pa.Table:
    """Count the triangles per vertex that have one vertex in each of three blocks, given the tiles between them."""
    if tiles.num_rows < 3:
        return pa.table(_to_position_batch(0, np.empty(0)))
    tile_ab, tile_ac, tile_bc = tiles.sort_by("side").to_pylist()
    # No entry of a matrix product exceeds the block's row count, so float32 is exact.
    adj_ab, adj_ac, adj_bc = (
        _unpack_tile(tile).astype(np.float32) for tile in (tile_ab, tile_ac, tile_bc)
    )
    triangles_ac = adj_ab @ adj_bc * adj_ac
    triangles_bc = adj_ab.T @ adj_ac * adj_bc
    block_counts = (
        (tile_ab["low"], triangles_ac),
        (tile_bc["low"], triangles_bc),
        (tile_bc["high"], triangles_ac.T),
    )
    return pa.Table.from_batches(
        [
            _to_position_batch(block * block_rows, counts.sum(axis=1, dtype=float))
            for block, counts in block_counts
        ]
    )


def _unpack_tile(tile: dict) -> np.ndarray:
    bits = np.unpackbits(
        np.frombuffer(tile["bits"], np.uint8), count=tile["height"] * tile["width"]
    )
    return bits.reshape(tile["height"], tile["width"])


def _to_position_batch(offset: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"position": offset + np.arange(len(values)), "value": values}
    )
