"""A tiled, bit-packed adjacency matrix for large clusters with too many edges, and too many missing edges, to list.

Rows are numbered by cluster and key and split into blocks, so every edge points from an earlier row to a later one.
The edges between two blocks form a tile, stored as one table row. A PageRank iteration is then a matrix-vector product,
and triangles are counted by multiplying tiles. Each task holds only a few tiles at a time, regardless of cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabweave.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_count,
    choose_num_partitions,
)
from tabweave.functions.bit_tiles import (
    count_tile_triangles,
    assemble_tile_from_words,
    build_adjacency_tile,
    pass_on,
)
from tabweave.functions.columns import double_array_sql, quoted
from tabweave.operators.numbering import number_rows
from tabweave.operators.similarity import Points

ROWS_PER_BLOCK = 2048
MAX_GROUPS_PER_TASK = 32

# Storing a pair as an edge-list row costs about as much as this many matrix entries.
BITS_PER_LISTED_PAIR = 32

_TILE_FIELDS = "low bigint, high bigint, first bigint, last bigint, height bigint, width bigint, bits binary"
_VALUE_FIELDS = "position bigint, value double"


@dataclass(frozen=True)
class LinkMatrix:
    """The adjacency matrix of whole clusters of the instance graph, or of the dense cores of any graph.

    Attributes:
        rows: Each member's ``id``, ``component``, ``degree`` and ``position``.
        num_rows: The number of members.
        tiles: The adjacency ``bits`` of each block pair ``low`` <= ``high`` with at least one edge. Only blocks from
            ``first`` to ``last`` can be adjacent to both.
    """

    rows: DataFrame
    num_rows: int
    tiles: DataFrame

    @classmethod
    def of(cls, members: DataFrame, points: Points, radius: float) -> LinkMatrix:
        """Build the matrix from points. ``members`` lists whole clusters as ``id``, ``component`` and ``degree``."""
        rows, num_rows = _assign_positions(members)
        vectors = points.rows.selectExpr(
            f"{quoted(points.key)} AS id", f"{double_array_sql(points.features)} AS x"
        )
        blocks = _blocks(
            _with_block_ranges(rows).join(vectors, "id"),
            _collect_by_position(F.col("x")).alias("vectors"),
        )
        sides = [
            ("block", "explode(sequence(block, last))"),
            ("explode(sequence(first, block))", "block"),
        ]
        block_pairs = _replicate_and_group(
            blocks, ("low", "high"), sides, groups_per_row="last - block + 1"
        )
        tiles = block_pairs.applyInArrow(
            lambda block_pair: build_adjacency_tile(radius, block_pair), _TILE_FIELDS
        )
        return cls(rows, num_rows, checkpoint(tiles))

    @classmethod
    def of_edges(cls, members: DataFrame, edges: DataFrame) -> LinkMatrix:
        """Build the matrix from edges, which must not cross clusters. Up to 64 are packed into each shuffled word."""
        rows, num_rows = _assign_positions(members)
        blocks = _blocks(_with_block_ranges(rows), F.count("*").alias("size"))
        for endpoint in ("src", "dst"):
            edges = edges.join(
                broadcast_if_small(
                    rows.select("id", "position").toDF(endpoint, f"{endpoint}_at"),
                    num_rows,
                ),
                endpoint,
            )
        size = ROWS_PER_BLOCK
        row = "least(src_at, dst_at)"
        column = "greatest(src_at, dst_at)"
        cell = f"{row} % {size} * {size} + {column} % {size}"
        words = (
            edges.selectExpr(
                f"{row} DIV {size} AS low",
                f"{column} DIV {size} AS high",
                f"{cell} AS cell",
            )
            .groupBy("low", "high", F.expr("cell DIV 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(cell % 64 AS INT))) AS bits"))
            .join(
                broadcast_if_small(
                    blocks.selectExpr("block AS low", "last", "size AS height"),
                    num_rows,
                ),
                "low",
            )
            .join(
                broadcast_if_small(
                    blocks.selectExpr("block AS high", "first", "size AS width"),
                    num_rows,
                ),
                "high",
            )
        )
        tiles = words.groupBy("low", "high").applyInArrow(
            lambda tile: assemble_tile_from_words(size, tile), _TILE_FIELDS
        )
        return cls(rows, num_rows, checkpoint(tiles))

    def received(self, rows: DataFrame, message: Column) -> DataFrame:
        """Sum ``message`` over each ``id``'s neighbours with a smaller key. ``rows`` holds all members, with values."""
        vectors = rows.groupBy(_block_index().alias("low")).agg(
            _collect_by_position(F.coalesce(message, F.lit(0.0))).alias("sent")
        )
        joined = self.tiles.join(broadcast_if_small(vectors, self.num_rows), "low")
        return self._totals(
            joined.mapInArrow(partial(pass_on, ROWS_PER_BLOCK), _VALUE_FIELDS),
            "received",
        )

    def triangle_counts(self) -> DataFrame:
        """Return ``id`` and ``triangle_count``. Each tile is replicated to every block triple it is a side of."""
        sides = [
            ("low", "high", "explode(sequence(high, last))"),
            ("low", "explode(sequence(low, high))", "high"),
            ("explode(sequence(first, low))", "low", "high"),
        ]
        triples = _replicate_and_group(
            self.tiles, ("one", "two", "three"), sides, groups_per_row="high - low + 1"
        )
        counts = triples.applyInArrow(
            lambda tiles: count_tile_triangles(ROWS_PER_BLOCK, tiles), _VALUE_FIELDS
        )
        return self._totals(counts, "triangle_count")

    def _totals(self, values: DataFrame, name: str) -> DataFrame:
        entries = self.rows.selectExpr("position", "0D AS value", "id").unionByName(
            values, allowMissingColumns=True
        )
        return (
            entries.groupBy("position")
            .agg(F.max("id").alias("id"), F.sum("value").alias(name))
            .drop("position")
        )


def _assign_positions(members: DataFrame) -> tuple[DataFrame, int]:
    rows = members.select("id", "component", "degree")
    return checkpoint_with_count(
        number_rows(rows, ["component", "id"], "position", start=0)
    )


def _with_block_ranges(rows: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` block of each row's cluster."""
    ranges = rows.groupBy("component").agg(
        F.min(_block_index()).alias("first"), F.max(_block_index()).alias("last")
    )
    return rows.join(broadcast_if_small(*checkpoint_with_count(ranges)), "component")


def _blocks(rows_with_ranges: DataFrame, content: Column) -> DataFrame:
    blocks = rows_with_ranges.groupBy(_block_index().alias("block"))
    return checkpoint(
        blocks.agg(F.min("first").alias("first"), F.max("last").alias("last"), content)
    )


def _block_index() -> Column:
    return F.expr(f"position DIV {ROWS_PER_BLOCK}")


def _collect_by_position(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
        "value"
    ]


def _replicate_and_group(
    rows: DataFrame,
    keys: Sequence[str],
    sides: Sequence[Sequence[str]],
    groups_per_row: str,
) -> GroupedData:
    """Replicate each row to the groups given by ``sides``. Groups are compute-heavy, so repartition even a few."""
    num_groups = rows.selectExpr(f"sum({groups_per_row})").first()[0] or 0
    copies = (
        rows.selectExpr(
            "*",
            f"{side_index} AS side",
            *(f"{sql} AS {key}" for sql, key in zip(side, keys)),
        )
        for side_index, side in enumerate(sides)
    )
    num_partitions = choose_num_partitions(
        rows.sparkSession, num_groups, 1, MAX_GROUPS_PER_TASK
    )
    return (
        reduce(DataFrame.union, copies)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
    )
