"""Exact k-nearest-neighbour search and k-NN graph construction.

Each row emits at most k pairs per ball tree tile it visits, regardless of how many rows lie within the radius. The
graph therefore grows linearly with the row count, even for dense tables whose full similarity graph is too large to store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabweave.functions.columns import select_columns, quoted
from tabweave.graph import Graph
from tabweave.operators.balls import nearest_by_tile
from tabweave.operators.instance_graph import build_instance_vertices
from tabweave.operators.similarity import (
    MIN_SIMILARITY,
    Points,
    similarity_to_radius,
    similarity,
)

NUM_NEIGHBOURS = 10


def find_nearest_neighbours(
    queries: Points, references: Points, radius: float, k: int = 1
) -> DataFrame:
    """Return the k nearest references within the radius of each query.

    The result has ``src`` (query), ``dst`` (reference), ``distance`` and a 1-based ``rank``. Distances are compared to
    9 decimal places, with ties broken by the smaller key. A query with fewer than k references in range yields fewer
    rows, and a row present in both inputs matches itself.
    """
    return _select_top_k(
        nearest_by_tile(
            queries, _limit_duplicate_points(references, _validate_k(k)), radius, k
        ),
        k,
    )


def nearest_neighbour_graph(
    points: Points, k: int = NUM_NEIGHBOURS, min_similarity: float = MIN_SIMILARITY
) -> Graph:
    """Build a directed graph linking each row to its k most similar other rows, subject to ``min_similarity``.

    Edges match those of the instance graph, plus a ``rank`` as in ``find_nearest_neighbours``. Mutual neighbours have
    an edge in each direction.
    """
    k_with_self = _validate_k(k) + 1
    candidates = nearest_by_tile(
        points,
        _limit_duplicate_points(points, k_with_self),
        similarity_to_radius(min_similarity),
        k_with_self,
    )
    edges = _select_top_k(candidates.filter("src != dst"), k).select(
        "src",
        "dst",
        F.lit("similarity").alias("relationship"),
        similarity().alias("weight"),
        "distance",
        "rank",
    )
    return Graph(
        build_instance_vertices(points.rows, points.features, points.key), edges
    )


def _validate_k(k: int) -> int:
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, not {k}.")
    return k


def _limit_duplicate_points(points: Points, k: int) -> Points:
    """Keep the k smallest keys among rows with identical features, since only those can win a tie-break.

    Each task drops its excess duplicates before the shuffle.
    """
    columns = [points.key, *points.features]
    duplicates_window = Window.partitionBy(*map(quoted, points.features)).orderBy(
        quoted(points.key)
    )
    ranked = points.rows.select(
        F.struct(*map(quoted, columns)).alias("row"),
        F.row_number().over(duplicates_window).alias("at"),
    )
    return Points.store(
        select_columns(ranked.filter(F.col("at") <= k).select("row.*"), columns),
        points.features,
        points.key,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("src").orderBy("steps", "dst"))
    return candidates.select("src", "dst", "distance", rank.alias("rank")).filter(
        F.col("rank") <= k
    )
