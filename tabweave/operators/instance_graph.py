"""Graphs whose vertices are the rows of a table and whose edges link similar rows.

Edges are directed from the smaller key to the larger. Algorithms operate on the raw keys; ``with_instance_ids``
converts them to the ``instance_<key>`` ids used for storage and display.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint
from tabweave.functions.columns import KEY, TARGET, double_sql, select_columns, quoted
from tabweave.graph import Graph
from tabweave.operators.numbering import with_row_ids
from tabweave.operators.projections import find_approximate_pairs
from tabweave.operators.sampling import sample_rows
from tabweave.operators.similarity import (
    MIN_SIMILARITY,
    Points,
    find_close_pairs,
    find_close_pairs_between,
    similarity_to_radius,
    similarity,
)

NAME_PREFIX = "instance_"


@dataclass(frozen=True, kw_only=True)
class MergeResult(Graph):
    """The vertices and edges added by a merge, plus ``kept_edges``, the existing edges that it retained."""

    kept_edges: DataFrame


def format_instance_id(key: str) -> Column:
    """Return the ``instance_<key>`` vertex id for a key column."""
    return F.concat(F.lit(NAME_PREFIX), F.col(key).cast("string"))


def build_instance_vertices(
    rows: DataFrame,
    features: Sequence[str],
    key: str = KEY,
    keep: Sequence[str] = (),
    target: str = TARGET,
) -> DataFrame:
    """Build one vertex per row: ``id``, ``type``, ``target_value`` (0 if absent), ``feature_sum`` and ``keep``."""
    return rows.selectExpr(
        f"{quoted(key)} AS id",
        "'data_instance' AS type",
        f"{double_sql(target) if target in rows.columns else '0D'} AS target_value",
        f"{' + '.join(map(double_sql, features))} AS feature_sum",
        *map(quoted, keep),
    )


def instance_graph(
    points: Points,
    min_similarity: float = MIN_SIMILARITY,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> Graph:
    """Link each pair of rows in a ``by`` group whose similarity ``1 / (1 + distance)`` exceeds ``min_similarity``."""
    pairs = find_close_pairs(points, similarity_to_radius(min_similarity), by)
    vertices = build_instance_vertices(
        points.rows, points.features, points.key, [*by, *keep]
    )
    return Graph(vertices, _pairs_to_edges(pairs, by), is_simple=True)


def build_approximate_graph(
    points: Points, min_similarity: float = MIN_SIMILARITY, max_miss: float = 0.01
) -> Graph:
    """Build the instance graph with a cheaper join that misses each edge with probability at most ``max_miss``."""
    edges = _pairs_to_edges(
        find_approximate_pairs(points, similarity_to_radius(min_similarity), max_miss)
    )
    return Graph(
        build_instance_vertices(points.rows, points.features, points.key),
        edges,
        is_simple=True,
    )


def build_sampled_graph(
    table: DataFrame,
    features: Sequence[str] | None = None,
    key: str = KEY,
    sample_size: int | None = 100,
    min_similarity: float = MIN_SIMILARITY,
) -> Graph:
    """Build a graph with instance ids from a sample, or all rows if ``sample_size`` is None. The key may be absent."""
    sample = sample_rows(with_row_ids(table, key), sample_size, key)
    return with_instance_ids(
        instance_graph(Points.of(sample, features, key), min_similarity)
    )


def with_instance_ids(graph: Graph) -> Graph:
    """Convert vertex ids and edge endpoints to ``instance_<key>`` ids."""
    return Graph(
        graph.vertices.withColumn("id", format_instance_id("id")),
        graph.edges.withColumns(
            {endpoint: format_instance_id(endpoint) for endpoint in ("src", "dst")}
        ),
        graph.is_simple,
    )


def with_key_ids(graph: Graph, key: str = KEY) -> Graph:
    """Convert an incremental graph's ids and endpoints back to keys, which compare numerically and join faster."""
    key_type = graph.vertices.schema[key].dataType
    endpoints = (
        F.substr(col, F.lit(len(NAME_PREFIX) + 1)).cast(key_type).alias(col)
        for col in ("src", "dst")
    )
    return Graph(
        graph.vertices.select(F.col(quoted(key)).alias("id")),
        graph.edges.select(*endpoints),
        is_simple=True,
    )


def build_id_only_graph(
    points: Points, min_similarity: float = MIN_SIMILARITY
) -> Graph:
    """Build the instance graph with id columns only, checkpointing the edges for algorithms that reread them."""
    graph = instance_graph(points, min_similarity)
    return Graph(
        graph.vertices.select("id"),
        checkpoint(graph.edges.select("src", "dst")),
        is_simple=True,
    )


def build_incremental_graph(
    points: Points, min_similarity: float = MIN_SIMILARITY
) -> Graph:
    """Build a graph with instance ids whose vertices retain their key and features, so new rows can be linked later."""
    return with_instance_ids(
        instance_graph(points, min_similarity, keep=[points.key, *points.features])
    )


def compute_graph_delta(
    existing: Points, incoming: Points, min_similarity: float = MIN_SIMILARITY
) -> Graph:
    """Return the vertices and incident edges that rows with new keys add to an incremental graph.

    Existing rows are never compared with each other again.
    """
    columns = [incoming.key, *incoming.features]
    flagged = [
        select_columns(side.rows, columns).withColumn(
            "is_known", F.lit(side is existing)
        )
        for side in (existing, incoming)
    ]
    all_points = Points(
        flagged[0].union(flagged[1]),
        existing.num_rows + incoming.num_rows,
        incoming.features,
        incoming.key,
    )
    pairs = (
        find_close_pairs_between(
            incoming,
            all_points,
            similarity_to_radius(min_similarity),
            carry=["is_known"],
        )
        .filter("dst_is_known OR src < dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst", "distance")
    )
    vertices = build_instance_vertices(
        incoming.rows, incoming.features, incoming.key, columns
    )
    return with_instance_ids(Graph(vertices, _pairs_to_edges(pairs)))


def flag_new_edges(edges: DataFrame, delta: Graph) -> DataFrame:
    """Return the edges of a graph just updated with ``delta``, with ``is_new`` set on those incident to a new vertex.

    A ``MergeResult`` already holds the remaining edges, so they are reused unless it added a vertex with a null id.
    """
    if (
        isinstance(delta, MergeResult)
        and not delta.vertices.filter("id IS NULL").count()
    ):
        old_edges = delta.kept_edges
    else:
        old_edges = drop_incident_edges(edges, delta.vertices, delta.vertices.count())
    return delta.edges.withColumn("is_new", F.lit(True)).unionByName(
        old_edges.withColumn("is_new", F.lit(False))
    )


def drop_incident_edges(
    edges: DataFrame, vertices: DataFrame, num_vertices: int
) -> DataFrame:
    """Drop the edges that have an endpoint in ``vertices``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            broadcast_if_small(vertices.select("id").toDF(endpoint), num_vertices),
            endpoint,
            "left_anti",
        )
    return edges


def _pairs_to_edges(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return pairs.select(
        *by,
        "src",
        "dst",
        F.lit("similarity").alias("relationship"),
        similarity().alias("weight"),
        "distance",
    )
