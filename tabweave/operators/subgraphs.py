"""Subgraph operators: drop dangling edges, take induced subgraphs, and convert to a simple undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint
from tabweave.functions.columns import select_columns
from tabweave.graph import Graph, require_graph


def filter_induced_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the edges with both endpoints in ``ids``. Adaptive query execution splits partitions skewed by hubs."""
    filtered_edges = edges
    for endpoint in ("src", "dst"):
        filtered_edges = filtered_edges.join(
            ids.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return select_columns(filtered_edges, edges.columns)


def drop_dangling_edges(graph: Graph) -> DataFrame:
    """Return the edges whose endpoints are both vertices of the graph."""
    return (
        graph.edges
        if require_graph(graph).is_simple
        else filter_induced_edges(graph.edges, graph.vertices)
    )


def induced_subgraph(graph: Graph, condition: Column) -> Graph:
    """Return the subgraph induced by the vertices that match ``condition``, with no limit on their number."""
    vertices = require_graph(graph).vertices.filter(condition)
    return Graph(vertices, filter_induced_edges(graph.edges, vertices), graph.is_simple)


def limit_vertices(graph: Graph, max_nodes: int = 100) -> Graph:
    """Return the subgraph induced by the ``max_nodes`` vertices with the smallest ids, for visualisation."""
    vertices = require_graph(graph).vertices.orderBy("id").limit(max_nodes)
    ids = broadcast_if_small(vertices.select("id"), max_nodes)
    return Graph(vertices, filter_induced_edges(graph.edges, ids), graph.is_simple)


def simplify(graph: Graph) -> Graph:
    """Return the simple undirected graph, with ``src < dst`` and each edge's multiplicity in ``edge_rows``."""
    pairs = (
        require_graph(graph)
        .edges.filter("src != dst")
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.count("*").alias("edge_rows"))
    )
    return Graph(
        graph.vertices, filter_induced_edges(pairs, graph.vertices), is_simple=True
    )


def stored_simple(graph: Graph) -> Graph:
    """Simplify and checkpoint a graph, unless it is already simple, for operators that read it several times."""
    if require_graph(graph).is_simple:
        return graph
    return Graph(
        graph.vertices,
        checkpoint(simplify(graph).edges.select("src", "dst")),
        is_simple=True,
    )


def count_dropped_edges(graph: Graph, simple_graph: Graph) -> DataFrame:
    """Return one row counting the edges ``simplify`` dropped: ``self_loops`` and dangling edges (``unlisted_ends``)."""
    num_retained = simple_graph.edges.agg(
        F.coalesce(F.sum("edge_rows"), F.lit(0))
    ).scalar()
    counts = graph.edges.selectExpr(
        "count_if(src = dst) AS self_loops", "count_if(src != dst) AS others"
    )
    return counts.select(
        "self_loops", (F.col("others") - num_retained).alias("unlisted_ends")
    )
