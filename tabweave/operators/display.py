"""Convert graphs to tables for visualisation and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.functions.columns import select_columns, quoted
from tabweave.graph import Graph, require_graph
from tabweave.operators.graph_features import node_features
from tabweave.operators.subgraphs import limit_vertices


def build_display_graph(
    graph: Graph,
    max_nodes: int = 1000,
    node_size: str = "degree",
    edge_width: str | None = None,
) -> Graph:
    """Return the subgraph induced by the first ``max_nodes`` vertices by id, with ``node_size`` and ``edge_width``.

    ``node_size`` names a vertex column or, if there is no such column, a node feature computed over the full graph.
    ``edge_width`` names an edge column and defaults to ``correlation``, then ``weight``, then a constant width of 1.
    """
    subgraph = limit_vertices(graph, max_nodes)
    if node_size in graph.vertices.columns:
        vertices = subgraph.vertices.withColumn("node_size", F.col(quoted(node_size)))
    else:
        node_sizes = node_features(graph, include_isolated=True, features=[node_size])
        vertices = subgraph.vertices.join(node_sizes.toDF("id", "node_size"), "id")
    width_column = edge_width or next(
        (name for name in ("correlation", "weight") if name in graph.edges.columns),
        None,
    )
    width = F.col(quoted(width_column)) if width_column else F.lit(1.0)
    return Graph(
        vertices, subgraph.edges.select("src", "dst", width.alias("edge_width"))
    )


def union_vertices_and_edges(graph: Graph) -> DataFrame:
    """Union vertices and edges with a ``kind`` discriminator column. Columns specific to the other kind are null."""
    vertices = require_graph(graph).vertices.select(F.lit("vertex").alias("kind"), "*")
    return vertices.unionByName(
        graph.edges.select(F.lit("edge").alias("kind"), "*"), allowMissingColumns=True
    )


def join_vertex_attribute(graph: Graph, attribute: str) -> DataFrame:
    """Join a vertex attribute onto both endpoints of each edge, as ``src_<attribute>`` and ``dst_<attribute>``."""
    edges = require_graph(graph).edges
    attribute_columns = [f"{endpoint}_{attribute}" for endpoint in ("src", "dst")]
    for endpoint, name in zip(("src", "dst"), attribute_columns):
        edges = edges.join(
            graph.vertices.select("id", attribute).toDF(endpoint, name), endpoint
        )
    return select_columns(edges, [*graph.edges.columns, *attribute_columns])
