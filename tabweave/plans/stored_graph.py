"""Jobs that read a property graph from the ``graph_vertices`` and ``graph_edges`` tables or another job's output.

Degrees and edge counts use every edge row. PageRank, components and triangles use only edges with both endpoints in
the vertex table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.functions.graph_measures import global_clustering
from tabweave.graph import Graph
from tabweave.operators import (
    components,
    degrees,
    display,
    subgraphs,
    triangles,
    wedges,
)
from tabweave.operators import graph_features as measures
from tabweave.operators import pagerank as ranking
from tabweave.settings import RunSettings
from tabweave.sources.graphs import read_graph, read_graph_table
from tabweave.sources.output import OutputFolder

log = logging.getLogger(__name__)

EDGE_COLUMNS = ("src", "dst", "relationship", "weight")


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each id in the edge table."""
    return degrees.degrees(read_graph_table(spark, data_dir, "edges"))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of each id with at least one incoming edge."""
    return degrees.in_degrees(read_graph_table(spark, data_dir, "edges"))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each id with at least one outgoing edge."""
    return degrees.out_degrees(read_graph_table(spark, data_dir, "edges"))


def pagerank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ranking.ITERATIONS,
    reset: float = ranking.RESET_PROBABILITY,
) -> DataFrame:
    """Compute the PageRank of every vertex using a fixed number of iterations."""
    return ranking.pagerank(_load_graph(spark, data_dir), iterations, reset)


def pagerank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its PageRank transition probability."""
    return ranking.compute_transitions(_load_graph(spark, data_dir))


def ranked_graph_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = ranking.ITERATIONS,
    reset: float = ranking.RESET_PROBABILITY,
) -> DataFrame:
    """Write ``ranked_graph`` with all input columns, vertex PageRank scores and edge transition probabilities.

    Returns the vertices and edges in one table. The written graph's folder is a valid input for every other job in
    this module.
    """
    ranked_graph = ranking.ranked_graph(read_graph(spark, data_dir), iterations, reset)
    stored_graph = OutputFolder(spark, output, "ranked_graph_build").write_graph(
        "ranked_graph", ranked_graph
    )
    edge_columns = [
        name
        for name in (*EDGE_COLUMNS, "transition")
        if name in stored_graph.edges.columns
    ]
    return display.union_vertices_and_edges(
        Graph(stored_graph.vertices, stored_graph.edges.select(edge_columns))
    )


def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Run PageRank until every vertex's score is guaranteed to be within ``tolerance`` of its converged value."""
    return ranking.run_pagerank_until_converged(_load_graph(spark, data_dir), tolerance)


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with transition probabilities proportional to edge weights."""
    return ranking.pagerank(_load_graph(spark, data_dir), weight="weight")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with the smallest id in its connected component."""
    return components.connected_components(_load_graph(spark, data_dir))


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected components, including isolated vertices."""
    return measures.component_count(_load_graph(spark, data_dir))


def triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct triangles."""
    return triangles.triangle_total(_load_graph(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that contain each vertex."""
    return triangles.triangle_counts(_load_graph(spark, data_dir))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's neighbour count and local clustering coefficient."""
    return triangles.local_clustering(_load_graph(spark, data_dir))


def graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's vertex count, edge count, density and average degree."""
    return measures.compute_graph_metrics(_load_graph(spark, data_dir))


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight exact graph-level features, including component and triangle counts."""
    return measures.graph_features(_load_graph(spark, data_dir))


def approx_triangle_total(
    spark: SparkSession, data_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Count vertices and edges, and estimate the triangle count and global clustering by wedge sampling."""
    graph = _load_graph(spark, data_dir)
    return (
        measures.compute_graph_metrics(graph)
        .withColumn(
            "num_triangles",
            F.lit(wedges.estimate_triangle_total(graph, relative_error)),
        )
        .select("num_vertices", "num_edges", "num_triangles", global_clustering())
    )


def component_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, density and triangle count of each connected component."""
    return measures.compute_component_metrics(_load_graph(spark, data_dir))


def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees, PageRank, centrality and in-out ratio for each id in the edge table."""
    return measures.node_features(_load_graph(spark, data_dir))


def stored_graph_feature_run(
    spark: SparkSession,
    data_dir: str | None,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compute the configured node and graph features for any stored graph, returning one row per vertex.

    Writes ``node_features``, ``graph_features`` and ``drawing``. Only the algorithms these outputs need are run.
    """
    graph = read_graph(
        spark, data_dir or settings.input, settings.vertex_table, settings.edge_table
    )
    output_folder = OutputFolder(
        spark, output or settings.output, "stored_graph_feature_run"
    )
    node_columns = settings.enabled(settings.node_features)
    graph_columns = settings.enabled(settings.graph_features)

    nodes = measures.node_features(
        graph,
        settings.pagerank_iterations,
        settings.reset_probability,
        include_isolated=True,
        features=node_columns,
    )
    nodes = output_folder.write(
        "node_features", nodes.join(graph.vertices, "id", "left_semi")
    )
    enriched_graph = Graph(
        graph.vertices.drop(*node_columns).join(nodes, "id"), graph.edges
    )
    display_graph = display.build_display_graph(
        enriched_graph, settings.max_nodes, settings.node_size, settings.edge_width
    )
    output_folder.write_graph("drawing", display_graph)
    # Parquet requires at least one column, so fall back to the vertex count if no graph features are enabled.
    summary = output_folder.write(
        "graph_features",
        measures.graph_features(graph, graph_columns or ["num_vertices"]),
    )
    return measures.with_graph_features(nodes, summary) if graph_columns else nodes


def importance_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vertices by PageRank, with importance normalised to a maximum of 1."""
    return measures.importance(_load_graph(spark, data_dir), "pagerank")


def importance_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ids in the edge table by degree, with importance normalised to a maximum of 1."""
    vertex_degrees = node_degrees(spark, data_dir)
    return measures.rank_scores(vertex_degrees.selectExpr("id", "degree AS score"))


def induced_subgraph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vertex_type: str = "feature",
) -> DataFrame:
    """Write the subgraph induced by vertices of ``vertex_type`` as ``subgraph`` and return its edges."""
    subgraph = subgraphs.induced_subgraph(
        _load_graph(spark, data_dir), F.col("type") == vertex_type
    )
    return (
        OutputFolder(spark, output, "induced_subgraph")
        .write_graph("subgraph", subgraph)
        .edges
    )


def simplify_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate edges to one per adjacent vertex pair, write the result as ``simple_graph`` and return its edges."""
    graph = _load_graph(spark, data_dir)
    simple_graph = OutputFolder(spark, output, "simplify_graph").write_graph(
        "simple_graph", subgraphs.simplify(graph)
    )
    dropped = subgraphs.count_dropped_edges(graph, simple_graph).first()
    log.info(
        "Dropped %d edge rows as self-loops and %d for an unlisted end",
        dropped.self_loops,
        dropped.unlisted_ends,
    )
    return simple_graph.edges


def visualization_export(
    spark: SparkSession, data_dir: str, output: str | None = None, max_nodes: int = 100
) -> DataFrame:
    """Write the subgraph of the first ``max_nodes`` vertices by id as ``export`` and return it as one table."""
    subgraph = subgraphs.limit_vertices(_load_graph(spark, data_dir), max_nodes)
    return display.union_vertices_and_edges(
        OutputFolder(spark, output, "visualization_export").write_graph(
            "export", subgraph
        )
    )


def unweighted_graph_display(
    spark: SparkSession, data_dir: str, output: str | None = None, max_nodes: int = 1000
) -> DataFrame:
    """Write a display graph of the first ``max_nodes`` vertices as ``drawing``, using only ids and edge endpoints.

    Vertices are sized by their degree in the full graph. Returns the vertices and edges in one table, where vertex
    rows use their id for both ``src`` and ``dst``.
    """
    graph = read_graph(spark, data_dir)
    display_graph = display.build_display_graph(
        Graph(graph.vertices.select("id"), graph.edges.select("src", "dst")), max_nodes
    )
    stored_graph = OutputFolder(spark, output, "unweighted_graph_display").write_graph(
        "drawing", display_graph
    )
    endpoints = (
        F.coalesce(endpoint, "id").alias(endpoint) for endpoint in ("src", "dst")
    )
    return display.union_vertices_and_edges(stored_graph).select(
        "kind", *endpoints, "node_size", "edge_width"
    )


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    graph = read_graph(spark, data_dir)
    return Graph(
        graph.vertices,
        graph.edges.select(
            [name for name in EDGE_COLUMNS if name in graph.edges.columns]
        ),
    )
