"""Jobs that build and analyse instance graphs, in which each vertex is a table row and edges connect similar rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabweave.execution import checkpoint, run_concurrently, session_options
from tabweave.functions.columns import KEY, TARGET, select_columns
from tabweave.graph import Graph
from tabweave.operators import (
    clusters,
    display,
    instance_graph,
    nearest,
    neighbourhoods,
    row_features,
)
from tabweave.operators.cleaning import SCAN_OPTIONS, clean
from tabweave.operators.components import connected_components
from tabweave.operators.degrees import degrees
from tabweave.operators.incremental import IncrementalGraph, RowIndex
from tabweave.operators.instance_graph import format_instance_id, with_instance_ids
from tabweave.operators.pagerank import pagerank
from tabweave.operators.similarity import MIN_SIMILARITY, Points, select_valid_rows
from tabweave.operators.triangles import triangle_counts
from tabweave.plans import inputs
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import FEATURES


def instance_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex, with its label and feature sum, per observation whose features are all finite."""
    valid_df = select_valid_rows(inputs.load_observations(spark, data_dir), FEATURES)
    return instance_graph.build_instance_vertices(valid_df, FEATURES).withColumn(
        "id", format_instance_id("id")
    )


def sampled_instance_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_size: int | None = 100,
) -> DataFrame:
    """Write the ``instance_graph`` of a sample of the cleaned inspections.

    Returns its edges with each endpoint's feature sum.
    """
    inspections_df, feature_cols = inputs.load_inspections(spark, data_dir)
    cleaned_df = select_columns(
        clean(inspections_df, feature_cols).rows, [inputs.INSPECTION_KEY, *feature_cols]
    )
    graph = instance_graph.build_sampled_graph(
        cleaned_df, feature_cols, inputs.INSPECTION_KEY, sample_size
    )
    output_folder = OutputFolder(spark, output, "sampled_instance_graph")
    return display.join_vertex_attribute(
        output_folder.write_graph("instance_graph", graph), "feature_sum"
    )


def instance_graph_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Write the ``instance_graph`` of all cleaned observations and return its edges. Supports incremental merges."""
    with session_options(spark, SCAN_OPTIONS):
        return (
            _open_stored_graph(spark, output, min_similarity)
            .build(_load_cleaned_points(spark, data_dir))
            .edges
        )


def instance_node_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Write the degrees, PageRank and degree ratios of each non-isolated cleaned observation as ``node_features``."""
    features_df = row_features.linked_row_features(
        _load_cleaned_points(spark, data_dir), min_similarity
    )
    output_folder = OutputFolder(spark, output, "instance_node_features")
    return output_folder.write(
        "node_features", features_df.withColumn("id", format_instance_id("id"))
    )


def instance_graph_features(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Compute the eight graph-level features for the instance graph of all cleaned observations."""
    return neighbourhoods.instance_graph_features(
        _load_cleaned_points(spark, data_dir), min_similarity
    )


def similarity_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.4, 0.5, 0.6, 0.8),
) -> DataFrame:
    """How large and how linked the observations' instance graph is at each least similarity."""
    return neighbourhoods.threshold_sweep(
        inputs.load_observation_points(spark, data_dir), thresholds
    )


def instance_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Cluster the observations by connected component, write ``members``, and summarise the label per cluster."""
    members_df = clusters.cluster_rows(
        inputs.load_observation_points(spark, data_dir), min_similarity, keep=[TARGET]
    )
    return neighbourhoods.summarise_clusters(
        OutputFolder(spark, output, "instance_clusters").write("members", members_df)
    )


def dense_graph_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
    degree_error: float = 0.0125,
) -> DataFrame:
    """Write the cluster and degree of each cleaned inspection as ``members``, even when the similarity graph is dense.

    Clusters are exact. Degrees have a relative standard error of at most ``degree_error``; with the default, degrees
    below 6,400 are exact.
    """
    points = _load_cleaned_inspection_points(spark, data_dir)
    members_df = clusters.with_cluster_sizes(
        clusters.cluster_rows(points, min_similarity, degree_error=degree_error)
    )
    output_folder = OutputFolder(spark, output, "dense_graph_clusters")
    return output_folder.write(
        "members", members_df.select(points.key, "component", "cluster_size", "degree")
    )


def nearest_neighbour_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_neighbours: int = nearest.NUM_NEIGHBOURS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Write the k-nearest-neighbour graph of the cleaned inspections as ``instance_graph`` and return its edges.

    Each row has at most ``num_neighbours`` outgoing edges, however dense the data is. The graph is valid input for
    any stored-graph job.
    """
    graph = nearest.nearest_neighbour_graph(
        _load_cleaned_inspection_points(spark, data_dir), num_neighbours, min_similarity
    )
    return (
        OutputFolder(spark, output, "nearest_neighbour_graph")
        .write_graph("instance_graph", with_instance_ids(graph))
        .edges
    )


def row_graph_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Write each observation with its vertex degrees, PageRank and clustering coefficient as ``row_matrix``."""
    matrix_df = row_features.with_row_graph_features(
        inputs.load_observation_points(spark, data_dir), min_similarity
    )
    return OutputFolder(spark, output, "row_graph_matrix").write(
        "row_matrix", matrix_df
    )


def new_row_links(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """For each new observation, count the similar existing observations and find the nearest of them."""
    new_points = Points.of(inputs.new_observations(spark, data_dir), FEATURES)
    return neighbourhoods.nearest_known(
        new_points, inputs.load_observation_points(spark, data_dir), min_similarity
    )


def instance_graph_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Merge the new observations into the graph written by ``instance_graph_build`` and return the merged edges.

    If the output folder has no graph yet, one is first built from all valid observations. An interrupted merge is
    safe to rerun.
    """
    graph = _open_stored_graph(spark, output, min_similarity)
    delta_graph = _merge_new_observations(spark, data_dir, graph)
    return instance_graph.flag_new_edges(graph.read().edges, delta_graph).drop(
        "relationship"
    )


def merged_graph_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Merge the new observations into a stored ``instance_graph`` and compute vertex measures on the result.

    Writes degrees, PageRank, component and triangle count as ``vertex_measures``. The base graph is built from the
    valid observations on the first run only, and its folder can be used as input for any stored-graph job.
    """
    output_folder = OutputFolder(spark, output, "merged_graph_analysis")
    stored_graph = IncrementalGraph(
        RowIndex(output_folder, FEATURES, KEY, min_similarity)
    )
    new_vertices_df = _merge_new_observations(
        spark, data_dir, stored_graph
    ).vertices.selectExpr(f"{KEY} AS id", "true AS is_new")
    graph = instance_graph.with_key_ids(stored_graph.read())
    graph = replace(
        graph, vertices=checkpoint(graph.vertices), edges=checkpoint(graph.edges)
    )

    measures_df = graph.vertices.join(new_vertices_df, "id", "left").join(
        degrees(graph.edges).drop("degree"), "id", "left"
    )
    measures_df = measures_df.fillna({"is_new": False, "in_degree": 0, "out_degree": 0})
    algorithms = [
        lambda: checkpoint(connected_components(graph)),
        partial(triangle_counts, graph),
    ]
    components_df, triangles_df = run_concurrently(spark, algorithms)
    for result_df in (
        pagerank(graph, components=components_df),
        components_df,
        triangles_df,
    ):
        measures_df = measures_df.join(result_df, "id")
    return output_folder.write(
        "vertex_measures", measures_df.withColumnRenamed("id", KEY)
    )


def approx_similarity_edges(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.4,
    max_miss: float = 0.01,
) -> DataFrame:
    """Return the edges of an approximate instance graph of the observations at a large radius, without writing them.

    Each edge is missed with probability at most ``max_miss``, and edges between identical rows are never missed.
    The returned weights and distances are exact.
    """
    graph = instance_graph.build_approximate_graph(
        inputs.load_observation_points(spark, data_dir), min_similarity, max_miss
    )
    return with_instance_ids(graph).edges.drop("relationship")


def _open_stored_graph(
    spark: SparkSession, output: str | None, min_similarity: float
) -> IncrementalGraph:
    return IncrementalGraph(
        RowIndex(
            OutputFolder(spark, output, "instance_graph_build"),
            FEATURES,
            KEY,
            min_similarity,
        )
    )


def _merge_new_observations(
    spark: SparkSession, data_dir: str, graph: IncrementalGraph
) -> Graph:
    base_points = None
    if not graph.exists():
        base_points = inputs.load_observation_points(spark, data_dir)
        graph.build(base_points)
    return graph.merge(inputs.new_observations(spark, data_dir), built_from=base_points)


def _load_cleaned_points(spark: SparkSession, data_dir: str) -> Points:
    return Points.of(inputs.load_cleaned_observations(spark, data_dir), FEATURES)


def _load_cleaned_inspection_points(spark: SparkSession, data_dir: str) -> Points:
    (inspections_df, feature_cols), key_col = (
        inputs.load_inspections(spark, data_dir),
        inputs.INSPECTION_KEY,
    )
    return Points.of(
        select_columns(
            clean(inspections_df, feature_cols).rows, [key_col, *feature_cols]
        ),
        feature_cols,
        key_col,
    )
