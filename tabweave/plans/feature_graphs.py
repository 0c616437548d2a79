"""Jobs that build and analyse feature graphs, in which each vertex is a table column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.execution import checkpoint
from tabweave.functions.columns import TARGET, select_columns
from tabweave.graph import Graph
from tabweave.operators import correlation, display, feature_graph, profiling
from tabweave.operators import feature_matrix as matrices
from tabweave.operators.graph_features import (
    check_importance_method,
    with_graph_features,
)
from tabweave.operators.mutual_information import compute_mutual_information
from tabweave.operators.packed_graphs import PackedGraphs
from tabweave.plans import inputs
from tabweave.settings import RunSettings
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS, create_small_table


def feature_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per numeric column of the raw inspections, regardless of column name."""
    return feature_graph.build_feature_vertices(
        *inputs.load_inspections(spark, data_dir)
    )


def feature_graph_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = correlation.THRESHOLD,
) -> DataFrame:
    """Write the ``feature_graph`` of the cleaned observations and return its edges with each endpoint's importance."""
    graph = feature_graph.feature_graph(
        inputs.load_cleaned_observations(spark, data_dir), FEATURES, threshold
    )
    output_folder = OutputFolder(spark, output, "feature_graph_build")
    return display.join_vertex_attribute(
        output_folder.write_graph("feature_graph", graph), "importance"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    method: str = "pagerank",
    threshold: float = correlation.THRESHOLD,
) -> DataFrame:
    """Rank the columns of the cleaned observations by their 'pagerank' or 'degree' in the feature graph."""
    check_importance_method(method)
    return _build_packed_graph(
        inputs.load_cleaned_observations(spark, data_dir), threshold
    ).importance(method)


def feature_importance_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the cleaned observations by degree, excluding isolated vertices."""
    ranking_df = feature_importance(spark, data_dir, method="degree")
    return ranking_df.selectExpr(
        "feature", "CAST(score AS BIGINT) AS degree", "importance", "position"
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = correlation.THRESHOLD,
) -> DataFrame:
    """Add graph-level features and column statistics to the cleaned observations and write ``feature_matrix``."""
    cleaned_df = inputs.load_cleaned_observations(spark, data_dir)
    matrix_df = matrices.feature_matrix(
        cleaned_df,
        _build_packed_graph(cleaned_df, threshold).graph_features(),
        FEATURES,
    )
    return OutputFolder(spark, output, "feature_matrix").write(
        "feature_matrix", matrix_df
    )


def configured_feature_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compute the node, statistical and graph-level features selected in ``settings``, one row per input column.

    Writes ``feature_graph`` and ``features``. Algorithms that no selected feature depends on are skipped. The target
    is included as a vertex but has no statistics.
    """
    output_folder = OutputFolder(spark, output, "configured_feature_run")
    cleaned_df = inputs.load_cleaned_observations(spark, data_dir, settings.sample_size)
    stored_graph = output_folder.write_graph(
        "feature_graph",
        feature_graph.feature_graph(
            cleaned_df, FEATURES, settings.correlation_threshold
        ),
    )
    packed_graph = PackedGraphs.from_edges(stored_graph.edges, VALUE_COLUMNS)

    measures_df = packed_graph.vertex_measures(
        settings.pagerank_iterations, settings.reset_probability
    )
    features_df = measures_df.select("id", *settings.enabled(settings.node_features))
    if settings.statistical_features:
        stats_df = profiling.profile(
            cleaned_df, FEATURES, statistics=settings.statistical_features
        )
        features_df = features_df.join(
            stats_df.drop("count").withColumnRenamed("feature", "id"), "id", "left"
        )
    if graph_feature_cols := settings.enabled(settings.graph_features):
        features_df = with_graph_features(
            features_df, packed_graph.graph_features().select(graph_feature_cols)
        )
    return output_folder.write("features", features_df)


def dependency_groups(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Group the features of the cleaned observations by linear or nonlinear dependence.

    An edge is linear if the pair meets the correlation threshold, and nonlinear if it meets only the mutual
    information threshold.
    """
    cleaned_df = inputs.load_cleaned_observations(spark, data_dir, settings.sample_size)
    is_linear = F.coalesce(
        correlation.reaches(settings.correlation_threshold), F.lit(False)
    )
    dependent_pairs_df = checkpoint(
        correlation.compute_correlations(cleaned_df, FEATURES)
        .join(
            compute_mutual_information(cleaned_df, FEATURES), ["feature_a", "feature_b"]
        )
        .filter(is_linear | (F.col("mutual_info") >= settings.mutual_info_threshold))
    )
    measures_df, linear_measures_df = (
        PackedGraphs.from_pairs(dependent_pairs_df, is_edge, FEATURES).vertex_measures()
        for is_edge in (F.lit(True), is_linear)
    )
    return measures_df.join(
        linear_measures_df.selectExpr("id", "num_links AS linear_links"), "id"
    ).selectExpr(
        "id AS feature",
        "linear_links",
        "num_links - linear_links AS nonlinear_links",
        "component",
    )


def feature_graph_display(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the wide readings' display graph as ``drawing``, sizing nodes by degree and edges by correlation."""
    readings_df, channel_cols = inputs.wide_readings(
        spark, data_dir, settings.sample_size
    )
    correlations_df = correlation.compute_correlations(readings_df, channel_cols)
    graph = Graph(
        create_small_table(
            spark, [(name,) for name in (*channel_cols, TARGET)], "id string"
        ),
        checkpoint(
            feature_graph.build_correlation_edges(
                correlations_df, settings.correlation_threshold
            )
        ),
    )
    display_graph = display.build_display_graph(
        graph, settings.max_nodes, settings.node_size, settings.edge_width
    )
    stored_graph = OutputFolder(spark, output, "feature_graph_display").write_graph(
        "drawing", display_graph
    )
    return display.union_vertices_and_edges(stored_graph).selectExpr(
        "kind",
        "coalesce(src, id) AS src",
        "coalesce(dst, id) AS dst",
        "node_size",
        "edge_width",
    )


def correlation_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.3, 0.5, 0.7, 0.9),
) -> DataFrame:
    """Compute graph-level features of the wide readings' feature graph at each threshold in a single scan."""
    readings_df, channel_cols = inputs.wide_readings(spark, data_dir)
    return feature_graph.threshold_sweep(
        correlation.compute_correlations(readings_df, channel_cols),
        [*channel_cols, TARGET],
        thresholds,
    )


def redundant_feature_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = correlation.STRONG,
) -> DataFrame:
    """Group strongly correlated channels into connected components and return the groups.

    Also writes the readings as ``reduced``, keeping one channel per group.
    """
    readings_df, channel_cols = inputs.wide_readings(spark, data_dir)
    groups_df = feature_graph.find_redundancy_groups(
        readings_df, channel_cols, threshold
    )
    reduced_df = select_columns(
        readings_df,
        [inputs.READING_KEY, *feature_graph.get_selected_features(groups_df), TARGET],
    )
    OutputFolder(spark, output, "redundant_feature_groups").write("reduced", reduced_df)
    return groups_df


def _build_packed_graph(rows: DataFrame, threshold: float) -> PackedGraphs:
    correlations_df = correlation.compute_correlations(rows, FEATURES)
    return PackedGraphs.from_pairs(
        correlations_df, correlation.reaches(threshold), VALUE_COLUMNS
    )
