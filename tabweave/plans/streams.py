"""Streaming jobs that process all available data in a table and then stop.

Rerunning a job with the same output folder processes only new files. To run continuously, call ``start`` on the
underlying job from ``tabweave.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabweave.plans import inputs
from tabweave.settings import RunSettings
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import FEATURES, read_table, stream_table
from tabweave.streaming import graphs, rows, statistics


def stream_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the count and eight summary statistics for each observation feature."""
    input_stream = stream_table(spark, data_dir, "observations")
    output_folder = OutputFolder(spark, output, "stream_column_profile")
    return statistics.build_profile_job(
        input_stream, FEATURES, output_folder
    ).catch_up()


def stream_daily_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update statistics per feature and event date, handling late and duplicate observations."""
    input_stream = stream_table(spark, data_dir, "observations")
    output_folder = OutputFolder(spark, output, "stream_daily_statistics")
    return statistics.daily_statistics(input_stream, FEATURES, output_folder).catch_up()


def stream_feature_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the correlation edges between observation features."""
    input_stream = stream_table(spark, data_dir, "observations")
    output_folder = OutputFolder(spark, output, "stream_feature_graph")
    return statistics.build_correlation_edges_job(
        input_stream, FEATURES, output_folder
    ).catch_up()


def stream_outlier_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or reject each new observation using outlier bounds fitted while cleaning the existing observations."""
    return rows.build_outlier_filter_job(
        stream_table(spark, data_dir, "new_observations"),
        lambda: inputs.clean_measurements(
            inputs.load_observations(spark, data_dir)
        ).bounds,
        OutputFolder(spark, output, "stream_outlier_screen"),
    ).catch_up()


def stream_similarity_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create edges between each new observation and all similar observations received so far."""
    input_stream = stream_table(spark, data_dir, "new_observations")
    output_folder = OutputFolder(spark, output, "stream_similarity_edges")
    return graphs.build_instance_graph_job(
        input_stream, FEATURES, output_folder
    ).catch_up()


def stream_instance_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally cluster similar observations, merging clusters that a late-arriving row connects."""
    input_stream = stream_table(spark, data_dir, "observations")
    output_folder = OutputFolder(spark, output, "stream_instance_clusters")
    return graphs.build_clusters_job(input_stream, FEATURES, output_folder).catch_up()


def stream_node_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored graph's vertex degrees as edges arrive."""
    output_folder = OutputFolder(spark, output, "stream_node_degrees")
    return graphs.build_degrees_job(
        stream_table(spark, data_dir, "graph_edges"), output_folder
    ).catch_up()


def stream_connected_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored graph's connected component labels as edges arrive."""
    vertices = read_table(spark, data_dir, "graph_vertices")
    edges = stream_table(spark, data_dir, "graph_edges")
    output_folder = OutputFolder(spark, output, "stream_connected_components")
    return graphs.build_components_job(vertices, edges, output_folder).catch_up()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Score each new observation once, with a model that is trained on the first run and reloaded on later runs."""
    return rows.build_scoring_job(
        stream_table(spark, data_dir, "new_observations"),
        lambda: inputs.train_observation_model(spark, data_dir, settings),
        OutputFolder(spark, output, "stream_scoring"),
    ).catch_up()
