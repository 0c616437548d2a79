"""Test that every job expressible in SQL matches its reference query on the sample tables."""

import pytest

from tabweave.plans import (
    csv_input,
    csv_input_sql,
    datasets,
    datasets_sql,
    feature_graphs,
    feature_graphs_sql,
    instance_graphs,
    instance_graphs_sql,
    preparation,
    preparation_sql,
    statistics,
    statistics_sql,
    stored_graph,
    stored_graph_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, no_slow_steps, run_sql

JOBS_AND_SQL = {
    csv_input.csv_schema_inference: csv_input_sql.FILE_SCHEMAS,
    csv_input.cleaning_report: csv_input_sql.CLEANING_REPORT,
    csv_input.assign_row_ids: csv_input_sql.ROW_IDS,
    preparation.drop_missing: preparation_sql.COMPLETE_INSPECTIONS,
    preparation.clean_observations: preparation_sql.CLEANED_OBSERVATIONS,
    preparation.clean_mixed_table: preparation_sql.CLEANED_INSPECTIONS,
    preparation.outlier_bounds: preparation_sql.OUTLIER_BOUNDS,
    preparation.outlier_filter_joint: preparation_sql.JOINT_OUTLIERS,
    preparation.input_sample: preparation_sql.SAMPLE,
    statistics.describe_columns: statistics_sql.COLUMN_SUMMARIES,
    statistics.column_profile: statistics_sql.COLUMN_PROFILES,
    statistics.pairwise_correlations: statistics_sql.RAW_CORRELATIONS,
    statistics.strong_correlations: statistics_sql.STRONG_CORRELATIONS,
    statistics.correlation_summary: statistics_sql.CORRELATION_SUMMARY,
    statistics.wide_strong_correlations: statistics_sql.STRONG_CHANNEL_CORRELATIONS,
    statistics.approx_correlations: statistics_sql.ALL_CHANNEL_CORRELATIONS,
    statistics.mutual_info_edges: statistics_sql.MUTUAL_INFORMATION_EDGES,
    feature_graphs.feature_vertices: feature_graphs_sql.FEATURE_VERTICES,
    feature_graphs.feature_graph_build: feature_graphs_sql.EDGES_WITH_IMPORTANCE,
    feature_graphs.feature_importance: feature_graphs_sql.IMPORTANCE_BY_PAGERANK,
    feature_graphs.feature_importance_degree: feature_graphs_sql.IMPORTANCE_BY_DEGREE,
    feature_graphs.feature_matrix: feature_graphs_sql.FEATURE_MATRIX,
    feature_graphs.configured_feature_run: feature_graphs_sql.SELECTED_FEATURES,
    feature_graphs.dependency_groups: feature_graphs_sql.DEPENDENCY_GROUPS,
    feature_graphs.feature_graph_display: feature_graphs_sql.DRAWING,
    feature_graphs.correlation_threshold_sweep: feature_graphs_sql.THRESHOLD_SWEEP,
    feature_graphs.redundant_feature_groups: feature_graphs_sql.REDUNDANCY_GROUPS,
    instance_graphs.instance_vertices: instance_graphs_sql.INSTANCE_VERTICES,
    instance_graphs.sampled_instance_graph: instance_graphs_sql.SAMPLED_EDGES,
    instance_graphs.instance_graph_build: instance_graphs_sql.SIMILARITY_EDGES,
    instance_graphs.instance_node_features: instance_graphs_sql.NODE_FEATURES,
    instance_graphs.instance_graph_features: instance_graphs_sql.GRAPH_FEATURES,
    instance_graphs.similarity_threshold_sweep: instance_graphs_sql.THRESHOLD_SWEEP,
    instance_graphs.instance_clusters: instance_graphs_sql.CLUSTERS,
    instance_graphs.row_graph_matrix: instance_graphs_sql.ROW_MATRIX,
    instance_graphs.new_row_links: instance_graphs_sql.NEAREST_KNOWN_ROWS,
    instance_graphs.instance_graph_merge: instance_graphs_sql.MERGED_EDGES,
    instance_graphs.merged_graph_analysis: instance_graphs_sql.MERGED_VERTEX_MEASURES,
    instance_graphs.dense_graph_clusters: instance_graphs_sql.DENSE_CLUSTERS,
    instance_graphs.nearest_neighbour_graph: instance_graphs_sql.NEAREST_NEIGHBOUR_EDGES,
    stored_graph.node_degrees: stored_graph_sql.DEGREES,
    stored_graph.in_degrees: stored_graph_sql.IN_DEGREES,
    stored_graph.out_degrees: stored_graph_sql.OUT_DEGREES,
    stored_graph.component_count: stored_graph_sql.COMPONENT_COUNT,
    stored_graph.triangle_total: stored_graph_sql.TRIANGLE_TOTAL,
    stored_graph.pagerank: stored_graph_sql.PAGERANK,
    stored_graph.pagerank_transitions: stored_graph_sql.TRANSITIONS,
    stored_graph.ranked_graph_build: stored_graph_sql.RANKED_GRAPH,
    stored_graph.stored_graph_feature_run: stored_graph_sql.SELECTED_FEATURES,
    stored_graph.weighted_pagerank: stored_graph_sql.WEIGHTED_PAGERANK,
    stored_graph.connected_components: stored_graph_sql.COMPONENTS,
    stored_graph.triangle_count: stored_graph_sql.TRIANGLE_COUNTS,
    stored_graph.local_clustering: stored_graph_sql.LOCAL_CLUSTERING,
    stored_graph.graph_metrics: stored_graph_sql.GRAPH_METRICS,
    stored_graph.graph_features: stored_graph_sql.GRAPH_FEATURES,
    stored_graph.component_metrics: stored_graph_sql.COMPONENT_METRICS,
    stored_graph.node_features: stored_graph_sql.NODE_FEATURES,
    stored_graph.importance_pagerank: stored_graph_sql.IMPORTANCE_BY_PAGERANK,
    stored_graph.importance_degree: stored_graph_sql.IMPORTANCE_BY_DEGREE,
    stored_graph.induced_subgraph: stored_graph_sql.SUBGRAPH_EDGES,
    stored_graph.simplify_graph: stored_graph_sql.SIMPLE_EDGES,
    stored_graph.visualization_export: stored_graph_sql.EXPORT,
    stored_graph.unweighted_graph_display: stored_graph_sql.UNWEIGHTED_VISUALIZATION,
    datasets.dataset_cleaning: datasets_sql.CLEANING_COUNTS,
    datasets.dataset_samples: datasets_sql.SAMPLES,
    datasets.dataset_column_profiles: datasets_sql.COLUMN_PROFILES,
    datasets.dataset_feature_graphs: datasets_sql.FEATURE_EDGES,
    datasets.dataset_graph_features: datasets_sql.GRAPH_FEATURES,
    datasets.dataset_feature_importance: datasets_sql.FEATURE_IMPORTANCE,
    datasets.dataset_instance_graphs: datasets_sql.INSTANCE_GRAPH_METRICS,
    datasets.edge_stability: datasets_sql.EDGE_STABILITY,
    streams.stream_column_profile: streams_sql.COLUMN_PROFILES,
    streams.stream_daily_statistics: streams_sql.DAILY_STATISTICS,
    streams.stream_feature_graph: streams_sql.CORRELATION_EDGES,
    streams.stream_outlier_screen: streams_sql.OUTLIER_SCREENING_RESULTS,
    streams.stream_similarity_edges: streams_sql.SIMILARITY_EDGES,
    streams.stream_instance_clusters: instance_graphs_sql.CLUSTERS,
    streams.stream_node_degrees: stored_graph_sql.DEGREES,
    streams.stream_connected_components: stored_graph_sql.COMPONENTS,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    with no_slow_steps(spark):
        result = job(spark, data_dir).toArrow()

    assert_same_table(result, run_sql(data_dir, JOBS_AND_SQL[job]))
