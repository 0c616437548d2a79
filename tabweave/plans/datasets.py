"""Jobs that process each dataset in the observations table independently, covering all datasets in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.functions.columns import KEY, TARGET, all_finite
from tabweave.graph import Graph
from tabweave.operators import cleaning, correlation, sampling
from tabweave.operators.feature_graph import (
    build_correlation_edges,
    build_feature_vertices,
)
from tabweave.operators.graph_features import IMPORTANCE_METHODS, compute_graph_metrics
from tabweave.operators.instance_graph import instance_graph, with_instance_ids
from tabweave.operators.packed_graphs import PackedGraphs
from tabweave.operators.profiling import profile
from tabweave.operators.similarity import Points
from tabweave.plans.inputs import DATASET
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS, read_table


def dataset_cleaning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each dataset using its own outlier bounds, write ``cleaned``, and count the dropped rows by reason."""
    rows = _rows(spark, data_dir)
    folder = OutputFolder(spark, output, "dataset_cleaning")
    cleaned = folder.write(
        "cleaned", cleaning.clean_by_group(rows, DATASET, FEATURES, [TARGET])
    )
    return cleaning.build_group_report(rows, cleaned, DATASET, VALUE_COLUMNS)


def dataset_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample each dataset to its configured size, write ``samples``, and return the sampled keys."""
    sampled = sampling.sample_to_sizes(
        _rows(spark, data_dir), DATASET, read_table(spark, data_dir, "datasets")
    )
    return (
        OutputFolder(spark, output, "dataset_samples")
        .write("samples", sampled)
        .select(KEY, DATASET)
    )


def dataset_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each feature within each dataset."""
    return profile(_rows(spark, data_dir), FEATURES, by=[DATASET])


def dataset_feature_graphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``feature_graphs`` using each dataset's configured correlation threshold, and return the edges."""
    rows = _rows(spark, data_dir)
    thresholds = (
        read_table(spark, data_dir, "datasets")
        .select(DATASET, "correlation_threshold")
        .dropna()
    )
    threshold = F.coalesce("correlation_threshold", F.lit(correlation.THRESHOLD))
    graphs = Graph(
        build_feature_vertices(
            rows.filter(all_finite(FEATURES)), VALUE_COLUMNS, by=[DATASET]
        ),
        build_correlation_edges(
            _compute_dataset_correlations(rows).join(thresholds, DATASET, "left"),
            threshold,
            by=[DATASET],
        ),
    )
    return (
        OutputFolder(spark, output, "dataset_feature_graphs")
        .write_graph("feature_graphs", graphs)
        .edges
    )


def dataset_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight graph-level features of each dataset's feature graph."""
    return _build_packed_graphs(_rows(spark, data_dir)).graph_features()


def dataset_feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each dataset's columns using its configured importance method, defaulting to PageRank.

    Datasets with an unknown method are excluded from the result and written to the table ``rejected_datasets``.
    """
    methods = read_table(spark, data_dir, "datasets").select(
        DATASET, F.col("importance_method").alias("method")
    )
    is_valid_method = F.col("method").isin(*IMPORTANCE_METHODS)
    OutputFolder(spark, output, "dataset_feature_importance").write(
        "rejected_datasets", methods.filter(~is_valid_method)
    )

    graphs = _build_packed_graphs(_rows(spark, data_dir))
    valid_rows = (
        graphs.rows.join(methods, DATASET, "left")
        .fillna("pagerank", ["method"])
        .filter(is_valid_method)
    )
    ranking = PackedGraphs(valid_rows, graphs.names, [DATASET, "method"]).importance(
        F.col("method")
    )
    return ranking.select(DATASET, "feature", "method", "importance")


def dataset_instance_graphs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_size: int = 100,
) -> DataFrame:
    """Write ``instance_graphs`` built from a sample of each dataset, and return each graph's size and density."""
    rows = (
        _rows(spark, data_dir)
        .filter(all_finite(FEATURES))
        .select(KEY, DATASET, *VALUE_COLUMNS)
    )
    points = Points.store(
        sampling.sample_by_group(rows, DATASET, sample_size), FEATURES
    )
    graphs = with_instance_ids(instance_graph(points, by=[DATASET]))
    folder = OutputFolder(spark, output, "dataset_instance_graphs")
    return compute_graph_metrics(
        folder.write_graph("instance_graphs", graphs), by=[DATASET]
    )


def edge_stability(
    spark: SparkSession, data_dir: str, threshold: float = correlation.THRESHOLD
) -> DataFrame:
    """For each feature pair, compute the fraction of datasets in which it is an edge, and its mean correlation."""
    return correlation.compute_edge_stability(
        _compute_dataset_correlations(_rows(spark, data_dir)), threshold
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations").filter(
        F.col(DATASET).isNotNull()
    )


def _compute_dataset_correlations(rows: DataFrame) -> DataFrame:
    return correlation.compute_correlations(rows, FEATURES, by=[DATASET])


def _build_packed_graphs(rows: DataFrame) -> PackedGraphs:
    return PackedGraphs.from_pairs(
        _compute_dataset_correlations(rows),
        correlation.reaches(),
        VALUE_COLUMNS,
        by=[DATASET],
    )
