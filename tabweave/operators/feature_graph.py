"""Graphs whose vertices are the columns of a table and whose edges are strong correlations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import checkpoint
from tabweave.functions.columns import KEY, TARGET, resolve_feature_columns
from tabweave.graph import Graph
from tabweave.operators import correlation
from tabweave.operators.components import connected_components
from tabweave.operators.degrees import degrees
from tabweave.operators.graph_features import graph_features
from tabweave.operators.packed_graphs import PackedGraphs, fits_in_row
from tabweave.operators.profiling import profile
from tabweave.sources.tables import create_small_table


def feature_graph(
    table: DataFrame,
    features: Sequence[str] | None = None,
    threshold: float = correlation.THRESHOLD,
    target: str = TARGET,
) -> Graph:
    """Build a graph with edges between correlated features. The target column, if present, is an isolated vertex."""
    features = resolve_feature_columns(table, features, exclude=(KEY, target))
    columns = [*features, target] if target in table.columns else features
    pairs = correlation.compute_correlations(table, features)
    return Graph(
        build_feature_vertices(table, columns),
        build_correlation_edges(pairs, threshold),
    )


def build_feature_vertices(
    table: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one vertex per numeric column, with the ``mean`` and ``std`` of its finite values.

    ``importance`` is ``|mean| + std``.
    """
    columns = resolve_feature_columns(table, columns, exclude=(KEY, *by))
    return profile(table, columns, by, ["mean", "std"]).selectExpr(
        *by,
        "feature AS id",
        "feature AS name",
        "'feature' AS type",
        "mean",
        "std",
        "abs(mean) + std AS importance",
    )


def build_correlation_edges(
    pairs: DataFrame,
    threshold: float | Column = correlation.THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one edge per direction for each pair that meets the threshold. ``weight`` is the absolute correlation."""
    return pairs.filter(correlation.reaches(threshold)).selectExpr(
        *by,
        "inline(array(struct(feature_a AS src, feature_b AS dst), struct(feature_b AS src, feature_a AS dst)))",
        "'correlation' AS relationship",
        "abs(correlation) AS weight",
        "correlation",
    )


def threshold_sweep(
    pairs: DataFrame, features: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute graph-level features of the correlation graph over ``features`` for each distinct ``threshold``.

    Graphs too large to pack into a single row are processed sequentially with the general graph operators.
    """
    thresholds = sorted(set(map(float, thresholds)))
    if thresholds and not fits_in_row(features):
        pairs = checkpoint(pairs.filter(correlation.reaches(thresholds[0])))
        results = (
            graph_features(_build_correlation_graph(pairs, features, threshold)).select(
                F.lit(threshold).alias("threshold"), "*"
            )
            for threshold in thresholds
        )
        return reduce(DataFrame.union, results)
    # Add a placeholder row per threshold so that each one produces a graph even if there are no correlations.
    placeholders = create_small_table(
        pairs.sparkSession,
        [(threshold,) for threshold in thresholds],
        "threshold double",
    )
    pairs = pairs.withColumn("threshold", F.explode(F.lit(thresholds))).unionByName(
        placeholders, allowMissingColumns=True
    )
    is_edge = correlation.reaches(F.col("threshold"))
    return PackedGraphs.from_pairs(
        pairs, is_edge, features, by=["threshold"]
    ).graph_features()


def find_redundancy_groups(
    table: DataFrame, features: Sequence[str], threshold: float = correlation.STRONG
) -> DataFrame:
    """Group correlated features into connected components and select one representative from each.

    Returns ``feature``, ``component``, ``group_size``, ``num_links`` and ``selected``. The feature with the most links
    is selected, with ties broken by smallest name. A graph too large to pack into a single row is processed with the
    general graph operators.
    """
    pairs = correlation.compute_correlations(table, features)
    if fits_in_row(features):
        vertex_metrics = PackedGraphs.from_pairs(
            pairs, correlation.reaches(threshold), features
        ).vertex_measures()
    else:
        graph = _build_correlation_graph(pairs, features, threshold)
        link_counts = degrees(graph.edges).selectExpr("id", "degree DIV 2 AS num_links")
        vertex_metrics = (
            connected_components(graph)
            .join(link_counts, "id", "left")
            .fillna(0, ["num_links"])
        )
    component_window = Window.partitionBy("component")
    groups = vertex_metrics.select(
        F.col("id").alias("feature"),
        "component",
        F.count("*").over(component_window).alias("group_size"),
        "num_links",
        (
            F.row_number().over(component_window.orderBy(F.desc("num_links"), "id"))
            == 1
        ).alias("selected"),
    )
    return checkpoint(groups)


def get_selected_features(groups: DataFrame) -> list[str]:
    """Return the sorted names of the features selected by ``find_redundancy_groups``."""
    return sorted(row.feature for row in groups.filter("selected").collect())


def _build_correlation_graph(
    pairs: DataFrame, features: Sequence[str], threshold: float
) -> Graph:
    vertices = create_small_table(
        pairs.sparkSession, [(name,) for name in features], "id string"
    )
    return Graph(
        vertices,
        checkpoint(build_correlation_edges(pairs, threshold).select("src", "dst")),
    )
