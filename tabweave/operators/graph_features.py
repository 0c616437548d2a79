"""Graph-level, component-level and vertex-level metrics for graphs of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import checkpoint_with_count, run_concurrently
from tabweave.functions import graph_measures
from tabweave.graph import Graph, require_graph
from tabweave.operators.components import connected_components
from tabweave.operators.degrees import DEGREE_COLUMNS, degrees
from tabweave.operators.numbering import number_rows
from tabweave.operators.pagerank import RESET_PROBABILITY, pagerank
from tabweave.operators.subgraphs import drop_dangling_edges, stored_simple
from tabweave.operators.triangles import (
    local_clustering,
    count_assigned_triangles,
    triangle_total,
)

IMPORTANCE_METHODS = ("pagerank", "degree")

# Features and rankings use fewer iterations than standalone PageRank.
FEATURE_ITERATIONS = 10

# Round scores before comparing them, so floating-point summation order cannot affect tie-breaking.
SCORE_DECIMALS = 6

_RATIOS = ("degree_centrality", "in_out_ratio")


def compute_graph_metrics(graph: Graph, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``num_vertices``, ``num_edges``, ``density`` and ``avg_degree``, counting all rows of both tables.

    If ``by`` is given, those columns identify separate graphs in both tables, and the result has one row per graph.
    """
    rows = (
        require_graph(graph)
        .vertices.select(*by, F.lit(True).alias("is_vertex"))
        .union(graph.edges.select(*by, F.lit(False)))
    )
    counts = rows.groupBy(*by).agg(
        F.expr("count_if(is_vertex) AS num_vertices"),
        F.expr("count_if(NOT is_vertex) AS num_edges"),
    )
    return counts.select("*", graph_measures.density(), graph_measures.avg_degree())


def component_count(graph: Graph) -> DataFrame:
    """Return a single row with ``num_components``, including isolated vertices."""
    return connected_components(graph).selectExpr(
        "count_if(id = component) AS num_components"
    )


def graph_features(
    graph: Graph, features: Sequence[str] = graph_measures.GRAPH_FEATURES
) -> DataFrame:
    """Return the requested graph-level features as a single row of doubles.

    Defaults to the ``compute_graph_metrics`` columns plus components, triangles, clustering and connectivity.
    Components and triangles are only counted if one of the ``features`` depends on them.
    """
    counters = {
        count_name: counter
        for count_name, counter, derived_feature in (
            ("num_components", component_count, "connectivity"),
            ("num_triangles", triangle_total, "clustering_coefficient"),
        )
        if {count_name, derived_feature}
        & _resolve_features(features, graph_measures.GRAPH_FEATURES)
    }
    simple_graph = stored_simple(graph) if counters else require_graph(graph)
    jobs = [
        lambda counter=counter: counter(simple_graph).first()[0]
        for counter in counters.values()
    ]
    counts = dict(zip(counters, run_concurrently(graph.edges.sparkSession, jobs)))
    count_columns = {
        name: F.lit(counts.get(name)).cast("bigint")
        for name in ("num_components", "num_triangles")
    }
    return (
        compute_graph_metrics(graph)
        .withColumns(count_columns)
        .select(graph_measures.graph_feature_columns())
        .select(*features)
    )


def with_graph_features(vertices: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add a row of graph features to every vertex, with counts as integers. Conflicting names get prefix ``graph_``."""
    constants = {}
    for name, value in features_df.first().asDict().items():
        column = f"graph_{name}" if name in vertices.columns else name
        constants[column] = F.lit(value).cast(
            "bigint" if name.startswith("num_") else "double"
        )
    return vertices.withColumns(constants)


def compute_component_metrics(graph: Graph) -> DataFrame:
    """Compute the vertex count, edge row count, density, average degree and triangle count of each ``component``."""
    simple_graph = stored_simple(graph)
    labels, triangle_counts = run_concurrently(
        graph.edges.sparkSession,
        [
            lambda: connected_components(simple_graph),
            lambda: count_assigned_triangles(simple_graph),
        ],
    )
    # Assign each edge and triangle to one of its vertices and pre-aggregate, so hub vertices do not skew the join.
    per_vertex = (
        drop_dangling_edges(graph)
        .selectExpr("src AS id", "1 AS edges", "0 AS triangles")
        .union(triangle_counts.selectExpr("id", "0", "triangles"))
        .groupBy("id")
        .agg(F.sum("edges").alias("edges"), F.sum("triangles").alias("triangles"))
    )
    return (
        labels.join(per_vertex, "id", "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("num_vertices"),
            F.expr("coalesce(sum(edges), 0) AS num_edges"),
            F.expr("coalesce(sum(triangles), 0) AS num_triangles"),
        )
        .select(
            "component",
            "num_vertices",
            "num_edges",
            graph_measures.density(),
            graph_measures.avg_degree(),
            "num_triangles",
        )
    )


def node_features(
    graph: Graph,
    iterations: int = FEATURE_ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    include_isolated: bool = False,
    features: Sequence[str] = (*DEGREE_COLUMNS, "pagerank", *_RATIOS),
) -> DataFrame:
    """Compute ``features``, a subset of ``NODE_FEATURES``, for every edge endpoint. Only the required algorithms run.

    Degree centrality is the degree divided by the number of other result rows, so it can exceed 1. The in/out ratio
    falls back to the in-degree when the out-degree is 0. Ids missing from the vertex table get rank and clustering 0.
    """
    requested = _resolve_features(features, graph_measures.NODE_FEATURES)
    rows = degrees(require_graph(graph).edges)
    if include_isolated:
        rows = rows.join(graph.vertices.select("id"), "id", "full").fillna(
            0, DEGREE_COLUMNS
        )
    algorithms = {
        "pagerank": lambda: pagerank(graph, iterations, reset_probability),
        "clustering_coefficient": lambda: local_clustering(graph),
    }
    needed = [name for name in algorithms if name in requested]
    for name, values in zip(
        needed,
        run_concurrently(
            graph.edges.sparkSession, [algorithms[name] for name in needed]
        ),
    ):
        rows = rows.join(values.select("id", name), "id", "left").fillna(0, [name])
    return (with_degree_ratios(rows) if requested & set(_RATIOS) else rows).select(
        "id", *features
    )


def with_degree_ratios(degrees_df: DataFrame) -> DataFrame:
    """Add ``degree_centrality`` and ``in_out_ratio`` to a table of degrees."""
    checkpointed, num_rows = checkpoint_with_count(degrees_df)
    return checkpointed.selectExpr(
        "*",
        f"try_divide(degree, {num_rows - 1}) AS degree_centrality",
        "in_degree / greatest(out_degree, 1) AS in_out_ratio",
    )


def importance(graph: Graph, method: str = "pagerank") -> DataFrame:
    """Rank all vertices by 'pagerank', or all edge endpoints by 'degree'. See ``rank_scores`` for the output."""
    if check_importance_method(method) == "pagerank":
        return rank_scores(pagerank(graph, FEATURE_ITERATIONS).toDF("id", "score"))
    return rank_scores(
        degrees(require_graph(graph).edges).selectExpr("id", "degree AS score")
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Return ``id``, ``importance`` (positive ``score`` / max score) and 1-based ``position``, breaking ties by id."""
    ranked = number_rows(
        scores, [F.round("score", SCORE_DECIMALS).desc(), "id"], "position"
    )
    max_score = ranked.agg(F.max("score")).scalar()
    return ranked.select(
        "id", (F.col("score") / max_score).alias("importance"), "position"
    )


def check_importance_method(method: str) -> str:
    """Return ``method`` if it is supported, otherwise raise ``ValueError``."""
    if method not in IMPORTANCE_METHODS:
        raise ValueError(
            f"Unknown importance method {method!r}; choose from {list(IMPORTANCE_METHODS)}."
        )
    return method


def _resolve_features(features: Sequence[str], supported: Sequence[str]) -> set[str]:
    if unknown := [name for name in features if name not in supported]:
        raise ValueError(f"Unknown features {unknown}; choose from {list(supported)}.")
    return set(features)
