"""Graph measures for feature graphs stored as one row of adjacency lists each.

A feature graph has one vertex per column, so its size is bounded by the schema rather than the row count, but there
can be one graph per dataset or threshold. Adjacency lists let array expressions process any number of graphs in
parallel, without a Spark job per iteration. The results match those of the join-based operators on the same graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.functions import graph_measures
from tabweave.functions.columns import name_array, double_literal_sql
from tabweave.operators.graph_features import (
    FEATURE_ITERATIONS,
    SCORE_DECIMALS,
    check_importance_method,
)
from tabweave.operators.pagerank import ITERATIONS, RESET_PROBABILITY

# A complete graph of this size takes 64 MB per row. For larger graphs, use ``feature_graph`` and the general operators.
MAX_VERTICES = 4096

_NEIGHBOUR_COUNTS_SQL = "transform(neighbours, near -> CAST(size(near) AS BIGINT))"

_TRIANGLES_SQL = """
    transform(neighbours, near ->
        aggregate(near, 0L, (total, other) -> total + size(array_intersect(near, neighbours[other]))) DIV 2)
"""

_COMPONENTS_SQL = """
    aggregate(
        neighbours,
        struct(transform(neighbours, (near, vertex) -> vertex) AS labels, array(-1) AS before),
        (state, turn) -> IF(state.labels = state.before, state, struct(
            zip_with(neighbours, state.labels, (near, own) ->
                least(own, array_min(transform(near, other -> state.labels[state.labels[other]])))) AS labels,
            state.labels AS before)),
        state -> state.labels)
"""


def fits_in_row(names: Sequence[str]) -> bool:
    """Return whether a graph with these vertices is small enough to pack into one row."""
    return len(names) <= MAX_VERTICES


def _sum_sql(array_sql: str, zero: str = "0L") -> str:
    return f"aggregate({array_sql}, {zero}, (total, term) -> total + term)"


def _pagerank_sql(iterations: int, reset: float) -> str:
    inflow_sql = "aggregate(near, 0D, (total, other) -> total + ranks[other] / size(neighbours[other]))"
    return f"""
        aggregate(
            array_repeat(0, {iterations}),
            array_repeat(1D, size(neighbours)),
            (ranks, turn) -> transform(neighbours, near -> {double_literal_sql(reset)} + {double_literal_sql(1 - reset)} * {inflow_sql}),
            ranks -> zip_with(
                ranks, array_repeat({_sum_sql("ranks", "0D")} / size(ranks), size(ranks)), (own, mean) -> own / mean))
    """


@dataclass(frozen=True)
class PackedGraphs:
    """Undirected graphs that share the same vertex names, stored one per row.

    Attributes:
        rows: One row per graph, with the ``by`` columns and ``neighbours``, a list of adjacent indices for each vertex.
        names: The vertex names, sorted so that the smallest index corresponds to the smallest name.
        by: The grouping columns that identify each graph; empty for a single graph.
    """

    rows: DataFrame
    names: Sequence[str]
    by: Sequence[str] = ()

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        edge_condition: Column,
        names: Sequence[str],
        by: Sequence[str] = (),
    ) -> PackedGraphs:
        """Build graphs that connect ``feature_a`` and ``feature_b`` wherever ``edge_condition`` is true.

        Every group produces a graph, even if it has no edges.
        """
        if not fits_in_row(names):
            raise ValueError(
                f"Only graphs of up to {MAX_VERTICES} vertices can be packed, not of {len(names)}."
            )
        names = sorted(names)
        a, b = (
            (F.array_position(name_array(names), F.col(f"feature_{side}")) - 1).cast(
                "int"
            )
            for side in "ab"
        )
        symmetric_edges = F.array(
            *(
                F.struct(src.alias("vertex"), dst.alias("other"))
                for src, dst in ((a, b), (b, a))
            )
        )
        neighbours_sql = f"transform(sequence(0, {len(names) - 1}), vertex -> coalesce(lists[vertex], array()))"
        rows = (
            pairs.select(*by, F.inline_outer(F.when(edge_condition, symmetric_edges)))
            .groupBy(*by, "vertex")
            .agg(F.sort_array(F.collect_set("other")).alias("near"))
            .groupBy(*by)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(IF(isnull(vertex), NULL, struct(vertex, near)))) AS lists"
                )
            )
            .selectExpr(*by, f"{neighbours_sql} AS neighbours")
        )
        return cls(rows, names, by)

    @classmethod
    def from_edges(cls, edges: DataFrame, names: Sequence[str]) -> PackedGraphs:
        """Pack the edge table of a single feature graph."""
        return cls.from_pairs(
            edges.selectExpr("src AS feature_a", "dst AS feature_b"), F.lit(True), names
        )

    def vertex_measures(
        self, iterations: int = ITERATIONS, reset: float = RESET_PROBABILITY
    ) -> DataFrame:
        """Return one row of measures per graph and vertex ``id``. Spark prunes measures not selected downstream.

        The measures are ``num_links``, ``degree``, ``in_degree`` and ``out_degree`` (an undirected link counts as one
        edge in each direction), ``component`` (labelled by its smallest vertex name), ``triangle_count``, and the
        remaining ``NODE_FEATURES``.
        """
        names = name_array(self.names)
        return (
            self.rows.selectExpr(
                *self.by,
                f"{_NEIGHBOUR_COUNTS_SQL} AS links",
                f"{_pagerank_sql(iterations, reset)} AS ranks",
                f"{_COMPONENTS_SQL} AS labels",
                f"{_TRIANGLES_SQL} AS triangles",
            )
            .select("*", F.posexplode(names).alias("vertex", "id"))
            .select(
                *self.by,
                "id",
                F.expr("links[vertex] AS num_links"),
                F.expr("2 * links[vertex] AS degree"),
                F.expr("links[vertex] AS in_degree"),
                F.expr("links[vertex] AS out_degree"),
                F.expr("ranks[vertex] AS pagerank"),
                names[F.expr("labels[vertex]")].alias("component"),
                F.expr("triangles[vertex] AS triangle_count"),
                graph_measures.local_clustering("triangles[vertex]", "links[vertex]"),
                F.expr(
                    f"try_divide(2 * links[vertex], {len(self.names) - 1}) AS degree_centrality"
                ),
                F.expr("links[vertex] / greatest(links[vertex], 1) AS in_out_ratio"),
            )
        )

    def graph_features(self) -> DataFrame:
        """Return one row per graph with the eight graph-level features. An undirected link counts as two edges."""
        return self.rows.selectExpr(
            *self.by,
            f"{len(self.names)} AS num_vertices",
            f"{_sum_sql(_NEIGHBOUR_COUNTS_SQL)} AS num_edges",
            f"size(array_distinct({_COMPONENTS_SQL})) AS num_components",
            f"{_sum_sql(_TRIANGLES_SQL)} DIV 3 AS num_triangles",
        ).select(*self.by, *graph_measures.graph_feature_columns())

    def importance(self, method: str | Column) -> DataFrame:
        """Rank each graph's vertices, returning ``feature``, ``score``, ``importance`` (score / max) and ``position``.

        'pagerank' scores all vertices, while 'degree' omits isolated ones. Pass a ``by`` column as ``method`` to
        choose the method per graph.
        """
        method = (
            F.lit(check_importance_method(method))
            if isinstance(method, str)
            else method
        )
        degree_scores = F.expr("transform(neighbours, near -> 2D * size(near))")
        pagerank_scores = F.expr(_pagerank_sql(FEATURE_ITERATIONS, RESET_PROBABILITY))
        ranking_sql = f"""
            sort_array(transform(scores, (score, vertex) ->
                struct(-round(score, {SCORE_DECIMALS}) AS place, vertex AS vertex, score AS score)))
        """
        return (
            self.rows.select(
                *self.by,
                F.when(method == "degree", degree_scores)
                .otherwise(pagerank_scores)
                .alias("scores"),
            )
            .selectExpr(
                *self.by, "scores", f"posexplode({ranking_sql}) AS (place, entry)"
            )
            .filter("entry.score > 0")
            .select(
                *self.by,
                name_array(self.names)[F.col("entry.vertex")].alias("feature"),
                F.col("entry.score"),
                F.expr("entry.score / array_max(scores) AS importance"),
                F.expr("place + 1L AS position"),
            )
        )
