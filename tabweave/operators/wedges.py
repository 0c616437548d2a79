"""Approximate triangle counting by wedge sampling.

Each edge is oriented away from its lower-degree endpoint, and two outgoing edges of the same centre vertex form a
*wedge*. Every triangle closes exactly one wedge. The sampling rate increases until enough closed wedges are found to
meet the error bound. Only the edges of sampled centres are shuffled; the rest are just scanned. See Seshadhri, Pinar
and Kolda, *Wedge Sampling for Computing Clustering Coefficients and Triangle Counts on Large Graphs* (2014).
"""

from __future__ import annotations

import logging
import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint, checkpoint_with_count
from tabweave.functions.hashing import uniform
from tabweave.graph import Graph, require_graph
from tabweave.operators.degrees import degrees
from tabweave.operators.subgraphs import filter_induced_edges
from tabweave.operators.triangles import HUB_DEGREE

log = logging.getLogger(__name__)

SAMPLED_EDGES_PER_HUB = 8

# The initial sampling rate is chosen to meet the error bound if this fraction of the wedges is closed.
ASSUMED_CLOSURE_RATE = 1 / 16

# Added to the closed-wedge count when estimating the variance, so a sample with none is not mistaken for a precise one.
CLOSED_WEDGE_PSEUDOCOUNT = 10
MAX_ODDS_GROWTH = 64

STRATA_PER_ROW = 65_536


def estimate_triangle_total(
    graph: Graph, relative_error: float = 0.02, absolute_error: float = 10.0
) -> float:
    """Estimate the triangle count, ignoring dangling edges. The method is deterministic and the same at any graph size.

    Sampling stops once the standard error is at most the larger of ``relative_error`` times the estimate and
    ``absolute_error``. This takes about ``1 / relative_error**2`` closed wedges. A graph with almost no triangles
    requires sampling a quarter of its wedges, unless a larger absolute error is allowed.
    """
    if relative_error <= 0 or absolute_error <= 0:
        raise ValueError(
            f"Both errors must be positive, not {relative_error} and {absolute_error}."
        )

    def allowed_variance(total: float) -> float:
        return max(relative_error * total, absolute_error) ** 2

    edges = _orient_edges(require_graph(graph))
    out_degrees = edges.groupBy("src").count().filter("count > 1")
    centres = checkpoint(
        out_degrees.selectExpr("src", "count * (count - 1D) / 2 AS most_wedges")
    )
    if not (max_wedges := centres.agg(F.sum("most_wedges")).first()[0]):
        return 0.0
    assumed_triangles = max(ASSUMED_CLOSURE_RATE * max_wedges, absolute_error**2)
    odds = 1.5 * assumed_triangles / allowed_variance(assumed_triangles)
    for attempt in count():
        rate = odds / (1 + odds)
        num_closed = _count_closed_wedges(
            graph, _sample_wedges(graph, edges, centres, rate, attempt)
        )
        variance_ratio = (
            (num_closed + CLOSED_WEDGE_PSEUDOCOUNT)
            * (1 - rate)
            / rate**2
            / allowed_variance(num_closed / rate)
        )
        log.info("Found %d closed wedges at the sampling rate %.3g", num_closed, rate)
        if variance_ratio <= 1:
            return num_closed / rate
        odds *= min(1.5 * variance_ratio, MAX_ODDS_GROWTH)


def _orient_edges(graph: Graph) -> DataFrame:
    """Orient edges from lower to higher degree. Hubs are detected from an edge sample; any vertex order is correct."""
    edges = graph.edges.select("src", "dst").filter("src != dst")
    sampled_degrees = degrees(
        edges.filter(uniform("src", "dst") < SAMPLED_EDGES_PER_HUB / HUB_DEGREE)
    )
    hubs, num_hubs = checkpoint_with_count(
        sampled_degrees.filter(F.col("degree") > SAMPLED_EDGES_PER_HUB).select(
            "id", "degree"
        )
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            broadcast_if_small(hubs.toDF(endpoint, f"{endpoint}_degree"), num_hubs),
            endpoint,
            "left",
        )
    src_first = "IF(src_degree = dst_degree, src < dst, src_degree < dst_degree)"
    return edges.fillna(0, ["src_degree", "dst_degree"]).selectExpr(
        f"IF({src_first}, src, dst) AS src", f"IF({src_first}, dst, src) AS dst"
    )


def _sample_wedges(
    graph: Graph, edges: DataFrame, centres: DataFrame, rate: float, attempt: int
) -> DataFrame:
    """Sample wedges without replacement at ``rate`` and return their endpoints, ``low`` and ``high``.

    Each centre's wedges are indexed and split into strata, with at most one sampled per stratum. A centre whose first
    sampled index is beyond its maximum possible wedge count is pruned before its neighbours are collected.
    """
    stride = math.floor(1 / rate)

    def sample_wedge_index(stratum: Column) -> Column:
        return stratum * stride + F.floor(
            uniform("src", stratum, seed=2 * attempt) * stride
        )

    sampled_centres = centres.filter(
        sample_wedge_index(F.lit(0).cast("bigint")) < F.col("most_wedges")
    ).select("src")
    centre_edges = edges.join(
        broadcast_if_small(*checkpoint_with_count(sampled_centres)), "src", "left_semi"
    )
    strata = f"sequence(batch * {STRATA_PER_ROW}, least((batch + 1) * {STRATA_PER_ROW} - 1, wedges DIV {stride}))"
    return (
        filter_induced_edges(centre_edges, graph.vertices)
        .groupBy("src")
        .agg(F.sort_array(F.collect_set("dst")).alias("ends"))
        .selectExpr("*", "size(ends) * (size(ends) - 1L) DIV 2 AS wedges")
        .selectExpr(
            "*",
            f"explode(sequence(0L, wedges DIV {stride} DIV {STRATA_PER_ROW})) AS batch",
        )
        .selectExpr("*", f"explode({strata}) AS at")
        .withColumn("wedge", sample_wedge_index(F.col("at")))
        .filter(
            (F.col("wedge") < F.col("wedges"))
            & (uniform("src", "at", seed=2 * attempt + 1) < rate * stride)
        )
        .selectExpr("*", "floor((1 + sqrt(1 + 8 * wedge)) / 2) AS second")
        .selectExpr(
            "ends[int(wedge - second * (second - 1) DIV 2)] AS low",
            "ends[int(second)] AS high",
        )
    )


def _count_closed_wedges(graph: Graph, wedges: DataFrame) -> int:
    wedge_counts = broadcast_if_small(
        *checkpoint_with_count(wedges.groupBy("low", "high").count())
    )
    pairs = graph.edges.selectExpr(
        "least(src, dst) AS low", "greatest(src, dst) AS high"
    )
    return (
        pairs.join(wedge_counts, ["low", "high"])
        .distinct()
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
