"""PageRank implemented with joins and aggregations.

All ranks start at 1. Each iteration sets a rank to ``reset + inflow``, where every edge contributes its share of
``1 - reset`` times its source's previous rank. Vertices without outgoing edges contribute nothing, and the final ranks
are normalised to a mean of 1. Edges with an endpoint missing from the vertices are ignored; parallel edges and
self-loops count.

The edges are partitioned by source once and never reshuffled, so an iteration shuffles only per-vertex sums. Skewed
sources, whose edges would overload a partition, are salted, and their rank is replicated to each salt value. If the
connected components are provided, each small one runs all its iterations within one partition, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import (
    broadcast_if_small,
    cached,
    checkpoint,
    checkpoint_with_count,
    rebind_to_session,
    choose_num_partitions,
    create_isolated_session,
)
from tabweave.functions.batches import rebatch_by_key
from tabweave.functions.columns import finite_or_null
from tabweave.functions.hashing import SEED
from tabweave.graph import Graph, ConvergenceError, require_graph
from tabweave.operators.degrees import out_degrees
from tabweave.operators.subgraphs import filter_induced_edges, drop_dangling_edges

RESET_PROBABILITY = 0.15
ITERATIONS = 20

ITERATIONS_PER_CHECKPOINT = 5
MIN_EDGES_PER_PARTITION = 30_000
MAX_EDGES_PER_PARTITION = 8_000_000
SAMPLED_EDGES_PER_PARTITION = 1000
MAX_SMALL_COMPONENT_EDGES = 100_000

# Every iteration runs the same small stage. Its partition count is tuned here, so adaptive query execution would only
# undo that, and using one codegen class name for all stages lets the JVM compile the code once. The loop runs in an
# isolated session so that these settings do not affect the caller.
_LOOP_OPTIONS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.constraintPropagation.enabled": False,
}


def pagerank(
    graph: Graph,
    iterations: int = ITERATIONS,
    reset: float = RESET_PROBABILITY,
    weight: str | None = None,
    components: DataFrame | None = None,
) -> DataFrame:
    """Return the ``id`` and ``pagerank`` of every vertex after a fixed number of iterations.

    If ``weight`` is given, each source distributes its rank in proportion to that edge column, and edges whose weight
    is not a positive finite number are ignored. Passing the graph's ``connected_components`` as ``components`` does
    not change the ranks, but avoids most shuffles when the graph consists of many small components.
    """
    if iterations < 1:
        raise ValueError(f"PageRank needs at least one iteration, not {iterations}.")
    if components is None:
        return _normalise_ranks(
            graph, _compute_inflow(graph, iterations, reset, weight), reset
        )
    return _normalise_ranks(
        graph,
        _compute_inflow_by_component(graph, components, iterations, reset, weight),
        reset,
    )


def run_pagerank_until_converged(
    graph: Graph,
    tolerance: float = 0.001,
    max_iterations: int = 500,
    reset: float = RESET_PROBABILITY,
    weight: str | None = None,
) -> DataFrame:
    """Return ``id`` and ``pagerank``, iterating until every rank is within the relative ``tolerance`` of its limit.

    Raises:
        ConvergenceError: If convergence cannot be established within ``max_iterations``.
    """
    num_vertices = require_graph(graph).vertices.count()
    with _open_transition_matrix(graph, reset, weight) as matrix:
        inflow = None
        for completed in range(0, max_iterations, ITERATIONS_PER_CHECKPOINT):
            iterations = min(ITERATIONS_PER_CHECKPOINT, max_iterations - completed)
            prev_inflow, inflow = inflow, matrix.advance(inflow, iterations)
            allowed_change = tolerance / _error_bound_factor(
                num_vertices, reset, iterations
            )
            if (
                prev_inflow is not None
                and _max_relative_change(prev_inflow, inflow, reset) <= allowed_change
            ):
                break
        else:
            raise ConvergenceError(
                f"PageRank did not settle to a tolerance of {tolerance} in {max_iterations} iterations."
            )
    return _normalise_ranks(graph, inflow, reset)


def compute_transitions(graph: Graph) -> DataFrame:
    """Return the edges used by PageRank, each with its ``transition`` probability (1 / source out-degree)."""
    edges = checkpoint(drop_dangling_edges(graph))
    transitions_with_count = checkpoint_with_count(
        out_degrees(edges).selectExpr("id AS src", "1 / out_degree AS transition")
    )
    return edges.drop("transition").join(
        broadcast_if_small(*transitions_with_count), "src"
    )


def ranked_graph(
    graph: Graph, iterations: int = ITERATIONS, reset: float = RESET_PROBABILITY
) -> Graph:
    """Return the graph with ``pagerank`` on each vertex and ``transition`` on each edge, replacing existing values."""
    ranks = pagerank(graph, iterations, reset)
    return Graph(
        graph.vertices.drop("pagerank").join(ranks, "id"),
        compute_transitions(graph),
        graph.is_simple,
    )


@dataclass(frozen=True)
class _SourceSalting:
    """Salting plan for skewed sources.

    ``hubs`` maps each source with more edges than an average partition to its number of salt values. There are few such
    sources. The salt is stored in the ``slice`` column.
    """

    hubs: dict[object, int]

    @property
    def keys(self) -> list[str]:
        return ["src", "slice"] if self.hubs else ["src"]

    def with_totals(self, edges: DataFrame) -> DataFrame:
        """Partition the edges by ``keys`` and add the ``total`` strength of each edge's source."""
        if not self.hubs:
            return edges.withColumn(
                "total", F.sum("strength").over(Window.partitionBy("src"))
            )
        salted_edges = edges.withColumn(
            "slice", F.pmod(F.xxhash64("dst"), self._num_slices()).cast("int")
        )
        return self.attach(
            salted_edges, edges.groupBy("src").agg(F.sum("strength").alias("total"))
        )

    def attach(self, salted_edges: DataFrame, per_source: DataFrame) -> DataFrame:
        """Left-join one row per source onto the salted edges, replicating it for each salt value."""
        if self.hubs:
            per_source = per_source.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), self._num_slices() - 1))
            )
        return salted_edges.join(per_source.hint("shuffle_hash"), self.keys, "left")

    def _num_slices(self) -> Column:
        cases = [
            F.when(
                F.col("src").isin(
                    [
                        hub
                        for hub, num_slices in self.hubs.items()
                        if num_slices == count
                    ]
                ),
                count,
            )
            for count in sorted(set(self.hubs.values()))
        ]
        return F.coalesce(*cases, F.lit(1))


@dataclass(frozen=True)
class _TransitionMatrix:
    """Edges partitioned by source, each with ``share``, its damped transition probability."""

    links: DataFrame
    slicing: _SourceSalting
    reset: float

    def advance(self, inflow: DataFrame | None, iterations: int) -> DataFrame:
        """Run iterations from the per-vertex ``inflow``, or from the initial ranks if None. Rank is ``reset + inflow``."""
        dst_as_src = F.col("dst").alias("src")
        inflow_sum = F.sum(
            F.col("share") * (self.reset + F.coalesce("inflow", F.lit(0.0)))
        ).alias("inflow")
        for _ in range(iterations):
            if inflow is None:
                inflow = self.links.groupBy(dst_as_src).agg(
                    F.sum("share").alias("inflow")
                )
            else:
                inflow = (
                    self.slicing.attach(self.links, inflow)
                    .groupBy(dst_as_src)
                    .agg(inflow_sum)
                )
        return checkpoint(inflow)


def _compute_inflow(
    graph: Graph, iterations: int, reset: float, weight: str | None
) -> DataFrame:
    with _open_transition_matrix(graph, reset, weight) as matrix:
        inflow = None
        for completed in range(0, iterations, ITERATIONS_PER_CHECKPOINT):
            inflow = matrix.advance(
                inflow, min(ITERATIONS_PER_CHECKPOINT, iterations - completed)
            )
    return inflow


def _compute_inflow_by_component(
    graph: Graph,
    components: DataFrame,
    iterations: int,
    reset: float,
    weight: str | None,
) -> DataFrame:
    """Compute inflow per component. Components are independent, so only large ones need the joins in ``_compute_inflow``."""
    _check_reset(reset)
    spark = require_graph(graph).edges.sparkSession
    labels = components.selectExpr("id AS src", "component")
    edges, num_edges = checkpoint_with_count(
        _merge_parallel_edges(graph, weight).join(labels.hint("merge"), "src")
    )
    large_components = (
        edges.groupBy("component")
        .count()
        .filter(F.col("count") > MAX_SMALL_COMPONENT_EDGES)
    )
    large_components, num_large = checkpoint_with_count(
        large_components.select("component")
    )
    large_components = broadcast_if_small(large_components, num_large)
    schema = f"src {edges.schema['src'].dataType.simpleString()}, inflow double"
    inflow = checkpoint(
        edges.join(large_components, "component", "left_anti")
        .repartition(
            choose_num_partitions(
                spark, num_edges, MIN_EDGES_PER_PARTITION, MAX_EDGES_PER_PARTITION
            ),
            "component",
        )
        .sortWithinPartitions("component", "src", "dst")
        .mapInArrow(partial(_iterate_components, iterations, reset), schema)
    )
    if not num_large:
        return inflow
    large_subgraph = Graph(
        graph.vertices,
        edges.join(large_components, "component", "left_semi"),
        is_simple=True,
    )
    return inflow.union(
        rebind_to_session(
            _compute_inflow(large_subgraph, iterations, reset, "strength"), spark
        )
    )


def _iterate_components(
    iterations: int, reset: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "component"):
        endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        ids = pc.unique(endpoints)
        strength = edges["strength"].to_numpy()
        src, dst = pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)
        share = (1 - reset) * (strength / np.bincount(src, strength)[src])
        ranks = np.ones(len(ids))
        for _ in range(iterations):
            inflow = np.bincount(dst, share * ranks[src], len(ids))
            ranks = reset + inflow
        yield pa.record_batch({"src": ids, "inflow": inflow})


def _check_reset(reset: float) -> None:
    if not 0 < reset <= 1:
        raise ValueError(
            f"The reset probability must be above 0 and at most 1, not {reset}."
        )


@contextmanager
def _open_transition_matrix(
    graph: Graph, reset: float, weight: str | None
) -> Iterator[_TransitionMatrix]:
    _check_reset(reset)
    spark = require_graph(graph).edges.sparkSession
    edges, num_edges = checkpoint_with_count(_merge_parallel_edges(graph, weight))
    partitions = choose_num_partitions(
        spark, num_edges, MIN_EDGES_PER_PARTITION, MAX_EDGES_PER_PARTITION
    )
    salting = _plan_salting(edges, num_edges, partitions)
    edges = rebind_to_session(
        edges,
        create_isolated_session(
            spark, {**_LOOP_OPTIONS, "spark.sql.shuffle.partitions": partitions}
        ),
    )
    share = (1 - reset) * (F.col("strength") / F.col("total"))
    links = salting.with_totals(edges).select(
        *salting.keys, "dst", share.alias("share")
    )
    with cached(checkpoint(links)) as cached_links:
        yield _TransitionMatrix(cached_links, salting, reset)


def _merge_parallel_edges(graph: Graph, weight: str | None) -> DataFrame:
    """Return one row per ``src`` and ``dst``, with the weights of their valid edges summed as ``strength``."""
    strength = F.lit(1.0) if weight is None else finite_or_null(weight)
    edges = graph.edges.select("src", "dst", strength.alias("strength")).filter(
        "strength > 0"
    )
    if graph.is_simple:
        return edges
    return filter_induced_edges(
        edges.groupBy("src", "dst").agg(F.sum("strength").alias("strength")),
        graph.vertices,
    )


def _plan_salting(edges: DataFrame, num_edges: int, partitions: int) -> _SourceSalting:
    if partitions == 1:
        return _SourceSalting({})
    # A small sample is enough to detect skewed sources, and the choice of salting does not affect the ranks.
    fraction = min(1.0, SAMPLED_EDGES_PER_PARTITION * partitions / num_edges)
    skew_threshold = fraction * num_edges / partitions
    skewed_sources = (
        edges.sample(fraction, SEED)
        .groupBy("src")
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    return _SourceSalting(
        {
            source: math.ceil(4 * count / skew_threshold)
            for source, count in skewed_sources.collect()
        }
    )


def _max_relative_change(before: DataFrame, after: DataFrame, reset: float) -> float:
    joined = before.toDF("src", "before").join(after.hint("shuffle_hash"), "src")
    return joined.selectExpr(
        f"coalesce(max(abs(inflow - before) / ({reset}D + inflow)), 0D)"
    ).first()[0]


def _error_bound_factor(num_vertices: int, reset: float, iterations: int) -> float:
    """Return a bound on any rank's relative error, as a multiple of the maximum relative change in the last round.

    A round is ``iterations`` iterations. Each further round can move a rank by at most the same change, but only until
    the graph's total rank, damped every round, falls below the minimum rank of a single vertex. The remaining error is
    a geometric tail, and the final normalisation adds a second one.
    """
    damping = (1 - reset) ** iterations
    full_rounds = (
        math.log(max(num_vertices, 1) / reset) / -math.log(damping) if damping else 0.0
    )
    return full_rounds + 2 / (1 - damping)


def _normalise_ranks(graph: Graph, inflow: DataFrame, reset: float) -> DataFrame:
    inflow = rebind_to_session(inflow, graph.edges.sparkSession)
    total_inflow = inflow.agg(F.coalesce(F.sum("inflow"), F.lit(0.0))).scalar()
    mean_rank = reset + F.try_divide(
        total_inflow, graph.vertices.agg(F.count("*")).scalar()
    )
    return (
        graph.vertices.select("id")
        .join(inflow.select(F.col("src").alias("id"), "inflow"), "id", "left")
        .select(
            "id",
            ((reset + F.coalesce("inflow", F.lit(0.0))) / mean_rank).alias("pagerank"),
        )
    )
