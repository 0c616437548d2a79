"""Connected components by iterative graph contraction.

In each pass, tasks read bounded blocks of edges and contract every block-local component to its smallest vertex. A
vertex that appears in several blocks links their local components, and those links form the much smaller input graph
of the next pass. The number of passes is therefore logarithmic rather than linear in path length, and a hub costs one
row per block. See Lulli et al., *Fast Connected Components Computation in Large Graphs by Vertex Pruning* (2017), and
Łącki, Mirrokni and Włodarczyk, *Connected Components at Scale via Local Contractions* (2018).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint
from tabweave.functions.batches import blocks, local_connected_components
from tabweave.graph import Graph, ConvergenceError, require_graph
from tabweave.operators.subgraphs import drop_dangling_edges

MAX_PASSES = 100
EDGES_PER_BLOCK = 2_000_000


def connected_components(graph: Graph, max_passes: int = MAX_PASSES) -> DataFrame:
    """Return each vertex's ``id`` and ``component``, the smallest id reachable from it ignoring edge direction.

    Raises:
        ConvergenceError: If the labels have not converged after ``max_passes``.
    """
    labels = label_components(drop_dangling_edges(require_graph(graph)), max_passes)
    return (
        graph.vertices.select("id")
        .join(labels, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def label_components(edges: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Return ``id`` and ``component`` for every vertex that shares an edge with another vertex."""
    levels = _contract_until_converged(
        edges.select("src", "dst").filter("src != dst"), max_passes
    )
    labels, num_labels = levels.pop()
    for parents, num_parents in reversed(levels):
        parent_labels = broadcast_if_small(
            labels.toDF("component", "final"), num_labels
        )
        labels = parents.join(parent_labels, "component", "left").selectExpr(
            "id", "coalesce(final, component) AS component"
        )
        num_labels = num_parents
    return labels


def _contract_until_converged(
    edges: DataFrame, max_passes: int
) -> list[tuple[DataFrame, int]]:
    """Return, for each pass, the mapping from ``id`` to the vertex it was merged into, and the number of ids."""
    id_type = edges.schema["src"].dataType.simpleString()
    levels = []
    # The first pass uses the input partitioning. Later passes co-locate each vertex's edges to guarantee progress.
    # Sorting also makes block boundaries deterministic, so a retried task's output is consistent with the first attempt.
    for _ in range(max_passes):
        metrics = Observation()
        contracted = checkpoint(
            edges.sortWithinPartitions("src", "dst")
            .mapInArrow(
                partial(_contract_blocks, EDGES_PER_BLOCK),
                f"id {id_type}, root {id_type}",
            )
            .selectExpr(
                "id",
                "root",
                "first(root) OVER (PARTITION BY id ORDER BY root ROWS UNBOUNDED PRECEDING) AS component",
                "row_number() OVER (PARTITION BY id ORDER BY root) = 1 AS is_first",
            )
            .filter("is_first OR root != component")
            .observe(
                metrics,
                F.expr("count_if(is_first) AS ids"),
                F.expr("count_if(NOT is_first) AS links"),
            )
        )
        levels.append(
            (
                contracted.filter("is_first").select("id", "component"),
                metrics.get["ids"],
            )
        )
        if not metrics.get["links"]:
            return levels
        edges = (
            contracted.filter("NOT is_first")
            .selectExpr("root AS src", "component AS dst")
            .distinct()
            .selectExpr(
                "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
            )
            .hint("rebalance", "src")
        )
    raise ConvergenceError(
        f"Component labels were not final after {max_passes} passes."
    )


def _contract_blocks(
    edges_per_block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, max_values=2 * edges_per_block):
        endpoints = pa.chunked_array(block["src"].chunks + block["dst"].chunks)
        ids = pc.unique(endpoints).sort()
        roots = local_connected_components(
            len(ids), *pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"id": ids, "root": ids.take(roots)})
