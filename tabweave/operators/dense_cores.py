"""Find a graph's dense cores: large subgraphs of densely interconnected high-degree vertices.

Finding the triangles of such a subgraph with adjacency lists would shuffle a cubic number of ids, so it is stored as
a bit matrix instead. This affects only performance, never results. See Alon, Yuster and Zwick, *Finding and Counting
Given Length Cycles* (1997).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint, checkpoint_with_count
from tabweave.operators.components import label_components
from tabweave.operators.degrees import degrees
from tabweave.operators.link_matrix import BITS_PER_LISTED_PAIR, LinkMatrix
from tabweave.operators.subgraphs import filter_induced_edges

# A vertex of at most this degree shuffles at most this many ids per edge, which is cheaper than using a matrix.
CORE_DEGREE = 512


def dense_cores(edges: DataFrame, hubs: DataFrame, num_hubs: int) -> LinkMatrix | None:
    """Return the dense components of the subgraph induced by vertices with degree above ``CORE_DEGREE``.

    Returns None if there are no dense components.

    Args:
        edges: The edges of a simple graph.
        hubs: ``id`` and ``degree`` of every vertex with degree above ``CORE_DEGREE``; may include other vertices.
        num_hubs: The row count of ``hubs``.
    """
    if num_hubs <= CORE_DEGREE:
        return None
    core_ids, num_core = checkpoint_with_count(
        hubs.filter(F.col("degree") > CORE_DEGREE).select("id")
    )
    if num_core <= CORE_DEGREE:
        return None
    core_edges = checkpoint(
        filter_induced_edges(
            edges.select("src", "dst"), broadcast_if_small(core_ids, num_core)
        )
    )
    core_vertices = checkpoint(
        degrees(core_edges)
        .select("id", "degree")
        .join(label_components(core_edges), "id")
    )
    component_stats = core_vertices.groupBy("component").agg(
        F.count("*").alias("size"), F.sum("degree").alias("ends")
    )
    dense_components = component_stats.filter(
        f"size > {CORE_DEGREE} AND ends >= pow(size, 2) / {BITS_PER_LISTED_PAIR}"
    )
    dense_components, num_dense = checkpoint_with_count(
        dense_components.select("component")
    )
    if not num_dense:
        return None
    return LinkMatrix.of_edges(
        core_vertices.join(
            broadcast_if_small(dense_components, num_dense), "component"
        ),
        core_edges,
    )
