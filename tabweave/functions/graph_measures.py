"""Column expressions that derive graph features from counts.

Edges are counted as rows. A graph that stores each edge in both directions therefore has twice the density and
degree of the equivalent simple graph, and its density can reach 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAPH_FEATURES = (
    "num_vertices",
    "num_edges",
    "density",
    "avg_degree",
    "num_components",
    "num_triangles",
    "clustering_coefficient",
    "connectivity",
)

NODE_FEATURES = (
    "degree",
    "in_degree",
    "out_degree",
    "pagerank",
    "degree_centrality",
    "in_out_ratio",
    "clustering_coefficient",
)

_AVG_DEGREE = "IF(num_vertices > 0, 2D * num_edges / num_vertices, 0D)"


def density() -> Column:
    """Compute ``2E / (V(V-1))`` from ``num_vertices`` and ``num_edges``, or 0 for fewer than two vertices."""
    return F.expr(
        "IF(num_vertices > 1, 2D * num_edges / (num_vertices * (num_vertices - 1D)), 0D)"
    ).alias("density")


def avg_degree() -> Column:
    """Compute ``2E / V`` from ``num_vertices`` and ``num_edges``, or 0 if there are no vertices."""
    return F.expr(_AVG_DEGREE).alias("avg_degree")


def global_clustering() -> Column:
    """Estimate the global clustering coefficient as ``3T / (E(avg_degree - 1))``, assuming all degrees are equal."""
    formula = f"IF({_AVG_DEGREE} > 1, try_divide(3D * num_triangles, num_edges * ({_AVG_DEGREE} - 1)), 0D)"
    return F.expr(formula).alias("clustering_coefficient")


def local_clustering(triangles_col: str, degree_col: str) -> Column:
    """Compute ``2t / (d(d-1))``, the fraction of a vertex's neighbour pairs that are connected, or 0 if ``d < 2``."""
    formula = f"IF({degree_col} > 1, 2D * {triangles_col} / ({degree_col} * ({degree_col} - 1D)), 0D)"
    return F.expr(formula).alias("clustering_coefficient")


def graph_feature_columns() -> list[Column]:
    """Return the eight ``GRAPH_FEATURES`` as doubles, derived from the vertex, edge, component and triangle counts."""
    return [
        F.col("num_vertices").cast("double"),
        F.col("num_edges").cast("double"),
        density(),
        avg_degree(),
        F.col("num_components").cast("double"),
        F.col("num_triangles").cast("double"),
        global_clustering(),
        F.expr("IF(num_vertices > 0, 1D - num_components / num_vertices, 0D)").alias(
            "connectivity"
        ),
    ]
