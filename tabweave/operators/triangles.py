"""Triangle counts and clustering coefficients, ignoring edge direction, duplicate edges and self-loops.

Vertices are ordered with hubs (high-degree vertices) last, and each forward adjacency list holds only the neighbours
later in that order. This bounds the list length by the larger of ``sqrt(2 * num_edges)`` and ``HUB_DEGREE``,
regardless of the hub degrees. Each triangle is found once, by intersecting the lists of its first two vertices; the
triangles that share those two vertices form a *fan*. See Suri and Vassilvitskii, *Counting Triangles and the Curse of
the Last Reducer* (2011). A triangle whose first vertex is in a dense core lies entirely within that core, and is
counted by matrix multiplication instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint, checkpoint_with_count
from tabweave.functions import graph_measures
from tabweave.graph import Graph
from tabweave.operators.degrees import degrees
from tabweave.operators.dense_cores import CORE_DEGREE, dense_cores
from tabweave.operators.subgraphs import filter_induced_edges, stored_simple

# Vertices above this threshold are ordered by degree. The rest are ordered by id, which avoids joining their degrees.
HUB_DEGREE = 64

# For each bit position, the neighbours that have that bit set in (weight - 1).
_WEIGHT_BITS_SQL = """
    filter(
        transform(sequence(0, length(bin(coalesce(array_max(heavy.surplus), 0))) - 1), bit -> struct(
            shiftleft(1L, bit) AS worth, filter(heavy, near -> getbit(near.surplus, bit) = 1).other AS ids)),
        digit -> size(digit.ids) > 0)
"""

_THIRD_VERTEX_WEIGHT_SQL = """
    aggregate(weight_bits, CAST(size(thirds) AS BIGINT),
        (total, digit) -> total + digit.worth * size(array_intersect(thirds, digit.ids)))
"""


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``id`` and ``triangle_count``, the number of triangles containing the vertex, for every vertex."""
    return _per_vertex(stored_simple(graph))


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``id``, ``num_neighbours`` and ``clustering_coefficient`` for every vertex."""
    simple = stored_simple(graph)
    return (
        _per_vertex(simple)
        .join(
            degrees(simple.edges).selectExpr("id", "degree AS num_neighbours"),
            "id",
            "left",
        )
        .fillna(0, ["num_neighbours"])
        .select(
            "id",
            "num_neighbours",
            graph_measures.local_clustering("triangle_count", "num_neighbours"),
        )
    )


def compute_external_clustering(external_edges: DataFrame, graph: Graph) -> DataFrame:
    """Compute ``local_clustering`` for external vertices ``src``, given their distinct edges to graph vertices ``dst``.

    High-degree external vertices are added, under new ids, to the subgraph induced by their neighbours. External
    vertices are never adjacent, so the triangle count of each equals the number of edges among its neighbours, at any
    degree. Low-degree external vertices instead send their adjacency list to each neighbour, which avoids counting
    the graph's own triangles.
    """
    external_edges = checkpoint(external_edges.select("src", "dst"))
    simple = stored_simple(graph)
    neighbour_counts = checkpoint(
        external_edges.groupBy("src").agg(F.count("*").alias("num_neighbours"))
    )
    hubs, num_hubs = checkpoint_with_count(
        neighbour_counts.filter(F.col("num_neighbours") > CORE_DEGREE).select("src")
    )
    hubs = broadcast_if_small(hubs, num_hubs)
    counts = _count_low_degree_triangles(
        external_edges.join(hubs, "src", "left_anti"), simple.edges
    )
    if num_hubs:
        counts = counts.union(
            _count_high_degree_triangles(
                external_edges.join(hubs, "src", "left_semi"), simple.edges
            )
        )
    metrics = (
        neighbour_counts.withColumnRenamed("src", "id")
        .join(counts, "id", "left")
        .fillna(0, ["triangle_count"])
    )
    return metrics.select(
        "id",
        "num_neighbours",
        graph_measures.local_clustering("triangle_count", "num_neighbours"),
    )


def count_assigned_triangles(graph: Graph) -> DataFrame:
    """Return partial ``triangles`` counts, assigning each triangle to one vertex ``id`` in its connected component."""
    fans, core_counts = _find_triangles(stored_simple(graph).edges)
    fan_counts = fans.selectExpr("first AS id", "size(thirds) AS triangles")
    if core_counts is None:
        return fan_counts
    return fan_counts.union(
        core_counts.groupBy("component").agg(F.expr("sum(triangles) DIV 3"))
    )


def find_weighted_fans(edges: DataFrame) -> DataFrame:
    """List each triangle once, grouped by two of its vertices: ``first``, ``second`` and the array ``thirds``.

    ``edges`` must form a simple graph, with positive integer ``src_weight`` and ``dst_weight`` columns. The weights
    are stored in the adjacency lists, which avoids exploding to one row per triangle to join them. They are returned
    as ``first_weight``, ``second_weight`` and ``thirds_weight``, the sum over ``thirds``.
    """
    adjacency = _build_forward_adjacency(edges, *_find_hubs(edges), weighted=True)
    fans = _close(
        _build_candidate_fans(adjacency, "weight AS first_weight"),
        adjacency,
        "first_weight",
        "weight",
        "weight_bits",
    )
    return fans.selectExpr(
        "first",
        "second",
        "thirds",
        "first_weight",
        "weight AS second_weight",
        f"{_THIRD_VERTEX_WEIGHT_SQL} AS thirds_weight",
    )


def triangle_total(graph: Graph) -> DataFrame:
    """Return one row with the exact ``num_triangles``."""
    return count_assigned_triangles(graph).selectExpr(
        "coalesce(sum(triangles), 0) AS num_triangles"
    )


def _count_low_degree_triangles(
    external_edges: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute ``triangle_count`` per external vertex ``id`` by sending its short adjacency list to each neighbour."""
    neighbour_ids = checkpoint(external_edges.selectExpr("dst AS id").distinct()).hint(
        "merge"
    )
    edges = checkpoint(filter_induced_edges(edges.select("src", "dst"), neighbour_ids))
    adjacency = (
        external_edges.groupBy("src")
        .agg(F.collect_list("dst").alias("candidates"))
        .filter("size(candidates) > 1")
    )
    fans = adjacency.selectExpr(
        "src AS first", "explode(candidates) AS second", "candidates"
    )
    closed_fans = _close(fans, _build_forward_adjacency(edges, *_find_hubs(edges)))
    return closed_fans.groupBy(F.col("first").alias("id")).agg(
        F.sum(F.size("thirds")).alias("triangle_count")
    )


def _count_high_degree_triangles(
    external_edges: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute ``triangle_count`` per external vertex ``id`` on the subgraph of those vertices and their neighbours."""
    vertices = (
        external_edges.selectExpr("src AS name", "true AS visits")
        .union(external_edges.selectExpr("dst", "false"))
        .distinct()
    )
    id_mapping, num_vertices = checkpoint_with_count(
        vertices.withColumn("id", F.monotonically_increasing_id())
    )
    edges = external_edges.selectExpr("*", "true AS visits").union(
        edges.selectExpr("src", "dst", "false")
    )
    for endpoint in ("src", "dst"):
        endpoint_ids = broadcast_if_small(
            id_mapping.toDF(endpoint, "visits", f"{endpoint}_id"), num_vertices
        )
        edges = edges.join(endpoint_ids, [endpoint, "visits"]).withColumn(
            "visits", F.lit(False)
        )
    combined_graph = Graph(
        id_mapping,
        checkpoint(edges.selectExpr("src_id AS src", "dst_id AS dst")),
        is_simple=True,
    )
    return (
        _per_vertex(combined_graph)
        .join(id_mapping.filter("visits"), "id")
        .selectExpr("name AS id", "triangle_count")
    )


def _per_vertex(simple: Graph) -> DataFrame:
    fans, core_counts = _find_triangles(simple.edges)
    fan_vertices = fans.selectExpr(
        "size(thirds) AS in_fan",
        "posexplode(concat(array(first, second), thirds)) AS (corner, id)",
    )
    counts = fan_vertices.selectExpr("id", "IF(corner < 2, in_fan, 1) AS triangles")
    if core_counts is not None:
        counts = counts.union(core_counts.select("id", "triangles"))
    counts = counts.union(simple.vertices.selectExpr("id", "0"))
    return counts.groupBy("id").agg(F.sum("triangles").alias("triangle_count"))


def _find_triangles(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the fans that start outside the dense cores, and the ``triangles`` per ``id`` within the cores, if any."""
    hubs = _find_hubs(edges)
    adjacency = _build_forward_adjacency(edges, *hubs)
    cores = dense_cores(edges, *hubs)
    if cores is None:
        return _close(_build_candidate_fans(adjacency), adjacency), None
    non_core_adjacency = adjacency.join(
        broadcast_if_small(cores.rows.select("id"), cores.num_rows), "id", "left_anti"
    )
    counts = cores.triangle_counts().selectExpr(
        "id", "CAST(triangle_count AS BIGINT) AS triangles"
    )
    return _close(_build_candidate_fans(non_core_adjacency), adjacency), counts.join(
        cores.rows.select("id", "component"), "id"
    )


def _find_hubs(edges: DataFrame) -> tuple[DataFrame, int]:
    return checkpoint_with_count(
        degrees(edges).filter(F.col("degree") > HUB_DEGREE).select("id", "degree")
    )


def _build_forward_adjacency(
    edges: DataFrame, hubs: DataFrame, num_hubs: int, weighted: bool = False
) -> DataFrame:
    """Build the sorted forward adjacency list (``later``) per ``id``, optionally with vertex and neighbour weights."""
    weights = (
        ("src_weight", "dst_weight")
        if weighted
        else ("1 AS src_weight", "1 AS dst_weight")
    )
    edges = edges.selectExpr("src", "dst", *weights)
    for endpoint in ("src", "dst"):
        edges = edges.join(
            broadcast_if_small(hubs.toDF(endpoint, f"{endpoint}_degree"), num_hubs),
            endpoint,
            "left",
        )
    src_first = "IF(src_degree = dst_degree, src < dst, src_degree < dst_degree)"
    oriented = edges.fillna(0, ["src_degree", "dst_degree"]).selectExpr(
        f"IF({src_first}, src, dst) AS id",
        f"IF({src_first}, dst, src) AS other",
        "greatest(src_degree, dst_degree) AS degree",
        f"IF({src_first}, src_weight, dst_weight) AS weight",
        f"IF({src_first}, dst_weight, src_weight) - 1L AS surplus",
    )
    # A single window sort groups and orders the lists, which is several times faster than aggregating and sorting each.
    ordered_window = Window.partitionBy("id").orderBy("degree", "other")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjacency = oriented.select(
        "id",
        "weight",
        F.collect_list("other").over(unbounded_window).alias("later"),
        F.collect_list(F.expr("IF(surplus > 0, struct(other, surplus), NULL)"))
        .over(unbounded_window)
        .alias("heavy"),
        F.row_number().over(ordered_window).alias("place"),
    )
    weight_exprs = ("weight", f"{_WEIGHT_BITS_SQL} AS weight_bits") if weighted else ()
    return checkpoint(
        adjacency.filter("place = 1").selectExpr("id", "later", *weight_exprs)
    )


def _build_candidate_fans(adjacency: DataFrame, *extra_exprs: str) -> DataFrame:
    """For each edge, list the candidate third vertices: the neighbours of ``first`` ordered after ``second``."""
    return (
        adjacency.selectExpr("*", "posexplode(later) AS (position, second)")
        .withColumn("num_candidates", F.expr("size(later) - position - 1"))
        .filter("num_candidates > 0")
        .selectExpr(
            "id AS first",
            "second",
            "slice(later, position + 2, num_candidates) AS candidates",
            *extra_exprs,
        )
    )


def _close(fans: DataFrame, adjacency: DataFrame, *extra_columns: str) -> DataFrame:
    return fans.join(adjacency.withColumnRenamed("id", "second"), "second").select(
        "first",
        "second",
        F.array_intersect("candidates", "later").alias("thirds"),
        *extra_columns,
    )
