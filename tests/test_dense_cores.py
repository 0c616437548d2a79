"""Tests for triangle counting on stored graphs with dense cores, checked against full adjacency matrix products."""

from math import comb

import numpy as np
import pyarrow as pa
import pytest

from tabweave import Graph
from tabweave.functions.batches import local_connected_components
from tabweave.operators import dense_cores, link_matrix, triangles
from tabweave.operators.graph_features import compute_component_metrics
from tests.support import make_graph, collect_as_dict, no_slow_steps


@pytest.fixture
def cores_found(monkeypatch):
    results = []

    def spy_dense_cores(*args):
        results.append(dense_cores.dense_cores(*args))
        return results[-1]

    monkeypatch.setattr(triangles, "dense_cores", spy_dense_cores)
    return results


@pytest.fixture
def small_cores(monkeypatch):
    monkeypatch.setattr(triangles, "HUB_DEGREE", 8)
    monkeypatch.setattr(dense_cores, "CORE_DEGREE", 16)
    monkeypatch.setattr(triangles, "CORE_DEGREE", dense_cores.CORE_DEGREE)
    monkeypatch.setattr(link_matrix, "ROWS_PER_BLOCK", 37)


def adjacency_to_edges(spark, adjacency):
    return spark.createDataFrame(
        pa.table(list(np.array(np.nonzero(adjacency))), ["src", "dst"])
    )


def make_mixed_adjacency(rng):
    """Build an adjacency matrix: a core with a sparse periphery, an isolated core, and a long high-degree band.

    The band is not dense despite its high degrees.
    """
    edge_prob = np.zeros((1100, 1100))
    edge_prob[:200, :200], edge_prob[:90, :90], edge_prob[200:260, 200:260] = (
        0.05,
        0.5,
        0.9,
    )
    edge_prob[300:, 300:] = np.abs(np.arange(800)[:, None] - np.arange(800)) <= 9
    upper = np.triu(rng.random(edge_prob.shape) < edge_prob, 1)
    permutation = rng.permutation(1100)
    return (upper | upper.T)[permutation][:, permutation].astype(float)


def test_dense_cores_and_adjacency_lists_count_each_triangle_once(
    spark, small_cores, cores_found
):
    adjacency = make_mixed_adjacency(np.random.default_rng(0))
    graph = Graph(
        spark.range(len(adjacency)),
        adjacency_to_edges(spark, adjacency + np.eye(len(adjacency))),
    )

    with no_slow_steps(spark):
        counts_by_vertex = collect_as_dict(
            triangles.triangle_counts(graph), "id", "triangle_count"
        )
        counts_by_component = collect_as_dict(
            compute_component_metrics(graph), "component", "num_triangles"
        )

    expected = (adjacency @ adjacency * adjacency).sum(axis=1) / 2
    component = local_connected_components(len(adjacency), *np.nonzero(adjacency))
    assert counts_by_vertex == dict(enumerate(expected))
    assert counts_by_component == {
        label: expected[component == label].sum() / 3 for label in set(component)
    }
    assert 150 <= cores_found[0].num_rows < 200


def test_large_clique_uses_single_tile_with_default_settings(spark, cores_found):
    edges = spark.range(1499).selectExpr(
        "id AS src", "explode(sequence(id + 1, 1499)) AS dst"
    )
    total_df = triangles.triangle_total(Graph(spark.range(1500), edges, is_simple=True))
    assert total_df.schema.simpleString() == "struct<num_triangles:bigint>"
    assert total_df.first()[0] == comb(1500, 3) and cores_found[0].tiles.count() == 1


def test_external_vertex_ids_do_not_collide_with_graph_vertex_ids(
    spark, small_cores, cores_found
):
    rng = np.random.default_rng(1)
    adjacency = np.triu(rng.random((120, 120)) < 0.4, 1).astype(float)
    external_adjacency = (
        rng.random((60, 120)) < np.linspace(0, 1, 60)[:, None]
    ).astype(float)

    actual = triangles.compute_external_clustering(
        adjacency_to_edges(spark, external_adjacency),
        Graph(spark.range(120), adjacency_to_edges(spark, adjacency)),
    )

    actual = actual.toPandas().sort_values("id")
    degree = external_adjacency.sum(axis=1)
    expected = (external_adjacency @ adjacency * external_adjacency).sum(
        axis=1
    ) / np.maximum(degree * (degree - 1) / 2, 1)
    assert (
        actual.id.tolist() == np.flatnonzero(degree).tolist()
        and (actual.num_neighbours == degree[actual.id]).all()
    )
    np.testing.assert_allclose(actual.clustering_coefficient, expected[actual.id])
    assert cores_found[0].num_rows > 120


def test_external_vertex_linked_to_all_vertices_needs_no_adjacency_list(spark):
    vertices = spark.range(100_000)
    path_graph = Graph(
        vertices,
        vertices.where("id > 0").selectExpr("id - 1 AS src", "id AS dst"),
        is_simple=True,
    )
    actual = triangles.compute_external_clustering(
        vertices.selectExpr("7L AS src", "id AS dst"), path_graph
    )
    assert actual.collect() == [(7, 100_000, pytest.approx(99_999 / comb(100_000, 2)))]


def test_external_clustering_is_empty_without_external_vertices(spark):
    graph = make_graph(spark, "ab", [("a", "b")], "string")
    assert (
        triangles.compute_external_clustering(graph.edges.limit(0), graph).collect()
        == []
    )
