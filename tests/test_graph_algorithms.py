import json
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabweave import Graph, cli
from tabweave.execution import session_options
from tabweave.graph import ConvergenceError
from tabweave.operators import (
    components,
    graph_features,
    pagerank,
    subgraphs,
    triangles,
    wedges,
)
from tabweave.operators.degrees import degrees
from tabweave.plans import stored_graph, stored_graph_sql
from tabweave.settings import RunSettings
from tabweave.sources.tables import create_small_table
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    make_graph,
    collect_as_dict,
    physical_plan,
    run_sql,
    disable_partition_coalescing,
)

DIRECTED_EDGES = [(1, 2), (1, 3), (2, 3), (3, 4), (5, 6)]
BIDIRECTIONAL_EDGES = DIRECTED_EDGES + [(dst, src) for src, dst in DIRECTED_EDGES]
EDGES_WITH_DUPLICATE_AND_SELF_LOOP = DIRECTED_EDGES + [(1, 2), (4, 4)]


def make_hub_graph(num_vertices=400, seed=0):
    """Return vertex IDs and random edges, plus a source hub and a destination hub with a third of all edges each."""
    random_edges = (
        np.random.default_rng(seed)
        .integers(0, num_vertices, (num_vertices, 2))
        .tolist()
    )
    neighbours = range(20, num_vertices)
    hub_edges = [
        edge for neighbour in neighbours for edge in ((7, neighbour), (neighbour, 3))
    ]
    return range(num_vertices), [*map(tuple, random_edges), *hub_edges]


@pytest.mark.parametrize(
    ("edges", "iterations", "expected"),
    [
        (
            DIRECTED_EDGES,
            10,
            [0.538017, 0.766674, 1.418348, 1.743612, 0.538017, 0.995332],
        ),
        (BIDIRECTIONAL_EDGES, 20, [0.983722, 0.983722, 1.466903, 0.565652, 1.0, 1.0]),
        (
            EDGES_WITH_DUPLICATE_AND_SELF_LOOP,
            10,
            [0.203275, 0.318464, 0.531564, 4.367363, 0.203275, 0.376059],
        ),
        (
            [*DIRECTED_EDGES, (1, 99), (99, 2)],
            10,
            [0.576034, 0.820848, 1.518569, 1.866818, 0.576034, 1.065663, 0.576034],
        ),
        ([], 3, [1.0, 1.0]),
    ],
    ids=[
        "directed",
        "mirrored",
        "repeat and loop",
        "isolated and unlisted",
        "no edges",
    ],
)
def test_pagerank_matches_known_values(spark, edges, iterations, expected):
    ranks = pagerank.pagerank(
        make_graph(spark, range(1, len(expected) + 1), edges), iterations
    )
    assert collect_as_dict(ranks, "id", "pagerank") == pytest.approx(
        dict(enumerate(expected, 1)), abs=1e-6
    )


def test_pagerank_handles_skewed_source_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_EDGES_PER_PARTITION", 150)
    ids, edges = make_hub_graph()
    ranks = pagerank.pagerank(make_graph(spark, ids, edges), 12)
    assert collect_as_dict(ranks, "id", "pagerank") == pytest.approx(
        brute_force.pagerank(ids, edges, 12), rel=1e-9
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_ranked_graph_has_vertex_ranks_and_edge_transition_probabilities(spark):
    ranked = pagerank.ranked_graph(
        make_graph(spark, [1, 2], [(1, 2), (1, 2), (2, 2), (2, 9)]), iterations=1
    )
    assert collect_as_dict(ranked.vertices, "id", "pagerank") == pytest.approx(
        {1: 0.15, 2: 1.85}
    )
    assert sorted(ranked.edges.collect()) == [(1, 2, 0.5), (1, 2, 0.5), (2, 2, 1.0)]


def test_weighted_pagerank_matches_duplicate_edges_and_drops_invalid_weights(spark):
    edges = [
        (1, 2, 0.5),
        (1, 3, 0.25),
        (3, 1, 7.0),
        *((2, 3, weight) for weight in (None, NAN, INF, 0.0, -1.0)),
    ]
    graph = Graph(
        spark.range(1, 4),
        create_small_table(spark, edges, "src bigint, dst bigint, weight double"),
    )
    expected = brute_force.pagerank([1, 2, 3], [(1, 2), (1, 2), (1, 3), (3, 1)], 5)
    assert collect_as_dict(
        pagerank.pagerank(graph, 5, weight="weight"), "id", "pagerank"
    ) == pytest.approx(expected)


def test_converged_pagerank_is_within_tolerance(spark, data_dir):
    vertices, edges = (
        pd.read_parquet(f"{data_dir}/graph_{name}.parquet")
        for name in ("vertices", "edges")
    )
    expected = brute_force.pagerank(vertices.id, list(zip(edges.src, edges.dst)), 250)
    assert collect_as_dict(
        stored_graph.pagerank_converged(spark, data_dir), "id", "pagerank"
    ) == pytest.approx(expected, rel=0.001)


def test_iterative_algorithms_raise_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_BLOCK", 1)
    path_graph = make_graph(spark, range(200), list(pairwise(range(200))))
    with pytest.raises(ConvergenceError):
        pagerank.run_pagerank_until_converged(path_graph, max_iterations=12)
    with disable_partition_coalescing(spark), pytest.raises(ConvergenceError):
        components.connected_components(path_graph, max_passes=1)


@pytest.mark.parametrize("order", ["sorted", "shuffled"])
def test_components_converge_quickly_on_long_path_with_small_blocks(
    spark, monkeypatch, order
):
    monkeypatch.setattr(components, "EDGES_PER_BLOCK", 1)
    ids = (
        list(range(1000))
        if order == "sorted"
        else np.random.default_rng(0).permutation(1000).tolist()
    )
    with disable_partition_coalescing(spark), session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}
    ):
        labels = components.connected_components(
            make_graph(spark, [*ids, 5000], list(pairwise(ids))), max_passes=14
        )
    assert collect_as_dict(labels, "id", "component") == {
        **dict.fromkeys(ids, 0),
        5000: 5000,
    }


def test_components_ignore_dangling_edges(spark):
    graph = make_graph(
        spark,
        ["b10", "b2", "c", "é"],
        [("b2", "b10"), ("c", "a"), ("a", "é")],
        id_type="string",
    )
    labels = components.connected_components(graph)
    assert collect_as_dict(labels, "id", "component") == {
        "b10": "b10",
        "b2": "b10",
        "c": "c",
        "é": "é",
    }


def test_triangles_and_clustering_match_brute_force_on_hub_graph(spark):
    ids, edges = make_hub_graph()
    graph = make_graph(spark, ids, [*edges, (3, 7), (7, 3), (5, 5)])
    counts = brute_force.count_triangles(ids, [*edges, (3, 7)])
    adjacency = brute_force.build_adjacency([*edges, (3, 7)])

    assert (
        collect_as_dict(triangles.triangle_counts(graph), "id", "triangle_count")
        == counts
    )
    assert collect_as_dict(
        triangles.local_clustering(graph), "id", "clustering_coefficient"
    ) == pytest.approx(
        {
            vertex: 2
            * counts[vertex]
            / max(1, len(adjacency[vertex]) * (len(adjacency[vertex]) - 1))
            for vertex in ids
        }
    )


def test_triangle_estimate_is_accurate_and_deterministic_on_skewed_graph(spark):
    band_edges = spark.range(150_000).selectExpr(
        "id AS src", "explode(sequence(id + 1, id + 3)) AS dst"
    )
    hub_edges = spark.range(-3, 150_000).selectExpr(
        "id AS src", "explode(array(-1L, -2L, -3L, -9L)) AS dst"
    )
    graph = Graph(spark.range(-3, 150_003), band_edges.union(hub_edges))
    total = triangles.triangle_total(graph).first()[0]

    estimate = wedges.estimate_triangle_total(graph, relative_error=0.015)

    assert estimate != total and estimate == pytest.approx(total, rel=0.05)
    assert estimate == wedges.estimate_triangle_total(
        Graph(graph.vertices, graph.edges.repartition(3)), 0.015
    )


@pytest.mark.parametrize(
    "edges, total",
    [
        ([], 0),
        (EDGES_WITH_DUPLICATE_AND_SELF_LOOP + BIDIRECTIONAL_EDGES * 500, 1),
        ([(left, right) for left in range(100) for right in range(100, 200)], 0),
        (list(combinations(range(185, 230), 2)), 455),
        (list(combinations(range(40), 2)), 9880),
    ],
    ids=["no edges", "repeats", "two sides", "unlisted ends", "clique"],
)
def test_triangle_estimate_is_within_four_standard_errors_on_small_graphs(
    spark, edges, total
):
    estimate = wedges.estimate_triangle_total(make_graph(spark, range(200), edges))
    assert estimate == pytest.approx(total, rel=0.08, abs=40) and (
        estimate == total
    ) == (total == 0)


def test_feature_run_writes_drawing_for_graph_with_only_id_columns(spark, output):
    graph = make_graph(spark, range(7), EDGES_WITH_DUPLICATE_AND_SELF_LOOP)
    output.write_graph("bare", graph)
    settings = RunSettings(node_features=("degree",), graph_features=("num_edges",))
    assert (
        stored_graph.stored_graph_feature_run(
            spark, f"{output.path}/bare", output.path, settings
        ).count()
        == 7
    )
    drawing_edges = output.read_graph(
        "stored_graph_feature_run/drawing"
    ).edges.collect()
    assert sorted(drawing_edges) == [
        (*edge, 1.0) for edge in sorted(EDGES_WITH_DUPLICATE_AND_SELF_LOOP)
    ]


def test_triangle_estimate_approximates_sql_on_stored_graph(spark, data_dir):
    exact = run_sql(data_dir, stored_graph_sql.GRAPH_FEATURES).to_pylist()[0]
    estimated = stored_graph.approx_triangle_total(spark, data_dir).first().asDict()
    assert estimated == pytest.approx(
        {name: exact[name] for name in estimated}, rel=0.1
    )
    assert (estimated["num_vertices"], estimated["num_edges"]) == (
        exact["num_vertices"],
        exact["num_edges"],
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 8), st.integers(-3, 8)), min_size=10, max_size=30
    )
)
def test_algorithms_match_brute_force_on_arbitrary_multigraphs(spark, edges):
    ids = range(-3, 9)
    graph = make_graph(spark, ids, edges)
    assert sum(
        collect_as_dict(degrees(graph.edges), "id", "degree").values()
    ) == 2 * len(edges)
    assert collect_as_dict(
        components.connected_components(graph), "id", "component"
    ) == brute_force.find_components(ids, edges)
    assert collect_as_dict(
        triangles.triangle_counts(graph), "id", "triangle_count"
    ) == brute_force.count_triangles(ids, edges)


@pytest.mark.parametrize(
    ("ids", "edges", "expected"),
    [
        (range(1, 7), BIDIRECTIONAL_EDGES, (6, 10, 2 / 3, 10 / 3, 2, 1, 9 / 70, 2 / 3)),
        ([1, 2], [(1, 2), (2, 1)], (2, 2, 2, 2, 1, 0, 0, 0.5)),
        ([1], [], (1, 0, 0, 0, 1, 0, 0, 0)),
        ([], [(1, 2)], (0, 1, 0, 0, 0, 0, 0, 0)),
    ],
    ids=["mirrored", "density above one", "no edges", "no vertices"],
)
def test_graph_features(spark, ids, edges, expected):
    assert graph_features.graph_features(
        make_graph(spark, ids, edges)
    ).first() == pytest.approx(expected)


def test_node_features_handle_isolated_vertices_dangling_edges_and_single_vertex(spark):
    graph = make_graph(spark, [1, 2, 3], [(1, 2), (1, 2), (1, 9)])
    features_by_id = {
        row.id: row for row in graph_features.node_features(graph, 2).collect()
    }
    assert {
        vertex: row.degree_centrality for vertex, row in features_by_id.items()
    } == {1: 1.5, 2: 1.0, 9: 0.5}
    assert (features_by_id[2].in_out_ratio, features_by_id[9].pagerank) == (2.0, 0.0)
    with_isolated_df = graph_features.node_features(graph, 2, include_isolated=True)
    assert collect_as_dict(with_isolated_df, "id", "degree") == {1: 3, 2: 2, 3: 0, 9: 1}
    assert (
        graph_features.node_features(make_graph(spark, [1], [(1, 1)]), 2)
        .first()
        .degree_centrality
        is None
    )


def test_importance_breaks_ties_by_id(spark):
    ranking = graph_features.importance(
        make_graph(spark, range(1, 8), DIRECTED_EDGES), "degree"
    ).orderBy("position")
    expected = [(3, 3), (1, 2), (2, 2), (4, 1), (5, 1), (6, 1)]
    assert [(row.id, row.importance * 3) for row in ranking.collect()] == expected


def test_simplify_counts_merged_and_dropped_edges(spark):
    graph = make_graph(spark, [1, 2], [(1, 2), (2, 1), (2, 1), (1, 1), (9, 9), (1, 9)])
    simple_graph = subgraphs.simplify(graph)
    assert simple_graph.edges.collect() == [(1, 2, 3)]
    assert subgraphs.count_dropped_edges(graph, simple_graph).first() == (2, 1)


def test_drop_dangling_edges_splits_skewed_join_partition(spark):
    edges = spark.range(90_000).select(
        F.col("id").alias("src"), F.expr("IF(id < 45000, 1, id) AS dst")
    )
    skew_join_options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with disable_partition_coalescing(spark), session_options(spark, skew_join_options):
        valid_edges = subgraphs.drop_dangling_edges(Graph(spark.range(80_000), edges))
        assert valid_edges.toArrow().num_rows == 80_000
    assert "skew=true" in physical_plan(valid_edges)


def test_missing_or_malformed_graphs_are_rejected(spark):
    for algorithm in (
        pagerank.pagerank,
        components.connected_components,
        triangles.triangle_counts,
    ):
        with pytest.raises(ValueError, match="No graph"):
            algorithm(None)
    with pytest.raises(ValueError, match="'src' and 'dst'"):
        Graph(spark.range(1), spark.range(1))
    with pytest.raises(ValueError, match="betweenness"):
        graph_features.importance(make_graph(spark, [], []), "betweenness")


def test_pagerank_does_not_modify_caller_session_config(spark, monkeypatch):
    original_advance = pagerank._TransitionMatrix.advance
    config_values = []

    def spy_advance(matrix, *args):
        for name in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
            config_values.extend(
                session.conf.get(name) for session in (spark, matrix.links.sparkSession)
            )
        return original_advance(matrix, *args)

    monkeypatch.setattr(pagerank._TransitionMatrix, "advance", spy_advance)
    with session_options(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            pagerank.pagerank(
                make_graph(spark, range(7), DIRECTED_EDGES), 1
            ).sparkSession
            is spark
        )
    assert config_values == ["true", "False", "Asia/Tokyo", "Asia/Tokyo"]


def test_unselected_algorithms_do_not_run(spark, monkeypatch):
    graph = make_graph(spark, range(7), DIRECTED_EDGES)
    for algorithm in ("pagerank", "connected_components"):
        monkeypatch.setattr(
            graph_features,
            algorithm,
            lambda *_: pytest.fail("an unselected algorithm ran"),
        )
    nodes = graph_features.node_features(
        graph, features=["clustering_coefficient", "in_out_ratio"]
    )
    assert nodes.where("id = 3").collect() == [(3, 1 / 3, 2.0)]
    assert graph_features.graph_features(
        graph, ["num_triangles", "num_edges"]
    ).collect() == [(1, 5)]

    for algorithm in ("local_clustering", "triangle_total", "stored_simple"):
        monkeypatch.setattr(
            graph_features,
            algorithm,
            lambda *_: pytest.fail("an unselected algorithm ran"),
        )
    assert graph_features.node_features(graph, features=["degree"]).count() == 6
    assert graph_features.graph_features(graph, ["num_vertices"]).collect() == [(7,)]
    with pytest.raises(ValueError, match="betweenness"):
        graph_features.node_features(graph, features=["betweenness"])


def test_cli_runs_on_ranked_graph_from_settings_file(
    spark, tiny_data_dir, tmp_path, output
):
    stored_graph.ranked_graph_build(spark, tiny_data_dir, output.path)
    ranked = output.read_graph("ranked_graph_build/ranked_graph")
    job_name = "stored_graph_feature_run"
    assert "loaded_at" in ranked.edges.columns
    settings = {
        "input": output.graph("ranked_graph_build/ranked_graph").location(),
        "output": output.path,
        "triangle_count": False,
        "node_features": ["pagerank", "clustering_coefficient"],
        "graph_features": ["num_edges", "num_triangles"],
        "max_nodes": 30,
        "node_size": "pagerank",
        "edge_width": "transition",
    }
    (tmp_path / "run.toml").write_text(
        "".join(f"{key} = {json.dumps(value)}\n" for key, value in settings.items())
    )

    cli.main([job_name, "--settings", str(tmp_path / "run.toml")])

    ranks = collect_as_dict(ranked.vertices, "id", "pagerank")
    drawing = output.read_graph(f"{job_name}/drawing")
    assert output.read(f"{job_name}/result").columns == ["id", "pagerank", "num_edges"]
    assert collect_as_dict(
        output.read(f"{job_name}/node_features"), "id", "pagerank"
    ) == pytest.approx(ranks)
    assert output.read(f"{job_name}/graph_features").collect() == [
        (ranked.edges.count(),)
    ]
    node_sizes = collect_as_dict(drawing.vertices, "id", "node_size")
    assert node_sizes == pytest.approx(
        {vertex: ranks[vertex] for vertex in sorted(ranks)[:30]}
    )
    induced_edges = [
        edge
        for edge in ranked.edges.select("src", "dst", "transition").collect()
        if {*edge[:2]} <= {*node_sizes}
    ]
    assert sorted(drawing.edges.collect()) == sorted(induced_edges)
    with pytest.raises(FileNotFoundError, match="No graph"):
        stored_graph.ranked_graph_build(spark, str(tmp_path))
