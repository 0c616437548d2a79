from itertools import combinations
from math import comb
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabweave import execution
from tabweave.operators import (
    instance_graph,
    projections,
    similarity,
    triangles,
)
from tabweave.operators.graph_features import graph_features
from tabweave.operators.grid import MAX_AXES, Grid, choose_grid
from tabweave.operators.incremental import IncrementalGraph, RowIndex
from tabweave.operators.similarity import (
    Points,
    find_close_pairs,
    find_close_pairs_between,
)
from tabweave.plans import inputs, instance_graphs, instance_graphs_sql
from tabweave.sources.tables import create_small_table
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_numeric_table,
    physical_plan,
    run_sql,
)


def make_clustered_rows(num_rows, seed=0):
    """Generate tightly clustered rows. About a third fall in one cluster, and about a fifth are exact duplicates."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(30, 6)) * [20, 20, 5, 1, 0, 0]
    cluster_ids = np.where(
        rng.random(num_rows) < 1 / 3, 0, rng.integers(0, 30, num_rows)
    )
    values = centres[cluster_ids] + rng.normal(size=(num_rows, 6)) * 0.4
    values[rng.choice(num_rows, num_rows // 5)] = values[rng.choice(20, num_rows // 5)]
    return values


def distances(pairs):
    rows = pairs.collect()
    distance_by_pair = {(row.src, row.dst): row.distance for row in rows}
    assert len(distance_by_pair) == len(rows)
    return distance_by_pair


def test_radius_is_exclusive_and_edges_follow_numeric_key_order(spark):
    rows = [
        (2, 0.0),
        (10, 0.5),
        (10, 0.5),
        (11, 1.0),
        (12, NAN),
        (13, None),
        (14, INF),
        (15, 1e300),
        (16, 1e300),
    ]
    points = Points.of(create_small_table(spark, rows, "row_id bigint, `a.b` double"))
    graph = instance_graph.with_instance_ids(instance_graph.instance_graph(points))
    assert sorted(graph.edges.collect()) == [
        ("instance_10", "instance_11", "similarity", 2 / 3, 0.5),
        ("instance_15", "instance_16", "similarity", 1.0, 0.0),
        ("instance_2", "instance_10", "similarity", 2 / 3, 0.5),
    ]
    assert min(graph.vertices.collect()) == ("instance_10", "data_instance", 0.0, 0.5)


def test_sampled_graph_assigns_row_ids_when_key_is_missing(spark):
    table = create_small_table(spark, [(1.0, 7.0)] * 20, "x double, target double")
    graph = instance_graph.build_sampled_graph(table, sample_size=5)
    assert len(
        set(graph.vertices.select("id").collect())
    ) == 5 and graph.edges.count() == comb(5, 2)
    assert graph.vertices.drop("id").distinct().collect() == [
        ("data_instance", 7.0, 1.0)
    ]


@pytest.mark.parametrize(
    "case", ["fitted grid", "every axis cut finely", "crowded cells tiled"]
)
def test_close_pairs_match_brute_force(spark, monkeypatch, case):
    if case == "every axis cut finely":
        monkeypatch.setattr(
            similarity, "choose_grid", lambda *_: Grid(tuple(range(6)), 2.0, 1.0)
        )
    if case == "crowded cells tiled":
        monkeypatch.setattr(similarity, "MAX_TILE_ROWS", 25)
    values = make_clustered_rows(900)
    actual = distances(
        find_close_pairs(Points.of(make_numeric_table(spark, values)), 1.0)
    )
    assert actual == pytest.approx(brute_force.close_pairs(values, None, 1.0))


def test_close_pairs_match_brute_force_with_max_grid_axes(spark, monkeypatch):
    monkeypatch.setattr(
        similarity, "choose_grid", lambda *_: Grid(tuple(range(MAX_AXES)), 16.0, 1.0)
    )
    values = np.tile(make_clustered_rows(300), 4) / 2
    actual = distances(
        find_close_pairs(Points.of(make_numeric_table(spark, values)), 1.0)
    )
    assert actual == pytest.approx(brute_force.close_pairs(values, None, 1.0))


@pytest.mark.parametrize(
    "left_is_small, crowded", [(True, False), (True, True), (False, True)]
)
def test_close_pairs_between_two_tables_match_brute_force(
    spark, monkeypatch, left_is_small, crowded
):
    if not left_is_small:
        monkeypatch.setattr(execution, "MAX_BROADCAST_VALUES", 0)
    if crowded:
        monkeypatch.setattr(similarity, "MAX_TILE_ROWS", 25)
    left = make_clustered_rows(200, seed=1)
    right = make_clustered_rows(600, seed=2)
    pairs = find_close_pairs_between(
        *(Points.of(make_numeric_table(spark, side)) for side in (left, right)), 1.5
    )
    assert distances(pairs) == pytest.approx(brute_force.close_pairs(left, right, 1.5))
    assert ("src_stripe" in physical_plan(pairs)) == crowded


def test_grid_skips_uninformative_axes_and_uses_more_axes_for_larger_tables():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(3000, 12)) * 100
    sample[:, 0], sample[:, 1] = 5.0, sample[:, 2]
    small_grid, large_grid = (
        choose_grid(sample, num_rows, 1.0) for num_rows in (10**4, 10**11)
    )
    assert 0 not in small_grid.axes + large_grid.axes and not {1, 2} <= set(
        small_grid.axes
    )
    assert len(large_grid.axes) > len(small_grid.axes)


def test_approx_similarity_edges_have_high_recall_and_no_false_positives(
    spark, data_dir
):
    actual = distances(instance_graphs.approx_similarity_edges(spark, data_dir))
    rows = run_sql(data_dir, instance_graphs_sql.WIDE_SIMILARITY_EDGES).to_pylist()
    exact = {(row["src"], row["dst"]): row["distance"] for row in rows}
    assert actual == pytest.approx({pair: exact[pair] for pair in actual}) and len(
        actual
    ) >= 0.99 * len(exact)
    assert all(pair in actual for pair, distance in exact.items() if distance == 0)


@pytest.mark.parametrize(
    "heavy_share", [1.0, 0.0], ids=["no bucket heavy", "every bucket heavy"]
)
def test_miss_rate_is_bounded_for_axis_aligned_pairs_near_radius(
    spark, monkeypatch, heavy_share
):
    monkeypatch.setattr(projections, "HEAVY_SHARE", heavy_share)
    monkeypatch.setattr(
        projections, "choose_grid", lambda *_: Grid((0, 1, 2), 1.0, 0.5)
    )
    centres = np.random.default_rng(0).uniform(0, 4, (600, 15))
    values = np.vstack([centres, centres + 0.999 * np.eye(15)[np.arange(600) % 15]])
    actual = distances(
        projections.find_approximate_pairs(
            Points.of(make_numeric_table(spark, values)), 1.0, max_miss=0.05
        )
    )
    assert actual.keys() <= {(key, key + 600) for key in range(600)}
    expected_misses = 0.05 * 600 * heavy_share
    assert 600 - len(actual) == pytest.approx(
        expected_misses, abs=3 * expected_misses**0.5
    )


def test_triangle_fans_include_vertex_weights(spark, monkeypatch):
    monkeypatch.setattr(triangles, "HUB_DEGREE", 12)
    rng = np.random.default_rng(3)
    weights = rng.choice([1, 1, 2, 3, 8, 1000, 2**40 + 5], 25).tolist()
    edge_pairs = {pair for pair in combinations(range(25), 2) if rng.random() < 0.5}
    rows = [(src, dst, weights[src], weights[dst]) for src, dst in edge_pairs]
    edges = create_small_table(
        spark, rows, "src bigint, dst bigint, src_weight bigint, dst_weight bigint"
    )

    fans = triangles.find_weighted_fans(edges).collect()

    actual = sorted(
        tuple(sorted((fan.first, fan.second, third)))
        for fan in fans
        for third in fan.thirds
    )
    assert actual == [
        triple
        for triple in combinations(range(25), 3)
        if edge_pairs >= set(combinations(triple, 2))
    ]
    for fan in fans:
        assert (fan.first_weight, fan.second_weight) == (
            weights[fan.first],
            weights[fan.second],
        )
        assert fan.thirds_weight == sum(weights[third] for third in fan.thirds)


def test_merge_matches_full_rebuild_and_is_idempotent(spark, output):
    before = make_clustered_rows(300)
    after = make_clustered_rows(360, seed=3)
    after[:250], after[260] = before[:250], NAN
    merged_rows = make_numeric_table(spark, after)
    graph = IncrementalGraph(RowIndex(output, merged_rows.columns[1:]))
    graph.build(Points.of(make_numeric_table(spark, before)))
    rebuilt = instance_graph.build_incremental_graph(Points.of(merged_rows))

    for _ in range(2):
        graph.merge(merged_rows.filter("row_id >= 250"))
        assert_same_rows(output.read_graph("instance_graph").vertices, rebuilt.vertices)
        assert_same_rows(output.read_graph("instance_graph").edges, rebuilt.edges)
    with pytest.raises(ValueError, match="least similarity"):
        IncrementalGraph(
            RowIndex(output, merged_rows.columns[1:], min_similarity=0.4)
        ).merge(merged_rows)


def test_small_merge_writes_only_changes_without_reading_stored_graph(spark, output):
    rows = spark.range(4000).selectExpr("id AS row_id", "id * 0.75D AS x")
    graph = IncrementalGraph(RowIndex(output, ["x"]))
    output_dir = Path(output.path)
    graph.build(Points.of(rows))
    updates = create_small_table(spark, [(7, 1500.1)], rows.schema)
    graph.merge(updates)
    assert [
        pq.read_table(path).num_rows
        for path in output_dir.glob("row_index/*part1/[a-z]*")
    ] == [1, 1, 1]

    # Corrupt the stored graph so that any attempt to read it fails.
    for file in output_dir.glob("instance_graph/*full/**/*.parquet"):
        file.write_bytes(b"spoiled")
    added = graph.merge(updates)

    assert sorted(edge.dst for edge in added.edges.collect()) == [
        "instance_1999",
        "instance_2000",
        "instance_2001",
    ]


def test_merge_job_upserts_into_graph_from_build_job(spark, tiny_data_dir, output):
    instance_graphs.instance_graph_build(spark, tiny_data_dir, output.path)
    merged = instance_graphs.instance_graph_merge(spark, tiny_data_dir, output.path)

    new_df = inputs.new_observations(spark, tiny_data_dir)
    unchanged_df = (
        inputs.load_cleaned_observations(spark, tiny_data_dir)
        .join(new_df, "row_id", "left_anti")
        .select(new_df.columns)
    )
    rebuilt = instance_graph.build_incremental_graph(
        Points.of(unchanged_df.union(new_df))
    )
    assert_same_rows(merged.drop("is_new"), rebuilt.edges.drop("relationship"))
