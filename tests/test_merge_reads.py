"""Test that merges reuse intermediate results and return the same edges as a full graph scan."""

import re

import pytest

from tabweave import Graph, execution
from tabweave.operators.incremental import IncrementalGraph, RowIndex
from tabweave.operators.instance_graph import flag_new_edges
from tabweave.operators.similarity import Points
from tabweave.plans import instance_graphs
from tabweave.sources import output as layers
from tabweave.sources.sorted_tables import look_up, add_sort_key
from tabweave.sources.tables import create_small_table
from tests.support import assert_same_rows, executed_plans, rows_scanned

SCHEMA = "row_id bigint, x double"
EXISTING_ROWS = [(1, 0.0), (2, 0.5), (2, 0.5), (3, 5.0), (4, 5.5), (5, 9.0)]


def test_first_merge_avoids_redundant_scans(spark, tiny_data_dir, output):
    with executed_plans(spark) as plans:
        instance_graphs.instance_graph_merge(spark, tiny_data_dir, output.path)

    def count_plans_scanning(table):
        return sum(bool(re.search(f"Location: .*{table}", plan)) for plan in plans)

    assert (
        count_plans_scanning("full/vertices"),
        count_plans_scanning("new_observations"),
    ) == (1, 2)
    filters = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "atleastnnonnulls" in line
    ]
    assert filters and not [
        condition for condition in filters if "shiftleft" in condition
    ]


def test_flag_new_edges_scans_each_stored_edge_once(spark, output):
    rows = spark.range(200).selectExpr("id AS row_id", "id * 0.75D AS x")
    graph = IncrementalGraph(RowIndex(output, ["x"]))
    graph.build(Points.of(rows.filter("row_id < 100")))
    added = graph.merge(rows.filter("row_id >= 100"))

    edges = flag_new_edges(graph.read().edges, added)

    assert len(edges.collect()) == rows_scanned(edges) == 199


@pytest.mark.parametrize(
    "batch, expected",
    [
        ([], [(1, 2, False), (3, 4, False)]),
        ([(6, 9.5), (6, 9.5), (3, None)], [(1, 2, False), (5, 6, True)]),
        (
            [(None, 9.5), (1, 0.25)],
            [(1, 2, True), (3, 4, False), (5, 5, False), (5, 5, True)],
        ),
    ],
    ids=["no rows", "repeated and unusable rows", "null key"],
)
def test_flag_new_edges_handles_empty_batches_duplicates_and_nulls(
    spark, output, batch, expected
):
    graph = IncrementalGraph(RowIndex(output, ["x"]))
    graph.build(Points.of(create_small_table(spark, EXISTING_ROWS, SCHEMA)))
    added = graph.merge(create_small_table(spark, batch, SCHEMA))

    edges = flag_new_edges(graph.read().edges, added).select("src", "dst", "is_new")

    assert sorted(edges.collect()) == [
        (f"instance_{src}", f"instance_{dst}", is_new) for src, dst, is_new in expected
    ]


def test_retained_edges_are_correct_with_string_keys_compaction_and_shuffle_joins(
    spark, output, monkeypatch
):
    monkeypatch.setattr(layers, "LAYERS_PER_FOLD", 2)
    monkeypatch.setattr(execution, "MAX_BROADCAST_VALUES", 0)

    def make_string_key_table(rows):
        return create_small_table(spark, rows, SCHEMA).selectExpr(
            "string(row_id) AS row_id", "x"
        )

    graph = IncrementalGraph(RowIndex(output, ["x"]))
    graph.build(Points.of(make_string_key_table(EXISTING_ROWS)))
    for batch in ([(6, 9.5), (7, 0.25), (3, None)], [(7, 5.25), (1, 0.0)]):
        added = graph.merge(make_string_key_table(batch))
        edges = graph.read().edges
        assert_same_rows(
            flag_new_edges(edges, added),
            flag_new_edges(edges, Graph(added.vertices, added.edges)),
        )


def test_lookup_with_only_null_keys_returns_no_rows(spark):
    table, keys = (
        add_sort_key(create_small_table(spark, zip(ids), "id bigint"), "id")
        for ids in ([1, None], [None])
    )
    assert look_up(table, keys).collect() == []
