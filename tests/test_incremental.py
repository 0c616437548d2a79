"""Test that incremental reads and writes scale with the batch size rather than the size of the history."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabweave.functions.hashing import standard_normal
from tabweave.operators import forwarding, instance_graph
from tabweave.operators.forwarding import StoredComponents
from tabweave.operators.grid import on_curve
from tabweave.operators.incremental import IncrementalGraph, RowIndex
from tabweave.operators.pagerank import pagerank
from tabweave.operators.similarity import Points
from tabweave.plans import stored_graph
from tabweave.settings import RunSettings
from tabweave.sources import sorted_tables
from tabweave.sources.sorted_tables import look_up, add_sort_key
from tabweave.sources.tables import create_small_table
from tests import brute_force
from tests.support import assert_same_rows, make_graph, collect_as_dict, rows_scanned


def make_edges(spark, pairs, id_type="bigint"):
    return make_graph(spark, [], pairs, id_type).edges


def test_z_order_curve_sorts_cells_by_quadrant(spark):
    offset = -(2**31 // 3)
    cells = spark.range(16).selectExpr("id DIV 4 AS x", "id % 4 AS y")
    sorted_cells = cells.orderBy(
        F.expr(on_curve([f"x + {offset}", f"y + {offset}"]))
    ).collect()
    assert sorted_cells[:8] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (0, 2),
        (0, 3),
        (1, 2),
        (1, 3),
    ]


def test_lookup_is_exact_with_coarse_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(sorted_tables, "MAX_RANGES", 5)
    monkeypatch.setattr(sorted_tables, "MAX_COLLECTED_RANGES", 40)
    stored_ids = [-(2**63), 2**63 - 1, *range(-3000, 3000, 3)]
    lookup_ids = [-(2**63), 2**63 - 1, None, *range(-5000, 5000, 7)]
    table, keys = (
        add_sort_key(create_small_table(spark, zip(ids), "id bigint"), "id")
        for ids in (stored_ids, lookup_ids)
    )
    assert sorted(row.id for row in look_up(table, keys).collect()) == sorted(
        set(stored_ids) & set(lookup_ids)
    )
    assert look_up(table, keys.limit(0)).count() == 0


def test_localised_batch_scans_small_fraction_of_history(spark, output):
    columns = [f"x{axis}" for axis in range(8)]

    def make_clustered_columns(ids, cluster_id):
        coords = (
            200 * standard_normal(cluster_id, axis)
            + 0.2 * standard_normal(ids, axis, seed=1)
            for axis in range(8)
        )
        return [
            ids.alias("row_id"),
            *(coord.alias(name) for coord, name in zip(coords, columns)),
        ]

    history = spark.range(1_000_000).select(
        *make_clustered_columns(F.col("id"), F.col("id") % 50_000)
    )
    centres = history.filter("row_id < 50000")
    region = centres.orderBy(
        sum(F.pow(F.col(name) - 150, 2) for name in columns)
    ).limit(500)
    region = region.selectExpr("row_id AS clump", "explode(sequence(20L, 39L)) AS copy")
    batch = Points.of(
        region.select(
            *make_clustered_columns(F.expr("clump + 50000 * copy"), F.col("clump"))
        )
    )
    index = RowIndex(output, columns)
    index.build(Points(history, 1_000_000, columns), 0)

    candidates = index.rows_near(batch.rows, before=1)
    candidate_ids = {row.row_id for row in candidates.collect()}
    num_scanned = rows_scanned(candidates)

    clusters = {row.row_id % 50_000 for row in batch.rows.collect()}
    assert batch.num_rows == 10_000 and candidate_ids >= {
        cluster + 50_000 * i for cluster in clusters for i in range(20)
    }
    assert len(candidate_ids) <= num_scanned < 150_000


def test_graph_jobs_read_full_merged_graph_and_reject_single_layer(spark, output):
    schema = "row_id bigint, x double"
    graph = IncrementalGraph(RowIndex(output, ["x"]))
    existing = {key: 0.6 * key for key in range(20)}
    updates = {3: 7.0, 5: None, 30: 0.3}
    graph.build(Points.of(create_small_table(spark, existing.items(), schema)))
    graph.merge(create_small_table(spark, updates.items(), schema))
    rebuilt = instance_graph.build_incremental_graph(
        Points.of(create_small_table(spark, (existing | updates).items(), schema))
    )

    graph_dir = f"{output.path}/instance_graph"
    assert_same_rows(
        stored_graph.pagerank(spark, graph_dir, iterations=5), pagerank(rebuilt, 5)
    )
    for layer in ("0000000000-000-full", "0000000001-000-part1"):
        with pytest.raises(ValueError, match="only a part"):
            stored_graph.graph_metrics(spark, f"{graph_dir}/{layer}")
        with pytest.raises(ValueError, match="only a part"):
            stored_graph.stored_graph_feature_run(
                spark, graph_dir, settings=RunSettings(edge_table=f"{layer}/edges")
            )


def test_components_match_brute_force_after_batches_and_replay(spark, output):
    ids = [f"v{i}" for i in range(64)]
    rng = np.random.default_rng(0)
    shuffled_ids = rng.permutation(ids).tolist()
    # Repeatedly merge equal-sized components to maximise the depth of the union-find forest.
    batches = [
        list(zip(shuffled_ids[: 48 : 2 * step], shuffled_ids[step : 48 : 2 * step]))
        for step in (1, 2, 4)
    ]
    batches[-1] += [("v1", "v1"), ("v2", "unlisted"), ("unlisted", "v3"), *batches[0]]
    forest = StoredComponents(output)
    forest.start(make_graph(spark, ids, [], "string").vertices)
    for version in (1, 2, 3, 3):
        forest.add(make_edges(spark, batches[version - 1], "string"), version)

    expected = brute_force.find_components(
        ids, [edge for batch in batches for edge in batch if "unlisted" not in edge]
    )
    assert collect_as_dict(forest.labels(), "id", "component") == expected
    actual = forest.find(make_graph(spark, [*ids, "unlisted"], [], "string").vertices)
    assert collect_as_dict(actual, "id", "component") == expected and set(
        collect_as_dict(actual, "id", "size").values()
    ) == {1, 8}


def test_merging_large_components_scans_few_rows_and_writes_two(
    spark, output, monkeypatch
):
    forest = StoredComponents(output, totals=["mass"])
    lookup_results = []
    vertices = spark.range(200_000).withColumn("mass", F.lit(2))
    forest.add(vertices.selectExpr("id AS src", "id % 2 AS dst"), 0, vertices)

    def spy_look_up(*args):
        lookup_results.append(look_up(*args))
        return lookup_results[-1]

    monkeypatch.setattr(forwarding, "look_up", spy_look_up)
    changes = forest.add(make_edges(spark, [(150_000, 70_001)]), 1)

    assert sorted(changes.collect()) == [(0, 200_000, 400_000), (1, 0, None)]
    assert (
        pq.read_table(next(Path(output.path).glob("forwarding/*part1/rows"))).num_rows
        == 2
    )
    assert (
        sum(len(df.collect()) for df in lookup_results) == 4
        and sum(map(rows_scanned, lookup_results)) < 5000
    )
    assert forest.labels().groupBy("component").count().collect() == [(0, 200_000)]
