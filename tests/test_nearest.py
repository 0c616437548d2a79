"""Test nearest-neighbour search against a brute-force sort of all pairwise distances."""

import numpy as np
import pyarrow as pa
import pytest

from tabweave import execution
from tabweave.functions import ball_tiles, nearest_tiles
from tabweave.operators import nearest
from tabweave.operators.similarity import Points
from tabweave.plans import instance_graphs, stored_graph
from tabweave.sources.tables import create_small_table
from tests.support import NAN, collect_as_dict
from tests.test_dense_graphs import pairwise_distances, make_edge_case_rows


def reference_knn(distances, k):
    """Return (row, column, rank) for each row's k nearest neighbours at a distance below 1."""
    distances = np.where(distances < 1, distances, np.inf)
    top_k = np.argsort(np.floor(distances * 1e9 + 0.5), axis=1, kind="stable")[:, :k]
    return [
        (row, column, index + 1)
        for (row, index), column in np.ndenumerate(top_k)
        if distances[row, column] < 1
    ]


@pytest.mark.parametrize(
    "leaf_rows, num_tiles, k",
    [(8, 1, 1), (256, 1, 7), (16, 40, 3), (256, 300, 2), (64, 2, 500)],
)
def test_search_tiles_matches_brute_force(monkeypatch, leaf_rows, num_tiles, k):
    monkeypatch.setattr(ball_tiles, "ROWS_PER_LEAF", leaf_rows)
    monkeypatch.setattr(nearest_tiles, "PAIRS_PER_STEP", 2000)
    values = make_edge_case_rows(num_tiles)
    rng = np.random.default_rng(0)
    values[::5] += rng.normal(0, 3e-10, values[::5].shape)
    tile = np.sort(rng.integers(0, num_tiles, len(values)))
    is_query = rng.random(len(values)) < 0.5
    rows = pa.table(
        {
            "tile": tile,
            "is_query": is_query,
            "id": np.arange(len(values)),
            "x": values.tolist(),
        }
    )

    result = pa.Table.from_batches(
        nearest_tiles.search_tiles(1.0, k, rows.to_batches(500))
    ).to_pandas()

    distances = np.where(
        (tile[:, None] == tile) & is_query[:, None] & ~is_query,
        pairwise_distances(values, values),
        NAN,
    )
    assert list(zip(result.src, result.dst)) == [
        pair[:2] for pair in reference_knn(distances, k)
    ]
    assert (result.distance == distances[result.src, result.dst]).all()


def test_large_duplicate_group_breaks_ties_by_smallest_key(spark):
    points = Points.of(
        spark.range(90_000).selectExpr(
            "id AS row_id", "IF(id < 30000, 0D, id * 2D) AS x"
        )
    )
    edges = nearest.nearest_neighbour_graph(points, 2).edges
    assert collect_as_dict(edges.groupBy("dst").count(), "dst", "count") == {
        0: 29_999,
        1: 29_999,
        2: 2,
    }


def test_handles_string_keys_and_empty_input_and_rejects_zero_k(spark):
    table = create_small_table(
        spark,
        [("b", 0.0), ("c", 0.5), ("a", 1.0), ("d", NAN)],
        "row_id string, x double",
    )
    points = Points.of(table)
    empty_points = Points.of(table.limit(0))
    assert collect_as_dict(
        nearest.nearest_neighbour_graph(points, 1).edges, "src", "dst"
    ) == {"a": "c", "b": "c", "c": "a"}
    assert (
        nearest.find_nearest_neighbours(points, empty_points, 1.0).count()
        == nearest.find_nearest_neighbours(empty_points, points, 1.0).count()
        == 0
    )
    with pytest.raises(ValueError, match="At least one neighbour"):
        nearest.nearest_neighbour_graph(points, 0)


def test_stored_graph_is_compatible_with_graph_jobs(spark, tiny_data_dir, output):
    edges = instance_graphs.nearest_neighbour_graph(
        spark, tiny_data_dir, output.path, num_neighbours=3
    )
    degrees = stored_graph.node_degrees(
        spark, f"{output.path}/nearest_neighbour_graph/instance_graph"
    ).toPandas()
    assert degrees.out_degree.max() == 3 and degrees.in_degree.sum() == edges.count()
