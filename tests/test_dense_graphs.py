"""Tests for degrees and clusters in similarity graphs too dense to materialize as edge lists."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabweave import execution
from tabweave.functions import ball_tiles
from tabweave.functions.batches import local_connected_components
from tabweave.operators import link_matrix
from tabweave.operators.similarity import Points, similarity_to_exact_radius
from tests.support import NAN, no_slow_steps, make_numeric_table


def pairwise_distances(left, right):
    with np.errstate(over="ignore"):
        return np.sqrt(
            sum(
                np.square(left[:, None, axis] - right[:, axis])
                for axis in range(left.shape[1])
            )
        )


def reference_clusters(values):
    adjacency = pairwise_distances(values, values) < 1
    return (
        local_connected_components(len(values), *np.nonzero(adjacency)),
        adjacency.sum(axis=1) - 1,
    )


def make_edge_case_rows(seed, scale=1):
    """Generate wide and tight clusters, duplicates, a lattice exactly one radius apart, a chain, and extreme values."""
    rng = np.random.default_rng(seed)
    parts = [
        rng.normal(0, 0.35, (500 * scale, 4)),
        rng.normal([0.9, 0, 0, 0], 0.001, (300 * scale, 4)),
        np.full((300 * scale, 4), 0.25),
        rng.integers(3, 6, (300 * scale, 4)) * [1, 1, 0.6, 0.8],
        np.arange(100)[:, None] * [0.9, 0, 0, 0] + [0, 0, 0, 9],
        rng.normal(0, 0.4, (100, 4)) + [0, 1e15, 0, 0],
        rng.choice([-1.7e308, 1e200, 1.7e308], (30, 4)),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize(
    "leaf_rows, num_tiles", [(8, 1), (256, 1), (16, 40), (256, 300)]
)
def test_tile_comparison_within_task_matches_brute_force(
    monkeypatch, leaf_rows, num_tiles
):
    monkeypatch.setattr(ball_tiles, "ROWS_PER_LEAF", leaf_rows)
    values = make_edge_case_rows(num_tiles)
    radii = [0.25, 1.0]
    rng = np.random.default_rng(0)
    tile = np.sort(rng.integers(0, num_tiles, len(values)))
    is_query = rng.random(len(values)) < 0.5
    table = pa.table(
        {
            "tile": tile,
            "is_query": is_query,
            "id": np.arange(len(values)),
            "x": values.tolist(),
        }
    )

    actual = pa.Table.from_batches(
        ball_tiles.compare_tiles(radii, ball_tiles.COUNTS, table.to_batches(500))
    ).to_pandas()
    non_neighbour_pairs = pa.Table.from_batches(
        ball_tiles.find_non_neighbour_pairs(1.0, table.to_batches(500))
    ).to_pandas()

    distances = np.where(
        (tile[:, None] == tile) & is_query[:, None] & ~is_query,
        pairwise_distances(values, values),
        NAN,
    )
    for index, radius in enumerate(radii):
        assert (
            np.bincount(actual.id, actual[f"within_{index}"], len(values))
            == (distances < radius).sum(axis=1)
        ).all()
    components = local_connected_components(
        len(values), actual.id.to_numpy(), actual.other.to_numpy()
    )
    assert (
        components
        == local_connected_components(len(values), *np.nonzero(distances < 1))
    ).all()
    assert np.array_equal(
        non_neighbour_pairs.sort_values(["src", "dst"]),
        np.argwhere(np.triu(distances >= 1)),
    )


def test_link_matrix_with_blocks_spanning_clusters_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(link_matrix, "ROWS_PER_BLOCK", 181)
    monkeypatch.setattr(execution, "MAX_BROADCAST_VALUES", 0)
    values = make_edge_case_rows(4)
    columns = ["x", "position", "a.b", "block"]
    adjacency, (component, degree) = (pairwise_distances(values, values) < 1) - np.eye(
        len(values)
    ), reference_clusters(values)
    ids = np.char.zfill(np.arange(len(values)).astype(str), 4)
    points = Points.of(
        make_numeric_table(spark, values, columns).withColumn(
            "row_id", F.lpad("row_id", 4, "0")
        ),
        columns,
    )
    members_df = spark.createDataFrame(
        pa.table({"id": ids, "component": ids[component], "degree": degree})
    )

    with no_slow_steps(spark):
        matrix = link_matrix.LinkMatrix.of(members_df, points, 1.0)
        actual = (
            matrix.received(matrix.rows, F.col("degree"))
            .join(matrix.triangle_counts(), "id")
            .toPandas()
        )

    actual = actual.sort_values("id")
    assert (actual.received == degree @ np.triu(adjacency)).all()
    assert (
        actual.triangle_count == (adjacency @ adjacency * adjacency).sum(axis=1) / 2
    ).all()
    assert matrix.tiles.count() < 40


@pytest.mark.parametrize("least", [0.1, 0.4, 0.5, 0.6, 0.8, 0.999])
def test_radius_is_bit_exact_for_similarity_threshold(least):
    radius = similarity_to_exact_radius(least)
    assert 1 / (1 + np.nextafter(radius, 0)) > least >= 1 / (1 + radius)
