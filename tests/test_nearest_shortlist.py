"""Test the shortlist built while counting similar rows, which lets nearest-neighbour search reshuffle few reference rows."""

import numpy as np
import pyarrow as pa
import pytest

from tabweave.functions import ball_tiles
from tabweave.operators import nearest
from tests.support import NAN
from tests.test_dense_graphs import pairwise_distances, make_edge_case_rows
from tests.test_nearest import reference_knn


@pytest.mark.parametrize(
    "leaf_rows, num_tiles", [(8, 1), (256, 1), (16, 40), (256, 300)]
)
def test_shortlist_contains_nearest_reference_for_each_query(
    monkeypatch, leaf_rows, num_tiles
):
    monkeypatch.setattr(ball_tiles, "ROWS_PER_LEAF", leaf_rows)
    values = make_edge_case_rows(num_tiles)
    rng = np.random.default_rng(0)
    values[::5] += rng.normal(0, 3e-10, values[::5].shape)
    tile = np.sort(rng.integers(0, num_tiles, len(values)))
    is_query = rng.random(len(values)) < 0.5
    values = np.column_stack([values, 2.0 * tile])
    rows = pa.table(
        {
            "tile": tile,
            "is_query": is_query,
            "id": np.arange(len(values)),
            "x": values.tolist(),
        }
    )

    result = pa.Table.from_batches(
        ball_tiles.compare_tiles([1.0], ball_tiles.SHORTLIST, rows.to_batches(500))
    )

    shortlist = result.drop_null().to_pydict()
    distances = np.where(
        is_query[:, None] & ~is_query, pairwise_distances(values, values), NAN
    )
    assert set(shortlist["id"]) >= {
        column for _, column, _ in reference_knn(distances, 1)
    }
    assert (
        not is_query[shortlist["id"]].any()
        and shortlist["x"] == values[shortlist["id"]].tolist()
    )
