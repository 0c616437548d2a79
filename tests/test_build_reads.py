"""Tests that no scan in a graph build reads any part of its input twice."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabweave.execution import session_options
from tabweave.plans import instance_graphs
from tabweave.sources.tables import VALUE_COLUMNS
from tests.support import INF, NAN, stage_sizes


def write_observations(folder, row_ids, columns):
    values = {
        name: pa.array(column, pa.float64())
        for name, column in zip(VALUE_COLUMNS, columns)
    }
    pq.write_table(
        pa.table({"row_id": pa.array(row_ids, pa.int64()), **values}),
        path := folder / "observations.parquet",
    )
    return path


def test_bounds_filter_does_not_reread_parquet_dictionaries(spark, tmp_path, output):
    path = write_observations(
        tmp_path,
        range(5000),
        np.random.default_rng(0).normal(0, 10, (len(VALUE_COLUMNS), 5000)),
    )

    # Vectored reads run in separate threads, so their bytes are missing from the task's input metrics.
    with session_options(spark, {"parquet.hadoop.vectored.io.enabled": False}):
        with stage_sizes(spark, "inputBytes") as input_bytes:
            instance_graphs.instance_graph_build(spark, str(tmp_path), output.path)

    assert max(input_bytes) == pytest.approx(path.stat().st_size, rel=0.2)
    assert spark.conf.get("parquet.filter.dictionary.enabled", None) is None


@pytest.mark.parametrize(
    "keys, values, expected",
    [
        ([], [], []),
        (
            [1, 2, 2, None, 3, 4, 5],
            [0.0, 0.0, 0.0, 0.0, None, NAN, INF],
            [("instance_1", "instance_2")],
        ),
    ],
    ids=["no rows", "repeats, a null key and unusable rows"],
)
def test_edges_for_empty_duplicate_and_invalid_input(
    spark, tmp_path, output, keys, values, expected
):
    write_observations(tmp_path, keys, [values] * len(VALUE_COLUMNS))
    edges = instance_graphs.instance_graph_build(spark, str(tmp_path), output.path)
    assert edges.select("src", "dst").collect() == expected
