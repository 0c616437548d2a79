"""Test that streaming jobs match batch results for any input split and recover from a mid-batch crash."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabweave.execution import session_options
from tabweave.plans import instance_graphs_sql, stored_graph_sql, streams, streams_sql
from tabweave.sources import files
from tabweave.sources.tables import read_table, create_small_table
from tabweave.streaming.graphs import build_clusters_job
from tests.support import assert_same_rows, assert_same_table, collect_as_dict, run_sql

STREAMS = {
    streams.stream_column_profile: ("observations", streams_sql.COLUMN_PROFILES),
    streams.stream_daily_statistics: ("observations", streams_sql.DAILY_STATISTICS),
    streams.stream_feature_graph: ("observations", streams_sql.CORRELATION_EDGES),
    streams.stream_outlier_screen: (
        "new_observations",
        streams_sql.OUTLIER_SCREENING_RESULTS,
    ),
    streams.stream_similarity_edges: ("new_observations", streams_sql.SIMILARITY_EDGES),
    streams.stream_instance_clusters: ("observations", instance_graphs_sql.CLUSTERS),
    streams.stream_node_degrees: ("graph_edges", stored_graph_sql.DEGREES),
    streams.stream_connected_components: ("graph_edges", stored_graph_sql.COMPONENTS),
}

UPSERTED_TABLES = {
    streams.stream_daily_statistics: "daily_statistics",
    streams.stream_instance_clusters: "clusters",
    streams.stream_node_degrees: "degrees",
    streams.stream_connected_components: "components",
}


class OutOfOrderSource:
    """An input directory where one table arrives out of order, in three overlapping batches."""

    def __init__(self, source: str, input_dir: Path, name: str):
        self.path = str(input_dir)
        self.table_folder = input_dir / f"{name}.parquet"
        self.table_folder.mkdir(parents=True)
        for static_table in {"observations", "graph_vertices"} - {name}:
            pq.write_table(
                pq.read_table(f"{source}/{static_table}.parquet"),
                input_dir / f"{static_table}.parquet",
            )
        table = pq.read_table(f"{source}/{name}.parquet")
        table = table.take(np.random.default_rng(0).permutation(table.num_rows))
        self.pieces = [
            table[:5],
            table[5 : table.num_rows // 4 + 20],
            table[table.num_rows // 4 :],
        ]

    def deliver(self, batch_index: int) -> None:
        pq.write_table(
            self.pieces[batch_index], self.table_folder / f"{batch_index}.parquet"
        )


def run_with_crash_and_restart(run_job, source, monkeypatch):
    """Run the job successfully, crash a second run just after its first write commits, then restart it."""
    create_marker = files.create_marker

    def commit_then_fail(spark, path):
        create_marker(spark, path)
        raise InterruptedError("stopped by the test")

    source.deliver(0)
    run_job()
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(files, "create_marker", commit_then_fail)
        run_job()
    source.deliver(2)
    return run_job()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, data_dir, tmp_path, output, monkeypatch, job
):
    table_name, expected_sql = STREAMS[job]
    source = OutOfOrderSource(data_dir, tmp_path / "input", table_name)

    with session_options(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = run_with_crash_and_restart(
            lambda: job(spark, source.path, output.path), source, monkeypatch
        )

    assert_same_table(result.toArrow(), run_sql(source.path, expected_sql))
    if job in UPSERTED_TABLES:
        assert_same_rows(output.read(f"{job.__name__}/{UPSERTED_TABLES[job]}"), result)


def test_outlier_screen_keeps_bounds_when_reference_data_changes(
    spark, tiny_data_dir, tmp_path, output
):
    source = OutOfOrderSource(tiny_data_dir, tmp_path / "input", "new_observations")
    assert (
        streams.stream_outlier_screen(spark, source.path, output.path).collect() == []
    )
    source.deliver(2)
    expected = run_sql(source.path, streams_sql.OUTLIER_SCREENING_RESULTS)
    reference_path = f"{source.path}/observations.parquet"
    pq.write_table(pq.read_table(reference_path)[:2], reference_path)

    assert_same_table(
        streams.stream_outlier_screen(spark, source.path, output.path).toArrow(),
        expected,
    )


def test_streams_can_share_an_output_folder(spark, tiny_data_dir, output):
    for job in (
        streams.stream_similarity_edges,
        streams.stream_feature_graph,
        streams.stream_similarity_edges,
    ):
        assert_same_table(
            job(spark, tiny_data_dir, output.path).toArrow(),
            run_sql(tiny_data_dir, STREAMS[job][1]),
        )


def test_late_row_with_smallest_key_merges_two_clusters(spark, tmp_path, output):
    schema = "row_id bigint, x double, target double"
    input_dir = str(tmp_path / "rows")
    initial_rows = [
        (5, -0.9, 1.0),
        (6, 0.0, float("inf")),
        (7, 1.6, 3.0),
        (8, 1.6, None),
        (9, 50.0, None),
    ]
    for rows in (initial_rows, [(1, 0.8, 8.0), (9, 0.0, 0.0)]):
        create_small_table(spark, rows, schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        clusters = build_clusters_job(
            spark.readStream.schema(schema).parquet(input_dir), ["x"], output
        ).catch_up()
    assert sorted(clusters.collect()) == [(1, 5, 5, 3, 4.0), (9, 1, 0, 0, None)]
    assert collect_as_dict(output.read("members"), "row_id", "component") == {
        1: 1,
        5: 1,
        6: 1,
        7: 1,
        8: 1,
        9: 9,
    }
