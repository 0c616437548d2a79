"""Shared test helpers for querying the sample tables with DuckDB, comparing tables, and building small inputs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tabweave import Graph
from tabweave.execution import session_options
from tabweave.sources.tables import create_small_table

NAN, INF = math.nan, math.inf


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared within ``tolerance``. Null and NaN are treated as distinct.
    """
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_timestamp(
            field.type
        ), f"{field} is not {expected_field}"
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert pc.is_null(actual[name]).equals(
                pc.is_null(expected[name])
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(
                expected[name].cast(actual[name].type)
            ), f"values differ in {name}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two Spark DataFrames using ``assert_same_table``."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_as_dict(frame: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a DataFrame into a dict mapping ``key_column`` to ``value_column``."""
    return {row[key_column]: row[value_column] for row in frame.collect()}


def make_numeric_table(
    spark: SparkSession, values: np.ndarray, column_names=None, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from a matrix, adding a zero-based ``row_id``. Column names default to ``x0``, ``x1``, etc."""
    column_names = column_names or [f"x{index}" for index in range(values.shape[1])]
    columns = {
        "row_id": np.arange(len(values)),
        **{name: values[:, index] for index, name in enumerate(column_names)},
    }
    return spark.createDataFrame(pa.table(columns)).repartitionByRange(
        partitions, "row_id"
    )


def make_graph(
    spark: SparkSession, vertex_ids, edges, id_type: str = "bigint"
) -> Graph:
    """Build a graph from vertex ids and (src, dst) pairs."""
    vertices = create_small_table(
        spark, [(vertex_id,) for vertex_id in vertex_ids], f"id {id_type}"
    )
    return Graph(
        vertices, create_small_table(spark, edges, f"src {id_type}, dst {id_type}")
    )


def physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def rows_scanned(frame: DataFrame) -> int:
    """Count the rows decoded by the DataFrame's Parquet scans, excluding skipped pages. Call after ``collect``."""
    stack = [frame._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            total += node.longMetric("numOutputRows").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return total


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with every plan run in the block, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id, plans = get_latest_execution_id(), []
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def no_slow_steps(spark: SparkSession) -> Iterator[None]:
    """Assert that the block runs no Cartesian products, broadcast nested loop joins or non-Arrow Python UDFs.

    Checks every executed plan, including those for checkpoints and writes.
    """
    with executed_plans(spark) as plans:
        yield
    assert plans
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not [plan for plan in plans if slow_operator in plan]


def capture_result_sizes(spark: SparkSession):
    """Return a context manager whose list is populated on exit with the bytes each stage sent to the driver."""
    return stage_sizes(spark, "resultSize")


@contextmanager
def stage_sizes(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the given Spark metric for each stage run in the block."""
    sc = spark.sparkContext
    sizes = []
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        yield sizes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    sizes += [
        getattr(status_store.lastStageAttempt(stage), metric)()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def disable_partition_coalescing(spark: SparkSession):
    """Return a context manager that disables AQE coalescing, so small shuffles keep all partitions like large ones."""
    return session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
