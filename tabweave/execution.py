"""Helpers for running multi-step jobs safely on a cluster: checkpointing, caching, partitioning and concurrency."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

MAX_BROADCAST_VALUES = 4_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tabweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tabweave-{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory to truncate its lineage and survive executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count, computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, F.count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Write a DataFrame to Parquet, read it back, and return it with its row count.

    Compared with ``checkpoint_with_count``, the output is much smaller, has size statistics and allows column pruning.
    """
    spark = frame.sparkSession
    observation = Observation()
    path = new_shared_path(spark, "table")
    frame.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), observation.get["rows"]


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. See ``materialize_with_count``."""
    return materialize_with_count(frame)[0]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory, spilling to disk, for the duration of the ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override SQL configs. The overrides apply to the whole session, including other threads."""
    previous = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_isolated_session(
    spark: SparkSession, options: Mapping[str, object]
) -> SparkSession:
    """Create a session with the caller's SQL configs plus overrides that do not affect the caller's other jobs."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **options}.items():
        if initial_conf.get(name) != value:
            session.conf.set(name, str(value))
    return session


def rebind_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    """Return an equivalent DataFrame bound to another session of the same application."""
    view_name = f"tabweave_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def fits_broadcast(frame: DataFrame, num_rows: int) -> bool:
    """Return whether a DataFrame of ids and numeric values with ``num_rows`` rows is small enough to broadcast."""
    return num_rows * len(frame.columns) <= MAX_BROADCAST_VALUES


def broadcast_if_small(frame: DataFrame, num_rows: int) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, else a sort-merge join so AQE can split skewed keys."""
    return (
        F.broadcast(frame) if fits_broadcast(frame, num_rows) else frame.hint("merge")
    )


def choose_num_partitions(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int, num_jobs: int = 1
) -> int:
    """Choose a partition count that lets ``num_jobs`` jobs use all cores, subject to the rows-per-partition limits."""
    target_parallelism = math.ceil(
        min(spark.sparkContext.defaultParallelism / num_jobs, num_rows / min_rows)
    )
    return max(1, target_parallelism, math.ceil(num_rows / max_rows))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_threads: int = 12
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(max_workers=max_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
