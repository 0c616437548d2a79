"""Read a complete stored graph, either from two input tables or from a job's merged output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabweave.graph import Graph
from tabweave.sources import files
from tabweave.sources.output import GRAPH_ID_COLUMNS, LayeredTables, CommitLog


def read_graph(
    spark: SparkSession,
    data_dir: str | None,
    vertex_table: str | None = None,
    edge_table: str | None = None,
) -> Graph:
    """Read a stored graph. Table paths are absolute, relative to ``data_dir``, or omitted (see ``read_graph_table``)."""
    return Graph(
        read_graph_table(spark, data_dir, "vertices", vertex_table),
        read_graph_table(spark, data_dir, "edges", edge_table),
    )


def read_graph_table(
    spark: SparkSession, data_dir: str | None, kind: str, path: str | None = None
) -> DataFrame:
    """Read a graph's 'vertices' or 'edges', by default from ``graph_<kind>``, ``<kind>`` or a job's output.

    A graph written by a job is read with all of its merges applied.

    Raises:
        ValueError: If the path points into a single write of a job's graph that is uncommitted or only part of it.
    """
    if path and (path.startswith("/") or "://" in path):
        return _read_parquet(spark, path)
    if not data_dir:
        raise ValueError(
            f"No input was given. Name the folder that holds the graph's {kind}."
        )
    folder = str(data_dir).rstrip("/")
    candidates = [path] if path else [f"graph_{kind}.parquet", kind]
    for name in candidates:
        if files.exists(spark, f"{folder}/{name}"):
            return _read_parquet(spark, f"{folder}/{name}")
    if not path and (layers := LayeredTables(spark, folder, GRAPH_ID_COLUMNS)).exists():
        return layers.read(kind)
    raise FileNotFoundError(
        f"No graph was found in {data_dir}: it holds no {' or '.join(candidates)}."
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    graph_dir, _, commit_folder = path.rstrip("/").rpartition("/")[0].rpartition("/")
    if CommitLog(spark, graph_dir or ".").is_partial(commit_folder):
        raise ValueError(
            f"{path} holds only a part of a stored graph. Name the graph's own folder, {graph_dir}."
        )
    return spark.read.parquet(path)
