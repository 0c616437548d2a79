"""Vertex degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEGREE_COLUMNS = ("degree", "in_degree", "out_degree")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``in_degree``, ``out_degree`` and their sum ``degree`` for every ``id`` that appears in an edge.

    Every edge row is counted, so a self-loop adds two to ``degree``. All three columns are computed in one scan, and
    partial aggregation combines a hub's rows within each task before the shuffle. Supports streaming input.
    """
    return (
        edges.selectExpr("posexplode(array(src, dst)) AS (incoming, id)")
        .groupBy("id")
        .agg(
            F.sum("incoming").alias("in_degree"),
            (F.count("*") - F.sum("incoming")).alias("out_degree"),
            F.count("*").alias("degree"),
        )
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return ``in_degree`` for every ``id`` with an incoming edge. Reads only the ``dst`` column."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``out_degree`` for every ``id`` with an outgoing edge. Reads only the ``src`` column."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
