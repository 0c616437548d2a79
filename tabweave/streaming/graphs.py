"""Streaming jobs that incrementally update graphs and graph metrics as rows or edges arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import checkpoint
from tabweave.functions.columns import KEY, TARGET, finite_or_null, select_columns
from tabweave.operators.balls import find_neighbours
from tabweave.operators.degrees import degrees
from tabweave.operators.forwarding import StoredComponents
from tabweave.operators.incremental import IncrementalGraph, RowIndex
from tabweave.operators.neighbourhoods import summarise_clusters
from tabweave.operators.similarity import MIN_SIMILARITY, similarity_to_radius
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import create_small_table
from tabweave.streaming.job import StreamingJob

_SIMILARITY_EDGE_SCHEMA = (
    "src string, dst string, relationship string, weight double, distance double"
)


def build_degrees_job(edges: DataFrame, output: OutputFolder) -> StreamingJob:
    """Build a job that upserts the degrees of the vertices affected by each batch into the ``degrees`` table."""
    degrees_df = degrees(edges)
    table = output.table("degrees", degrees_df.schema, key=["id"])
    return StreamingJob(
        "degrees",
        output,
        degrees_df,
        table.upsert,
        table.read,
        "update",
        state_grows=True,
    )


def build_components_job(
    vertices: DataFrame, edges: DataFrame, output: OutputFolder
) -> StreamingJob:
    """Build a job that labels each known vertex with the smallest id in its component, using ``StoredComponents``.

    A batch reads only its own vertices and their roots, and writes one row per merged component; earlier edges are
    not retained. Reading the result also writes all labels to the plain ``components`` table.
    """
    components = StoredComponents(output)
    if not components.exists():
        components.start(vertices)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        components.add(batch, batch_id + 1)

    def get_result() -> DataFrame:
        return output.write("components", components.labels())

    return StreamingJob(
        "components", output, edges.select("src", "dst"), store_batch, get_result
    )


def build_instance_graph_job(
    rows: DataFrame,
    features: Sequence[str],
    output: OutputFolder,
    key: str = KEY,
    min_similarity: float = MIN_SIMILARITY,
) -> StreamingJob:
    """Build a job that adds each valid row to ``instance_graph`` once, with edges to all similar rows seen so far."""
    graph = IncrementalGraph(RowIndex(output, features, key, min_similarity))

    def get_result() -> DataFrame:
        return (
            graph.read().edges
            if graph.exists()
            else create_small_table(output.spark, [], _SIMILARITY_EDGE_SCHEMA)
        )

    return StreamingJob("instance_graph", output, rows, graph.append, get_result)


def build_clusters_job(
    rows: DataFrame,
    features: Sequence[str],
    output: OutputFolder,
    key: str = KEY,
    min_similarity: float = MIN_SIMILARITY,
) -> StreamingJob:
    """Build a job that tracks each valid row's cluster in ``StoredComponents`` and cluster summaries in ``clusters``.

    Each batch is compared with itself and with nearby stored rows, merging the clusters that it connects.
    Only the batch's rows and the affected clusters are read and written; the full edge list is never materialised.
    Reading the result also writes all labels to the plain ``members`` table.
    """
    index = RowIndex(output, features, key, min_similarity)
    radii = [similarity_to_radius(min_similarity)]
    components = StoredComponents(
        output, totals=["edge_ends", "num_labelled", "target_sum"]
    )
    empty_members = create_small_table(output.spark, [], rows.schema).selectExpr(
        key, f"{key} AS component", "0L AS degree", TARGET
    )
    clusters = output.table(
        "clusters",
        summarise_clusters(empty_members).schema,
        key=["component"],
        live="num_vertices > 0",
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        new_points = index.unknown(
            select_columns(batch, [key, *features, TARGET]), batch_id
        )
        candidates = index.near(new_points, batch_id)
        # Subtract each row's self-match within the batch, and count both endpoints of an edge to a stored row.
        neighbours_by_expr = {
            "within_0 - 1": find_neighbours(new_points, new_points, radii)
        }
        if candidates.num_rows:
            neighbours_by_expr["2 * within_0"] = find_neighbours(
                new_points, candidates, radii
            )
        endpoint_counts = (
            neighbours.counts().selectExpr("id", f"{expr} AS ends")
            for expr, neighbours in neighbours_by_expr.items()
        )
        label = finite_or_null(TARGET)
        vertices = new_points.rows.select(
            F.col(key).alias("id"),
            label.isNotNull().cast("bigint").alias("num_labelled"),
            label.alias("target_sum"),
        ).join(
            reduce(DataFrame.union, endpoint_counts)
            .groupBy("id")
            .agg(F.sum("ends").alias("edge_ends")),
            "id",
        )

        index.add(new_points, batch_id)
        links = reduce(
            DataFrame.union,
            (neighbours.links() for neighbours in neighbours_by_expr.values()),
        )
        cluster_updates = components.add(
            links, batch_id, checkpoint(vertices)
        ).selectExpr(
            "component",
            "size AS num_vertices",
            "edge_ends DIV 2 AS num_edges",
            "num_labelled",
            "try_divide(target_sum, num_labelled) AS target_mean",
        )
        clusters.upsert(cluster_updates, batch_id)

    def get_result() -> DataFrame:
        output.write(
            "members",
            (
                components.labels().toDF(key, "component")
                if components.exists()
                else empty_members[key, "component"]
            ),
        )
        return clusters.read()

    return StreamingJob("clusters", output, rows, store_batch, get_result)
