"""Build feature graphs for many CSV files at once, each with its own schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint_with_count, materialize
from tabweave.functions import csv_text
from tabweave.functions.columns import TARGET
from tabweave.graph import Graph
from tabweave.operators import correlation
from tabweave.operators.cleaning import clean_by_group
from tabweave.operators.feature_graph import build_correlation_edges
from tabweave.operators.graph_features import FEATURE_ITERATIONS
from tabweave.operators.pagerank import pagerank
from tabweave.sources import uploads

NUMERIC_TYPES = ("int", "bigint", "decimal", "double")

# Files are bucketed by width, in powers of two starting at this value, and each bucket is cleaned as one table.
# Narrower files are padded with constant columns, which never drop a row or correlate with another column.
MIN_TABLE_WIDTH = 16


@dataclass(frozen=True)
class FileGraphs:
    """The feature graphs of all files combined into one graph, with a per-file cleaning report.

    Attributes:
        graph: One vertex per numeric column, with its ``file_id``, ``position``, ``column_name`` and ``data_type``.
        report: ``file_id``, ``rows_loaded`` and ``rows_clean`` for each file with at least one data line.
    """

    graph: Graph
    report: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, threshold: float = correlation.THRESHOLD
    ) -> FileGraphs:
        """Infer column types, clean the rows and build a correlation graph for each file.

        ``lines`` must have ``file_id``, ``has_header``, ``line_no`` and ``line_text``. Empty columns are ignored. All
        other columns, including text columns, are required in every row. A column named ``target`` becomes a vertex,
        but is not checked for outliers and has no edges.
        """
        headers, data_lines = uploads.split_headers(lines)
        columns, num_columns = checkpoint_with_count(
            uploads.describe_columns(headers, data_lines)
            .dropna(subset="data_type")
            .withColumn("is_numeric", F.col("data_type").isin(*NUMERIC_TYPES))
        )
        layouts = columns.groupBy("file_id").agg(
            _collect_positions(F.lit(True)).alias("required"),
            _collect_positions(F.col("is_numeric")).alias("numeric"),
            _collect_positions(
                F.col("is_numeric") & (F.col("column_name") != TARGET)
            ).alias("features"),
        )
        layouts = broadcast_if_small(layouts, num_columns)
        rows = materialize(_parse_feature_rows(data_lines.join(layouts, "file_id")))

        # A file with only one complete row has no outliers or correlations, so it needs no bucket regardless of width.
        width_sql = f"CAST(pow(2, ceil(log2(greatest(max(size(values)), {MIN_TABLE_WIDTH})))) AS INT)"
        file_stats, num_files = checkpoint_with_count(
            rows.groupBy("file_id").agg(
                F.count("*").alias("rows_loaded"),
                F.expr(
                    "count_if(forall(values, value -> abs(value) < double('inf'))) AS rows_finite"
                ),
                F.expr(f"IF(count(values) > 1, {width_sql}, NULL) AS width"),
            )
        )
        widths = [
            width
            for (width,) in file_stats.select("width").dropna().distinct().collect()
        ] or [MIN_TABLE_WIDTH]
        complete_rows = rows.dropna().join(
            broadcast_if_small(file_stats.select("file_id", "width"), num_files),
            "file_id",
        )
        clean_counts, pairs = (
            reduce(DataFrame.union, dfs)
            for dfs in zip(
                *(_clean_and_correlate(complete_rows, width) for width in widths)
            )
        )

        def build_vertex_id(position: Column) -> Column:
            return F.concat_ws(":", "file_id", position)

        endpoint_ids = {
            endpoint: build_vertex_id(F.get("features", F.col(endpoint).cast("int")))
            for endpoint in ("src", "dst")
        }
        edges = build_correlation_edges(pairs, threshold, by=["file_id"])
        edges = (
            edges.join(layouts, "file_id")
            .withColumns(endpoint_ids)
            .select(edges.columns)
        )
        vertices = (
            columns.filter("is_numeric")
            .select(build_vertex_id(F.col("position")).alias("id"), "*")
            .drop("is_numeric")
        )
        report = file_stats.join(clean_counts, "file_id", "left").selectExpr(
            "file_id",
            "rows_loaded",
            "IF(width IS NULL, rows_finite, coalesce(count, 0)) AS rows_clean",
        )
        return cls(Graph(vertices, edges), report)

    def importance(self) -> DataFrame:
        """Return each vertex's PageRank divided by its file's maximum, with ``num_links`` and the file's ``rows_clean``."""
        link_counts = self.graph.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("num_links")
        )
        return (
            self.graph.vertices.join(pagerank(self.graph, FEATURE_ITERATIONS), "id")
            .join(link_counts, "id", "left")
            .fillna(0, ["num_links"])
            .join(self.report, "file_id")
            .withColumn(
                "importance",
                F.col("pagerank")
                / F.max("pagerank").over(Window.partitionBy("file_id")),
            )
            .select(
                "file_id",
                "position",
                "column_name",
                "rows_clean",
                "num_links",
                "importance",
            )
        )


def _collect_positions(condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.col("position"))))


def _parse_feature_rows(lines: DataFrame) -> DataFrame:
    """Parse each line into ``file_id`` and an array of feature ``values``, null if any required field is missing."""
    has_missing_sql = """
        exists(required, position -> coalesce(trim(get(fields, position)), '') = '')
        OR exists(numeric, position -> trim(fields[position]) = 'NaN')"""
    values_sql = f"IF({has_missing_sql}, NULL, transform(features, position -> double(fields[position]))) AS values"
    fields = csv_text.parse_fields(F.col("line_text"), F.col("width"))
    return lines.withColumn("fields", fields).selectExpr("file_id", values_sql)


def _clean_and_correlate(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return per-file cleaned row counts and correlations for one width bucket. Features are named by their index."""
    features = list(map(str, range(width)))
    table = rows.filter(F.col("width") == width).selectExpr(
        "file_id",
        *(f"coalesce(get(values, {name}), 0D) AS `{name}`" for name in features),
    )
    cleaned = materialize(clean_by_group(table, "file_id", features, []))
    return cleaned.groupBy("file_id").count(), correlation.compute_correlations(
        cleaned, features, by=["file_id"]
    )
