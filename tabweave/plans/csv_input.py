"""Jobs that start from raw CSV text: a landing folder of files, or the upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, materialize
from tabweave.functions.columns import KEY, TARGET, all_finite, finite_or_null
from tabweave.operators import boosting, correlation
from tabweave.operators.cleaning import REPORT_SCHEMA, CleaningResult
from tabweave.operators.feature_graph import feature_graph
from tabweave.operators.feature_matrix import feature_matrix
from tabweave.operators.file_graphs import FileGraphs
from tabweave.operators.graph_features import check_importance_method
from tabweave.operators.instance_graph import format_instance_id
from tabweave.operators.numbering import number_rows
from tabweave.operators.packed_graphs import PackedGraphs
from tabweave.plans.inputs import clean_measurements, sample_if_requested
from tabweave.settings import RunSettings
from tabweave.sources import uploads
from tabweave.sources.csv_files import (
    list_files,
    read_csv,
    read_landing_folder,
    read_lines,
    stream_landing_folder,
)
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import (
    FEATURES,
    VALUE_COLUMNS,
    read_table,
    create_small_table,
)
from tabweave.streaming.rows import build_ingest_job


def csv_load(
    spark: SparkSession, input_path: str, output: str | None = None
) -> DataFrame:
    """Load a landing folder of CSV files, with or without headers, into the typed table ``rows``."""
    return OutputFolder(spark, output, "csv_load").write(
        "rows", read_landing_folder(spark, input_path)
    )


def stream_csv_ingest(
    spark: SparkSession, input_path: str, output: str | None = None
) -> DataFrame:
    """Append the files that have reached a landing folder since the last run, and count each file's usable rows."""
    return build_ingest_job(
        stream_landing_folder(spark, input_path),
        OutputFolder(spark, output, "stream_csv_ingest"),
    ).catch_up()


def csv_to_feature_importance(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    threshold: float = correlation.THRESHOLD,
    method: str = "pagerank",
) -> DataFrame:
    """Rank the columns of a landing folder by their place in its feature graph.

    Stores ``rows``, ``feature_graph`` and ``importance``.
    """
    check_importance_method(method)
    folder = OutputFolder(spark, output, "csv_to_feature_importance")
    _, graph = _clean_and_build_graph(
        folder.write("rows", read_landing_folder(spark, input_path)), folder, threshold
    )
    return folder.write("importance", graph.importance(method).drop("score"))


def csv_upload_importance(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    threshold: float = correlation.THRESHOLD,
) -> DataFrame:
    """Rank the numeric columns of each CSV file, for any schema, keeping the original column names.

    Writes ``cleaning_report``, ``feature_graphs`` and ``importance``, and lists each file's id and path in ``files``.
    Files whose names start with the same number are disambiguated by hashing their paths.
    """
    folder = OutputFolder(spark, output, "csv_upload_importance")
    files = folder.write("files", list_files(spark, input_path))
    file_ids = broadcast_if_small(files.select("file_key", "file_id"), files.count())
    file_graphs = FileGraphs.of(
        materialize(
            read_lines(spark, input_path).drop("file_id").join(file_ids, "file_key")
        ),
        threshold,
    )
    graph = folder.write_graph("feature_graphs", file_graphs.graph)
    report = folder.write("cleaning_report", file_graphs.report)
    return folder.write("importance", FileGraphs(graph, report).importance())


def csv_scan(
    spark: SparkSession, input_path: str, output: str | None = None, header: bool = True
) -> DataFrame:
    """Load CSV files that share a schema into the table ``rows``, keeping their column names and inferring types."""
    return OutputFolder(spark, output, "csv_scan").write(
        "rows", read_csv(spark, input_path, header)
    )


def csv_to_model(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Go from a landing folder to a cross-validated model, and sum the run up in one row.

    Stores ``rows``, ``feature_graph``, ``feature_matrix``, ``fold_errors`` and ``model``.
    """
    folder = OutputFolder(spark, output, "csv_to_model")
    rows = sample_if_requested(
        folder.write("rows", read_landing_folder(spark, input_path)),
        settings.sample_size,
    )
    cleaned, graph = _clean_and_build_graph(
        rows, folder, settings.correlation_threshold
    )
    matrix = folder.write(
        "feature_matrix", feature_matrix(cleaned.rows, graph.graph_features(), FEATURES)
    )

    # The model requires finite input. An overflowed statistic is constant across rows, so it is safe to impute 0.
    input_columns = [name for name in matrix.columns if name != TARGET]
    imputed_columns = [
        F.coalesce(finite_or_null(name), F.lit(0.0)).alias(name)
        for name in input_columns
    ]
    labelled = matrix.filter(all_finite([TARGET])).select(*imputed_columns, TARGET)
    training_set = boosting.TrainingSet.of(
        labelled, fold_by=FEATURES, settings=settings.model
    )
    models = boosting.fit(training_set, input_columns, [*training_set.fold_sizes, None])
    folder.write_model(
        "model", models.get(None), "no row survived cleaning with a finite target"
    )
    predictions = training_set.rows.withColumn(
        "prediction", boosting.held_out_prediction(models)
    )
    errors = folder.write("fold_errors", boosting.fold_errors(predictions))

    return errors.select(
        F.lit(cleaned.report.rows_before).cast("bigint").alias("rows_loaded"),
        F.lit(cleaned.report.rows_after).cast("bigint").alias("rows_clean"),
        F.lit(graph.graph_features().first().num_edges)
        .cast("bigint")
        .alias("num_edges"),
        F.lit(labelled.agg(F.stddev_pop(TARGET)).first()[0])
        .cast("double")
        .alias("target_std"),
        F.expr("sqrt(sum(num_rows * rmse * rmse) / sum(num_rows)) AS cv_rmse"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every uploaded file."""
    return uploads.infer_schemas(*_read_upload_tables(spark, data_dir))


def cleaning_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the uploaded measurement rows, and those that cleaning would drop for missing values or outliers.

    The text is parsed once and written to the table ``rows``.
    """
    parsed = uploads.parse_data_lines(
        uploads.filter_data_lines(*_read_upload_tables(spark, data_dir))
    )
    rows = OutputFolder(spark, output, "cleaning_report").write("rows", parsed)
    return create_small_table(
        spark, [clean_measurements(rows.select(*VALUE_COLUMNS)).report], REPORT_SCHEMA
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each uploaded measurement line a zero-based row id, in file and line order, and a vertex id."""
    lines = uploads.filter_data_lines(*_read_upload_tables(spark, data_dir)).select(
        "file_id", "line_no"
    )
    return number_rows(lines, ["file_id", "line_no"], KEY, start=0).withColumn(
        "id", format_instance_id(KEY)
    )


def _read_upload_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "csv_files"), read_table(
        spark, data_dir, "csv_lines"
    )


def _clean_and_build_graph(
    rows: DataFrame, folder: OutputFolder, threshold: float
) -> tuple[CleaningResult, PackedGraphs]:
    cleaned = clean_measurements(rows.select(*VALUE_COLUMNS))
    graph = folder.write_graph(
        "feature_graph", feature_graph(cleaned.rows, FEATURES, threshold)
    )
    return cleaned, PackedGraphs.from_edges(graph.edges, VALUE_COLUMNS)
