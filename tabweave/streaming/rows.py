"""Streaming jobs for ingestion, outlier filtering and scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabweave.ensemble import Ensemble
from tabweave.execution import cached
from tabweave.functions.columns import KEY, all_present
from tabweave.operators.boosting import score
from tabweave.operators.bounds import BOUND_SCHEMA, Bound
from tabweave.operators.cleaning import apply_bounds
from tabweave.sources.csv_files import parse_landing_batch, resolve_file_id_collisions
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import VALUE_COLUMNS, create_small_table
from tabweave.streaming.deliveries import deduplicate_stream
from tabweave.streaming.job import StreamingJob

_FILE_COUNTS_SCHEMA = (
    "file_id bigint, file_key bigint, rows_loaded bigint, rows_complete bigint"
)


def build_ingest_job(text_stream: DataFrame, output: OutputFolder) -> StreamingJob:
    """Build a job that appends ``stream_landing_folder`` data to ``rows`` and counts loaded and complete rows per file.

    Counts are stored with each batch, so reading the result never rescans the rows. Files whose names start with the
    same number are identified by hashes of their paths.
    """
    rows_table = output.table("rows")
    counts_table = output.table("file_counts", StructType.fromDDL(_FILE_COUNTS_SCHEMA))

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        rows = rows_table.append(parse_landing_batch(batch), batch_id)
        count_exprs = F.count("*").alias("rows_loaded"), F.count_if(
            all_present(rows, VALUE_COLUMNS)
        ).alias("rows_complete")
        counts_table.append(
            rows.groupBy("file_id", "file_key").agg(*count_exprs), batch_id
        )

    return StreamingJob(
        "ingest",
        output,
        text_stream,
        store_batch,
        lambda: resolve_file_id_collisions(counts_table.read()).drop("file_key"),
    )


def build_outlier_filter_job(
    rows: DataFrame,
    fit_bounds: Callable[[], Sequence[Bound]],
    output: OutputFolder,
    key: str = KEY,
) -> StreamingJob:
    """Build a job that routes each row to ``kept`` or, with a reason, to ``rejected``; its result is every row's status.

    The bounds are fitted only on the first run and then persisted, so a restarted job applies the same bounds.
    """
    bounds_table = output.table("bounds")
    if bounds_table.exists():
        bounds = sorted(
            (Bound(*row) for row in bounds_table.read().collect()),
            key=lambda bound: bound.step,
        )
    else:
        bounds = fit_bounds()
        bounds_table.replace(create_small_table(output.spark, bounds, BOUND_SCHEMA))
    flagged_df = apply_bounds(rows, bounds)
    kept_table = output.table("kept", rows.schema)
    rejected_table = output.table("rejected", flagged_df.schema)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            kept_table.append(
                batch.filter("status = 'kept'").drop("status", "feature"), batch_id
            )
            rejected_table.append(batch.filter("status != 'kept'"), batch_id)

    def get_result() -> DataFrame:
        return (
            rejected_table.read()
            .select(key, "status", "feature")
            .union(kept_table.read().selectExpr(key, "'kept'", "NULL"))
        )

    return StreamingJob("outlier_screen", output, flagged_df, store_batch, get_result)


def build_scoring_job(
    rows: DataFrame,
    train_model: Callable[[], Ensemble],
    output: OutputFolder,
    key: str = KEY,
) -> StreamingJob:
    """Build a job that appends one prediction per key to ``predictions``, even for duplicate or late rows.

    The model is trained only if the output folder has none, and scoring always uses the saved copy.
    """
    if not output.table("model").exists():
        output.write_model("model", train_model())
    # Score before deduplicating so that only three narrow columns are shuffled to the state store.
    predictions = deduplicate_stream(
        score(output.read_model("model"), rows).select(key, "scored", "prediction"), key
    )
    table = output.table("predictions", predictions.schema)
    return StreamingJob(
        "scoring", output, predictions, table.append, table.read, state_grows=True
    )
