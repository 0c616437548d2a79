"""Streaming jobs that incrementally update column statistics as rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabweave.functions.columns import KEY, quoted
from tabweave.operators import correlation
from tabweave.operators.feature_graph import build_correlation_edges
from tabweave.operators.profiling import describe, profile
from tabweave.sources.output import OutputFolder
from tabweave.sources.tables import create_small_table
from tabweave.streaming.deliveries import deduplicate_stream
from tabweave.streaming.job import StreamingJob

SECONDS_PER_DAY = 86_400


def build_profile_job(
    rows: DataFrame, features: Sequence[str], output: OutputFolder
) -> StreamingJob:
    """Build a job that maintains running statistics of all rows in ``profile``, with one state entry per feature."""
    profiles = profile(rows, features)
    table = output.table("profile", profiles.schema)

    def get_result() -> DataFrame:
        features_df = create_small_table(
            output.spark, [(name,) for name in features], "feature string"
        )
        return features_df.join(table.read(), "feature", "left").fillna(0)

    return StreamingJob(
        "profile", output, profiles, table.replace, get_result, output_mode="complete"
    )


def daily_statistics(
    rows: DataFrame,
    features: Sequence[str],
    output: OutputFolder,
    time_column: str = "observed_at",
    key: str = KEY,
) -> StreamingJob:
    """Build a job that deduplicates by key and upserts feature statistics per UTC day into ``daily_statistics``.

    There is no watermark, so a late row always updates the statistics for its day.
    """
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(time_column) / SECONDS_PER_DAY).cast("int")
    )
    dated_df = rows.filter(F.col(time_column).isNotNull()).select(
        key, utc_date.alias("observed_on"), *map(quoted, features)
    )
    daily_stats = describe(
        deduplicate_stream(dated_df, key), features, by=["observed_on"]
    ).filter("count > 0")
    table = output.table(
        "daily_statistics", daily_stats.schema, key=["observed_on", "feature"]
    )
    return StreamingJob(
        "daily_statistics",
        output,
        daily_stats,
        table.upsert,
        table.read,
        "update",
        state_grows=True,
    )


def build_correlation_edges_job(
    rows: DataFrame,
    features: Sequence[str],
    output: OutputFolder,
    threshold: float = correlation.THRESHOLD,
) -> StreamingJob:
    """Build a job that maintains the feature graph of all rows seen so far in the ``correlation_edges`` table.

    Each batch is merged into the stored pairwise moments, so edges are added, updated and removed without
    rescanning earlier rows.
    """
    moments_table = output.table(
        "pair_moments", StructType.fromDDL(correlation.MOMENT_SCHEMA)
    )

    def build_edges(moments: DataFrame) -> DataFrame:
        return build_correlation_edges(
            correlation.correlations_from_moments(moments, features), threshold
        )

    edges_table = output.table(
        "correlation_edges", build_edges(moments_table.read()).schema
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        merged_moments = correlation.compute_pair_moments(
            batch, features, earlier=moments_table.read(before=batch_id)
        )
        edges_table.replace(
            build_edges(moments_table.replace(merged_moments, batch_id)), batch_id
        )

    return StreamingJob(
        "correlation_edges",
        output,
        rows.select(*map(quoted, features)),
        store_batch,
        edges_table.read,
    )
