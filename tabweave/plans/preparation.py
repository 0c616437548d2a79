"""Jobs that clean, sample or generate a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabweave.functions.columns import KEY, TARGET
from tabweave.operators import cleaning
from tabweave.operators.bounds import BOUND_SCHEMA
from tabweave.operators.sampling import sample_rows
from tabweave.plans import inputs
from tabweave.sources.output import OutputFolder
from tabweave.sources.synthetic import generate_demo_table
from tabweave.sources.tables import VALUE_COLUMNS, read_table, create_small_table


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop inspections with a missing value in any column."""
    return cleaning.drop_missing(read_table(spark, data_dir, "inspections"))


def clean_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove incomplete rows and three-sigma outliers from the observations and write the result as ``cleaned``."""
    observations_df = read_table(spark, data_dir, "observations").select(
        KEY, inputs.DATASET, *VALUE_COLUMNS
    )
    return OutputFolder(spark, output, "clean_observations").write(
        "cleaned", inputs.clean_measurements(observations_df).rows
    )


def clean_mixed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the inspections, filtering outliers on numeric columns and passing all columns through unchanged."""
    return cleaning.clean(*inputs.load_inspections(spark, data_dir)).rows


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier bounds and number of rows removed at each step of cleaning the observations."""
    return create_small_table(
        spark,
        inputs.clean_measurements(inputs.load_observations(spark, data_dir)).bounds,
        BOUND_SCHEMA,
    )


def outlier_filter_joint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the outlier channels in each complete wide reading and write the outlier-free readings as ``kept``."""
    readings_df, channel_cols = inputs.wide_readings(spark, data_dir)
    outlier_counts_df = cleaning.count_joint_outliers(
        readings_df, channel_cols, required=[TARGET]
    )
    output_folder = OutputFolder(spark, output, "outlier_filter_joint")
    output_folder.write(
        "kept", outlier_counts_df.filter("num_outliers = 0").drop("num_outliers")
    )
    return outlier_counts_df.selectExpr(
        inputs.READING_KEY,
        "num_outliers AS outlier_channels",
        "num_outliers = 0 AS kept",
    )


def input_sample(
    spark: SparkSession, data_dir: str, sample_size: int | None = 100
) -> DataFrame:
    """Return a deterministic sample of the raw observations, or all of them if ``sample_size`` is None."""
    return sample_rows(inputs.load_observations(spark, data_dir), sample_size)


def synthetic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic demo table with the same row count as the observations."""
    return generate_demo_table(
        spark, read_table(spark, data_dir, "observations").count()
    )
