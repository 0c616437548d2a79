"""Column profiling, correlation and mutual information jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.operators import correlation, mutual_information, profiling
from tabweave.plans import inputs
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for the features and target of the raw observations."""
    return profiling.describe(inputs.load_observations(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each numeric column in the inspections table."""
    return profiling.profile(*inputs.load_inspections(spark, data_dir)).drop("count")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles per raw observation column (relative rank error 0.001) to assess skewed columns."""
    return profiling.compute_quantiles(inputs.load_observations(spark, data_dir))


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all defined feature correlations in the raw observations, treating nulls as zero."""
    return _drop_undefined_correlations(
        correlation.compute_correlations(
            inputs.load_observations(spark, data_dir), FEATURES, missing="zero"
        )
    )


def strong_correlations(
    spark: SparkSession, data_dir: str, threshold: float = correlation.THRESHOLD
) -> DataFrame:
    """Return feature pairs in the cleaned observations whose absolute correlation is at least ``threshold``."""
    pairs = correlation.compute_correlations(
        inputs.load_cleaned_observations(spark, data_dir), FEATURES
    )
    return pairs.filter(correlation.reaches(threshold)).drop("num_rows")


def correlation_summary(
    spark: SparkSession, data_dir: str, threshold: float = correlation.THRESHOLD
) -> DataFrame:
    """Compute seven summary statistics for the strong correlations in the cleaned observations."""
    return correlation.summarise_correlations(
        strong_correlations(spark, data_dir, threshold), len(VALUE_COLUMNS)
    )


def wide_strong_correlations(
    spark: SparkSession, data_dir: str, threshold: float = correlation.THRESHOLD
) -> DataFrame:
    """Return strongly correlated channel pairs, each computed over the readings where both channels are finite."""
    pairs = correlation.compute_correlations(
        *inputs.wide_readings(spark, data_dir), missing="pairwise"
    )
    return pairs.filter(correlation.reaches(threshold))


def approx_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all channel correlations over the complete wide readings to screen for candidate edges.

    The scan costs more than the multiplication, and sampling could miss outliers that affect a correlation.
    The job therefore uses every row, and rounding is the only source of error.
    """
    return _drop_undefined_correlations(
        correlation.compute_correlations(*inputs.wide_readings(spark, data_dir))
    )


def mutual_info_edges(
    spark: SparkSession, data_dir: str, threshold: float = mutual_information.THRESHOLD
) -> DataFrame:
    """Return feature pairs in the cleaned observations with mutual information of at least ``threshold`` nats."""
    pairs = mutual_information.compute_mutual_information(
        inputs.load_cleaned_observations(spark, data_dir), FEATURES
    )
    return pairs.filter(F.col("mutual_info") >= threshold)


def _drop_undefined_correlations(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("correlation").isNotNull()).drop("num_rows")
