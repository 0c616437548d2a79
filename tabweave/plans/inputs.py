"""Loading and preprocessing steps shared across jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tabweave.ensemble import Ensemble
from tabweave.execution import checkpoint
from tabweave.functions.columns import (
    KEY,
    TARGET,
    resolve_feature_columns,
    select_columns,
)
from tabweave.operators.boosting import TrainingSet, train
from tabweave.operators.cleaning import CleaningResult, clean
from tabweave.operators.numbering import with_row_ids
from tabweave.operators.sampling import sample_rows
from tabweave.operators.similarity import Points, select_valid_rows
from tabweave.settings import RunSettings
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS, read_table

log = logging.getLogger(__name__)

DATASET = "dataset_id"
INSPECTION_KEY = "inspection_id"
READING_KEY = "reading_id"


def clean_measurements(df: DataFrame) -> CleaningResult:
    """Clean a DataFrame with the 16-column schema and log the row counts. Only the features and target are checked."""
    result = clean(df, FEATURES, required=[TARGET])
    log.info("%s", result.report)
    return result


def sample_if_requested(
    df: DataFrame, sample_size: int | None, key_col: str = KEY
) -> DataFrame:
    """Return a checkpointed sample, or ``df`` unchanged if ``sample_size`` is None. The key column may be absent."""
    if sample_size is None:
        return df
    return checkpoint(
        select_columns(
            sample_rows(with_row_ids(df, key_col), sample_size, key_col), df.columns
        )
    )


def load_observations(
    spark: SparkSession, data_dir: str, sample_size: int | None = None
) -> DataFrame:
    """Load the key, feature and target columns of the labelled observations."""
    return sample_if_requested(
        read_table(spark, data_dir, "observations").select(KEY, *VALUE_COLUMNS),
        sample_size,
    )


def new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key and feature columns of the unlabelled observations."""
    return read_table(spark, data_dir, "new_observations").select(KEY, *FEATURES)


def load_cleaned_observations(
    spark: SparkSession, data_dir: str, sample_size: int | None = None
) -> DataFrame:
    """Load and clean the observations, keeping duplicates."""
    return clean_measurements(load_observations(spark, data_dir, sample_size)).rows


def load_observation_points(spark: SparkSession, data_dir: str) -> Points:
    """Load the deduplicated observations whose features are all finite, keeping outliers."""
    return Points.of(load_observations(spark, data_dir), FEATURES)


def build_training_set(df: DataFrame, settings: RunSettings) -> TrainingSet:
    """Filter to observations with finite features and target, deduplicate them and assign folds."""
    return TrainingSet.of(select_valid_rows(df, VALUE_COLUMNS), [KEY], settings.model)


def train_observation_model(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> Ensemble:
    """Train a model on the raw observations, prepared with ``build_training_set``."""
    return train(
        build_training_set(
            load_observations(spark, data_dir, settings.sample_size), settings
        ),
        FEATURES,
    )


def load_inspections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the mixed-type inspections table and the feature columns inferred from its schema."""
    df = read_table(spark, data_dir, "inspections")
    return df, resolve_feature_columns(df, exclude=[INSPECTION_KEY])


def wide_readings(
    spark: SparkSession, data_dir: str, sample_size: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the wide readings table and the channel columns inferred from its schema."""
    df = sample_if_requested(
        read_table(spark, data_dir, "wide_readings"), sample_size, READING_KEY
    )
    return df, resolve_feature_columns(df, exclude=[READING_KEY, TARGET])
