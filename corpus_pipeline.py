"""Pipeline that turns raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables. All stages except the last preserve their input columns,
regardless of name. Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.execution import materialize
from tabweave.llm.bpe import Tokenizer, token_digests
from tabweave.llm.exact_dedup import drop_exact_duplicates
from tabweave.llm.jobs import SOURCE_WEIGHTS
from tabweave.llm.mixing import MixtureConfig, plan_mixture
from tabweave.llm.near_dedup import drop_near_duplicates
from tabweave.llm.quality_classifier import fit_classifier, filter_by_score
from tabweave.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    If there are no labels, all documents are kept. Null text is scored as empty text, and duplicate rows get the same
    prediction.
    """
    return filter_by_score(
        docs,
        fit_classifier(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace differences. Null and blank texts form one duplicate group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on 5-word shingles). Blank texts are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per passage of the source mixture, in the mixture's shuffled order.

    A document may appear up to three times, partially, or not at all. Rows with no words or no id are excluded, and a
    null source is treated as a separate source.
    """
    mixed_df = plan_mixture(docs, MixtureConfig(SOURCE_WEIGHTS)).passages(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text. Null text produces no tokens."""
    return token_digests(docs, Tokenizer.from_file())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each hands its rows on as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
