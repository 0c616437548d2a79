"""Bounded sampling of labelled documents for training the quality models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small
from tabweave.functions.columns import quoted


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Drops labels other than 0 and 1, labels with no matching document, and ids with conflicting labels. The result is
    deduplicated by id.
    """
    valid_labels = (
        labels.select(
            "doc_id", F.col(quoted(label_col)).try_cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    sampled = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled, max_rows), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
