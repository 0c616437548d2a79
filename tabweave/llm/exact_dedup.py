"""Exact deduplication: counting quotient filters find duplicate fingerprints, and only those texts are compared.

Texts are equal if they are identical after removing all whitespace. Each partition counts its fingerprints in one
filter per shard, and the filters are then merged by shard. A duplicate group of any size takes one slot in a filter
and contributes at most one row per task to the byte-for-byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import (
    choose_num_partitions,
    materialize,
    materialize_with_count,
)
from tabweave.functions.batches import blocks
from tabweave.functions.columns import select_columns
from tabweave.llm.joins import materialize_lookup
from tabweave.llm.quotient_filter import FINGERPRINT_BITS, CountingQuotientFilter
from tabweave.llm.tasks import temp_column_name
from tabweave.llm.texts import WHITESPACE, run_start_mask

ROWS_PER_SHARD = (20_000, 2_000_000)
FILTERS_PER_MERGE = 4096
COPIES_PER_SLICE = 256


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for every row.

    Each duplicate group keeps the text with the most code points, with ties broken by the smallest id. Null, empty and
    blank texts are all equal. Repeated rows each count towards ``group_size`` and each appear in the output. Rows with
    a null id are never compared and are always kept. Other columns are ignored. Lowering ``fingerprint_bits`` only
    sends more texts to the byte-for-byte comparison; it does not change the result.
    """
    digests, duplicates = _find_duplicate_groups(docs, fingerprint_bits)
    return digests.join(duplicates, ["doc_id", "digest"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Rows that share an id are evaluated separately by text. Among those with equal texts, only the longest is kept.
    """
    digests, duplicates = _find_duplicate_groups(docs, FINGERPRINT_BITS)
    duplicate_ids = duplicates.select("doc_id")
    digest_col = temp_column_name()
    rank_col = temp_column_name()
    retained_keys = materialize_lookup(
        digests.join(duplicate_ids, "doc_id", "left_semi")
        .join(duplicates.filter("doc_id != keep_id"), ["doc_id", "digest"], "left_anti")
        .select("doc_id", F.col("digest").alias(digest_col))
        .distinct()
    )
    longest_first = Window.partitionBy("doc_id", digest_col).orderBy(
        F.length("text").desc(), "text"
    )
    retained_docs = (
        docs.join(retained_keys.select("doc_id"), "doc_id", "left_semi")
        .withColumn(digest_col, _digest(remove_whitespace(F.col("text"))))
        .join(retained_keys, ["doc_id", digest_col], "left_semi")
        .withColumn(rank_col, F.row_number().over(longest_first))
        .filter(F.col(rank_col) == 1)
    )
    return select_columns(
        docs.join(duplicate_ids, "doc_id", "left_anti"), docs.columns
    ).union(select_columns(retained_docs, docs.columns))


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace characters from the text. Null becomes an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def _find_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of every row, and the ``keep_id`` and ``group_size`` of the rows that have duplicates."""
    if not 0 < fingerprint_bits <= FINGERPRINT_BITS:
        raise ValueError(
            f"A fingerprint has 1 to {FINGERPRINT_BITS} bits, not {fingerprint_bits}."
        )
    docs = docs.select("doc_id", "text")
    digests, num_rows = materialize_with_count(
        docs.select("doc_id", _digest(remove_whitespace(F.col("text"))).alias("digest"))
    )
    fingerprints = digests.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.shiftrightunsigned(F.xxhash64("digest"), 64 - fingerprint_bits).alias(
            "fingerprint"
        ),
    )
    duplicate_fingerprints = (
        fingerprints.select("fingerprint")
        .mapInArrow(
            partial(
                _build_filters,
                choose_num_partitions(docs.sparkSession, num_rows, *ROWS_PER_SHARD),
            ),
            "shard bigint, counter binary",
        )
        .groupBy("shard")
        .applyInArrow(_merge_filters, "fingerprint bigint, occurrences bigint")
    )
    candidates = (
        fingerprints.join(materialize_lookup(duplicate_fingerprints), "fingerprint")
        .groupBy("doc_id")
        .agg(F.ceil(F.max("occurrences") / COPIES_PER_SLICE).alias("slices"))
    )
    return digests, materialize_lookup(
        _verify_candidates(docs.join(materialize_lookup(candidates), "doc_id"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping on the full normalised text.

    The join back to the rows is salted to avoid skew: each group's result is replicated once per ``slice``.
    """
    texts = materialize(
        candidates.select(
            "doc_id",
            "slices",
            F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            remove_whitespace(F.col("text")).alias("normalised"),
        )
    )
    duplicate_groups = (
        texts.groupBy("normalised")
        .agg(
            F.expr("min(struct(-length, doc_id)).doc_id AS keep_id"),
            F.count("*").alias("group_size"),
            F.max("slices").alias("slices"),
        )
        .filter("group_size > 1")
        .withColumn("digest", _digest(F.col("normalised")))
        .withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))
    )
    return (
        texts.selectExpr(
            "doc_id", "normalised", "pmod(xxhash64(doc_id), slices) AS slice"
        )
        .join(duplicate_groups.hint("merge"), ["normalised", "slice"])
        .select("doc_id", "digest", "keep_id", "group_size")
        .distinct()
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_filters(
    num_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        fingerprints, counts = np.unique(
            block["fingerprint"].to_numpy(), return_counts=True
        )
        shards = fingerprints % num_shards
        order = np.argsort(shards, kind="stable")
        shard_starts = np.flatnonzero(run_start_mask(shards[order]))
        filters = [
            CountingQuotientFilter.build(fingerprints[idx], counts[idx])
            for idx in np.split(order, shard_starts[1:])
        ]
        yield pa.record_batch(
            {
                "shard": shards[order[shard_starts]],
                "counter": [cqf.to_bytes() for cqf in filters],
            }
        )


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filters = (
        CountingQuotientFilter.from_bytes(data)
        for batch in batches
        for data in batch["counter"].to_pylist()
    )
    merged = next(filters)
    while chunk := list(islice(filters, FILTERS_PER_MERGE)):
        merged = CountingQuotientFilter.merge([merged, *chunk])
    fingerprints, counts = merged.items()
    yield pa.record_batch(
        {"fingerprint": fingerprints[counts > 1], "occurrences": counts[counts > 1]}
    )
