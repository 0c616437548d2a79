"""Count the terms of a corpus by language and source, with map-side pre-aggregation to reduce the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabweave.llm.texts import Texts, run_start_mask, binary_array, block_slices

BYTES_PER_BLOCK = 1 << 21
MAX_PENDING_ROWS = 1 << 20
ROWS_PER_BATCH = 1 << 15

# Byte translation table: keeps a-z and non-ASCII bytes, lowercases A-Z, and maps everything else to the separator 0.
_CASE_FOLD_TABLE = bytes(
    bytes([value]).lower()[0] if value > 0x7F or bytes([value]).isalpha() else 0
    for value in range(256)
)


def common_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``count`` per ``lang``, ``source`` and ``term``, filtered by document frequency.

    A term is kept if it occurs in at least ``min_documents`` documents of the language. ``lang_count`` is its count
    across all sources, and ``is_first`` flags one row per language and term. A term is a sequence of ASCII letters,
    which are lowercased, and non-ASCII characters. Language and source must not be null.
    """
    schema = "lang string, source string, term binary, count bigint, documents bigint"
    partial_counts = docs.select(
        "lang", "source", F.col("text").cast("binary")
    ).mapInArrow(_count_partition, schema)
    # Pre-aggregation limits skew: a frequent term yields one row per source for many megabytes of text.
    # The groupBy and the window share a single shuffle.
    lang_term_window = Window.partitionBy("lang", "term")
    return (
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "lang_count": F.sum("count").over(lang_term_window),
                "documents": F.sum("documents").over(lang_term_window),
                "is_first": F.col("source") == F.min("source").over(lang_term_window),
            }
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_index: dict[tuple[str, str], int] = {}
    pending: list[pa.Table] = []
    for batch in batches:
        for block in block_slices(
            np.diff(Texts(batch["text"]).offsets), BYTES_PER_BLOCK
        ):
            group_keys = zip(
                batch["lang"][block].to_pylist(), batch["source"][block].to_pylist()
            )
            group_ids = np.array(
                [group_index.setdefault(key, len(group_index)) for key in group_keys]
            )
            pending.append(_count_block(Texts(batch["text"][block]), group_ids))
            if len(group_index) + sum(map(len, pending)) > MAX_PENDING_ROWS:
                pending = [_merge_counts(pending)]
                if 2 * (len(group_index) + len(pending[0])) > MAX_PENDING_ROWS:
                    yield from _with_group_columns(pending.pop(), list(group_index))
                    group_index.clear()
    if pending:
        pending = [_merge_counts(pending)]
        yield from _with_group_columns(pending.pop(), list(group_index))
    # Python workers are reused across tasks, and Arrow would otherwise retain the memory of the hash tables.
    pa.default_memory_pool().release_unused()


def _count_block(texts: Texts, group_ids: np.ndarray) -> pa.Table:
    normalized = np.frombuffer(
        texts.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = normalized != 0
    after_separator = np.concatenate([[True], ~in_term])
    after_separator[texts.offsets] = True
    is_start = after_separator[:-1] & in_term
    term_bytes = normalized[in_term]
    terms = binary_array(
        term_bytes, np.append(np.flatnonzero(is_start[in_term]), len(term_bytes))
    ).dictionary_encode()
    terms_per_text = np.diff(np.searchsorted(np.flatnonzero(is_start), texts.offsets))

    # Number the texts in group order, so one sort on the packed (term, text) key clusters by both text and group.
    group_order = np.argsort(group_ids)
    keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.argsort(group_order), terms_per_text
    )
    keys, key_counts = np.unique(keys, return_counts=True)
    term = keys >> 32
    group = group_ids[group_order][keys & 0xFFFFFFFF]
    starts = np.flatnonzero(run_start_mask(term, group))
    totals = {
        "count": np.add.reduceat(key_counts, starts),
        "documents": np.diff(starts, append=len(keys)),
    }
    return pa.table(
        {
            "group": group[starts],
            "term": terms.dictionary.take(term[starts]).cast(pa.binary()),
            **totals,
        }
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(["group", "term"], use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    pa.default_memory_pool().release_unused()
    return sums.rename_columns(
        [name.removesuffix("_sum") for name in sums.column_names]
    ).select(tables[0].column_names)


def _with_group_columns(
    counts: pa.Table, group_keys: list[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    langs, sources = (pa.array(values, pa.string()) for values in zip(*group_keys))
    for batch in counts.to_batches(ROWS_PER_BATCH):
        group_columns = {
            "lang": langs.take(batch["group"]),
            "source": sources.take(batch["group"]),
        }
        yield pa.record_batch(
            group_columns
            | {name: batch[name] for name in ("term", "count", "documents")}
        )
