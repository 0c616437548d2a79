"""Pack tokenized documents into training sequences while minimising padding and document splits."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import materialize
from tabweave.functions.columns import quoted
from tabweave.llm.best_fit import Placement, best_fit_decreasing
from tabweave.llm.bpe import Tokenizer
from tabweave.llm.joins import with_join_hint, materialize_lookup
from tabweave.llm.tasks import BYTES_PER_BLOCK
from tabweave.llm.texts import (
    Texts,
    block_slices,
    list_array,
    lengths_to_offsets,
    positions_within_runs,
)
from tabweave.sources.tables import create_small_table

DEFAULT_CONTEXT_LENGTH = 1024


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = DEFAULT_CONTEXT_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into full windows and at most one shorter piece.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``token_ids``, ``ids_crc32``
    (the checksum of the ids as little-endian 32-bit integers) and ``doc_tokens``. A null or empty text yields one piece
    containing only the end id, and texts are never truncated. Duplicate rows yield duplicate pieces, and other columns
    are ignored.
    """
    if window < 1:
        raise ValueError(f"A window must hold at least one token, not {window}.")
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, token_ids array<int>"
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(
        partial(_encode_and_split_batches, tokenizer, window, end_id), schema
    )


def pack_pieces(pieces: DataFrame, window: int = DEFAULT_CONTEXT_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` using global best-fit decreasing bin packing.

    The input needs ``doc_id``, ``start`` and a ``length`` between 1 and ``window``. Other columns are preserved, except
    that existing output columns are replaced. Only the piece count per length is collected to the driver. Pieces of
    equal length are assigned by hash, so the result does not depend on partitioning. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = F.col("length").cast("bigint")
    length_counts = dict(
        pieces.groupBy(F.when(length.between(1, window), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"Pieces must have 1 to {window} tokens, and {length_counts[None]} do not."
        )
    placements = list(best_fit_decreasing(length_counts, window))
    plan = create_small_table(
        spark, placements, ", ".join(f"{name} bigint" for name in Placement._fields)
    )
    return (
        _rank_within_length(
            pieces.select(
                F.struct(*map(quoted, pieces.columns)).alias("piece"),
                length.alias("length"),
            ),
            length_counts,
        )
        .join(with_join_hint(plan, len(placements)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_window + (rank - first_rank) DIV per_window AS sequence_id",
            "first_offset + (rank - first_rank) % per_window * length AS offset",
        )
    )


def build_sequences(
    packed: DataFrame, window: int = DEFAULT_CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, ``token_ids`` and ordered ``pieces``.

    ``token_ids`` is padded to ``window`` unless its length is a power of two. ``pieces`` records the document
    boundaries, which are needed to build attention masks.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat(flatten(parts.token_ids), array_repeat({int(pad_id)}, {_padding_sql(window)})) AS token_ids",
            "transform(parts, part -> struct(part.doc_id, part.start, part.offset, part.length)) AS pieces",
        )
    )


def summarise_packing(
    packed: DataFrame, window: int = DEFAULT_CONTEXT_LENGTH
) -> DataFrame:
    """Return one row of packing efficiency metrics for choosing a window size. Empty input returns zeros.

    The columns are ``n_documents``, ``cut_documents`` (those that were split), ``n_tokens``, ``padding_tokens``,
    ``n_sequences`` and ``least_sequences`` (the lower bound for any packing). Duplicate documents are counted separately.
    """
    doc_count_exprs = (
        "count_if(start = 0) AS n_documents",
        "count_if(start = 0 AND length < doc_tokens) AS cut_documents",
    )
    sequence_counts = packed.groupBy("sequence_id").agg(
        *map(F.expr, doc_count_exprs), F.sum("length").alias("n_tokens")
    )
    metrics = sequence_counts.selectExpr(
        "*", f"{_padding_sql(window)} AS padding_tokens", "1 AS n_sequences"
    ).drop("sequence_id")
    totals = metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )
    return totals.selectExpr(
        "*", f"(n_tokens + {window - 1}) DIV {window} AS least_sequences"
    )


def with_attention_ids(packed_sequences: DataFrame) -> DataFrame:
    """Add segment and position ids to the output of ``build_sequences``, for masking cross-document attention.

    Both arrays have the same length as ``token_ids``. ``segment_ids`` numbers the pieces from 1, and ``position_ids``
    restarts at 0 for each piece. Both are 0 for padding, which distinguishes it from an end id with the same value.
    Existing columns with these names are replaced, and empty input returns an empty result.
    """
    padding_sql = "array_repeat(0, size(token_ids) - CAST(n_tokens AS INT))"
    piece_transforms = {
        "segment_ids": "(piece, at) -> array_repeat(at + 1, CAST(piece.length AS INT))",
        "position_ids": "piece -> sequence(0, CAST(piece.length AS INT) - 1)",
    }
    return packed_sequences.withColumns(
        {
            name: F.expr(
                f"concat(flatten(transform(pieces, {lambda_sql})), {padding_sql})"
            )
            for name, lambda_sql in piece_transforms.items()
        }
    )


def unpack_sequences(packed_sequences: DataFrame) -> DataFrame:
    """Reconstruct ``token_ids`` per ``doc_id`` from ``build_sequences`` output, with the end id and without padding.

    Pieces are deduplicated, a null ``doc_id`` is grouped like any other, and empty input returns an empty result. Each
    document becomes a single row regardless of its length.
    """
    slice_sql = (
        "slice(token_ids, CAST(piece.offset AS INT) + 1, CAST(piece.length AS INT))"
    )
    explode_sql = f"inline(transform(pieces, piece -> struct(piece.doc_id AS doc_id, piece.start AS start, {slice_sql} AS ids)))"
    sorted_pieces = F.sort_array(F.collect_set(F.struct("start", "ids")))
    return (
        packed_sequences.selectExpr(explode_sql)
        .groupBy("doc_id")
        .agg(F.flatten(sorted_pieces["ids"]).alias("token_ids"))
    )


def _padding_sql(window: int) -> str:
    return f"CAST(IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens) AS INT)"


def _rank_within_length(pieces: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Rank the n pieces of each length from 0, hashing them into sqrt(n) buckets to keep window partitions small."""
    bucket_counts = [
        (length, math.isqrt(count)) for length, count in length_counts.items()
    ]
    bucket_counts = with_join_hint(
        create_small_table(
            pieces.sparkSession, bucket_counts, "length bigint, buckets bigint"
        ),
        len(length_counts),
    )
    bucket = F.pmod(F.xxhash64("piece.doc_id", "piece.start"), "buckets")
    bucketed = pieces.join(bucket_counts, "length").withColumn("bucket", bucket)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "piece.doc_id", "piece.start"
    )
    return bucketed.join(materialize_lookup(offsets), ["length", "bucket"]).select(
        "piece",
        "length",
        (F.col("earlier") + F.row_number().over(bucket_window) - 1).alias("rank"),
    )


def _encode_and_split_batches(
    tokenizer: Tokenizer, window: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(
            np.diff(Texts(batch["text"]).offsets), BYTES_PER_BLOCK
        ):
            ids, offsets = tokenizer.encode(Texts(batch["text"][block]))
            ids = np.insert(ids, offsets[1:], end_id).astype("<i4")
            doc_tokens = np.diff(offsets) + 1
            num_pieces = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(doc_tokens)), num_pieces)
            starts = positions_within_runs(num_pieces) * window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            piece_offsets = lengths_to_offsets(lengths)
            checksums = [
                zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
            ]
            columns = [
                starts,
                lengths,
                np.array(checksums, np.int64),
                doc_tokens[doc_indices],
                list_array(ids, piece_offsets),
            ]
            names = [
                "doc_id",
                "start",
                "length",
                "ids_crc32",
                "doc_tokens",
                "token_ids",
            ]
            yield pa.record_batch(
                [batch["doc_id"][block].take(doc_indices), *columns], names
            )
