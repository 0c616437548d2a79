"""Mix sources to target weights, using fixed-length token blocks distributed across shuffled shards.

1. Each source's documents are ordered pseudorandomly and packed contiguously into blocks.
2. Each output shard samples how many of its slots go to each source.
3. A source's n-th slot maps to a block through a pseudorandom permutation, with a new permutation for each epoch,
   so no block repeats until every block has been used.
4. Slots are joined to blocks by index.

Only ids and lengths are shuffled until the last step. The result depends on the seed, not on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import choose_num_partitions, materialize
from tabweave.functions.columns import select_columns, quoted
from tabweave.functions.hashing import SEED
from tabweave.llm.joins import with_join_hint, materialize_lookup
from tabweave.llm.tasks import temp_column_name
from tabweave.llm.texts import WHITESPACE, WORD_PATTERN, mix64, positions_within_runs
from tabweave.sources.tables import create_small_table

MAX_SOURCES = 1_000_000
FEISTEL_ROUNDS = 6

_SLOT_SCHEMA = "shard bigint, slot bigint, source_index bigint, epoch bigint, block bigint, block_length bigint"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    Attributes:
        weights: Mapping from source to weight; sources without a weight are excluded. Alternatively, a sequence of
            weights that is cycled over the sources in code point order, nulls last.
        share: Size of the mixture as a fraction of the total token count.
        max_epochs: Cap on the tokens sampled from a source, as a multiple of its size. The excess is redistributed to
            the other sources by weight.
        block_tokens: Number of tokens per block. Only the last block of a source's epoch can be shorter.
        blocks_per_shard: Number of slots per shard. Only the last shard can have fewer.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    blocks_per_shard: int = 1024
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < np.inf for value in [*weights, self.share]
        ):
            raise ValueError(
                "The weights and the share must be given, finite and not negative."
            )
        if min(self.max_epochs, self.block_tokens, self.blocks_per_shard) < 1:
            raise ValueError(
                "Epochs, block length and shard length must be at least 1."
            )

    def targets(self, sizes: Mapping[str | None, int]) -> list[Fraction]:
        """Return the target token count for each source. ``sizes`` must already be sorted by source."""
        if isinstance(self.weights, Mapping):
            weights = {
                source: Fraction(self.weights.get(source, 0)) for source in sizes
            }
        else:
            weights = dict(zip(sizes, cycle(map(Fraction, self.weights))))
        budget = Fraction(self.share) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        # Process sources in the order they hit the epoch cap, so any shortfall is redistributed across the rest.
        for source in sorted(
            filter(weights.get, sizes),
            key=lambda source: sizes[source] / weights[source],
        ):
            targets[source] = min(
                budget * weights[source] / remaining_weight,
                Fraction(self.max_epochs * sizes[source]),
            )
            budget = budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return list(targets.values())


@dataclass(frozen=True)
class Mixture:
    """A planned data mixture.

    Attributes:
        documents: One row per document, with ``doc_id``, ``size``, ``source``, ``source_size`` and the source's
            ``target``.
        spans: The contents of each ``shard`` and ``slot``. Each row puts tokens [``start``, ``stop``) of ``doc_id`` at
            offset ``place`` in the block, and includes the document's ``size`` and the source's ``epoch``.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return the documents with a ``taken`` column: the number of tokens sampled from each, including repeats."""
        totals = self.spans.groupBy("doc_id").agg(F.expr("sum(stop - start) AS taken"))
        return self.documents.join(totals, "doc_id", "left").fillna(0, "taken")

    def blocks(self, docs: DataFrame, tokens_col: str) -> DataFrame:
        """Return ``shard``, ``slot`` and ``tokens`` for each block, sliced from the array column ``tokens_col``."""
        doc_spans = self.spans.groupBy("doc_id").agg(
            F.expr("collect_list(struct(shard, slot, place, start, stop)) AS spans")
        )
        return (
            docs.groupBy("doc_id")
            .agg(
                F.max_by(quoted(tokens_col), F.array_size(quoted(tokens_col))).alias(
                    "tokens"
                )
            )
            .join(doc_spans, "doc_id")
            .selectExpr(
                "transform(spans, s -> struct(s, slice(tokens, s.start + 1, s.stop - s.start) AS part)) AS cut"
            )
            .select(F.inline("cut"))
            .groupBy("s.shard", "s.slot")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(s.place, part))).part) AS tokens"
                )
            )
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """For a word-level mixture, return one row of ``docs`` per contiguous passage sampled in each epoch.

        Rows are in mixture order, sorted by the shard, slot and place where each passage starts. A fully sampled
        document keeps its text unchanged. Otherwise ``text`` is sliced at word boundaries, in linear time. For
        duplicate ids, the row with the most words is used, since the mixture was planned with its size.
        """
        epoch_window = Window.partitionBy("doc_id", "epoch").orderBy("start")
        is_passage_start = ~F.lag("stop").over(epoch_window).eqNullSafe(F.col("start"))
        is_passage_end = ~F.lead("start").over(epoch_window).eqNullSafe(F.col("stop"))
        ranges_col = temp_column_name()
        doc_ranges = (
            self.spans.repartition("doc_id")
            .withColumns({"opens": is_passage_start, "closes": is_passage_end})
            .filter("opens OR closes")
            .withColumn(
                "stop",
                F.when(F.col("closes"), F.col("stop")).otherwise(
                    F.lead("stop").over(epoch_window)
                ),
            )
            .filter("opens")
            .withColumns(
                {
                    "is_whole": F.expr("stop - start = size"),
                    "order": F.struct("shard", "slot", "place"),
                }
            )
            .groupBy("doc_id")
            .agg(
                F.collect_list(F.struct("start", "stop", "is_whole", "order")).alias(
                    ranges_col
                )
            )
        )
        # Each element is a word with its leading whitespace.
        tokens = F.regexp_extract_all(
            "text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
        )

        def extract_passages(words: Column) -> Column:
            def extract_passage(span: Column) -> Column:
                passage = F.array_join(
                    F.slice(words, span.start + 1, span.stop - span.start), ""
                )
                text = F.when(span.is_whole, F.col("text")).otherwise(
                    F.ltrim(passage, F.lit(WHITESPACE))
                )
                return F.struct(span.order.alias("order"), text.alias("text"))

            return F.transform(ranges_col, extract_passage)

        # Bind the words to a lambda argument so the text is split once rather than once per passage.
        passages = F.transform(
            F.array(F.when(F.exists(ranges_col, lambda span: ~span.is_whole), tokens)),
            extract_passages,
        )[0]
        df = (
            _deduplicate_by_id(docs)
            .join(doc_ranges.hint("merge"), "doc_id")
            .withColumn(ranges_col, F.explode(passages))
        )
        df = df.withColumns(
            {"text": F.col(ranges_col).text, ranges_col: F.col(ranges_col).order}
        )
        return select_columns(
            df.orderBy(
                *(F.col(ranges_col)[name] for name in ("shard", "slot", "place"))
            ),
            docs.columns,
        )


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> Mixture:
    """Plan a mixture of documents with ``doc_id`` and ``source``. ``size`` is the token count (default: word count).

    Each source contributes its target rounded to a whole token, and no document is sampled more than ``max_epochs``
    times. Null is treated as a separate source. Documents with a zero or null size or a null id are listed but never
    sampled, and those with a null id do not count toward source sizes. For duplicate ids, only the largest row is
    used. Other columns are ignored, and empty input produces an empty mixture.

    Raises:
        ValueError: If there are more than ``MAX_SOURCES`` sources. Only per-source totals are collected to the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(
        word_count(F.col("text")) if size is None else size, F.lit(0)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            F.struct(
                size.alias("size"), F.col("source").cast("string").alias("source")
            ).alias("own"),
        )
        .groupBy("doc_id")
        .agg(F.max("own").alias("own"))
        .select("doc_id", "own.*")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.expr("sum(IF(doc_id IS NULL, 0, size))"), F.count("*")
    )
    sources = sorted(
        totals.limit(MAX_SOURCES + 1).collect(),
        key=lambda row: (row.source is None, row.source),
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources. Group them into the kinds that have a weight."
        )
    targets = config.targets({source: total for source, total, _ in sources})
    source_lookup = create_small_table(
        spark,
        [
            (*row, float(target), index)
            for index, (row, target) in enumerate(zip(sources, targets))
        ],
        "name string, source_size bigint, source_rows bigint, target double, source_index bigint",
    )
    documents = doc_sizes.join(
        with_join_hint(source_lookup, len(sources)), F.expr("source <=> name")
    )

    schedule = _SlotSchedule(
        config, [total for _, total, _ in sources], list(map(round, targets))
    )
    shards = spark.range(
        schedule.num_shards,
        numPartitions=choose_num_partitions(spark, schedule.num_shards, 16, 1024),
    )
    packed = _pack_into_blocks(
        documents.filter("doc_id IS NOT NULL AND size > 0"), config
    )
    spans = (
        shards.mapInArrow(partial(_assign_slots, schedule), _SLOT_SCHEMA)
        .join(packed.hint("merge"), ["source_index", "block"])
        .filter("place < block_length")
        .withColumn("stop", F.expr("least(size, start + block_length - place)"))
    )
    return Mixture(
        documents.select("doc_id", "size", "source", "source_size", "target"),
        spans.select(
            "shard", "slot", "place", "doc_id", "start", "stop", "size", "epoch"
        ),
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of [0, size), without materializing the permutation.

    This is a Feistel network with cycle walking (Black and Rogaway, *Ciphers with Arbitrary Finite Domains*, 2002).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (mix64(right ^ (key := mix64(key))) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the most words per id. Duplicate ids are rare, so find them first and rank only those rows."""
    duplicate_ids = materialize_lookup(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    largest_first = Window.partitionBy("doc_id").orderBy(
        word_count(F.col("text")).desc(), F.desc("source"), "text"
    )
    rank_col = temp_column_name()
    ranked = docs.join(duplicate_ids, "doc_id", "left_semi").withColumn(
        rank_col, F.row_number().over(largest_first)
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").union(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def _pack_into_blocks(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return a row per block that a document overlaps, with offsets into the block (``place``) and document (``start``).

    The cumulative sum is computed in two levels, over sqrt(n) buckets of sqrt(n) documents, so no window partition
    holds an entire source.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id"), 32)
    bucketed = documents.select(
        "doc_id",
        "size",
        "source_index",
        sort_key.alias("draw"),
        F.shiftright(sort_key * F.ceil(F.sqrt("source_rows")), 32).alias("range"),
    )
    bucket_offsets = (
        bucketed.groupBy("source_index", "range")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "source_index",
            "range",
            "sum(size) OVER (PARTITION BY source_index ORDER BY range) - size AS base",
        )
    )
    block_size = config.block_tokens
    offset_in_bucket = (
        "sum(size) OVER (PARTITION BY source_index, range ORDER BY draw, doc_id) - size"
    )
    return (
        bucketed.join(materialize_lookup(bucket_offsets), ["source_index", "range"])
        .withColumn("first", F.expr(f"base + {offset_in_bucket}"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first DIV {block_size}, (first + size - 1) DIV {block_size}))"
            ),
        )
        .withColumn("place", F.expr(f"greatest(first - block * {block_size}, 0)"))
        .withColumn("start", F.expr(f"greatest(block * {block_size} - first, 0)"))
        .select("source_index", "block", "place", "doc_id", "start", "size")
    )


class _SlotSchedule:
    """Assigns blocks to shard slots. Each shard can be computed independently."""

    def __init__(
        self, config: MixtureConfig, sizes: Sequence[int], targets: Sequence[int]
    ):
        self.recipe = config
        self.sizes = np.array(sizes, np.int64)
        self.targets = np.array(targets, np.int64)
        self.blocks_per_pass = -(-self.sizes // config.block_tokens)
        full_epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        self.quotas = full_epochs * self.blocks_per_pass - (
            -remainder // config.block_tokens
        )
        self.num_shards = -(-int(self.quotas.sum()) // config.blocks_per_shard)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in all preceding shards, and in this shard.

        The shard range is bisected repeatedly, and the first half's counts are sampled from a multinomial. Any excess
        over a source's remaining quota is resampled, so the counts across all shards sum exactly to the quotas.
        """
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low = 0
        high = self.num_shards
        while high - low > 1:
            mid = (low + high) // 2
            sampled = np.zeros_like(counts)
            rng = np.random.default_rng([self.recipe.seed, low, high])
            while (
                num_unfilled := (mid - low) * self.recipe.blocks_per_shard
                - sampled.sum()
            ):
                remaining = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(num_unfilled, remaining / remaining.sum()),
                    remaining,
                )
            if shard < mid:
                counts, high = sampled, mid
            else:
                offsets = offsets + sampled
                counts = counts - sampled
                low = mid
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the block assigned to each slot of a shard and the number of tokens sampled from it."""
        offsets, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        block_size = self.recipe.block_tokens
        epoch, position = np.divmod(
            offsets[source] + positions_within_runs(counts),
            self.blocks_per_pass[source],
        )
        # A source's trailing partial block stays last in every epoch, so an epoch can stop at an exact token count.
        block = position.copy()
        num_full_blocks = self.sizes[source] // block_size
        keys = mix64(
            mix64(mix64(source.view(np.uint64)) + epoch.view(np.uint64))
            + np.uint64(self.recipe.seed)
        )
        is_full = position < num_full_blocks
        block[is_full] = permute(
            position[is_full], num_full_blocks[is_full], keys[is_full]
        )
        epoch_tokens = np.minimum(
            self.sizes[source], self.targets[source] - epoch * self.sizes[source]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.recipe.seed, shard]).permutation(
                    len(source)
                ),
                "source_index": source,
                "epoch": epoch,
                "block": block,
                "block_length": np.minimum(
                    block_size, epoch_tokens - position * block_size
                ),
            }
        )


def _assign_slots(
    schedule: _SlotSchedule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        schedule.slots(shard) for batch in batches for shard in batch["id"].to_pylist()
    )
