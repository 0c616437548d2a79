"""Vocabulary divergence between the sources of each language: pairwise distances and overrepresented terms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabweave.execution import materialize, materialize_with_count
from tabweave.llm.joins import with_join_hint
from tabweave.llm.skyband import skyband
from tabweave.llm.term_counts import common_term_counts

SCALE = 1_000_000_000
GROUP_COLUMNS = ("lang", "source")

# A tile compares two blocks of sources on one shard of the terms, so it holds about a million counts at most.
SOURCES_PER_BLOCK = 128
TERMS_PER_SHARD = 4096


def source_divergence(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by distance and rank its overrepresented terms.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its documents. In a group or
    language with N total occurrences of those terms, a term that occurs ``count`` times has the smoothed frequency
    ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``, computed exactly. The result has ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``. Ranks start at 1 within each group and part, ordered by
    descending value with ties broken by the UTF-8 order of the item. ``part`` is one of:

    - ``pair``: every other source of the language, with the L1 distance between the frequencies over all V terms.
    - ``term``: the group's top ``top_terms`` observed terms, by how much their frequency exceeds the language's.

    A null text, language or source is treated as an empty string. Groups with no terms are still compared, and every
    distance is 0 when V = 0. Texts are never truncated, duplicate rows are each counted, other columns are ignored, and
    empty input produces empty output.
    """
    if smoothing < 1 or top_terms < 1:
        raise ValueError(
            f"Smoothing and the number of terms must be at least 1, not {smoothing} and {top_terms}."
        )
    docs = docs.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in GROUP_COLUMNS
        ),
        "text",
    )
    counts = materialize(common_term_counts(docs, min_documents))
    groups, num_groups = materialize_with_count(_group_totals(docs, counts, smoothing))
    frequencies = counts.join(
        with_join_hint(groups, num_groups), list(GROUP_COLUMNS)
    ).withColumns(
        {
            "share": _smoothed_frequency("count", "total", smoothing),
            "lang_share": _smoothed_frequency("lang_count", "lang_total", smoothing),
        }
    )

    overrepresented = frequencies.filter("share > lang_share").selectExpr(
        *GROUP_COLUMNS, "term", "count", "lang_count", "share - lang_share AS value"
    )
    candidates = skyband(
        overrepresented,
        GROUP_COLUMNS,
        top_terms,
        groups.agg(F.max("vocabulary")).first()[0] or 0,
    )
    ranked_terms = _rank_items(
        candidates.withColumn("item", F.col("term").cast("string")), "term"
    )
    return _rank_items(_pairwise_l1_distances(groups, frequencies), "pair").union(
        ranked_terms.filter(F.col("rank") <= top_terms)
    )


def _smoothed_frequency(count_col: str, total_col: str, smoothing: int) -> Column:
    """Compute the scaled, smoothed frequency as a decimal, since the product overflows 64 bits at counts near 10**10."""
    denominator = f"greatest({total_col} + {smoothing} * vocabulary, 1)"
    return F.expr(
        f"1 + CAST({count_col} + {smoothing} AS DECIMAL(20)) * {SCALE} DIV {denominator}"
    )


def _group_totals(docs: DataFrame, counts: DataFrame, smoothing: int) -> DataFrame:
    """Return each group's ``total`` term count, zero-count frequency (``unused``) and language-level totals."""
    term_counts = counts.selectExpr(
        *GROUP_COLUMNS, "count", "CAST(is_first AS BIGINT) AS new_terms"
    )
    lang_window = Window.partitionBy("lang")
    return (
        term_counts.union(docs.selectExpr(*GROUP_COLUMNS, "0", "0"))
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"), F.sum("new_terms").alias("new_terms"))
        .select(
            *GROUP_COLUMNS,
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("new_terms").over(lang_window).alias("vocabulary"),
            F.ceil(F.count("*").over(lang_window) / SOURCES_PER_BLOCK).alias("blocks"),
        )
        .withColumn("unused", _smoothed_frequency("0", "total", smoothing))
    )


def _pairwise_l1_distances(groups: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Compute the L1 distance (``value``) from each source to every other source (``item``) of its language.

    Distances are summed per tile to avoid generating a row per (pair, term). Each group gets a placeholder row with a
    null term in every tile that it belongs to.
    """
    num_shards_expr = f"greatest(ceil(vocabulary / {TERMS_PER_SHARD}), 1)"
    common_cols = [*GROUP_COLUMNS, "blocks", "vocabulary", "unused"]
    term_rows = frequencies.selectExpr(
        *common_cols,
        "term",
        "share",
        f"pmod(xxhash64(term), {num_shards_expr}) AS shard",
    )
    placeholder_rows = groups.selectExpr(
        *common_cols, "NULL", "unused", f"explode(sequence(0, {num_shards_expr} - 1))"
    )
    tiled = (
        term_rows.union(placeholder_rows)
        .selectExpr(
            "*",
            "pmod(xxhash64(source), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop("blocks", "other")
    )
    partial_sums = tiled.groupBy("lang", "low", "high", "shard").applyInArrow(
        _tile_distances, "lang string, source string, item string, value bigint"
    )
    return partial_sums.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _tile_distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute one term shard's contribution to each pairwise distance, relative to a baseline.

    The baseline is the distance between two sources if all their term counts were zero. Shard 0 also adds the baseline.
    """
    lang, low_block, high_block, shard = (scalar.as_py() for scalar in key)
    placeholder_rows = rows.filter(rows["term"].is_null())
    term_rows = rows.filter(rows["term"].is_valid())
    sources = placeholder_rows["source"]
    zero_count_freqs = placeholder_rows["unused"].to_numpy()
    block_ids = placeholder_rows["block"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    term_idx = terms.indices.to_numpy()
    source_idx = pc.index_in(term_rows["source"], sources).to_numpy()
    frequencies = np.tile(zero_count_freqs, (len(terms.dictionary), 1))
    frequencies[term_idx, source_idx] = term_rows["share"].to_numpy()
    has_term = np.zeros(frequencies.shape, bool)
    has_term[term_idx, source_idx] = True

    # Scan only the terms present in each source. A term present in both is scanned twice, so it gets half the weight.
    baseline = np.abs(zero_count_freqs[:, None] - zero_count_freqs)
    doubled_excess = np.zeros_like(baseline)
    for i in range(len(sources)):
        term_mask = has_term[:, i]
        excess = (
            np.abs(frequencies[term_mask] - frequencies[term_mask, i, None])
            - baseline[i]
        )
        doubled_excess[i] = (excess * (2 - has_term[term_mask])).sum(axis=0)
    distances = (doubled_excess + doubled_excess.T) // 2 + (
        shard == 0
    ) * placeholder_rows["vocabulary"][0].as_py() * baseline

    left_idx, right_idx = np.nonzero(
        ~np.eye(len(sources), dtype=bool)
        if low_block == high_block
        else block_ids[:, None] != block_ids
    )
    langs = pa.repeat(pa.scalar(lang, pa.string()), len(left_idx))
    return pa.table(
        [
            langs,
            sources.take(left_idx),
            sources.take(right_idx),
            distances[left_idx, right_idx],
        ],
        [*GROUP_COLUMNS, "item", "value"],
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy(*GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    return items.select(
        *GROUP_COLUMNS,
        F.lit(part).alias("part"),
        "item",
        "value",
        F.row_number().over(window).alias("rank"),
    )
