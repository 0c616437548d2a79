import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabweave.llm import divergence, jobs, jobs_sql, term_counts
from tabweave.llm.divergence import source_divergence
from tabweave.llm.skyband import Skyband, skyband
from tabweave.sources.tables import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import (
    assert_same_table,
    no_slow_steps,
    run_sql,
    disable_partition_coalescing,
)

SCHEMA = "lang string, source string, text string"


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_audit(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]

        def smooth_frequencies(term_freqs):
            total = sum(term_freqs[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (term_freqs[term] + 5) // total for term in vocabulary
            }

        lang_freqs, freqs_by_source = smooth_frequencies(
            sum(sources.values(), Counter())
        ), {name: smooth_frequencies(sources[name]) for name in sources}
        for source, source_freqs in freqs_by_source.items():
            other_freqs = {
                name.encode(): freqs
                for name, freqs in freqs_by_source.items()
                if name != source
            }
            pairs = [
                (
                    -sum(
                        abs(source_freqs[term] - other_freqs[name][term])
                        for term in vocabulary
                    ),
                    name,
                )
                for name in other_freqs
            ]
            terms = [
                (lang_freqs[term] - source_freqs[term], term)
                for term in vocabulary
                if sources[source][term]
            ]
            for part, items in ("pair", sorted(pairs)), (
                "term",
                sorted(t for t in terms if t[0] < 0)[:top_terms],
            ):
                result += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return sorted(result)


def random_rows(rng):
    words = ["".join(rng.choices("abAé𝄞￮", k=rng.randint(1, 4))) for _ in range(400)]
    sources = ["hot"] * 6 + [None, "", "𝄞", "￮", *"abcdefg"]
    rows = []
    for _ in range(500):
        source = rng.choice(sources)
        sampled_words = rng.choices(
            words[: 40 * (1 + sources.index(source))], k=rng.randrange(30)
        )
        text = "".join(word + rng.choice(" 1_@[`{\x7f") for word in sampled_words)
        rows.append((rng.choice(["x", "x", None]), source, text))
    edge_cases = [("x", "odd", text) for text in EDGE_CASE_TEXTS] + [
        ("x", "silent", "12"),
        ("x", "a", "ab " * 500_000),
    ]
    return (
        rows
        + rows[:20]
        + edge_cases
        + [("rare", "a", "one"), ("rare", "b", None), ("lonely", "a", "b b")]
    )


def test_matches_reference_with_many_blocks_and_merges(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("tabweave.llm.divergence.SOURCES_PER_BLOCK", 3)
    monkeypatch.setattr("tabweave.llm.divergence.TERMS_PER_SHARD", 40)
    monkeypatch.setattr("tabweave.llm.skyband.TERMS_PER_MERGE", 8)
    rows = random_rows(random.Random(0))
    docs_df = add_conflicting_columns(
        create_small_table(spark, rows, SCHEMA).repartition(4),
        "term",
        "count",
        "rank",
        "item",
    )
    with disable_partition_coalescing(spark), no_slow_steps(spark):
        assert sorted(
            source_divergence(docs_df, min_documents=3, top_terms=4).collect()
        ) == reference_audit(rows, 3, 4)


def test_count_partition_flushes_partial_counts_in_bounded_batches(monkeypatch):
    monkeypatch.setattr("tabweave.llm.term_counts.BYTES_PER_BLOCK", 500)
    monkeypatch.setattr("tabweave.llm.term_counts.MAX_PENDING_ROWS", 300)
    rows = [
        (lang or "", source or "", text)
        for lang, source, text in random_rows(random.Random(1))
    ]
    term_freqs, doc_freqs = Counter(), Counter()
    for batch in term_counts._count_partition(
        [pa.record_batch(list(zip(*rows)), ["lang", "source", "text"])]
    ):
        assert batch.num_rows < 600
        for lang, source, term, count, doc_count in zip(*batch.to_pydict().values()):
            term_freqs[lang, source, term] += count
            doc_freqs[lang, source, term] += doc_count
    assert term_freqs == Counter(
        (lang, source, term)
        for lang, source, text in rows
        for term in extract_terms(text)
    )
    assert doc_freqs == Counter(
        (lang, source, term)
        for lang, source, text in rows
        for term in set(extract_terms(text))
    )


def reference_skyband_mask(counts, lang_counts, k):
    dominates = (counts >= counts[:, None]) & (lang_counts <= lang_counts[:, None])
    return (np.tril(dominates, -1).sum(axis=1) < k).tolist()


@pytest.mark.parametrize("k", [1, 5, 50])
def test_skyband_contains_exactly_terms_with_fewer_than_k_dominators(k):
    counts, lang_counts = np.random.default_rng(k).integers(1, 30, (2, 2000))
    k_skyband = Skyband(k)
    mask = np.concatenate(
        [
            k_skyband.admit(counts[batch], lang_counts[batch])
            for batch in (slice(700), slice(700, None))
        ]
    )
    assert (
        mask.tolist() == reference_skyband_mask(counts, lang_counts, k)
        and mask.mean() < 0.5
    )


def test_partition_skybands_merge_into_global_skyband(spark):
    counts, lang_counts = np.random.default_rng(0).integers(1, 30, (2, 3000))
    terms = np.array([f"{i:04d}" for i in range(3000)])
    table = pa.table(
        {
            "lang": ["x"] * 3000,
            "term": terms,
            "count": counts,
            "lang_count": lang_counts,
        }
    )
    skyband_df = skyband(
        spark.createDataFrame(table).repartition(5), ["lang"], 3, max_group_terms=10**7
    )
    assert (
        sorted(row.term for row in skyband_df.collect())
        == terms[reference_skyband_mask(counts, lang_counts, 3)].tolist()
    )


def test_smoothed_frequency_is_exact_beyond_64_bits(spark):
    count = 3 * 10**17 - 6
    total = 9 * 10**17 - 35
    vocab_size = 7
    counts_df = create_small_table(
        spark,
        [(count, total, vocab_size)],
        "count bigint, total bigint, vocabulary bigint",
    )
    assert counts_df.select(
        divergence._smoothed_frequency("count", "total", 5)
    ).first()[0] == 1 + 10**9 * (count + 5) // (total + 35)


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(create_small_table(spark, [], SCHEMA)).count() == 0


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_table(
        jobs.divergence_audit(spark, data_dir).toArrow(),
        run_sql(data_dir, jobs_sql.SOURCE_DIVERGENCE_SQL),
    )
