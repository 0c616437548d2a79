import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tabweave.llm import suffix_dedup
from tabweave.llm.suffix_dedup import MatchConfig, remove_repeated_passages
from tabweave.llm.texts import Texts
from tabweave.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    add_conflicting_columns,
    split_words,
)
from tests.support import physical_plan


def assert_matches_brute_force(docs, config):
    """Check deduplication against a brute-force index of all word n-grams and return the result."""
    words_by_doc = {row.doc_id: split_words(row.text) for row in docs.collect()}
    ngram_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - config.min_words + 1):
            ngram_index[hash(tuple(words[start : start + config.min_words]))].append(
                (doc_id, start)
            )
    for locations in ngram_index.values():
        duplicates = (
            locations[1:]
            if config.within_documents
            else [location for location in locations if location[0] != locations[0][0]]
        )
        for positions_by_doc, locations_to_mark in (
            (repeated, locations if duplicates else []),
            (removed, duplicates),
        ):
            for doc_id, start in locations_to_mark:
                positions_by_doc[doc_id].update(range(start, start + config.min_words))
    assert removed
    result = remove_repeated_passages(docs, config)
    for row in result.collect():
        words, removed_positions = words_by_doc.pop(row.doc_id), removed[row.doc_id]
        assert (row.n_words, row.removed_words) == (len(words), len(removed_positions))
        assert row.repeated_words == len(repeated[row.doc_id])
        assert {
            position
            for start, stop in row.removed_spans
            for position in range(start, stop)
        } == removed_positions
        assert split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    assert not words_by_doc
    return result


def test_sample_corpus_matches_brute_force_and_reuses_text_shuffle(spark, data_dir):
    result = assert_matches_brute_force(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), MatchConfig()
    )
    assert "ReusedExchange" in physical_plan(result)


@pytest.mark.parametrize(
    "matching, per_slice",
    [
        (MatchConfig(9, 2), 10**6),
        (MatchConfig(9, 3, within_documents=True), 7),
        (MatchConfig(8, 8), 2),
    ],
)
def test_matches_non_adjacent_suffixes_with_small_vocabulary(
    spark, monkeypatch, matching, per_slice
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SLICE", per_slice)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "a\x01", "ab"], k=rng.randrange(150))))
        for doc_id in range(-5, 55)
    ]
    assert_matches_brute_force(documents(spark, rows), matching)


def test_deduplicates_high_frequency_passage(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SLICE", 16)
    rng = random.Random(2)
    shared_passages = [random_words(rng, 50), random_words(rng, 49), []]
    rows = [
        (
            n,
            " ".join(
                random_words(rng, n % 40)
                + shared_passages[n % 3]
                + random_words(rng, 20)
            ),
        )
        for n in range(600)
    ]
    assert_matches_brute_force(documents(spark, rows), MatchConfig())


@pytest.mark.parametrize(
    "matching, per_slice",
    [(MatchConfig(9, 2), 10**6), (MatchConfig(9, 3, within_documents=True), 3)],
)
def test_deduplicates_periodic_text(spark, monkeypatch, matching, per_slice):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SLICE", per_slice)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BATCH", 5)
    rng = random.Random(5)
    texts = [
        [
            rng.choices("aabc", k=rng.randint(1, 11)) * rng.randint(1, 14)
            for _ in range(4)
        ]
        for _ in range(40)
    ]
    rows = [
        (doc_id, " ".join(sum(periodic_runs, [])))
        for doc_id, periodic_runs in enumerate(texts)
    ]
    assert_matches_brute_force(documents(spark, rows), matching)


def test_long_single_word_run_yields_two_anchors(spark):
    spam = "spamword " * 2_000_000
    assert (
        len(suffix_dedup._select_anchors(Texts(pa.array([spam])), MatchConfig())[0][0])
        == 2
    )
    result = remove_repeated_passages(
        documents(spark, [(1, "spamword " * 60), (2, spam + "end")])
    )
    assert sorted(
        result.select("doc_id", "repeated_words", "removed_words").collect()
    ) == [
        (1, 60, 0),
        (2, 2_000_000, 2_000_000),
    ]


def test_anchor_selection_is_sparse():
    (anchors,) = suffix_dedup._select_anchors(
        Texts(pa.array([" ".join(random_words(random.Random(3), 20_000))])),
        MatchConfig(),
    )
    assert 800 < len(anchors[0]) < 1200


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    passage = random_words(rng, 60)
    long_text = " ".join(random_words(rng, 200_000))
    text = " ".join(passage)
    multiline_text = "\n ".join(passage)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (20, text),
        (20, text),
        (20, "other"),
        (30, long_text),
    ]
    rows_with_repeats = [(21, f" héad\t{multiline_text}\n tail\n"), (31, long_text)]
    docs = add_conflicting_columns(
        documents(spark, rows + rows_with_repeats), "anchors", "removed_spans", "start"
    )
    result = remove_repeated_passages(docs).collect()
    expected = [*rows, (21, " héad\ttail\n"), (31, "")]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    assert all(row.anchors == row.start == row["odd. name"] == "mine" for row in result)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_rejects_seed_words_greater_than_min_words():
    with pytest.raises(ValueError, match="seed"):
        MatchConfig(min_words=5, seed_words=6)
