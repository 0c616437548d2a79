import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabweave.llm import exact_dedup
from tabweave.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tabweave.llm.quotient_filter import FINGERPRINT_BITS, CountingQuotientFilter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    split_words,
)

MAX_FINGERPRINT = 2**FINGERPRINT_BITS - 1
FINGERPRINTS = st.lists(
    st.integers(0, MAX_FINGERPRINT)
    | st.integers(0, 9)
    | st.integers(MAX_FINGERPRINT - 9, MAX_FINGERPRINT),
    max_size=60,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (20, "ab c"),
        (21, "a bc"),
        (22, "abc"),
        (22, "abc"),
        (23, "é é "),
        (24, "éé   "),
        (25, "a\xa0bc"),
    ],
    *[(30, "word " * 400_000), (31, "word" * 400_000), (32, "twice"), (32, "twice")],
    *((doc_id, "hot" + " " * (doc_id % 3)) for doc_id in range(100, 1100)),
]


def reference_dedup(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join(split_words(text)), []).append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


@settings(deadline=None)
@given(st.lists(FINGERPRINTS, min_size=1, max_size=4))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    filters = [
        CountingQuotientFilter.build(
            *np.unique(np.array(partition, np.int64), return_counts=True)
        )
        for partition in partitions
    ]
    merged = CountingQuotientFilter.merge(
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    )
    assert list(zip(*merged.items())) == sorted(Counter(sum(partitions, [])).items())


def test_handles_edge_case_rows_and_skewed_group(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*ROWS, (None, "abc")]), "digest", "keep_id", "slices"
    )
    result = find_exact_duplicates(docs_df).collect()
    assert sorted(row for row in result if row.doc_id is not None) == reference_dedup(
        ROWS
    )
    assert [row[:4] for row in result if row.doc_id is None] == [(None, None, 1, True)]


def test_fingerprint_collisions_are_resolved_by_byte_comparison(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SHARD", (100, 400))
    monkeypatch.setattr(exact_dedup, "FILTERS_PER_MERGE", 1)
    assert sorted(
        find_exact_duplicates(documents(spark, ROWS), fingerprint_bits=2).collect()
    ) == reference_dedup(ROWS)


def test_drop_preserves_columns_and_deduplicates_identical_rows(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*ROWS, (None, "abc")]), "digest", "keep_id"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {None, *(row[1] for row in reference_dedup(ROWS))}
    )


def test_rows_with_same_id_are_deduplicated_by_text(spark, without_broadcasts):
    rows = [
        (0, "x"),
        (1, "x"),
        (1, "y"),
        (2, "a b"),
        (2, "c"),
        (3, "ab"),
        (4, "de"),
        (4, "d  e"),
        (4, "d e"),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert sorted(deduped_df.collect()) == [
        (0, "x"),
        (1, "y"),
        (2, "a b"),
        (2, "c"),
        (4, "d  e"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_handles_input_without_duplicates(spark, rows):
    assert find_exact_duplicates(documents(spark, rows)).collect() == reference_dedup(
        rows
    )
