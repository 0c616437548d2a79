import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabweave.llm import mixing
from tabweave.llm.mixing import MixtureConfig, permute, plan_mixture
from tabweave.sources.tables import create_small_table
from tests.llm.corpora import add_conflicting_columns, split_words

DOCS_SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixtureConfig((5, 2, 1), block_tokens=16, blocks_per_shard=25)


def corpus():
    """Build rows with skewed source sizes. Every word is unique so it can be traced through the mixture."""
    rng = random.Random(0)
    sources = ["B", *["a"] * 30, *["é"] * 200, *[None] * 40]
    return [
        (
            doc_id,
            " \n".join(
                f"{doc_id}:{position}" for position in range(rng.randrange(1, 60))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 2**64 - 1))
def test_permutation_visits_every_index_once(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=9))
def test_targets_match_iterative_redistribution_of_excess(sizes):
    weights = np.resize([5, 2, 1], len(sizes))
    caps = 3.0 * np.array(sizes)
    targets = sum(sizes) * weights / weights.sum()
    while (excess := np.maximum(targets - caps, 0).sum()) > 1e-9:
        uncapped_weights = weights * (targets < caps)
        targets = (
            np.minimum(targets, caps)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    np.testing.assert_allclose(
        list(map(float, RECIPE.targets(dict(enumerate(sizes))))), targets, atol=1e-6
    )


def test_shard_counts_have_expected_variance_and_exact_totals():
    schedule = mixing._SlotSchedule(
        MixtureConfig((1,), block_tokens=1, blocks_per_shard=100),
        [10**5] * 3,
        [30_000, 19_000, 1000],
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.num_shards)))
    )
    assert counts.sum(axis=0).tolist() == [30_000, 19_000, 1000] and set(
        counts.sum(axis=1)
    ) == {100}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    # Variance accumulates over the recursive binary splits, to twice that of the shard's own draw.
    assert counts[:, 0].var() == pytest.approx(2 * 100 * 0.6 * 0.4, rel=0.2)


def test_blocks_passages_and_totals_are_consistent(spark):
    rows = corpus()
    docs = add_conflicting_columns(
        create_small_table(spark, rows, DOCS_SCHEMA).repartition(3),
        "size",
        "start",
        "spans",
    )
    mixture = plan_mixture(docs, RECIPE)
    taken_pdf = mixture.taken().toPandas()
    for _, group in taken_pdf.groupby("source", dropna=False):
        assert (
            group.taken.sum() == round(group.target.iloc[0])
            and group["size"].sum() == group.source_size.iloc[0]
        )
        epochs = group.target.iloc[0] / group.source_size.iloc[0]
        assert (group.taken / group["size"]).between(
            np.floor(epochs), np.ceil(epochs)
        ).all() and epochs <= 3

    blocks = mixture.blocks(
        docs.withColumn("words", F.split("text", r"\s+")), "words"
    ).collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(dict(zip(taken_pdf.doc_id, taken_pdf.taken)))
    assert sorted(block.shard * 25 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 4 * RECIPE.max_epochs

    passages = mixture.passages(docs)
    assert passages.columns == docs.columns
    passage_rows = passages.collect()
    assert (
        Counter(word for row in passage_rows for word in split_words(row.text))
        == word_counts
    )
    assert all(
        row.text in rows[row.doc_id][1] and row.size == "mine" for row in passage_rows
    )


def test_long_document_passages_follow_mixture_order(spark):
    rows = [
        (1, " ".join(map(str, range(800_000))), "long"),
        *((n, f"only{n}", "short") for n in range(2, 200)),
    ]
    docs = create_small_table(spark, rows, DOCS_SCHEMA)
    words_by_doc = {doc_id: split_words(text) for doc_id, text, _ in rows}
    mixture = plan_mixture(docs, MixtureConfig((1,), share=0.5, block_tokens=64))

    spans = sorted(mixture.spans.collect())
    expected = []
    stop_by_start = {(span.doc_id, span.epoch, span.start): span.stop for span in spans}
    span_ends = {(span.doc_id, span.epoch, span.stop) for span in spans}
    for span in spans:
        if (span.doc_id, span.epoch, stop := span.start) not in span_ends:
            while (span.doc_id, span.epoch, stop) in stop_by_start:
                stop = stop_by_start[span.doc_id, span.epoch, stop]
            expected.append(" ".join(words_by_doc[span.doc_id][span.start : stop]))
    assert (
        len(expected) > 3000
        and [row.text for row in mixture.passages(docs).collect()] == expected
    )


def test_mixture_depends_on_seed_not_partitioning(spark, without_broadcasts):
    docs = create_small_table(spark, corpus(), DOCS_SCHEMA)
    spans, repartitioned_spans = (
        sorted(plan_mixture(docs.repartition(n), RECIPE).spans.collect())
        for n in (1, 5)
    )
    reseeded_config = MixtureConfig(
        RECIPE.weights, block_tokens=16, blocks_per_shard=25, seed=7
    )
    assert (
        spans
        == repartitioned_spans
        != sorted(plan_mixture(docs, reseeded_config).spans.collect())
    )


def test_handles_edge_case_rows_and_named_weights(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (None, "no id", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    rows += [(4, "w " * 300_000, "long"), (5, "left out", "unlisted")]
    docs = create_small_table(spark, rows, DOCS_SCHEMA)
    mixture = plan_mixture(
        docs, MixtureConfig({"a": 1, "blank": 1, "long": 1, "absent": 9})
    )
    taken_by_doc = {row.doc_id: row.taken for row in mixture.taken().collect()}
    assert taken_by_doc == {None: 0, 1: 0, 2: 0, 3: 6, 4: 299_998, 5: 0}
    assert [
        row.text for row in mixture.passages(docs).where("doc_id != 4").collect()
    ] == ["x y"] * 3


def test_passages_use_planned_row_for_duplicate_ids(spark):
    rows = [
        (1, "averylongword", "z"),
        (1, "a b c", "a"),
        (1, "d e f", "b"),
        (1, None, "b"),
    ]
    docs = create_small_table(spark, rows, DOCS_SCHEMA)
    assert plan_mixture(docs, RECIPE).passages(docs).collect() == [(1, "d e f", "b")]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_yields_empty_mixture(spark, rows):
    docs = create_small_table(spark, rows, DOCS_SCHEMA)
    mixture = plan_mixture(docs, RECIPE)
    assert [row.taken for row in mixture.taken().collect()] == [0] * len(
        rows
    ) and mixture.passages(docs).count() == 0


@pytest.mark.parametrize(
    "options",
    [{"weights": ()}, {"weights": (-1,)}, {"weights": (1,), "block_tokens": 0}],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**options)
