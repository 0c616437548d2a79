import random

import numpy as np
import pyarrow as pa
import pytest

from tabweave.llm import quality_classifier as model
from tabweave.llm.labelled import sample_labelled_docs
from tabweave.llm.texts import Texts
from tabweave.sources.tables import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    add_conflicting_columns,
)
from tests.support import physical_plan


def prose(seed, words=60):
    return " ".join(random_words(random.Random(seed), words))


def junk(seed, words=60):
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def network():
    texts = Texts(
        pa.array([make_text(seed) for seed in range(20) for make_text in (junk, prose)])
    )
    counts = model.chunk_counts(texts)
    labels = np.tile([0, 1], 20)
    return model.train_network(
        model.split_into_chunks(texts, counts),
        model.sample_training_batches(counts, labels, 40, 0),
        labels,
        0,
    )


@pytest.mark.parametrize("length", [0, 5, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_byte_window(length):
    data = random.Random(length).randbytes(length)
    texts = Texts(pa.array([data]))

    def get_windows(values):
        return set(zip(*(values[shift:] for shift in range(model.FILTER_WIDTH))))

    chunk_windows = set().union(
        *map(
            get_windows,
            model.split_into_chunks(texts, model.chunk_counts(texts)).tolist(),
        )
    )
    assert {
        window for window in chunk_windows if model.PAD_ID not in window
    } == get_windows(data)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    random_network = model.ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in network)
    )
    texts = Texts(pa.array([rng.bytes(200), rng.bytes(200)]))
    labels = np.array([0, 1])
    gradients = random_network.gradients(
        model.split_into_chunks(texts, model.chunk_counts(texts)), labels
    )

    def compute_loss(name, delta):
        scores = random_network._replace(
            **{name: getattr(random_network, name) + delta}
        ).probability(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, weights in random_network._asdict().items():
        delta = rng.normal(0, 1e-7, weights.shape)
        expected = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert (getattr(gradients, name) * delta).sum() == pytest.approx(
            expected, rel=1e-3
        )


def test_scores_match_naive_forward_pass(network):
    texts = Texts(pa.array([junk(7, 40)]))
    log_odds = []
    for chunk in model.split_into_chunks(texts, model.chunk_counts(texts)).tolist():
        windows = zip(*(chunk[shift:] for shift in range(model.FILTER_WIDTH)))
        responses = [
            sum(network.filters[offset, value] for offset, value in enumerate(window))
            for window in windows
        ]
        pooled = list(map(max, zip(*responses)))
        hidden = [
            max(0, np.dot(pooled, weights) + bias)
            for weights, bias in zip(network.hidden.T, network.hidden_bias)
        ]
        log_odds.append(np.dot(hidden, network.output) + network.output_bias[0])
    assert network.probability(texts)[0] == pytest.approx(
        1 / (1 + np.exp(-np.mean(log_odds))), rel=1e-5
    )


def test_fit_matches_in_memory_training_on_full_texts(spark):
    texts = [prose(0, 20_000) + junk(1, 20_000), prose(2, 30_000), None, prose(3)]
    labels = np.array([0, 1, 0, 1])
    labels_df = create_small_table(
        spark, enumerate(labels.tolist()), "doc_id bigint, quality int"
    )
    fitted = model.fit_classifier(
        documents(spark, list(enumerate(texts))), labels_df, steps=30, seed=0
    )

    counts = model.chunk_counts(Texts(pa.array(texts)))
    batches = model.sample_training_batches(counts, labels, 30, 0)
    assert len(np.unique(batches)) > counts.sum() / 2 > 1000
    expected = model.train_network(
        model.split_into_chunks(Texts(pa.array(texts)), counts), batches, labels, 0
    )
    assert all(map(np.array_equal, fitted, expected))


def test_score_uses_full_text_and_is_independent_of_batch(network):
    texts = [prose(50, 30_000), prose(51, 1000) + junk(52, 30_000), prose(53), junk(54)]
    scores = network.probability(Texts(pa.array(texts)))
    assert (scores > 0.5).tolist() == [True, False, True, False]
    assert network.probability(Texts(pa.array(texts[2:3])))[0] == scores[2]


def test_scores_and_filters_edge_case_rows(spark, network):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (20, prose(1)),
        (20, prose(1)),
        (21, junk(1)),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score", "chunks")
    scored_rows = model.with_scores(docs, network).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )

    filtered_df = model.filter_by_score(docs, network)
    assert (
        physical_plan(filtered_df).count("ArrowEvalPython") == 1
        and filtered_df.columns == docs.columns
    )
    assert [row.score for row in filtered_df.collect()] == ["mine"] * sum(
        row.score >= 0.5 for row in scored_rows
    )
    assert model.with_scores(docs.limit(0), network).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    network = model.fit_classifier(
        docs, create_small_table(spark, labels, "doc_id bigint, quality int")
    )
    np.testing.assert_allclose(
        network.probability(Texts(pa.array(EDGE_CASE_TEXTS))), score
    )


@pytest.mark.parametrize(
    "kind, values",
    [("double", [0, 1, 0.7, np.nan, 1e30]), ("string", ["0", "1", "1.5", "good"])],
)
def test_sample_skips_non_binary_labels(spark, kind, values):
    labels = create_small_table(
        spark, enumerate(values), f"doc_id bigint, `is.good` {kind}"
    )
    sample = sample_labelled_docs(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), labels, "is.good", 10
    )
    assert sorted(sample.select("doc_id", "label").collect()) == [(0, 0), (1, 1)]
