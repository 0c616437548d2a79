from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabweave.llm import quality_rules
from tabweave.llm.forest import fit_forest
from tabweave.llm.labelled import sample_labelled_docs
from tabweave.llm.quality_rules import STATISTICS, apply_rules, fit_rules
from tabweave.llm.texts import Texts
from tabweave.sources.tables import read_table, create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"
REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "a ", "b\n", "é", "#\t", "\r\n"]), max_size=40
).map("".join)


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        len(lines),
        len(set(words)),
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1))
def test_statistics_match_reference_implementation(texts):
    actual = quality_rules._compute_statistics(Texts(pa.array(texts)))
    assert list(zip(*actual[:7])) == list(map(plain_statistics, texts))


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((1500, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(9 * features[:, 1])
        + np.sin(9 * features[:, 2])
        > 0
    ).astype(int)
    forest = fit_forest(features, labels, [1, -1, 0], depth=4)

    def get_score_deltas(feature_index):
        sweep = np.repeat(features[:40], 50, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(forest.probability(sweep).reshape(40, 50))

    assert get_score_deltas(0).min() >= -1e-12 and get_score_deltas(0).max() > 0
    assert get_score_deltas(1).max() <= 1e-12 and get_score_deltas(1).min() < 0
    assert get_score_deltas(2).min() < 0 < get_score_deltas(2).max()


def test_vectorized_scores_match_naive_tree_traversal():
    features = np.random.default_rng(1).random((200, 2))
    forest = fit_forest(
        features, (features.sum(axis=1) > 1).astype(int), [0, 0], num_trees=5
    )

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            node = (
                forest.left[node]
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right[node]
            )
        return forest.value[node]

    log_odds = np.array(
        [
            forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
            for row in features
        ]
    )
    np.testing.assert_allclose(
        forest.probability(features), 1 / (1 + np.exp(-log_odds))
    )


def test_predictions_agree_with_holdout_labels(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored_df = apply_rules(docs, fit_rules(docs, labels.where("doc_id % 3 != 0")))
    assert "Exchange" not in physical_plan(scored_df)
    holdout_pdf = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (
        holdout_pdf[(holdout_pdf.quality == 1) & ~holdout_pdf.base_failed].kept.mean()
        >= 0.98
    )
    assert holdout_pdf[holdout_pdf.quality == 0].kept.mean() <= 0.1


def test_handles_edge_case_rows_without_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, " ".join(map(str, range(300_000)))),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score", "N_WORDS", "label")
    forest = fit_rules(docs, create_small_table(spark, [], LABELS_SCHEMA))
    scored_rows = apply_rules(docs, forest).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in STATISTICS[:7]) == plain_statistics(row.text)
        assert (row.score, row.kept, row.base_failed) == (
            0.5,
            row.doc_id == 99,
            row.doc_id != 99,
        )
        assert row["odd. name"] == row.label == "mine"
    assert apply_rules(docs.limit(0), forest).count() == 0


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, [*((doc_id, "text") for doc_id in range(9)), (8, "text")])
    labels = [
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
        (50, 1),
        (6, 1),
        (7, 0),
        (8, 1),
        (8, 1),
    ]
    samples = [
        sample_labelled_docs(
            docs, create_small_table(spark, labels, LABELS_SCHEMA), "quality", limit
        ).collect()
        for limit in (9, 2)
    ]
    assert (
        sorted(row.doc_id for row in samples[0]) == [6, 7, 8] and len(samples[1]) == 2
    )


def test_rejects_constraint_on_unknown_feature():
    with pytest.raises(ValueError, match="colour"):
        fit_rules(None, None, monotonic={"colour": 1})
