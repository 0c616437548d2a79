"""Quality filtering with two fixed heuristics followed by boosted trees on document-level statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.llm.forest import Forest, fit_forest
from tabweave.llm.labelled import sample_labelled_docs
from tabweave.llm.tasks import with_text_columns
from tabweave.llm.texts import (
    Texts,
    WordBlock,
    run_start_mask,
    dense_ids,
    doubling_steps,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MAX_TRAINING_ROWS = 20_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_punctuation",
)

# Features are ratios of two statistics, so the model generalises to documents of any length.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}

# Regardless of the labels, the score is non-increasing in features marked -1 and non-decreasing in features marked 1.
MONOTONIC_CONSTRAINTS = {
    "symbol_share": -1,
    "upper_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 1,
}

_STATISTIC_FIELDS = ", ".join(f"{name} bigint" for name in STATISTICS)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text, without a shuffle. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once
    in the text, including its first occurrence. The uppercase, digit and punctuation counts cover ASCII only.
    """
    return with_text_columns(docs, _compute_statistics, _STATISTIC_FIELDS, text)


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Fit boosted trees on at most ``max_training_rows`` labelled documents, collecting only their statistics.

    With no usable labels, every score is 0.5, which passes the default threshold. If only one class is present, that
    class is predicted for all documents.
    """
    if unknown_features := set(monotonic) - set(RATIOS):
        raise ValueError(
            f"Constraints must name one of {list(RATIOS)}, and these do not: {sorted(unknown_features)}"
        )
    sample = with_statistics(
        sample_labelled_docs(docs, labels, label, max_training_rows)
    ).drop("text")
    training_table = sample.toArrow().sort_by("doc_id")
    features = _compute_ratios([training_table[name].to_numpy() for name in STATISTICS])
    return fit_forest(
        features,
        training_table["label"].to_numpy(),
        [monotonic.get(name, 0) for name in RATIOS],
    )


def apply_rules(
    docs: DataFrame,
    forest: Forest,
    text: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the statistics, the model ``score``, ``base_failed`` and ``kept`` to every row, without a shuffle.

    A document fails the base rules if it is too short (including null and empty texts) or too repetitive. It is kept if
    it passes them and scores at least ``min_score``. Duplicate rows get identical results, and existing output columns
    are replaced.
    """
    scored = with_text_columns(
        docs,
        partial(_compute_statistics_and_score, forest),
        f"{_STATISTIC_FIELDS}, score double",
        text,
    )
    num_words = F.col("n_words")
    base_failed = (num_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * num_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def _compute_statistics_and_score(forest: Forest, texts: Texts) -> list[np.ndarray]:
    statistics = _compute_statistics(texts)
    return [*statistics, forest.probability(_compute_ratios(statistics))]


def _compute_ratios(statistics: list[np.ndarray]) -> np.ndarray:
    stats_by_name = dict(zip(STATISTICS, statistics, strict=True))
    return np.column_stack(
        [
            stats_by_name[numerator] / np.maximum(stats_by_name[denominator], 1)
            for numerator, denominator in RATIOS.values()
        ]
    )


def _compute_statistics(texts: Texts) -> list[np.ndarray]:
    words = WordBlock(texts)
    histogram_offsets = np.repeat(np.arange(len(texts)) << 8, np.diff(texts.offsets))
    byte_counts = np.bincount(
        histogram_offsets | texts.data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    # The same word gets a different id in each text, so n-grams never match across texts.
    word_ids = dense_ids(words.owner * len(words) + words.ids())

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    stats_by_name = {
        "n_words": words.counts,
        "word_chars": np.diff(words.packed_offsets[words.offsets])
        - byte_counts[:, 0x80:0xC0].sum(axis=1),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": words.count(_repeated_ngram_mask(word_ids)),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_distinct_words": words.count(
            run_start_mask(np.maximum.accumulate(word_ids))
        ),
        "n_upper": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_punctuation": count_chars(string.punctuation),
    }
    return [stats_by_name[name] for name in STATISTICS]


def _repeated_ngram_mask(word_ids: np.ndarray) -> np.ndarray:
    ngram_ids = word_ids
    for step in doubling_steps(REPEAT_WINDOW):
        ngram_ids = dense_ids(ngram_ids[:-step] * len(word_ids) + ngram_ids[step:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask
