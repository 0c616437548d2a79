"""Byte-level quality classifier: a small convolutional network with training and inference in NumPy.

Each document is split into overlapping chunks. A convolution, global max pooling and a hidden layer produce a logit per
chunk, and the sigmoid of the mean logit is the document's probability. Averaging avoids a bias from the number of
chunks, so scores are comparable between long and short documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, materialize
from tabweave.functions.hashing import SEED
from tabweave.llm.forest import prior_log_odds, sigmoid
from tabweave.llm.labelled import sample_labelled_docs
from tabweave.llm.tasks import temp_column_name, with_text_columns
from tabweave.llm.texts import (
    Texts,
    binary_array,
    list_array,
    lengths_to_offsets,
    positions_within_runs,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 5
NUM_FILTERS = 24
HIDDEN_UNITS = 16
PAD_ID = 256
CHUNKS_PER_PASS = 64

MAX_TRAINING_ROWS = 4_000
DOCS_PER_STEP = 48
CHUNKS_PER_STEP = 6
LEARNING_RATE = 0.01


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[k, b]`` holds each filter's weight for byte value ``b`` at kernel offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        counts = chunk_counts(texts)
        chunks = split_into_chunks(texts, counts)
        batches = np.split(chunks, range(CHUNKS_PER_PASS, len(chunks), CHUNKS_PER_PASS))
        pooled = np.concatenate(
            [self.responses(batch).max(axis=0) for batch in batches], dtype=np.float64
        )
        logits = np.einsum("ch,h->c", self.activations(pooled), self.output)
        return sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.output_bias
        )

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution, shaped (position, chunk, filter). For one-hot bytes it is a sum of table lookups."""
        by_position = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the hidden layer's ReLU activations from each chunk's max-pooled features."""
        return np.maximum(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias, 0
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss. Each document must have the same number of consecutive chunks."""
        chunks_per_doc = len(chunks) // len(labels)
        feature_maps = self.responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations = self.activations(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_doc).mean(
            axis=1
        ) + self.output_bias
        grad_logits = np.repeat(sigmoid(logits) - labels, chunks_per_doc) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        # With max pooling, only the bytes in each filter's argmax window affect the loss.
        grad_filters = np.zeros(self.filters.shape)
        grad_pooled = grad_hidden @ self.hidden.T
        for offset in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (input_bytes, np.arange(NUM_FILTERS)), grad_pooled
            )
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(),
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    steps: int = 600,
    seed: int = SEED,
) -> ByteNetwork:
    """Train the classifier on at most ``max_training_rows`` labelled documents. Training is deterministic.

    Each step uses chunks sampled uniformly from the full texts. Sampling needs only the text lengths, so it runs first
    and the executors extract just the sampled chunks. The data collected to the driver therefore scales with the number
    of steps (at most 44 MB by default), regardless of text length. Unless both classes are present, every text is
    scored with the smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    sample = materialize(sample_labelled_docs(docs, labels, label, max_training_rows))
    metadata = (
        sample.selectExpr(
            "doc_id", "label", "coalesce(octet_length(text), 0) AS length"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    counts = _num_chunks_for_lengths(metadata["length"].to_numpy())
    targets = metadata["label"].to_numpy()
    batch_indices = sample_training_batches(counts, targets, steps, seed)
    chunk_offsets = lengths_to_offsets(counts)
    unique_indices, inverse = np.unique(batch_indices, return_inverse=True)
    offsets = np.searchsorted(unique_indices, chunk_offsets)
    local_indices = list_array(
        unique_indices - np.repeat(chunk_offsets[:-1], np.diff(offsets)), offsets
    )
    chunk_lookup = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": metadata["doc_id"], "numbers": local_indices})
    )
    indexed_sample = sample.join(
        broadcast_if_small(chunk_lookup, len(metadata) + len(unique_indices)), "doc_id"
    )
    extracted = with_text_columns(
        indexed_sample,
        _extract_sampled_chunks,
        "chunks binary",
        "text",
        F.col("numbers"),
    )
    chunks = Texts(
        extracted.select("doc_id", "chunks").toArrow().sort_by("doc_id")["chunks"]
    ).data.view(np.int16)
    return train_network(
        chunks.reshape(-1, CHUNK_BYTES),
        inverse.reshape(batch_indices.shape),
        targets,
        seed,
    )


def with_scores(
    docs: DataFrame, network: ByteNetwork, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a score between 0 and 1 to every row, based only on its full text, without a shuffle.

    A null or empty text is scored as one chunk of padding. Identical texts get identical scores, empty input returns an
    empty result, and an existing score column is replaced.
    """
    return with_text_columns(
        docs, lambda texts: [network.probability(texts)], f"{score} double", text
    )


def filter_by_score(
    docs: DataFrame, network: ByteNetwork, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_column = temp_column_name()
    return (
        with_scores(docs, network, text, score_column)
        .filter(F.col(score_column) >= min_score)
        .drop(score_column)
    )


def chunk_counts(texts: Texts) -> np.ndarray:
    """Return the number of chunks per text needed for every ``FILTER_WIDTH``-byte window to fall within one chunk."""
    return _num_chunks_for_lengths(np.diff(texts.offsets))


def split_into_chunks(texts: Texts, counts: np.ndarray) -> np.ndarray:
    """Split each text into ``counts`` evenly spaced chunks that span the full text. Only short texts are padded."""
    lengths = np.repeat(np.diff(texts.offsets), counts)
    num_strides = np.repeat(np.maximum(counts - 1, 1), counts)
    chunk_starts = (
        positions_within_runs(counts)
        * np.maximum(lengths - CHUNK_BYTES, 0)
        // num_strides
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(texts.data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[np.repeat(texts.offsets[:-1], counts) + chunk_starts].astype(
        np.int16
    )
    chunks[np.arange(CHUNK_BYTES) >= lengths[:, None]] = PAD_ID
    return chunks


def sample_training_batches(
    counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> np.ndarray:
    """Sample a class-balanced batch of chunk indices per step, label 0 first. Return no batches if a class is missing."""
    rng = np.random.default_rng([seed, 1])
    indices_by_label = [np.flatnonzero(labels == value) for value in (0, 1)]
    steps = steps if all(map(len, indices_by_label)) else 0
    doc_batches = np.hstack(
        [
            rng.choice(indices, (steps, DOCS_PER_STEP // 2))
            for indices in indices_by_label
        ]
    )
    doc_indices = np.repeat(doc_batches, CHUNKS_PER_STEP, axis=1)
    return lengths_to_offsets(counts)[doc_indices] + rng.integers(counts[doc_indices])


def train_network(
    chunks: np.ndarray, batch_indices: np.ndarray, labels: np.ndarray, seed: int
) -> ByteNetwork:
    """Minimise log loss with Adam on batches from ``sample_training_batches``, then correct for the class prior."""
    rng = np.random.default_rng(seed)
    steps = len(batch_indices)
    network = ByteNetwork(
        filters=rng.normal(0, 0.05, (FILTER_WIDTH, PAD_ID + 1, NUM_FILTERS)).astype(
            np.float32
        ),
        hidden=rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        hidden_bias=np.full(HIDDEN_UNITS, 0.1),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step, batch in enumerate(batch_indices, 1):
        gradients = network.gradients(
            chunks[batch], np.repeat([0, 1], DOCS_PER_STEP // 2)
        )
        step_size = (
            LEARNING_RATE
            * min(1, 2 - 2 * step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(output_bias=network.output_bias + prior_log_odds(labels))


def _num_chunks_for_lengths(lengths: np.ndarray) -> np.ndarray:
    return 1 + -(-np.maximum(lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def _extract_sampled_chunks(texts: Texts, numbers: pa.Array) -> list[pa.Array]:
    counts = chunk_counts(texts)
    sampled_counts = pc.list_value_length(numbers).to_numpy()
    chunks = split_into_chunks(texts, counts)[
        np.repeat(lengths_to_offsets(counts)[:-1], sampled_counts)
        + numbers.flatten().to_numpy()
    ]
    return [
        binary_array(
            chunks.ravel(),
            lengths_to_offsets(sampled_counts) * CHUNK_BYTES * chunks.itemsize,
        )
    ]
