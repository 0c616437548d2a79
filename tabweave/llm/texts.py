"""Flat NumPy representations of texts and words for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Texts:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls become empty texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        self.array = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.array.to_numpy(zero_copy_only=False).tolist())


class WordBlock:
    """The whitespace-delimited words of a ``Texts``, where text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Texts):
        self.in_word = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        after_separator = np.concatenate([[True], ~self.in_word])
        after_separator[texts.offsets] = True
        is_start = after_separator[:-1] & self.in_word
        self.starts = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.packed = texts.data[self.in_word]
        self.packed_offsets = np.append(
            np.flatnonzero(is_start[self.in_word]), len(self.packed)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as dense integer ids. The ids are only valid within this block."""
        return dense_ids(binary_array(self.packed, self.packed_offsets))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks. ``fold_case`` lowercases A-Z first."""
        word_bytes = (
            np.frombuffer(self.packed.tobytes().lower(), np.uint8)
            if fold_case
            else self.packed
        )
        indexed_bytes = (
            positions_within_runs(np.diff(self.packed_offsets)) << 8 | word_bytes
        ).view(np.uint64)
        return np.add.reduceat(mix64(indexed_bytes), self.packed_offsets[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to ``width``, each merging it with a shifted copy of itself."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
    return hashes


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive ids from 0, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows of the given sizes into contiguous slices that exceed ``limit`` by at most their last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
