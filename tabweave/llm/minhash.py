"""Shingling, MinHash sketches and task-local similarity comparisons."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tabweave.functions.batches import local_connected_components
from tabweave.llm.texts import (
    Texts,
    WordBlock,
    run_start_mask,
    binary_array,
    dense_ids,
    list_array,
    mix64,
    lengths_to_offsets,
    positions_within_runs,
    window_hashes,
)

BITMAP_BITS = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Uses tensored banding (Christiani, *Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor
    Search*, 2019). There are two collections of half keys, and each (left, right) pair forms a hash table key, so 2m
    half keys yield m^2 tables. At a threshold of 0.8, 289 tables need 102 minhashes instead of 1,734.

    Attributes:
        threshold: Minimum Jaccard similarity of a near-duplicate pair, applied as an exact fraction.
        shingle_words: Number of words per shingle. A shorter text yields one shingle; a text with no words yields none.
        hashes_per_half: Number of minhashes per half key.
        max_miss: Maximum false negative rate, i.e. the probability that two sets exactly at the threshold share no key.
            The rate drops quickly above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes_per_half: int = 3
    max_miss: float = 2e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.max_miss < 1):
            raise ValueError(
                "The threshold and the chance of a miss must lie between 0 and 1."
            )
        if min(self.shingle_words, self.hashes_per_half) < 1:
            raise ValueError("A shingle needs a word, and a half key needs a minhash.")

    @property
    def collection_size(self) -> int:
        """Number of half keys per collection. A pair is missed only if all half keys in one collection differ."""
        mismatch_prob = 1 - self.threshold**self.hashes_per_half
        return (
            math.ceil(math.log(self.max_miss / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, total_size: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
        """Check whether two sets meet the threshold, given their summed sizes and their symmetric difference size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return denominator * (total_size - diff_size) >= numerator * (
            total_size + diff_size
        )

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets. Ignores ASCII case."""
        words = WordBlock(texts)
        # Zero-pad short texts to the length of one shingle.
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[starts[words.owner] + positions_within_runs(words.counts)] = (
            words.hashes(fold_case=True)
        )
        windows = window_hashes(padded, self.shingle_words)
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        sorted_hashes = np.concatenate(
            [
                np.sort(windows[start : start + count])
                for start, count in zip(starts, counts)
            ]
        )
        unique_idx = np.flatnonzero(
            run_start_mask(sorted_hashes, np.repeat(np.arange(len(texts)), counts))
        )
        return sorted_hashes[unique_idx], np.searchsorted(
            unique_idx, lengths_to_offsets(counts)
        )

    def sketch(self, texts: Texts) -> list[np.ndarray | pa.Array]:
        """Return the shingle count, 128-bit shingle set digest, half keys and bitmap of each text."""
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        nonempty_offsets = lengths_to_offsets(sizes > 0)
        digests = np.column_stack(
            [np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))]
        )
        num_half_keys = 2 * self.collection_size
        half_keys = np.tile(
            np.arange(num_half_keys, dtype=np.uint64)[:, None], len(starts)
        )
        # Multiplying by an odd number is a permutation of the 64-bit integers.
        multipliers = mix64(
            np.arange(self.hashes_per_half * num_half_keys, dtype=np.uint64)
        ) | np.uint64(1)
        for row in multipliers.reshape(-1, num_half_keys):
            half_keys = mix64(
                half_keys
                + [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in row
                ]
            )
        bit_idx = np.repeat(nonempty_offsets[:-1] * BITMAP_BITS, sizes) + (
            shingles % BITMAP_BITS
        ).view(np.int64)
        bitmaps = np.packbits(
            np.bincount(bit_idx, minlength=len(starts) * BITMAP_BITS) & 1
        )
        return [
            sizes,
            binary_array(digests, 16 * nonempty_offsets),
            list_array(
                half_keys.T.ravel().view(np.int64), num_half_keys * nonempty_offsets
            ),
            binary_array(bitmaps, BITMAP_BITS // 8 * nonempty_offsets),
        ]

    def plausible_links(self, table: pa.Table) -> pa.Table:
        """Return a spanning forest of the pairs that share a tile, differ in component and pass the bitmap filter.

        Each bit stores the parity of the shingles hashed to it, so the Hamming distance between two bitmaps never
        exceeds the size of the sets' symmetric difference and the filter has no false negatives (Sandes et al.,
        *Bitmap Filter*, 2020). The input must be sorted by tile and component.
        """
        tile, component, sizes = (
            table[name].to_numpy() for name in ("tile", "component", "n_shingles")
        )
        bitmaps = Texts(table["bitmap"]).data.view(np.uint64).reshape(len(tile), -1)
        ids, vertex = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
        root = np.arange(len(ids))
        left = np.arange(len(tile))
        right = _run_ends(tile, component)
        tile_end = _run_ends(tile)
        while (in_tile := right < tile_end[left]).any():
            left, right = left[in_tile], right[in_tile]
            is_candidate = root[vertex[left]] != root[vertex[right]]
            is_candidate &= self.reaches(
                sizes[left] + sizes[right], abs(sizes[left] - sizes[right])
            )
            a, b = left[is_candidate], right[is_candidate]
            passed = self.reaches(
                sizes[a] + sizes[b],
                np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(1, np.int64),
            )
            if passed.any():
                root = local_connected_components(
                    len(ids), root[vertex[a[passed]]], root[vertex[b[passed]]]
                )[root]
            right = right + 1
        return _to_edge_table(ids, ids[root])

    def confirmed_links(self, table: pa.Table) -> pa.Table:
        """Compare full shingle sets and return edges that connect each tile's components as all true matches would."""
        shingles, offsets = self.shingles(Texts(table["text"]))
        component = table["component"].to_numpy()
        starts = np.flatnonzero(run_start_mask(table["tile"].to_numpy()))
        sizes = np.diff(offsets)
        merged = [
            self._merge(
                shingles[offsets[start] : offsets[end]],
                sizes[start:end],
                component[start:end],
            )
            for start, end in zip(starts, [*starts[1:], len(component)])
        ]
        return _to_edge_table(component, np.concatenate(merged))

    def _merge(
        self, shingles: np.ndarray, sizes: np.ndarray, component: np.ndarray
    ) -> np.ndarray:
        """Merge the components of a tile by comparing each shingle set against all the others.

        Sets already merged into the largest component are skipped, since any edge that still matters has an endpoint
        outside it. A tile of near-duplicates therefore takes a few passes rather than one per set.
        """
        ids = dense_ids(shingles)
        offsets = lengths_to_offsets(sizes)
        component = component.copy()
        _, first_idx, component_sizes = np.unique(
            component, return_index=True, return_counts=True
        )
        anchor = first_idx[component_sizes.argmax()]
        for pivot in np.roll(np.arange(len(sizes)), -anchor):
            if pivot == anchor or component[pivot] != component[anchor]:
                in_pivot = np.zeros(len(ids), bool)
                in_pivot[ids[offsets[pivot] : offsets[pivot + 1]]] = True
                overlap = np.add.reduceat(in_pivot[ids], offsets[:-1], dtype=np.int64)
                total = sizes + sizes[pivot]
                matched = component[self.reaches(total, total - 2 * overlap)]
                component[np.isin(component, matched)] = matched.min()
        return component


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal values."""
    is_run_start = run_start_mask(*columns)
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]


def _to_edge_table(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    return pa.table({"src": src, "dst": dst}).filter(src != dst)
