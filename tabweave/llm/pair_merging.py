"""Apply BPE merges to pretokenized pieces: short pieces in vectorized batches, long pieces individually."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tabweave.llm.texts import Texts, binary_array, lengths_to_offsets

# Each piece uses the narrowest matrix that leaves at least one padding slot after it. Cost is quadratic in the width.
ROW_WIDTHS = (16, 48)

_GAP = -1
_NO_MERGE = np.iinfo(np.int32).max


class PairMerger:
    """BPE merge table mapping token pairs to merged tokens, stored as a hash index for vectorized lookups."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if (left := ranks.get(token[:split])) is not None
            and (right := ranks.get(token[split:])) is not None
        }
        self.pairs = pd.Index(np.fromiter(merges, np.int64, len(merges)))
        # Unknown pairs get index -1, which selects the trailing _NO_MERGE sentinel.
        self.joined = np.array([*merges.values(), _NO_MERGE], np.int32)

    def merge(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each piece to the token ids that ``merge_pairs`` would return, packed as 32-bit integers."""
        merged, short_pieces = {}, []
        for piece in pieces:
            if len(piece) < ROW_WIDTHS[-1] and piece not in self.ranks:
                short_pieces.append(piece)
            else:
                merged[piece] = array("i", merge_pairs(piece, self.ranks)).tobytes()
        for min_length, width in pairwise((0, *ROW_WIDTHS)):
            if batch := [
                piece for piece in short_pieces if min_length <= len(piece) < width
            ]:
                merged.update(
                    zip(
                        batch,
                        self._merge_side_by_side(
                            Texts(pa.array(batch, pa.large_binary())), width
                        ),
                    )
                )
        return merged

    def _merge_side_by_side(self, pieces: Texts, width: int) -> Texts:
        """Merge a batch of pieces stored as one linked list per matrix row, applying each row's best merge per pass."""
        ids = np.full(len(pieces) * width, _GAP, np.int32)
        ids[(np.arange(width) < np.diff(pieces.offsets)[:, None]).ravel()] = (
            self.byte_ids[pieces.data]
        )
        merge_ranks = np.full(len(ids), _NO_MERGE, np.int32)
        occupied = np.flatnonzero(ids != _GAP)
        merge_ranks[occupied] = self._join(ids[occupied], ids[occupied + 1])
        prev_index = np.arange(-1, len(ids) - 1)
        next_index = np.arange(1, len(ids) + 1)
        active_rows = np.arange(len(pieces))
        while len(active_rows):
            best = active_rows * width + merge_ranks.reshape(-1, width)[
                active_rows
            ].argmin(axis=1)
            can_merge = merge_ranks[best] != _NO_MERGE
            active_rows = active_rows[can_merge]
            left = best[can_merge]
            right, token = next_index[left], merge_ranks[left]
            previous = prev_index[left]
            following = next_index[right]
            ids[left], ids[right], merge_ranks[right] = token, _GAP, _NO_MERGE
            next_index[left], prev_index[following] = following, left
            merge_ranks[previous], merge_ranks[left] = self._join(
                ids[previous], token
            ), self._join(token, ids[following])
        is_token = ids != _GAP
        return Texts(
            binary_array(
                ids[is_token],
                4 * lengths_to_offsets(is_token.reshape(-1, width).sum(axis=1)),
            )
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.joined[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Tokens are kept in a linked list and candidate merges in a heap, so a piece of n bytes takes O(n log n) time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(piece[start : token_end[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, token_end[end]))
    return [
        ranks[piece[start:end]] for start, end in enumerate(token_end[:size]) if end
    ]
