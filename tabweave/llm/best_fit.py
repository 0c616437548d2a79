"""Best-fit decreasing bin packing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are windows with equal remaining capacity, so both are processed as
ranges. This gives the same packing as placing pieces one at a time, with a plan whose size depends only on the window
size. See Ding et al., *Fewer Truncations Improve Language Modeling* (2024).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of a rank range of equal-``length`` pieces to consecutive windows, ``per_window`` in each."""

    length: int
    first_rank: int
    end_rank: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Ranges of window indices grouped by remaining capacity, indexed by a max segment tree over the capacities."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def add(self, capacity: int, windows: range) -> None:
        """Register windows with the given remaining capacity. Full windows are ignored."""
        if capacity and windows:
            self._ranges[capacity].append(windows)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of best-fit windows for ``length`` and return ``(capacity, windows)``, or None if none fit."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        windows = self._ranges[capacity].pop()
        self._refresh(capacity)
        return capacity, windows

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(counts: Mapping[int, int], window: int) -> Iterator[Placement]:
    """Pack ``counts[length]`` pieces of each length, longest first, each into the fullest window that fits it.

    Each length splits at most two ranges, and filling a range more than halves its capacity, so there are at most
    about ``window * log(window)`` placements, regardless of the number of pieces.
    """
    if invalid_lengths := [
        length for length in counts if length is None or not 1 <= length <= window
    ]:
        raise ValueError(
            f"Pieces must have 1 to {window} tokens, not {invalid_lengths[0]}."
        )
    open_windows, num_windows = OpenWindows(window), 0
    for length, count in sorted(counts.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            if best_fit := open_windows.take_tightest(length):
                capacity, windows = best_fit
            else:
                capacity = window
                windows = range(
                    num_windows, num_windows - (-remaining // (window // length))
                )
                num_windows = windows.stop
            # A window that just received a piece remains the best fit for the next one, as long as it still fits.
            per_window = min(capacity // length, remaining)
            filled = windows[: remaining // per_window]
            yield Placement(
                length,
                placed,
                placed + len(filled) * per_window,
                filled[0],
                per_window,
                window - capacity,
            )
            placed += len(filled) * per_window
            open_windows.add(capacity - per_window * length, filled)
            open_windows.add(capacity, windows[len(filled) :])
