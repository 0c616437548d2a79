"""A counting quotient filter with bulk build, merge and enumeration operations.

Uses the rank-and-select layout from Pandey et al., *A General-Purpose Counting Filter* (2017), but stores counts in a
separate array instead of encoding them in the slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tabweave.llm.texts import run_start_mask

FINGERPRINT_BITS = 56
MAX_LOAD = 0.9


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints. The high bits (the quotient) select a home slot; only the remainder is stored.

    Remainders with the same quotient form a sorted run that starts at the home slot, or at the first slot after any
    earlier runs. The n-th set bit in ``occupied`` maps to the n-th set bit in ``run_ends``. Empty slots have count 0.
    """

    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        """Build the smallest filter for the given counts. Fingerprints must be distinct and sorted ascending."""
        quotient_bits = int(len(fingerprints) / MAX_LOAD).bit_length()
        quotients, remainders = np.divmod(
            fingerprints, 1 << (FINGERPRINT_BITS - quotient_bits)
        )
        ranks = np.arange(len(fingerprints))
        slots = ranks + np.maximum.accumulate(quotients - ranks)
        num_slots = slots.max(initial=0) + 1
        cqf = cls(
            np.zeros(1 << quotient_bits, bool),
            np.zeros(num_slots, bool),
            *np.zeros((2, num_slots), np.int64),
        )
        cqf.occupied[quotients] = True
        cqf.run_ends[slots] = np.roll(run_start_mask(quotients), -1)
        cqf.remainders[slots], cqf.counts[slots] = remainders, counts
        return cqf

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters of any size, summing counts. Resizing losslessly moves bits from remainder to quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # NumPy's stable sort detects presorted runs, so it only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        return cls.build(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        slots = np.flatnonzero(self.counts)
        quotients = np.flatnonzero(self.occupied)[
            np.searchsorted(np.flatnonzero(self.run_ends), slots)
        ]
        return (
            quotients * ((1 << FINGERPRINT_BITS) // len(self.occupied))
            + self.remainders[slots],
            self.counts[slots],
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter to about nine bytes per fingerprint, omitting empty slots and counts of one."""
        used, repeated = self.counts > 0, self.counts > 1
        bits = np.packbits(
            np.concatenate([self.occupied, self.run_ends, used, repeated])
        )
        header = np.array([len(self.occupied), len(used)], "<u4")
        payload = np.concatenate([self.remainders[used], self.counts[repeated]]).astype(
            "<i8"
        )
        return header.tobytes() + bits.tobytes() + payload.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        """Deserialize a filter written by ``to_bytes``."""
        num_quotients, num_slots = np.frombuffer(data, "<u4", 2).tolist()
        packed = np.frombuffer(
            data, np.uint8, (num_quotients + 3 * num_slots + 7) // 8, offset=8
        )
        bits = np.unpackbits(packed, count=num_quotients + 3 * num_slots).view(bool)
        run_ends, used, repeated = bits[num_quotients:].reshape(3, num_slots)
        remainders = np.zeros(num_slots, np.int64)
        counts = used.astype(np.int64)
        payload = np.frombuffer(data[8 + len(packed) :], "<i8")
        remainders[used], counts[repeated] = np.split(payload, [used.sum()])
        return cls(bits[:num_quotients], run_ends, remainders, counts)
