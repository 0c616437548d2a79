"""Find minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using dynamic programming over runs.

Each turn is encoded as a symbol: its role initial and its fault. A symbol's transition costs between grammar states
form a matrix, and a run of n equal symbols is the n-th min-plus power of that matrix. A run therefore takes one
memoized step per set bit of its length, both in the backward pass, which computes the costs, and in the forward pass,
which reconstructs the edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

FAULTS = SOUND, BLANK, DUPLICATE, TRUNCATED = "sound", "blank", "duplicate", "truncated"
INITIALS = SYSTEM, USER, ASSISTANT, OTHER = "s", "u", "a", "?"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# The grammar's state transitions, and the role given to an inserted or reassigned turn in each state.
TRANSITIONS = {
    (START, SYSTEM): AFTER_SYSTEM,
    (START, USER): AFTER_USER,
    (AFTER_SYSTEM, USER): AFTER_USER,
    (AFTER_USER, ASSISTANT): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, USER): AFTER_USER,
}
EXPECTED_ROLE = (USER, USER, ASSISTANT, USER)
MISSING_AT_END = (0, 2, 1, 0)

CostVector = tuple[float, ...]


class TurnSymbol(NamedTuple):
    """A turn's role initial and fault, the only properties needed to plan a repair."""

    initial: str
    fault: str


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"Every edit must cost at least 1, and truncation at least 0, unlike in {self}."
            )


class EditPlanner:
    """Plans repairs, caching matrix powers and steps across conversations.

    A cost vector holds the minimum remaining cost of a conversation from each state. Only the differences between its
    entries affect the result, and those are bounded, so the caches stay small.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        self.costs = costs
        self._powers: dict[tuple, tuple[CostVector, ...]] = {}
        self._steps_back: dict[tuple, tuple] = {}
        self._unrolled: dict[tuple, tuple[str, int]] = {}

    def repair(self, runs: Sequence[tuple[TurnSymbol, int]]) -> tuple[int, str]:
        """Return the minimum cost and its audit string for (symbol, length) runs, breaking ties by ASCII order."""
        remaining_costs = tuple(
            self.costs.insert * missing for missing in MISSING_AT_END
        )
        cost = 0
        chunks = []
        for symbol, length in reversed(runs):
            for level in range(length.bit_length()):
                if length >> level & 1:
                    chunk, remaining_costs, base_cost = self._step_back(
                        (symbol, level, remaining_costs)
                    )
                    chunks.append(chunk)
                    cost += base_cost
        state, audit = START, []
        for chunk in reversed(chunks):
            edits, state = self._unroll(*chunk, state)
            audit.append(edits)
        return (
            cost + remaining_costs[START],
            "".join(audit) + "I" * MISSING_AT_END[state],
        )

    def _moves(self, symbol: TurnSymbol, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield (edits, cost, next state) for each way to consume one turn. A third insertion would only cycle."""
        penalty = self.costs.truncated if symbol.fault == TRUNCATED else 0
        for num_inserts in range(3):
            edits = "I" * num_inserts
            cost = self.costs.insert * num_inserts
            next_state = TRANSITIONS[state, EXPECTED_ROLE[state]]
            yield edits + "D", cost + self.costs.delete, state
            if symbol.fault not in (BLANK, DUPLICATE):
                yield edits + "R", cost + penalty + self.costs.rerole, next_state
                if (state, symbol.initial) in TRANSITIONS:
                    yield edits + "K", cost + penalty, TRANSITIONS[
                        state, symbol.initial
                    ]
            state = next_state

    def _power(self, symbol: TurnSymbol, level: int) -> tuple[CostVector, ...]:
        """Return the matrix of minimum state-to-state costs for ``2 ** level`` repetitions of the symbol."""
        if (symbol, level) not in self._powers:
            matrix = [[math.inf] * len(STATES) for _ in STATES]
            for state, row in enumerate(matrix):
                if level:
                    half = self._power(symbol, level - 1)
                    row[:] = (_min_plus(half[state], column) for column in zip(*half))
                else:
                    for _, cost, next_state in self._moves(symbol, state):
                        row[next_state] = min(row[next_state], cost)
            self._powers[symbol, level] = tuple(map(tuple, matrix))
        return self._powers[symbol, level]

    def _step_back(
        self, chunk: tuple[TurnSymbol, int, CostVector]
    ) -> tuple[tuple, CostVector, int]:
        """Return the interned chunk, the normalized cost vector before it, and the base cost shared by all states."""
        if chunk not in self._steps_back:
            symbol, level, costs_after = chunk
            costs_before = [
                _min_plus(row, costs_after) for row in self._power(symbol, level)
            ]
            self._steps_back[chunk] = (
                chunk,
                tuple(cost - min(costs_before) for cost in costs_before),
                min(costs_before),
            )
        return self._steps_back[chunk]

    def _unroll(
        self, symbol: TurnSymbol, level: int, costs_after: CostVector, state: int
    ) -> tuple[str, int]:
        """Return a chunk's edits and end state. Moves are prefix-free, so greedy tie-breaking gives ASCII order."""
        key = symbol, level, costs_after, state
        if key not in self._unrolled:
            if level:
                _, midpoint_costs, _ = self._step_back((symbol, level - 1, costs_after))
                left_edits, next_state = self._unroll(
                    symbol, level - 1, midpoint_costs, state
                )
                right_edits, next_state = self._unroll(
                    symbol, level - 1, costs_after, next_state
                )
                self._unrolled[key] = left_edits + right_edits, next_state
            else:
                moves = self._moves(symbol, state)
                self._unrolled[key] = min(
                    (cost + costs_after[end], edits, end) for edits, cost, end in moves
                )[1:]
        return self._unrolled[key]


def _min_plus(left: Sequence[float], right: Sequence[float]) -> float:
    return min(a + b for a, b in zip(left, right))
