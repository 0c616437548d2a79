"""Reference implementations of conversation repair: exhaustive search over edit scripts, and dynamic programming."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

GRAMMAR = re.compile("(s?(ua)+)?")
PREFIX_PATTERN = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def find_violations(turns: list[tuple[str, str]]) -> list[str]:
    statuses, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        truncation_status = "sound" if last_char in ".!?" else "truncated"
        statuses.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_status
        )
        seen.add((role, text))
    return statuses


def _candidate_edits(turns, statuses, index):
    """Yield (opcode, cost, rows consumed, turns emitted) for each possible edit at row ``index``."""
    yield from (("I", 3, 0, ((role, ""),)) for role in ROLES)
    if index < len(turns):
        yield "D", 4, 1, ()
        if statuses[index] in ("sound", "truncated"):
            penalty = 3 * (statuses[index] == "truncated")
            yield "K", penalty, 1, (turns[index],)
            yield from (
                ("R", 3 + penalty, 1, ((role, turns[index][1]),)) for role in ROLES
            )


def _role_initials(turns) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def search(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return (cost, edit script, repaired turns) for the minimum-cost repair, using exhaustive search."""
    statuses = find_violations(turns)

    def generate_scripts(index, cost, script, repaired):
        if index == len(turns) and GRAMMAR.fullmatch(_role_initials(repaired)):
            yield cost, script, repaired
        for opcode, edit_cost, consumed, emitted in _candidate_edits(
            turns, statuses, index
        ):
            if cost + edit_cost <= 4 * len(turns) and PREFIX_PATTERN.fullmatch(
                _role_initials(repaired + emitted)
            ):
                yield from generate_scripts(
                    index + consumed,
                    cost + edit_cost,
                    script + opcode,
                    repaired + emitted,
                )

    return min(generate_scripts(0, 0, "", ()))


def solve_with_dp(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the same result as ``search``, using dynamic programming over (row index, previous role initial)."""
    statuses = find_violations(turns)
    dp = {(len(turns), prev_role): (0, "", ()) for prev_role in ("", "a")}
    for index in range(len(turns), -1, -1):
        for prev_role in ("u", "a", "u", "s", ""):
            for opcode, edit_cost, consumed, emitted in _candidate_edits(
                turns, statuses, index
            ):
                suffix = dp.get(
                    (index + consumed, _role_initials(emitted) or prev_role)
                )
                if suffix and (
                    not emitted
                    or prev_role + _role_initials(emitted)
                    in ("s", "u", "su", "ua", "au")
                ):
                    candidate = (
                        edit_cost + suffix[0],
                        opcode + suffix[1],
                        emitted + suffix[2],
                    )
                    dp[index, prev_role] = min(
                        dp.get((index, prev_role), candidate), candidate
                    )
    return dp[0, ""]


def build_reports(rows) -> dict:
    """Return each conversation's report fields and digest, given (conv_id, turn, role, text) rows."""
    conversations, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, entries in conversations.items():
        turns = [entry[2:] for entry in sorted(entries)]
        turn_numbers = {entry[1] for entry in entries if entry[0]}
        statuses = find_violations(turns)
        cost, script, repaired = solve_with_dp(turns)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(statuses.count, ("blank", "duplicate", "truncated")),
            sum(
                "".join(pair) not in ("su", "ua", "au")
                for pair in pairwise(_role_initials(turns))
            ),
            cost,
            script,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return reports
