r"""Split texts into pieces for byte-pair encoding without a regular expression engine.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Each code
point is assigned a character class that encodes the pattern's lookahead, which reduces matching to an eight-state DFA.
Each class defines a state transition function. Function composition is associative, so the state at every position is
computed by a prefix scan of vectorized table lookups (Ladner and Fischer, *Parallel Prefix Computation*, 1980).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabweave.llm.texts import Texts, binary_array

# Contraction suffixes that can follow an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The characters with Unicode's White_Space property.
UNICODE_SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Character classes. LAST_GAP is whitespace followed by non-whitespace, and LEADING_SPACE is an ASCII space in that
# position. OPENS_ONE and OPENS_TWO are apostrophes followed by a one-letter or two-letter contraction suffix.
CLASSES = LETTER, NUMBER, SIGN, GAP, LAST_GAP, LEADING_SPACE, OPENS_ONE, OPENS_TWO = (
    range(8)
)

# DFA states, ordered to match the classes: a piece starts in the state with the same index as its first class.
STATES = (
    IN_LETTERS,
    IN_NUMBERS,
    IN_SIGNS,
    IN_GAP,
    ENDED,
    AFTER_SPACE,
    OWES_ONE,
    OWES_TWO,
) = range(8)

# Transitions that extend the current piece. Any other transition starts a new piece.
TRANSITIONS = {
    (IN_LETTERS, LETTER): IN_LETTERS,
    (IN_NUMBERS, NUMBER): IN_NUMBERS,
    (IN_GAP, GAP): IN_GAP,
    (AFTER_SPACE, LETTER): IN_LETTERS,
    (AFTER_SPACE, NUMBER): IN_NUMBERS,
    (OWES_TWO, LETTER): OWES_ONE,
    (OWES_ONE, LETTER): ENDED,
    **{
        (state, char_class): IN_SIGNS
        for state in (IN_SIGNS, AFTER_SPACE)
        for char_class in (SIGN, OPENS_ONE, OPENS_TWO)
    },
}


class Pretokenizer:
    """DFA-based pretokenizer with lookup tables for character classes and transition function composition."""

    def __init__(self) -> None:
        self.class_of = _code_point_classes()
        self.begins_piece = np.array(
            [
                [(state, char_class) not in TRANSITIONS for char_class in CLASSES]
                for state in STATES
            ]
        )
        # Function ``char_class`` consumes that class; ``len(CLASSES) + char_class`` consumes it at the start of a text.
        functions = [
            tuple(TRANSITIONS.get((state, char_class), char_class) for state in STATES)
            for char_class in CLASSES
        ]
        functions += [(char_class,) * len(STATES) for char_class in CLASSES]
        while new_functions := {
            _compose(first, second) for first in functions for second in functions
        } - set(functions):
            functions += sorted(new_functions)
        table = [
            [functions.index(_compose(first, second)) for second in functions]
            for first in functions
        ]
        self.composition = np.array(table, np.uint8)
        self.state_reached = np.array(
            [function[ENDED] for function in functions], np.uint8
        )

    def boundaries(self, texts: Texts) -> np.ndarray:
        """Return the starting byte offset of each piece in the block, followed by the block's length."""
        text_start_mask = np.zeros(len(texts.data) + 1, bool)
        text_start_mask[texts.offsets] = True
        char_offsets = np.flatnonzero(
            ((texts.data & 0xC0) != 0x80) | text_start_mask[:-1]
        )
        is_first_char = text_start_mask[char_offsets]
        classes = self._classes(
            _decode_code_points(texts.data, char_offsets), is_first_char
        )
        states = self.state_reached.take(
            self._scan(classes + is_first_char * np.uint8(len(CLASSES)))
        )
        is_piece_start = is_first_char | _look_up(
            self.begins_piece, np.roll(states, 1), classes
        )
        return np.append(char_offsets.compress(is_piece_start), len(texts.data))

    def _classes(
        self, code_points: np.ndarray, is_first_char: np.ndarray
    ) -> np.ndarray:
        classes = self.class_of.take(code_points, mode="clip")
        whitespace_ends = np.flatnonzero(
            (classes[:-1] == GAP) & (classes[1:] != GAP) & ~is_first_char[1:]
        )
        classes[whitespace_ends] = np.where(
            code_points[whitespace_ends] == ord(" "), LEADING_SPACE, LAST_GAP
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        lookahead = np.pad(np.where(is_first_char, 0, code_points), (0, 2))
        for suffix in CONTRACTIONS:
            matches = np.all(
                [
                    lookahead[apostrophes + offset] == ord(letter)
                    for offset, letter in enumerate(suffix, 1)
                ],
                axis=0,
            )
            classes[apostrophes[matches]] = OPENS_ONE if len(suffix) == 1 else OPENS_TWO
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under function composition, using about 2n lookups for n positions."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(
            _look_up(self.composition, functions[:-1:2], functions[1::2])
        )
        prefixes[2::2] = _look_up(self.composition, prefixes[1:-1:2], functions[2::2])
        return prefixes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


def _decode_code_points(data: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 sequences that start at the given byte offsets."""
    lead_bytes = data[char_offsets]
    code_points = lead_bytes.astype(np.int32)
    for length, prefix in ((2, 0b110), (3, 0b1110), (4, 0b11110)):
        indices = np.flatnonzero(lead_bytes >> (7 - length) == prefix)
        value = code_points[indices] & (0x7F >> length)
        for offset in range(1, length):
            value = (
                value << 6
                | data.take(char_offsets[indices] + offset, mode="clip") & 0x3F
            )
        code_points[indices] = value
    return code_points


def _code_point_classes() -> np.ndarray:
    """Classify every code point. Letters and numbers are Unicode general categories L and N; surrogates are ``SIGN``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(len(characters), SIGN, np.uint8)
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[list(map(ord, UNICODE_SPACES))] = GAP
    return classes
