r"""Splits texts into pre-tokens for byte-level BPE without using a regular expression.

The pre-tokens are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a state transition function for the
scanner. Function composition is associative, so a vectorised prefix scan computes the state at
every position in a batch (Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm import ragged

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Contraction suffixes that form a pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last four require lookahead: a space or other whitespace directly before
# non-whitespace, and an apostrophe before a one- or two-letter contraction suffix.
CLASSES = LETTER, NUMBER, SYMBOL, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = (
    range(8)
)
# Scanner states. The first four mean "inside a run" of the character class with the same value.
STATES = range(8)
IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, IN_BLANKS, AFTER_SPACE, CLOSED, OWES_1, OWES_2 = (
    STATES
)

_START_STATE_BY_CLASS = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    SYMBOL: IN_SYMBOLS,
    BLANK: IN_BLANKS,
    LAST_SPACE: AFTER_SPACE,
    LAST_BLANK: CLOSED,
    QUOTE_1: OWES_1,
    QUOTE_2: OWES_2,
}


def _step(state: int, class_id: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of class ``class_id`` starts a pre-token."""
    if state in (OWES_1, OWES_2):
        return (CLOSED if state == OWES_1 else OWES_1), False
    if class_id in (QUOTE_1, QUOTE_2) and state in (IN_SYMBOLS, AFTER_SPACE):
        return IN_SYMBOLS, False
    forms_runs = class_id in (LETTER, NUMBER, SYMBOL, BLANK)
    return _START_STATE_BY_CLASS[class_id], not (
        forms_runs and state in (_START_STATE_BY_CLASS[class_id], AFTER_SPACE)
    )


def _build_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class, ignoring lookahead."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    bounds = np.append(np.flatnonzero(ragged.utf8_start_mask(data)), len(data))
    characters = ragged.to_strings(data, bounds)
    table = np.full(len(code_points), SYMBOL, np.uint8)
    table[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    table[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    table[WHITE_SPACE] = BLANK
    return table


class Pretokeniser:
    """A table-driven scanner. Uses about 1 MB, mostly for the character class lookup table."""

    def __init__(self) -> None:
        self._classes = _build_class_table()
        self._begins = np.array(
            [[_step(state, class_id)[1] for class_id in CLASSES] for state in STATES]
        )

        # Transition functions are indexed in order: one per character class, then their
        # start-of-text variants, which ignore the previous state, then any new compositions.
        steps = [
            tuple(_step(state, class_id)[0] for state in STATES) for class_id in CLASSES
        ]
        transitions = steps + [(step[CLOSED],) * len(STATES) for step in steps]
        for transition in transitions:
            for step in steps:
                if (
                    composed := _compose_transitions(transition, step)
                ) not in transitions:
                    transitions.append(composed)
        table = [
            [transitions.index(_compose_transitions(a, b)) for b in transitions]
            for a in transitions
        ]
        self._composed = np.array(table, np.uint16)
        self._final_state = np.array(
            [transition[CLOSED] for transition in transitions], np.uint8
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all ``texts`` as byte slices, and each text's bounds in them."""
        code_points, bounds = ragged.code_points(texts)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[bounds] = True
        classes = self._classify(code_points, is_text_start)

        transitions = classes.astype(np.uint16)
        transitions[is_text_start[:-1]] += len(CLASSES)
        states = self._final_state.take(self._scan(transitions))
        is_pretoken_start = is_text_start[:-1].copy()
        is_pretoken_start[1:] |= _look_up(self._begins, states[:-1], classes[1:])

        data, byte_bounds = ragged.from_strings(texts)
        starts = np.flatnonzero(ragged.utf8_start_mask(data)).compress(
            is_pretoken_start
        )
        pretokens = ragged.to_binary(data, np.append(starts, len(data)))
        return pretokens, np.searchsorted(starts, byte_bounds)

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Classify each code point, looking ahead up to two code points within the same text."""
        classes = self._classes.take(code_points)
        is_blank = classes == BLANK
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-1]
        )
        classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix of ``transitions`` in O(n) work and O(log n) steps."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            _look_up(self._composed, transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = _look_up(self._composed, prefixes[1:-1:2], transitions[2::2])
        return prefixes


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)
