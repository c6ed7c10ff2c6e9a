"""License detection using templates compiled into one word-level automaton. Requires no shuffle.

After lowercasing A-Z, a word is a run of digits, letters a-z and non-ASCII characters. Matching
therefore ignores case, punctuation, comment markers and line breaks, but requires every mandatory
word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.llm import ragged
from barflow.llm.batches import make_arrow_udf, broadcast_value, with_struct_fields
from barflow.llm.documents import text
from barflow.llm.license_templates import PHRASES, TEMPLATES

# Default maximum number of words in a ``var`` region whose markup has no ``words`` attribute.
REPLACEABLE_WORDS = 20

_MARKUP = re.compile(
    r"<<(beginOptional|endOptional|var)\b(.*?)>>|(?:(?!<<).)+|<", re.DOTALL
)
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCHEMA = (
    "n_words long, coverage double,"
    " licenses array<struct<template: int, label: string, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = (*PHRASES, *TEMPLATES)
) -> DataFrame:
    """Add ``n_words``, the ``licenses`` matched in each full text, and their ``coverage``.

    ``templates`` are (label, markup) pairs. For each position where a template matches, the longest
    match is reported with its ``template`` index, ``label``, and ``start`` and exclusive ``end`` word
    offsets. Matches may overlap. ``coverage`` is the fraction of words within any match.

    A null or empty text has no words, no licenses and a coverage of 0. Each row is scanned
    independently, regardless of its length or how often it is duplicated.
    """
    broadcast_automaton = broadcast_value(
        docs.sparkSession, TemplateAutomaton(templates)
    )

    def match_templates(texts: pa.Array) -> pa.Array:
        data, byte_offsets = ragged.from_strings(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        words, offsets = ragged.words(ragged.to_strings(normalized, byte_offsets))
        matches_by_row = [[] for _ in range(len(texts))]
        is_covered = np.zeros(len(words), bool)
        for row, template_id, start, end in broadcast_automaton.value.matches(
            words, offsets
        ):
            label = broadcast_automaton.value.labels[template_id]
            matches_by_row[row].append(
                (template_id, label, start - offsets[row], end - offsets[row])
            )
            is_covered[start:end] = True
        n_words = np.diff(offsets)
        n_covered = np.diff(ragged.lengths_to_bounds(is_covered)[offsets])
        return ragged.to_structs(
            n_words=n_words,
            coverage=n_covered / np.maximum(n_words, 1),
            licenses=pa.array(matches_by_row, pa.list_(_MATCH_TYPE)),
        )

    return with_struct_fields(
        docs, make_arrow_udf(docs.sparkSession, match_templates, _SCHEMA)(text())
    )


class TemplateAutomaton:
    """A position (Glushkov) automaton with one state per template word, entered on that word.

    A ``var`` region compiles to a chain of optional wildcard states. State 0 is the start state.
    """

    _ANY_WORD = -1

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in templates]
        self._word_ids: dict[str, int] = {}
        self._entered_by = [self._ANY_WORD]
        self._successors: list[list[int]] = [[]]
        self._accepted: dict[int, int] = {}
        for template_id, (label, markup) in enumerate(templates):
            self._accepted.update(
                dict.fromkeys(self._compile(label, markup), template_id)
            )
        self._vocabulary = pa.array(list(self._word_ids), pa.string())
        self._opens = self._opening_pairs()

    def matches(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, template_id, start, end) for each template's longest match at each word."""
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        starts = np.flatnonzero(self._opens[word_ids, np.roll(word_ids, -1)])
        for start, row in zip(
            starts.tolist(), ragged.row_indices_at(offsets, starts).tolist()
        ):
            for template_id, length in sorted(
                self._run(word_ids[start : offsets[row + 1]]).items()
            ):
                yield row, template_id, start, start + length

    def _run(self, word_ids: np.ndarray) -> dict[int, int]:
        """Map each template that matches a prefix of ``word_ids`` to its longest match length."""
        states, match_lengths = {0}, {}
        for length, word_id in enumerate(map(int, word_ids), 1):
            states = {
                successor
                for state in states
                for successor in self._successors[state]
                if self._entered_by[successor] in (word_id, self._ANY_WORD)
            }
            if not states:
                break
            for state in self._accepted.keys() & states:
                match_lengths[self._accepted[state]] = length
        return match_lengths

    def _compile(self, label: str, markup: str) -> set[int]:
        """Add a template's states to the automaton and return its accepting states."""
        end_states, optional_stack = {0}, []
        for token in _MARKUP.finditer(markup):
            if token[1] == "beginOptional":
                optional_stack.append(end_states)
            elif token[1] == "endOptional":
                if not optional_stack:
                    raise ValueError(
                        f"The template {label!r} closes a region that is not open."
                    )
                end_states = end_states | optional_stack.pop()
            elif token[1] == "var":
                limit_match = re.search(r'words="(\d+)"', token[2])
                tail_states = end_states
                for _ in range(
                    int(limit_match[1]) if limit_match else REPLACEABLE_WORDS
                ):
                    tail_states = self._add_state(tail_states, self._ANY_WORD)
                    end_states = end_states | tail_states
            else:
                for word in token[0].encode().translate(_NORMALISATION_TABLE).split():
                    word_id = self._word_ids.setdefault(
                        word.decode(), len(self._word_ids)
                    )
                    end_states = self._add_state(end_states, word_id)
        if optional_stack or 0 in end_states:
            raise ValueError(
                f"The template {label!r} has an open region or no mandatory word."
            )
        return end_states

    def _add_state(self, predecessors: set[int], word_id: int) -> set[int]:
        state = len(self._entered_by)
        self._entered_by.append(word_id)
        self._successors.append([])
        for predecessor in predecessors:
            self._successors[predecessor].append(state)
        return {state}

    def _opening_pairs(self) -> np.ndarray:
        """Build a lookup table of the bigrams that can start a match, to prune most positions."""

        def get_word_indexer(state: int) -> int | slice:
            word_id = self._entered_by[state]
            return slice(None) if word_id == self._ANY_WORD else word_id

        is_start_bigram = np.zeros((len(self._word_ids) + 1,) * 2, bool)
        for first in self._successors[0]:
            is_start_bigram[get_word_indexer(first)] |= first in self._accepted
            for second in self._successors[first]:
                is_start_bigram[get_word_indexer(first), get_word_indexer(second)] = (
                    True
                )
        return is_start_bigram
