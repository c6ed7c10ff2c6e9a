"""Detects and redacts PII by anchor expansion, without a shuffle.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, digits, URL schemes and
keywords. The parsers in ``pii_parsers`` run only at these anchors, so plain prose is scanned once.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from barflow.llm.batches import make_arrow_udf
from barflow.llm.documents import text
from barflow.llm.pii_parsers import KINDS

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    """A PII match of one ``kind``. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column with each text's ``Span``s, sorted by start and then ``KINDS`` order.

    Spans of the same kind never overlap, but spans of different kinds may. A null or empty text has
    no spans. Every row, including duplicates, is scanned independently and without truncation.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in scan(texts)], pa.list_(_SPAN_TYPE))

    schema = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "pii", make_arrow_udf(docs.sparkSession, find_spans, schema)(text())
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace the spans :func:`find_pii` detects in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Null texts and texts
    without PII are left unchanged. All rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(text, spans) if spans else None for text, spans in scan(texts)
        ]
        return pa.array(redacted, pa.string())

    redacted_text = make_arrow_udf(docs.sparkSession, redact_batch, "string")(text())
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def scan(texts: pa.Array) -> list[tuple[str, list[Span]]]:
    """Scan a batch for PII and return a ``(text, spans)`` pair for each text."""
    automaton = ahocorasick.Automaton()
    for rank, (kind, (parse, anchors)) in enumerate(KINDS.items()):
        for anchor in anchors:
            automaton.add_word(anchor, (rank, kind, parse, len(anchor)))
    automaton.make_automaton()
    pairs = zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
    return [
        (text, _expand_anchors(automaton, text, lower_text))
        for text, lower_text in pairs
    ]


def _expand_anchors(
    automaton: ahocorasick.Automaton, text: str, lower_text: str
) -> list[Span]:
    matches, prev_ends = [], [0] * len(KINDS)
    for last, (rank, kind, parse, length) in automaton.iter(lower_text):
        start = last + 1 - length
        if start >= prev_ends[rank] and (
            candidate := parse(text, start, last + 1, prev_ends[rank])
        ):
            prev_ends[rank] = candidate.end
            if candidate.valid:
                matches.append(
                    (candidate.start, rank, Span(kind, candidate.start, candidate.end))
                )
    return [span for _, _, span in sorted(matches)]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
