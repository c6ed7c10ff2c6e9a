"""Token counts per section or field, from a single tokenization of the whole document.

Tokenizing sections separately gives wrong counts because a token can span a boundary. Instead,
token character spans are range-joined to section intervals. The join merges two sorted lists within
a batch, which avoids exploding tokens into rows and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, length, lit

from barflow.llm import ragged
from barflow.llm.batches import make_arrow_udf, apply_in_slices, with_struct_fields
from barflow.llm.byte_bpe import SLICE_BYTES, Encoder, broadcast_encoder
from barflow.llm.documents import text
from barflow.operators.frames import make_struct

# Each rule picks an anchor character in a token's span. The section containing it gets the token.
ATTRIBUTION_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end - 1) // 2,
    "last": lambda start, end: end - 1,
}

_SECTION_FIELDS = "name: string, start: long, end: long"


def with_sections(
    docs: DataFrame, separator: str = r"\n+", name: str = "paragraph"
) -> DataFrame:
    """Add ``sections`` that cover each text, splitting after each match of the ``separator`` regex.

    Null or empty texts have no sections.
    """
    pattern = re.compile(separator)

    def find_sections(text: str) -> list[tuple[str, int, int]]:
        bounds = [0, *(match.end() for match in pattern.finditer(text)), len(text)]
        return [
            (name, start, end) for start, end in zip(bounds, bounds[1:]) if start < end
        ]

    def split_sections(texts: pa.Array) -> pa.Array:
        section_type = pa.struct(
            {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [find_sections(text) for text in texts.to_pylist()], pa.list_(section_type)
        )

    split_udf = make_arrow_udf(
        docs.sparkSession, split_sections, f"array<struct<{_SECTION_FIELDS}>>"
    )
    return docs.withColumn("sections", split_udf(text()))


def concat_fields_as_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the ``fields`` columns into ``text`` and add ``sections`` named after them.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    parts = [concat(value, lit(separator)) for value in values[:-1]] + values[-1:]
    sections, start = [], lit(0).cast("long")
    for name, part in zip(fields, parts):
        sections.append(make_struct(name=name, start=start, end=start + length(part)))
        start += length(part)
    return df.withColumns({"text": concat(*parts), "sections": array(*sections)})


def count_tokens(
    docs: DataFrame, ranks_file: Path | str, rule: str = "middle"
) -> DataFrame:
    """Add each document's total ``n_tokens``, and token counts for each of its ``sections``.

    A section has a ``name``, a ``start`` and an exclusive ``end`` in code points. Two fields are
    added: ``n_tokens``, the tokens attributed to it by ``rule`` (one of ``ATTRIBUTION_RULES``), and
    ``n_crossing``, the tokens that cross its boundaries. If the sections cover a text exactly once,
    their ``n_tokens`` sum to the document total.

    Sections may overlap, leave gaps or be unordered. They are clipped to the text, and have no
    tokens if that leaves them empty or a bound is null. Null texts and null section lists are
    treated as empty. Rows are processed independently, with no truncation or deduplication.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}."
        )
    encoder_bc = broadcast_encoder(docs.sparkSession, ranks_file)

    def attribute_tokens(texts: pa.Array, sections: pa.Array) -> pa.Array:
        return _count_section_tokens(encoder_bc.value, texts, sections, rule)

    schema = f"n_tokens long, sections array<struct<{_SECTION_FIELDS}, n_tokens: long, n_crossing: long>>"
    count_udf = make_arrow_udf(
        docs.sparkSession, apply_in_slices(attribute_tokens, SLICE_BYTES), schema
    )
    return with_struct_fields(docs, count_udf(text(), "sections"))


def _count_section_tokens(
    encoder: Encoder, texts: pa.Array, section_lists: pa.Array, rule: str
) -> pa.Array:
    # Positions are character offsets from the start of the batch. A token that holds only part of
    # a multi-byte character is treated as spanning that character.
    ids, token_bounds = encoder.encode(texts)
    data, text_byte_bounds = ragged.from_strings(texts)
    byte_to_char = ragged.lengths_to_bounds(ragged.utf8_start_mask(data))
    token_byte_bounds = encoder.byte_bounds(ids)
    token_starts = byte_to_char[token_byte_bounds[:-1] + 1] - 1
    token_ends = byte_to_char[token_byte_bounds[1:]]

    sections, section_bounds = ragged.from_lists(section_lists)
    start, end = (
        pc.struct_field(sections, name).cast(pa.int64()) for name in ("start", "end")
    )
    text_bounds = byte_to_char[text_byte_bounds]
    row_indices = ragged.value_row_indices(section_bounds)
    text_start = text_bounds[row_indices]
    text_end = text_bounds[row_indices + 1]
    low = text_start + np.clip(
        start.fill_null(len(data)).to_numpy(), 0, text_end - text_start
    )
    high = text_start + np.clip(
        end.fill_null(0).to_numpy(), low - text_start, text_end - text_start
    )

    anchors = ATTRIBUTION_RULES[rule](token_starts, token_ends)
    n_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
        token_ends, low, "right"
    )
    n_contained = np.searchsorted(token_ends, high, "right") - np.searchsorted(
        token_starts, low
    )
    section_counts = ragged.to_structs(
        name=pc.struct_field(sections, "name"),
        start=start,
        end=end,
        n_tokens=np.searchsorted(anchors, high) - np.searchsorted(anchors, low),
        n_crossing=np.where(low < high, n_overlapping - np.maximum(n_contained, 0), 0),
    )
    return ragged.to_structs(
        n_tokens=np.diff(token_bounds),
        sections=ragged.to_lists(section_counts, section_bounds),
    )
