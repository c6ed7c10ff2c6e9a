"""Removes boilerplate lines that are repeated across documents, such as menus and footers.

A first pass builds two Bloom filters, of the line hashes seen at least once and at least twice.
Only lines that match the second are shuffled, with their text, for an exact count, and only the
documents with lines to remove are shuffled to be rewritten.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    count_distinct,
    inline,
    inline_outer,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from barflow.llm import bloom, ragged
from barflow.llm.batches import make_arrow_udf
from barflow.llm.documents import WHITE_SPACE, row_key, text, text_digest
from barflow.operators.frames import evaluate_once
from barflow.operators.skew import salted_join
from barflow.session import materialize


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    keep_largest_id: bool = True,
    max_filter_words: int = bloom.MAX_WORDS,
) -> DataFrame:
    r"""Deduplicate lines across documents, and add ``n_lines`` (original count) and ``n_dropped``.

    ``text`` is split on ``\n``. Lines are normalised by trimming ASCII whitespace and lowercasing
    A-Z. A normalised line of at least ``min_length`` code points that occurs in at least
    ``min_documents`` documents is removed from all but one: the document with the largest id, or
    the smallest if ``keep_largest_id`` is false.

    No rows are dropped. A null or empty text counts as one empty line and is left unchanged. Rows
    with the same id count as one document. So do all rows with a null id, which never keep a
    duplicate line. Texts are not truncated. ``max_filter_words`` limits the size of the broadcast
    Bloom filter and does not affect the result.
    """
    candidates = materialize(_find_candidate_lines(docs, min_length, max_filter_words))
    line_stats = candidates.groupBy("line").agg(
        count_distinct(struct("doc_id")).alias("n_documents"),
        (F.max if keep_largest_id else F.min)("doc_id").alias("first_id"),
    )
    # The line text is no longer needed after counting, so use its digest as the join key.
    digest = unhex(sha2("line", 256))
    repeated = line_stats.where(col("n_documents") >= min_documents).withColumn(
        "line", digest
    )
    matches = salted_join(
        candidates.withColumn("line", digest), repeated, "line", spread_by="key"
    )
    to_drop = matches.where(~col("doc_id").eqNullSafe(col("first_id")))
    return _drop_lines(
        docs, to_drop.groupBy("key").agg(collect_set("number").alias("drop"))
    )


def _extract_line_keys(
    texts: pa.Array, min_length: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised lines that meet ``min_length``, with their row and line indices."""
    lines, bounds = ragged.from_lists(pc.split_pattern(texts, "\n"))
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE))
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    rows = ragged.row_indices_at(bounds, indices)
    return keys.take(indices), rows, (indices - bounds[rows]).astype(np.int32)


def _split_lines() -> Column:
    return split(text(), "\n")


def _find_candidate_lines(
    docs: DataFrame, min_length: int, max_filter_words: int
) -> DataFrame:
    """Return candidate duplicates as ``doc_id``, row ``key``, ``line`` key and line ``number``."""

    def hash_lines(batch: pa.RecordBatch) -> np.ndarray:
        return ragged.hash_strings(_extract_line_keys(batch[0], min_length)[0]).view(
            np.int64
        )

    n_lines = docs.select(F.sum(size(_split_lines()))).first()[0] or 0
    dup_filter = bloom.build_duplicate_filter(
        docs.select(text()), hash_lines, n_lines, max_filter_words
    )

    def find_candidates(texts: pa.Array) -> pa.Array:
        keys, rows, line_numbers = _extract_line_keys(texts, min_length)
        in_filter = dup_filter.value.may_hold(ragged.hash_strings(keys).view(np.int64))
        lines = ragged.to_structs(
            line=keys.filter(in_filter), number=line_numbers[in_filter]
        )
        return ragged.to_lists(
            lines, np.searchsorted(rows[in_filter], np.arange(len(texts) + 1))
        )

    schema = "array<struct<line: string, number: int>>"
    candidates = make_arrow_udf(docs.sparkSession, find_candidates, schema)(text())
    keyed = docs.select(
        "doc_id", row_key(text_digest()).alias("key"), candidates.alias("suspects")
    )
    # A non-outer generator would make Spark evaluate the UDF again to filter out empty arrays.
    return keyed.select("doc_id", "key", inline_outer("suspects")).dropna(subset="line")


def _drop_lines(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove the line numbers listed in ``edits.drop`` from the rows with a matching ``key``."""
    edits = materialize(edits)
    key = row_key(text_digest())
    may_change = bloom.build_bloom_predicate(edits.select("key"), key)
    with_counts = docs.withColumns(
        {"n_lines": size(_split_lines()).cast("long"), "n_dropped": lit(0).cast("long")}
    )

    keyed = with_counts.where(may_change).select(
        key.alias("key"), struct("*").alias("row")
    )
    joined = keyed.join(edits, "key", "left").select("row", "row.text", "drop")
    lines = col("lines")
    drop_indices = col("drop")
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    updated_row = (
        col("row")
        .withField(
            "text", array_join(transform(keep_indices, lambda i: lines[i]), "\n")
        )
        .withField("n_dropped", size(drop_indices).cast("long"))
    )
    row = when(drop_indices.isNull(), col("row")).otherwise(updated_row)
    rewritten = evaluate_once(joined, lines=_split_lines()).select(inline(array(row)))
    return with_counts.where(~may_change).union(rewritten)
