"""Tests for byte-level BPE and token attribution, checked against the split regex and tiktoken."""

import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barflow.llm import byte_bpe, jobs, ragged, token_counts
from barflow.llm.pretokenise import Pretokeniser
from barflow.llm.vocabulary import TokenCache, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_path(jobs.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = byte_bpe.read_ranks(ranks_file)
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokeniser():
    return Pretokeniser()


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.text("''  \n\tstrevmldS1٣é! 😀", max_size=20), max_size=5))
def test_pretokeniser_matches_split_regex(pretokeniser, texts):
    pieces, bounds = pretokeniser.split(pa.array(texts, pa.string()))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    actual = [pieces[start:end] for start, end in zip(bounds, bounds[1:])]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_code_point_classification_matches_tiktoken(pretokeniser):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, char_class in [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]:
        class_encoding = tiktoken.Encoding(
            char_class, pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        _, bounds = pretokeniser.split(pa.array([prefix + char for char in chars]))
        matched_chars = "".join(chars[i] for i in np.flatnonzero(np.diff(bounds) == 1))
        assert set(matched_chars) == set(
            class_encoding.decode(class_encoding.encode_ordinary("".join(chars)))
        )


def test_long_piece_merges_match_tiktoken(ranks_file, library):
    texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "=-" * 3_000,
        "1234567890" * 500,
        "今" * 2_000,
    ]
    ids, bounds = byte_bpe.Encoder(byte_bpe.read_ranks(ranks_file)).encode(
        pa.array(texts)
    )
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [library.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize(("n_entries", "n_asked_again"), [(1, 6), (1 << 16, 3)])
def test_cache_reencodes_only_pieces_that_do_not_fit(n_entries, n_asked_again):
    def encode(pieces):
        miss_counts.append(len(pieces))
        return ragged.from_strings(pc.replace_substring(pieces, "-", ""))

    miss_counts = []
    cache = TokenCache(encode, n_entries)
    pieces = [b"a", b"a\0", b"a", b"-" * 22 + b"b", b"-" * 23 + b"c", b"-" * 23 + b"d"]
    pieces += [b"e" * 9, b"f" * 10]
    for _ in range(2):
        ids, bounds = cache.encode(pa.array(pieces), np.array([0, 3, 3, 8]))
        assert bytes(ids.tolist()) == b"".join(pieces).replace(b"-", b"")
        assert bounds.tolist() == [0, 4, 4, 26]
    assert miss_counts == [7, n_asked_again]


def test_job_matches_tiktoken_and_round_trips(spark, mixed_dir, mixed_texts, library):
    def build_expected_row(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return [
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ]

    actual = [
        list(row.values())[1:]
        for row in collect_sorted_by_id(jobs.token_round_trip(spark, mixed_dir))
    ]
    assert actual == [build_expected_row(text or "") for text in mixed_texts]


def test_offsets_match_token_byte_boundaries(spark, ranks_file, library):
    for row in collect_sorted_by_id(
        byte_bpe.encode(create_documents_df(spark, EDGE_CASE_TEXTS), ranks_file)
    ):
        text_bytes, offsets = (row["text"] or "").encode(), row["token_offsets"]
        token_bytes = [
            text_bytes[start:end]
            for start, end in zip(offsets, [*offsets[1:], len(text_bytes)])
        ]
        assert token_bytes == library.decode_tokens_bytes(row["token_ids"])
        assert row["key"] == "own"


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(spark, ranks_file):
    rows = [(0, None), (1, []), (2, [64, None, -1, 10**6])]
    ids = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = [
        row["decoded"].decode()
        for row in collect_sorted_by_id(byte_bpe.decode(ids, ranks_file))
    ]
    assert decoded == ["", "", "a���"]
    # The text is intentionally invalid UTF-8.
    invalid_docs = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    round_trip = byte_bpe.decode(byte_bpe.encode(invalid_docs, ranks_file), ranks_file)
    assert round_trip.select("decoded").first()[0].decode() == "a�"


def get_token_spans(encoding, text):
    byte_to_char_index = [i for i, char in enumerate(text) for _ in char.encode()]
    offsets = np.cumsum(
        [0, *map(len, encoding.decode_tokens_bytes(encoding.encode_ordinary(text)))]
    )
    return [
        range(byte_to_char_index[a], byte_to_char_index[b - 1] + 1)
        for a, b in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_tokens_are_attributed_to_sections_by_rule(spark, ranks_file, library, rule):
    endpoints = [None, -3, 0, 1, 2, 4, 5, 9, 11, 12, 14, 10**12]
    intervals = [(start, end) for start in endpoints for end in endpoints]
    rows = [
        (doc_id, text, [("s", *pair) for pair in intervals])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "doc_id long, text string, sections array<struct<name:string, start:long, end:long>>"
    docs = spark.createDataFrame([*rows, (98, "x", None), (99, "x", [None])], schema)
    *results, no_sections_row, null_section_row = collect_sorted_by_id(
        token_counts.count_tokens(docs, ranks_file, rule)
    )
    assert (no_sections_row["n_tokens"], no_sections_row["sections"]) == (1, [])
    assert null_section_row["sections"][0]["n_tokens"] == 0

    for row in results:
        spans = get_token_spans(library, row["text"] or "")
        assert row["n_tokens"] == len(spans)
        for section, pair in zip(row["sections"], intervals, strict=True):
            in_section = [
                [None not in pair and pair[0] <= i < pair[1] for i in span]
                for span in spans
            ]
            anchor_indices = [
                {"first": 0, "middle": (len(s) - 1) // 2, "last": -1}[rule]
                for s in spans
            ]
            assert section["n_tokens"] == sum(
                flags[i] for flags, i in zip(in_section, anchor_indices)
            )
            assert section["n_crossing"] == sum(
                any(flags) and not all(flags) for flags in in_section
            )


def test_token_spanning_two_fields_is_counted_once(spark, ranks_file):
    df = spark.createDataFrame([("he", None, "llo")], "a string, b string, c string")
    concatenated = token_counts.concat_fields_as_sections(
        df, ["a", "b", "c"], separator=""
    )
    result = token_counts.count_tokens(concatenated, ranks_file).first()
    assert (result.text, result.n_tokens) == ("hello", 1)
    assert result.sections == [("a", 0, 2, 0, 1), ("b", 2, 2, 0, 0), ("c", 2, 5, 1, 1)]
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_tokens(concatenated, ranks_file, "nearest")


def test_paragraph_counts_sum_to_document_total(spark, mixed_dir, mixed_texts, library):
    results = collect_sorted_by_id(jobs.paragraph_token_counts(spark, mixed_dir))
    for row, text in zip(results, [text or "" for text in mixed_texts], strict=True):
        assert (
            "".join(
                text[section["start"] : section["end"]] for section in row["sections"]
            )
            == text
        )
        section_total = sum(section["n_tokens"] for section in row["sections"])
        assert section_total == row["n_tokens"] == len(library.encode_ordinary(text))
