"""Test sequence packing against the tokenizers library, brute-force subset sums and the lower bound."""

import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import jobs, packing
from barflow.llm.vocabulary import resolve_vocabulary_path
from barflow.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import count_rows_by, documents, generate_words
from tests.rows import create_df


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_vocabulary_path(jobs.WORD_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_file):
    return WordTokenizer(tokenizer_file)


def fills(packed_df, capacity):
    """Return each sequence's token count, asserting that it has no gaps and fits ``capacity``."""
    sequence_lengths = defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.text("..,,''  \n\x0b\x1cßÉµ×sStΣİé́ 1!<|", max_size=20), max_size=5))
def test_word_tokenizer_matches_reference_token_ids(word_tokenizer, encode, texts):
    ids, offsets = word_tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="surrounds a word"):
        WordTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_minimizes_slack_given_its_longest_item(lengths):
    remaining = sorted(lengths)
    for bin_items in packing.minimum_slack_bins(lengths, 30):
        assert bin_items[0] == remaining.pop()
        subsets = (
            s
            for n in range(len(remaining) + 1)
            for s in itertools.combinations(remaining, n)
        )
        assert sum(bin_items[1:]) == max(
            sum(s) for s in subsets if sum(s) <= 30 - bin_items[0]
        )
        for length in bin_items[1:]:
            remaining.remove(length)
    assert remaining == []


def test_minimum_slack_uses_fewer_bins_than_best_fit():
    assert list(packing.minimum_slack_bins([5, 4, 4, 3, 2, 2], 10)) == [
        [5, 2, 3],
        [4, 2, 4],
    ]


def test_job_packs_all_chunks_with_near_optimal_sequence_count(
    spark, mixed_dir, mixed_texts, encode
):
    expected = Counter()
    for doc_id, text in enumerate(mixed_texts):
        ids = np.array([*encode(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected[
                doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())
            ] += 1
    packed_df = jobs.packed_pieces(spark, mixed_dir)
    assert (
        count_rows_by(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = fills(packed_df, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_sequences_preserve_tokens_of_duplicate_and_null_id_rows(
    spark, tokenizer_file, encode
):
    rng = random.Random(1)
    rows = [(n, " ".join(generate_words(rng, n))) for n in range(40)] + [
        (None, None),
        (7, "again"),
    ] * 30
    docs_df = documents(spark, rows)
    n_shards = packing.estimate_shard_count(docs_df, shard_pieces=30)
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, tokenizer_file, 32), n_shards, 32
    )
    assert n_shards > 1 and len(fills(packed_df, 32)) > n_shards

    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(sequence.tokens, "<u4"), sequence.offsets[1:])
        actual.update(tuple(chunk.tolist()) for chunk in chunks)
    encoded = [(*encode(text), 0) for _, text in rows]
    assert actual == Counter(
        ids[i : i + 32] for ids in encoded for i in range(0, len(ids), 32)
    )


def test_chunks_with_invalid_length_get_null_offset(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([None, 0, 9, 8])]
    packed_df = packing.pack(
        create_df(spark, rows, "doc_id long, piece int, length long"), 1, capacity=8
    )
    assert set(count_rows_by(packed_df, "doc_id", "offset")) == {
        (0, None),
        (1, None),
        (2, None),
        (3, 0),
    }
