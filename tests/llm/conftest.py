"""Fixtures for the text operators."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, read_rows, write_corpus


@pytest.fixture(scope="session")
def mixed_texts(tiny_dir) -> list[str | None]:
    """Return the sample texts, the edge-case texts and one text longer than a batch."""
    long_text = (
        " ".join(generate_words(random.Random(0), 2_000) * 100)
        + " Under the MIT license. a@b.co"
    )
    return [*(row["text"] for row in read_rows(tiny_dir)), *EDGE_CASE_TEXTS, long_text]


@pytest.fixture(scope="session")
def mixed_dir(mixed_texts, tmp_path_factory) -> str:
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(mixed_texts)]
    return write_corpus(tmp_path_factory.mktemp("mixed"), rows)
