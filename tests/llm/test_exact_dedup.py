"""Tests for perfect hashing and exact deduplication, within a table and against stored history."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barflow.llm import exact_dedup, jobs, jobs_sql
from barflow.llm.documents import filter_kept_documents
from barflow.llm.perfect_hash import PerfectHash
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, count_rows_by, documents


@pytest.mark.parametrize("n", [0, 1, 2, 100, 50_000])
def test_hash_is_minimal_and_perfect(n):
    digests = np.zeros((n, 4), np.uint64)
    digests[np.arange(n), np.arange(n) % 4] = np.arange(1, n + 1)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(n))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 4 * n + 64
    assert set(perfect_hash.slots(~digests)) <= set(range(-1, n))


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *["hot"] * 40, "Hot", "hot ", *map(str, range(70))]
    rows = [(doc_id, rng.choice(texts)) for doc_id in range(-50, 250)]
    rows += [
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        (249, "other"),
        *[(900, "same")] * 3,
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for group in ids_by_text.values():
        group.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, group[0], len(group), rank == 0)
            for rank, doc_id in enumerate(group)
        )

    docs = documents(spark, rows)
    report = exact_dedup.deduplicate(docs, shard_size=10)
    assert count_rows_by(report, "doc_id", "keep_id", "group_size", "kept") == expected
    deduplicated = filter_kept_documents(docs, report)
    assert deduplicated.dtypes == docs.dtypes
    expected_docs = Counter((group[0], text) for text, group in ids_by_text.items())
    assert (
        count_rows_by(deduplicated.fillna({"text": ""}), "doc_id", "text")
        == expected_docs
    )


def test_deduplicate_against_history_ignores_stale_index_entries(spark, tmp_path):
    history = documents(
        spark, [(1, "old"), (2, "old"), (3, "edited"), (4, "deleted"), (None, "x")]
    )
    exact_dedup.build_index(history).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    history = history.where("text != 'deleted'").replace("edited", "revised")

    texts = ["old", "edited", "deleted", "x", "new", "new"]
    docs = documents(spark, enumerate(texts, 10))
    report = exact_dedup.deduplicate_against(docs, history, index, shard_size=2)
    assert sorted(count_rows_by(report, "doc_id", "keep_id", "kept")) == [
        (10, 2, False),
        (11, 11, True),
        (12, 12, True),
        (13, None, False),
        (14, 15, False),
        (15, 15, True),
    ]


def test_hash_collision_does_not_drop_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda column, bits: lit("00" * 32))
    history = documents(spark, [(1, "this")])
    docs = documents(spark, [(2, "that")])
    report = exact_dedup.deduplicate_against(
        docs, history, exact_dedup.build_index(history)
    )
    assert report.select("doc_id", "keep_id", "kept").collect() == [(2, 2, True)]


def test_job_matches_reference_sql(spark, mixed_dir):
    expected = run_sql(mixed_dir, jobs_sql.EXACT_DUPLICATES_SQL)
    assert_same_rows(jobs.exact_duplicates(spark, mixed_dir), expected)
