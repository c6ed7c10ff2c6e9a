"""Tests for Bloom filters and cross-document line deduplication, checked against exact counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from barflow.llm import bloom, jobs, jobs_sql
from barflow.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, count_rows_by, documents, generate_words


def test_duplicate_filter_contains_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 300_000)
    duplicate_hashes = hashes[:2_000]
    unique_hashes = hashes[2_000:]
    stream = np.random.default_rng(1).permutation(
        [*hashes, *duplicate_hashes, *[duplicate_hashes[0]] * 5_000]
    )
    df = spark.createDataFrame(pa.table({"hash": stream})).repartition(5)
    duplicate_filter = bloom.build_duplicate_filter(
        df, lambda batch: batch[0].to_numpy(), len(stream)
    ).value
    assert duplicate_filter.may_hold(duplicate_hashes).all()
    assert duplicate_filter.may_hold(unique_hashes).mean() < 0.002


def test_join_filter_matches_all_keys_with_few_false_positives(spark):
    keys = spark.range(0, 100_000, 50)
    ids = spark.range(100_000)
    matched_ids = {
        row.id
        for row in ids.where(bloom.build_bloom_predicate(keys, col("id"))).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 50)) and len(matched_ids) < 2_100


def test_saturated_join_filter_skips_probes_and_extra_scan(spark, capsys):
    ids = spark.range(1_000)
    may_match = bloom.build_bloom_predicate(spark.range(100), col("id"), max_words=4)
    both_branches = ids.where(may_match).union(ids.where(~may_match))
    both_branches.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("Range") == 1
    assert ids.where(may_match).count() == 1_000


def brute_force(rows, select_keep_id):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        k: select_keep_id(ids - {None})
        for k, ids in ids_by_line.items()
        if len(k) > 19 and len(ids) > 2
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "own"


@pytest.mark.parametrize(("first", "filter_words"), [(max, bloom.MAX_WORDS), (min, 1)])
def test_duplicate_lines_are_kept_only_in_top_ranked_document(
    spark, first, filter_words
):
    rng = random.Random(2)
    line_pool = [" ".join(generate_words(rng, 6)) for _ in range(150)]
    edge_cases = ["é" * 19, "é" * 20, "É" * 20, "x" * 19 + " ", " " + line_pool[0], ""]

    def generate_line():
        line = rng.choice(rng.choice([line_pool, line_pool[:1], edge_cases]))
        return rng.choice([line, line.title(), f"\t {line}\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        *[(199, texts[199])] * 3,
        (5, texts[6]),
        (None, texts[7]),
    ]
    rows += [(300, "in one document only, thrice\n" * 3), (None, texts[8])]
    deduplicated = remove_repeated_lines(
        documents(spark, rows),
        keep_largest_id=first is max,
        max_filter_words=filter_words,
    )
    actual = count_rows_by(
        deduplicated, "doc_id", "text", "n_lines", "n_dropped", "drop"
    )
    assert actual == Counter(brute_force(rows, first))


def test_job_matches_reference_sql(spark, mixed_dir):
    expected = run_sql(mixed_dir, jobs_sql.REPEATED_LINES_SQL)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(jobs.repeated_lines(spark, mixed_dir), expected)
