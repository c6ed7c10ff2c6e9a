"""Test the jobs and the pipeline on empty tables, and the jobs on edge-case tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barflow.llm import jobs
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, write_corpus

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicates,
        jobs.paragraph_token_counts,
        jobs.token_round_trip,
        jobs.toxicity_scores,
        jobs.quality_verdicts,
        jobs.packed_pieces,
        jobs.repeated_lines,
        jobs.license_findings,
        jobs.personal_data,
        jobs.exact_duplicates,
    )
}
NULLABLE = {
    "doc_id",
    "class_id",
    "keep_id",
    "first_word",
    "last_word",
    "severity",
    "cutoff",
}
EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None),
    (1, "a second text", "en", "web", -1),
] * 2 + [
    (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]


@pytest.fixture(scope="class")
def empty_results(start_all, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("no_documents"), [])
    return start_all(
        lambda name: JOBS.get(name, corpus_pipeline.run)(spark, data_dir).toArrow()
    )


@pytest.fixture(scope="class")
def unruly_results(start_all, spark, tmp_path_factory):
    labels = [
        (None, 1, 1),
        (1, None, None),
        (7, 1, 0),
        (7, 0, 1),
        (8, 1, 1),
        (9, 0, 0),
        (99, 1, 1),
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("unruly"), EDGE_CASE_DOCUMENTS, labels * 2
    )
    table = pq.read_table(f"{data_dir}/documents.parquet")
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(0.5, len(table)))
    pq.write_table(table, f"{data_dir}/documents.parquet")
    return start_all(lambda name: JOBS[name](spark, data_dir).toArrow())


class TestEmptyTables:
    @pytest.mark.parametrize("name", ["pipeline", *JOBS])
    def test_returns_no_rows(self, empty_results, name):
        assert empty_results[name].result().num_rows == 0


class TestEdgeCaseTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_returns_one_row_per_input_row(self, unruly_results, name):
        result = unruly_results[name].result()
        assert Counter(result["doc_id"].to_pylist()) == Counter(
            row[0] for row in EDGE_CASE_DOCUMENTS
        )
        assert {
            column for column in result.column_names if result[column].null_count
        } <= NULLABLE
