"""Check that jobs match their DuckDB reference queries and return no rows for empty input."""

import importlib

import pytest

from barflow.operators.cutting import LONG_SERIES_ROWS
from barflow.plans.catalogue import discover_jobs
from tests.comparison import assert_same_rows, run_sql
from tests.rows import write_tables

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


def make_job_runner(spark, data_dir):
    return lambda job_name: JOBS[job_name](spark, data_dir).toArrow()


def assert_matches_sql(future, data_dir, job_name):
    expected = run_sql(data_dir, STATEMENTS[job_name])
    assert expected.num_rows > 0
    assert_same_rows(future.result(), expected)


@pytest.fixture(scope="class")
def sample_results(start_all, spark, sample_dir):
    return start_all(make_job_runner(spark, sample_dir))


@pytest.fixture(scope="class")
def odd_results(start_all, spark, odd_dir):
    session = spark.newSession()
    session.conf.set(LONG_SERIES_ROWS, "20")
    return start_all(make_job_runner(session, odd_dir))


@pytest.fixture(scope="class")
def empty_results(start_all, spark, tmp_path_factory):
    return start_all(
        make_job_runner(spark, write_tables(tmp_path_factory.mktemp("empty")))
    )


class TestSampleTables:
    @pytest.mark.parametrize("name", STATEMENTS)
    def test_result(self, sample_results, sample_dir, name):
        assert_matches_sql(sample_results[name], sample_dir, name)


class TestChunkedEdgeCaseTables:
    @pytest.mark.parametrize("name", STATEMENTS)
    def test_result(self, odd_results, odd_dir, name):
        assert_matches_sql(odd_results[name], odd_dir, name)


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_result(self, empty_results, name):
        assert empty_results[name].result().num_rows == 0
