"""Check that job results are unaffected by batching, crashes and executor loss."""

import random
from datetime import date
from functools import partial
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barflow.plans import backtests, backtests_sql, live, live_sql
from barflow.sources import store as store_module
from barflow.sources.store import Store
from barflow.sources.tables import SCHEMAS
from barflow.streaming.replay import Replay
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    create_arrow_table,
    at,
    columns,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def crash():
    """Yield a helper that runs a job and fails it just before or after its ``n``-th store commit."""
    original_add = store_module._ManifestLog.add
    crash_points = {}

    def add_or_crash(manifest_log, manifest):
        remaining_commits, after = crash_points.get(manifest_log._folder, (0, False))
        crash_points[manifest_log._folder] = (remaining_commits - 1, after)
        if remaining_commits != 1 or after:
            original_add(manifest_log, manifest)
        if remaining_commits == 1:
            raise InterruptedError("stopped by the test")

    def run_until_crash(job, output, n, *, after):
        crash_points[f"{output}/_manifests"] = (n, after)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            job(output)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store_module._ManifestLog, "add", add_or_crash)
        yield run_until_crash


def expected(data_dir, job_name):
    return run_sql(data_dir, getattr(live_sql, job_name.upper()))


@pytest.fixture(scope="class")
def shuffled_runs(start_all, spark, tmp_path_factory, crash):
    """Run each job on input split randomly into three batches, crashing during the first two."""
    rng = random.Random(3)
    tables = {
        table_name: [(rng.randrange(3), row) for row in rows]
        for table_name, rows in generate_edge_case_tables().items()
    }

    def write_batch(data_dir, batch_id):
        for table_name, rows in tables.items():
            table_dir = data_dir / f"{table_name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            batch = create_arrow_table(
                (row for n, row in rows if n == batch_id), SCHEMAS[table_name]
            )
            pq.write_table(batch, table_dir / f"{batch_id}.parquet")

    def run_job(job_name):
        data_dir = root / job_name
        output = str(root / job_name / "store")
        job = partial(getattr(live, job_name), spark, str(data_dir))
        write_batch(data_dir, 0)
        crash(job, output, 1, after=True)
        write_batch(data_dir, 1)
        crash(job, output, 1, after=False)
        write_batch(data_dir, 2)
        return job(output), Store(spark, output).progress

    root = tmp_path_factory.mktemp("shuffled")
    return start_all(run_job)


class TestOutOfOrderInput:
    @pytest.mark.parametrize(
        "name",
        [
            "stream_candle_ingest",
            "stream_tick_cleanup",
            "stream_latest_signal",
            "stream_feed_sessions",
            "stream_note_fills",
        ],
    )
    def test_result(self, shuffled_runs, odd_dir, name):
        result_df, progress = shuffled_runs[name].result()
        assert_same_rows(result_df, expected(odd_dir, name))
        assert progress["stream_batch"] == 2


@pytest.fixture(scope="class")
def recut_runs(start_all, spark, odd_dir, tmp_path_factory, crash):
    """Run each job in five batches with three crashes, then rerun it after it completes."""

    def run_job(job_name):
        job = partial(getattr(live, job_name), spark, odd_dir, n_batches=5)
        output = str(root / job_name)
        crash(job, output, 2, after=True)
        crash(job, output, 1, after=False)
        crash(job, output, 2, after=False)
        return job(output), job(output)

    root = tmp_path_factory.mktemp("recut")
    return start_all(run_job)


class TestDifferentBatchBoundaries:
    @pytest.mark.parametrize(
        "name",
        [
            "stream_hourly_bars",
            "stream_crossover_alerts",
            "stream_paper_portfolio",
            "price_store_upsert",
            "feature_store_refresh",
        ],
    )
    def test_result(self, recut_runs, odd_dir, name):
        for result_df in recut_runs[name].result():
            assert_same_rows(result_df, expected(odd_dir, name))


def test_backtest_resumes_from_first_incomplete_week(spark, odd_dir, tmp_path, crash):
    output = str(tmp_path / "store")
    job = partial(live.backtest_resume, spark, odd_dir)
    first_weeks_df = job(output, until="2024-02-26")
    assert first_weeks_df.select(F.max("week_start")).first() == (date(2024, 2, 26),)
    crash(job, output, 2, after=False)

    without_history_df = live.backtest_resume(
        spark, write_tables(tmp_path / "empty"), output
    )
    assert_same_rows(without_history_df, expected(odd_dir, "backtest_resume"))
    assert_same_rows(job(output), expected(odd_dir, "backtest_resume"))


# Index of the column that defines arrival order in each table.
ARRIVALS = {
    "price_ticks": 4,
    "kline_payloads": 2,
    "quote_payloads": 2,
    "labelled_bars": 0,
}


@pytest.fixture(scope="class")
def growing_runs(start_all, spark, tmp_path_factory):
    """Run each job on empty, partial and then full tables.

    The partial tables end mid-week, between rows with the same arrival time.
    """
    full_tables, partial_tables = {}, {}
    for table_name, arrival_idx in ARRIVALS.items():
        rows = sorted(
            {row[0]: row for row in generate_edge_case_tables()[table_name]}.values(),
            key=itemgetter(arrival_idx),
        )
        split = len(rows) * 3 // 5
        if arrival_idx:
            rows[split] = (
                *rows[split][:arrival_idx],
                rows[split - 1][arrival_idx],
                *rows[split][arrival_idx + 1 :],
            )
        full_tables[table_name], partial_tables[table_name] = (
            rows + rows[::9],
            rows[:split],
        )

    def run_job(job_name):
        (root / job_name).mkdir()
        for tables in ({}, partial_tables, full_tables):
            data_dir = write_tables(root / job_name / "data", **tables)
            result_df = getattr(live, job_name)(
                spark, data_dir, str(root / job_name / "store")
            )
        return result_df, expected(data_dir, job_name)

    root = tmp_path_factory.mktemp("growing")
    return start_all(run_job)


class TestIncrementalReruns:
    @pytest.mark.parametrize(
        "name",
        [
            "backtest_resume",
            "price_store_upsert",
            "feature_store_refresh",
            "stream_hourly_bars",
            "stream_crossover_alerts",
            "stream_paper_portfolio",
        ],
    )
    def test_result(self, growing_runs, name):
        assert_same_rows(*growing_runs[name].result())


def test_late_tick_recomputes_completed_weeks_for_affected_symbol(spark, tmp_path):
    output = str(tmp_path / "store")
    closes = random.Random(4).choices(range(1, 50), k=240)
    ticks = [
        (n, "AB"[n % 2], at(3 * n), close, at(3 * n)) for n, close in enumerate(closes)
    ]
    for rows in (ticks[:150] + ticks[151:], ticks):
        data_dir = write_tables(tmp_path / "data", price_ticks=rows)
        result_df = live.backtest_resume(spark, data_dir, output)
    assert_same_rows(result_df, expected(data_dir, "backtest_resume"))
    recomputed_weeks = collect_sorted_tuples(Store(spark, output).read("due"))
    assert recomputed_weeks == [(date(2024, 1, day), "A") for day in (15, 22, 29)]


def test_quarantines_out_of_order_bars_but_not_duplicates(spark, tmp_path):
    output = str(tmp_path / "store")
    for seqs in ([1, 3], [1, 2, 3, 4]):
        bars = [(n, "A", at(n), n, "Bullish", None) for n in seqs]
        data_dir = write_tables(tmp_path / "data", labelled_bars=bars)
        result_df = live.stream_paper_portfolio(spark, data_dir, output, n_batches=1)
    assert collect_sorted_tuples(result_df.select("n_bars", "portfolio_value")) == [
        (3, 4000)
    ]
    assert collect_sorted_tuples(
        Store(spark, output).read("out_of_order").select("seq")
    ) == [(2,)]


def test_batches_scan_only_own_rows_and_reruns_scan_only_new_files(spark, tmp_path):
    def append_and_replay(seqs):
        ticks = create_arrow_table(
            [(n, "A", at(n), 1, at(n)) for n in seqs], SCHEMAS["price_ticks"]
        )
        pq.write_table(ticks, table_dir / f"from {seqs[0]}.parquet")
        replay = Replay(store, str(tmp_path), n_batches=5)
        batches = []
        ticks_df = replay.read("price_ticks")
        replay.apply(
            ticks_df,
            "published_at",
            ["seq"],
            lambda batch_df, _: batches.append(batch_df),
        )
        scanned_dfs = [
            spark.read.parquet(*batch_df.inputFiles()) for batch_df in batches
        ]
        return ticks_df.count(), [columns(df)["seq"] for df in scanned_dfs]

    store = Store(spark)
    table_dir = tmp_path / "price_ticks.parquet"
    table_dir.mkdir()
    n_rows_read, batches = append_and_replay(range(100, 200))
    assert (n_rows_read, len(batches), sum(batches, [])) == (
        100,
        5,
        list(range(100, 200)),
    )
    assert append_and_replay([7, 150]) == (2, [[7]])


def test_chunked_series_recovers_from_loss_of_all_executors(
    spark, odd_dir, cut_above, lose_executors
):
    cut_above(100)
    result_df = backtests.crossover_backtest(spark, odd_dir)
    lose_executors()
    assert_same_rows(result_df, run_sql(odd_dir, backtests_sql.CROSSOVER_BACKTEST))
