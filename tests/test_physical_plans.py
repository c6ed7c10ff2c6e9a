"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from barflow.operators.bars import resample_closes
from barflow.plans import (
    backtests,
    evaluation,
    features,
    ingest,
    market,
    series,
    signals,
)
from barflow.plans.backtests_sql import TUNED_BACKTEST_REPORT
from barflow.plans.features_sql import TIME_WINDOW_FEATURES
from barflow.sources.store import Store
from barflow.sources.tables import read_ticks
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        features.rolling_features,
        features.time_window_features,
        features.features_as_known,
        signals.signal_events,
        backtests.directional_accuracy,
        backtests.crossover_backtest,
        backtests.equity_tail,
        backtests.note_driven_backtest,
        backtests.strategy_comparison,
        evaluation.round_trip_trades,
        evaluation.signal_forward_returns,
        series.chart_downsample,
    ],
)
def test_short_series_use_one_shuffle_and_no_python_udfs_or_joins(
    spark, tiny_dir, plan_of, job
):
    plan = plan_of(job(spark, tiny_dir))
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"]
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_long_series_are_windowed_by_chunk_without_per_step_shuffles(
    spark, tiny_dir, plan_of, cut_above
):
    cut_above(400)
    plan = plan_of(backtests.crossover_backtest(spark, tiny_dir))
    long_series_plan = plan[plan.index("FileScan") :]
    windows = [line for line in long_series_plan.splitlines() if "Window [" in line]
    assert windows and all("_piece" in window for window in windows)
    assert long_series_plan.count("ENSURE_REQUIREMENTS") == 1


def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, cut_above, rows_per_task
):
    ticks = [
        (n, f"S{n % 800}" if n % 2 else "HOT", at(n), 1 + n % 7, at(n))
        for n in range(8000)
    ]
    data_dir = write_tables(tmp_path, price_ticks=ticks)
    cut_above(1000)
    rows_per_task(125)
    result_df = features.time_window_features(spark, data_dir)
    partition_ids = result_df.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() < 500
    assert_same_rows(result_df, run_sql(data_dir, TIME_WINDOW_FEATURES))


def test_repartitioned_series_are_shuffled_only_once(
    spark, tiny_dir, plan_of, cut_above, rows_per_task
):
    expected_df = backtests.crossover_backtest(spark, tiny_dir)
    cut_above(400)
    rows_per_task(300)
    result_df = backtests.crossover_backtest(spark, tiny_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning.*, ([A-Z_]+),", plan_of(result_df)
    )
    # One shuffle each for the short series, the chunks, and the few overlap rows each chunk needs.
    assert shuffles == ["REPARTITION_BY_NUM"] * 3
    assert_same_rows(result_df, expected_df)


def test_ticks_are_sorted_once_for_all_intervals(spark, tiny_dir, plan_of):
    plan = plan_of(resample_closes(read_ticks(spark, tiny_dir), [15, 60, 240]))
    assert re.findall("Generate|Sort|Exchange", plan) == [
        "Generate",
        "Sort",
        "Exchange",
    ]


def test_skewed_symbol_ticks_are_reduced_before_shuffle(
    spark, tiny_dir, plan_of, cut_above
):
    cut_above(400)
    plan = plan_of(resample_closes(read_ticks(spark, tiny_dir), [15, 60, 240]))
    assert re.findall("Exchange|Partial", plan) == ["Exchange", "Exchange", "Partial"]


def test_tuning_parallelism_scales_with_input_size(
    spark, tmp_path, cut_above, rows_per_task
):
    ticks = [
        (n, f"S{n % 800}" if n % 5 else "HOT", at(n / 400), n, at(0))
        for n in range(4000)
    ]
    configs = [(1, "crossover", 1, 2, None, 10), (2, "crossover", 2, 3, None, 10)]
    data_dir = write_tables(
        tmp_path / "data", price_ticks=ticks, strategy_configs=configs
    )
    cut_above(100)
    rows_per_task(300)
    report_df = backtests.tuned_backtest_report(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df, run_sql(data_dir, TUNED_BACKTEST_REPORT))
    # Each task writes one file.
    for df in (report_df, Store(spark, str(tmp_path)).read("choices")):
        assert len(df.inputFiles()) > 25


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    events_df = signals.signal_events(spark, tiny_dir).where(col("symbol") == "A")
    plan = plan_of(events_df, "formatted")
    assert "EqualTo(symbol,A)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,ts:timestamp_ntz,close:double>"
        in plan
    )


@pytest.mark.parametrize("job", [series.recent_history, market.daily_top_movers])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, tiny_dir, plan_of, job
):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, tiny_dir)))


def test_recent_history_shuffles_once_after_partial_limit(spark, tiny_dir, plan_of):
    plan_nodes = re.findall(
        "Exchange|Partial", plan_of(series.recent_history(spark, tiny_dir))
    )
    assert plan_nodes == ["Exchange", "Partial"]


def test_scoring_chunked_series_has_bounded_job_count(spark, tiny_dir, cut_above):
    cut_above(400)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "scoring")
    try:
        backtests.directional_accuracy(spark, tiny_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("scoring")) <= 14


def test_unused_tick_count_adds_no_shuffle_to_hourly_bars(spark, tiny_dir, plan_of):
    assert plan_of(evaluation.strategy_risk(spark, tiny_dir)).count("Exchange") == 2


def test_candles_are_parsed_once_and_raw_payloads_are_not_shuffled(
    spark, tiny_dir, plan_of
):
    plan = plan_of(ingest.candle_gaps(spark, tiny_dir), "formatted")
    assert plan.count("ArrayType(ArrayType(ArrayType(StringType") == 1
    assert not re.search(r"Exchange\nInput .*body", plan)
