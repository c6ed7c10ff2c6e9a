"""Test tick deduplication, ordering and resampling into bars."""

import pytest

from barflow.operators import bars
from tests.rows import START, at, create_df, collect_sorted_tuples


def test_close_breaks_timestamp_ties_when_seq_is_missing(spark):
    rows = [("A", START, 2), ("A", START, 1), ("A", START, 2), ("A", at(1), 3)]
    ticks_df = create_df(spark, rows, "symbol string, ts timestamp_ntz, close double")
    for series in (bars.price_series(ticks_df), bars.priced_bars(ticks_df)):
        assert collect_sorted_tuples(series.select("close")) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(bars.get_latest_bars(ticks_df, 2)) == [
        ("A", START, 2, 2),
        ("A", at(1), 3, 1),
    ]
    assert collect_sorted_tuples(bars.interval_closes(ticks_df)) == [
        ("A", START, 2, 2),
        ("A", at(1), 3, 1),
    ]
    assert bars.summarise_series(ticks_df).first().n_bars == 3


def test_deduplicates_heavily_repeated_latest_tick(spark):
    ticks_df = spark.range(500_000).selectExpr(
        "'A' AS symbol",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "least(id, 9) AS seq",
        "1D AS close",
    )
    assert collect_sorted_tuples(
        bars.get_latest_bars(ticks_df, 3).select("recency", "seq")
    ) == [(1, 9), (2, 8), (3, 7)]


@pytest.mark.parametrize("busy_above", [2, 100])
def test_resample_closes_handles_non_nested_intervals_duplicates_and_nulls(
    spark, cut_above, busy_above
):
    rows = [
        ("A", at(5), 1, 1),
        ("A", at(6), 3, 2),
        ("A", at(6), 2, 3),
        ("A", at(7), 4, 4),
        ("A", at(8), 5, float("nan")),
        ("A", at(31), 6, 5),
        ("A", None, 7, 6),
        ("B", None, 8, 7),
        ("B", None, 9, 8),
        (None, at(0), 10, 9),
    ]
    ticks_df = create_df(
        spark, rows * 2, "symbol string, ts timestamp_ntz, seq long, close double"
    )
    cut_above(busy_above)
    assert collect_sorted_tuples(bars.resample_closes(ticks_df, [420, 300, 420])) == [
        ("A", 300, at(5), 4),
        ("A", 300, at(29), 5),
        ("A", 300, None, 6),
        ("A", 420, at(0), 2),
        ("A", 420, at(7), 4),
        ("A", 420, at(31), 5),
        ("A", 420, None, 6),
        ("B", 300, None, 8),
        ("B", 420, None, 8),
        (None, 300, at(0), 9),
        (None, 420, at(0), 9),
    ]
