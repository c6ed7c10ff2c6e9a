"""Feature and signal tests on small series with hand-computed expected values."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, struct
from pytest import approx

from barflow.functions import sentiment
from barflow.operators import bars, features, signals
from barflow.operators.backtests import build_sentiment_snapshot
from tests.rows import (
    at,
    columns,
    create_df,
    create_hourly_ticks,
    collect_sorted_tuples,
)


def create_price_series(spark, closes, **string_columns):
    return bars.price_series(create_hourly_ticks(spark, closes, **string_columns))


def test_rolling_features(spark):
    feature_series = features.compute_rolling_features(
        create_price_series(spark, [10, 11, 12, 13, 14, 12, 12])
    )
    result = columns(feature_series)
    assert result["seq"] == [4, 5, 6]
    assert result["returns"] == approx([1 / 13, -1 / 7, 0])
    assert result["rolling_mean"] == approx([12, 12.4, 12.6])
    assert result["rolling_std"] == approx(
        [math.sqrt(2.5), math.sqrt(1.3), math.sqrt(0.8)]
    )
    assert columns(features.get_latest_features(feature_series))["seq"] == [6]


@pytest.mark.parametrize(
    ("closes", "window", "kept"),
    [
        ([1, 2, 3, 4], 5, []),
        ([1, 2, 3], 1, []),
        ([1, 2, 3], 2, [1, 2]),
        ([1, 2, 3, 4, 5, None, 7, 8, 9, 10, 11, 12], 5, [4, 10, 11]),
        ([1, 2, math.nan, 4, 5, math.inf, 7], 2, [1, 4]),
        ([1, 1, 1, 1, 0, 2, 3], 5, [4, 6]),
    ],
)
def test_drops_bars_with_incomplete_features(spark, closes, window, kept):
    assert (
        columns(
            features.compute_rolling_features(
                create_price_series(spark, closes), window
            )
        )["seq"]
        == kept
    )


def test_constant_series_has_zero_std_and_no_signals(spark):
    constant_series = create_price_series(spark, [0.1] * 30)
    assert set(
        columns(features.compute_rolling_features(constant_series))["rolling_std"]
    ) == {0}
    assert set(columns(signals.with_crossover_signals(constant_series))["signal"]) == {
        None
    }
    assert set(
        columns(signals.with_ema_crossover_signals(constant_series))["signal"]
    ) == {None}


def test_time_window_keeps_precision_after_outlier_expires(spark):
    series = create_price_series(spark, [1e12, 0.1, 0.1, 0.1, 0.1 + 1e-9])
    result = columns(features.with_time_window_features(series, timedelta(hours=3)))
    assert result["n_bars"] == [1, 2, 3, 3, 3]
    assert result["rolling_std"][0] is None
    assert result["rolling_std"][3] == 0
    assert result["rolling_std"][4] == approx(1e-9 / math.sqrt(3), rel=1e-6, abs=0)


def test_crossover_signals_after_warm_up_and_after_tie(spark):
    series = create_price_series(spark, [10, 10, 13, 10, 16, 12, 8, 9, 15])
    result = columns(signals.with_crossover_signals(series, short=2, long=3))
    assert result["short_ma"] == [None, 10, 11.5, 11.5, 13, 14, 10, 8.5, 12]
    assert result["regime"] == [0, 0, 1, 1, 0, 1, -1, -1, 1]
    assert result["signal"] == [
        None,
        None,
        "buy",
        None,
        None,
        "buy",
        "sell",
        None,
        "buy",
    ]


def test_moving_averages_support_any_window_length(spark, both_layouts):
    closes = [None if n == 40 else math.sin(n) + 2 for n in range(200)]
    lengths = {f"mean_{n}": n for n in (1, 2, 5, 6, 24, 25, 26, 130, 159, 10_000)}
    steps = features.moving_average_steps(**lengths)
    result = columns(create_price_series(spark, closes).look_back(9_999, *steps))
    assert list(result)[4:] == list(lengths)
    for name, n in lengths.items():
        windows = (
            closes[end - n : end] if end >= n else [None] for end in range(1, 201)
        )
        assert result[name] == [
            None if None in w else approx(sum(w) / n) for w in windows
        ]


def test_warm_up_periods_accumulate_across_operators(spark):
    rising_series = create_price_series(spark, range(1, 31))
    for series, first_signal_seq in [
        (rising_series, 19),
        (features.compute_rolling_features(rising_series), 23),
    ]:
        events_df = signals.signal_events(signals.with_crossover_signals(series))
        assert collect_sorted_tuples(events_df.select("seq", "signal")) == [
            (first_signal_seq, "buy")
        ]


def test_point_in_time_features_never_look_ahead(spark):
    feature_series = features.compute_rolling_features(
        create_price_series(spark, range(1, 9))
    )
    lagged_df = features.with_point_in_time_features(feature_series, delay=2).select(
        "seq", "known.feature_seq"
    )
    assert collect_sorted_tuples(lagged_df) == [(4, None), (5, None), (6, 4), (7, 5)]
    with pytest.raises(ValueError, match="future"):
        features.with_point_in_time_features(feature_series, delay=-1)


def test_labels_and_free_text_use_different_action_rules(spark):
    expected = {
        "Slightly Bullish": ("BUY", "HOLD"),
        "Strongly Bearish": ("SELL", "HOLD"),
        "bullish": ("HOLD", "HOLD"),
        "Bearish then Bullish": ("BUY", "HOLD"),
        "Sell now, BUY later": ("HOLD", "BUY"),
        "bestseller": ("HOLD", "SELL"),
        "ſell or ＢＵＹ": ("HOLD", "HOLD"),
        None: ("HOLD", "HOLD"),
    }
    text_col = col("text")
    texts_df = create_df(spark, [(value,) for value in expected], "text string")
    actions_df = texts_df.select(
        text_col,
        struct(sentiment.label_to_action(text_col), sentiment.text_to_action(text_col)),
    )
    assert dict(actions_df.collect()) == expected


def test_snapshot_defaults_to_first_label_without_label_column(spark):
    series = create_price_series(
        spark, range(1, 7), mood=["Neutral"] * 5 + ["Slightly Bearish"]
    )
    assert columns(build_sentiment_snapshot(series))["summary"] == [
        "📊 Simulated Sentiment: Strongly Bullish\n→ Suggested action: BUY"
    ]
    assert columns(build_sentiment_snapshot(series, "mood"))["action"] == ["SELL"]


def test_periodic_schedule_accepts_custom_labels(spark):
    scheduled = signals.with_periodic_schedule(
        create_price_series(spark, [1] * 3), ["Bearish", "Bullish"]
    )
    assert columns(scheduled)["action"] == ["SELL", "BUY", "SELL"]


def test_interval_closes_and_gap_filling_without_seq(spark):
    rows = [
        ("A", at(10 / 60), 1),
        ("A", at(50 / 60), 2),
        ("A", at(0.9), -1),
        ("A", at(2), 3),
    ]
    ticks_df = create_df(spark, rows, "symbol string, ts timestamp_ntz, close double")
    closes_df = bars.interval_closes(ticks_df)
    assert collect_sorted_tuples(closes_df) == [("A", at(0), 2, 2), ("A", at(2), 3, 1)]
    assert collect_sorted_tuples(
        bars.forward_fill_gaps(closes_df).select("close", "age")
    ) == [(2, 0), (2, 1), (3, 0)]


def test_latest_bars_filters_by_symbol(spark):
    ticks_df = create_hourly_ticks(spark, [1, 2, 3]).union(
        create_hourly_ticks(spark, [4, 5, 6], symbol="B")
    )
    latest_df = bars.get_latest_bars(ticks_df.union(ticks_df), 2, symbols=["B"])
    assert collect_sorted_tuples(latest_df.select("recency", "close")) == [
        (1, 6),
        (2, 5),
    ]


def test_latest_bars_above_window_group_limit_threshold(spark, both_layouts):
    ticks_df = create_hourly_ticks(spark, range(1100))
    latest = columns(bars.get_latest_bars(ticks_df.union(ticks_df), 1001), "recency")
    assert latest["recency"] == list(range(1, 1002))
    assert latest["seq"] == list(range(1099, 98, -1))


@pytest.mark.parametrize(
    "arrange", [bars.price_series, bars.priced_bars, bars.interval_closes]
)
def test_rejects_input_without_close_column(spark, arrange):
    with pytest.raises(ValueError, match="'close'"):
        arrange(create_hourly_ticks(spark, [1]).drop("close"))
