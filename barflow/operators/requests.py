"""Batch processing of run requests, each with its own source, symbol, time and bar limit.

Replaying each request's bars would cost O(requests * bars) for a frequently requested symbol. Since
the schedule repeats every five bars, a series has only five distinct equity curves, one per
starting phase. These are precomputed, and each request takes the ratio of the values at its last
and first bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    get,
    lit,
    log,
    pmod,
    struct,
    when,
)

from barflow.functions.sentiment import LABELS, label_to_action, scheduled_label
from barflow.functions.words import lowercase_ascii
from barflow.operators import features, running
from barflow.operators.asof import asof_join
from barflow.operators.portfolio import INITIAL_CASH
from barflow.operators.series import Series
from barflow.session import materialize
from barflow.sources.payloads import DECODERS, DEFAULT_SOURCE

RUN_MODES = ("sentiment", "backtest")
DEFAULT_BAR_LIMIT = 100

# The schedule buys at its first step and holds until its first bearish label.
_HOLDING_STEPS = LABELS.index("Slightly Bearish")
_SERIES_KEYS = ("source_name", "symbol")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalise each request's mode, source and bar limit, and set ``fault`` if it is invalid."""
    mode = lowercase_ascii(col("run_mode"))
    requested_source = when(mode == "backtest", lowercase_ascii(col("source_name")))
    source = coalesce(requested_source, lit(DEFAULT_SOURCE))
    return requests.withColumns(
        {
            "run_mode": mode,
            "source_name": source,
            "bar_limit": coalesce("bar_limit", lit(DEFAULT_BAR_LIMIT)),
            "fault": when(mode.isNull() | ~mode.isin(*RUN_MODES), "bad_mode").when(
                ~source.isin(*DECODERS), "bad_source"
            ),
        }
    )


def process_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one result row per request.

    ``prices`` must have one close per ``source_name``, symbol and timestamp.
    """
    equity_curves = materialize(_compute_phase_equity_curves(prices))
    bars = equity_curves.select(*_SERIES_KEYS, "ts", "bar_no", "tradable")
    tradable_bars = equity_curves.where("is_tradable").select(
        *_SERIES_KEYS, "bar_no", "tradable.*"
    )

    validated = validate_requests(requests)
    with_end_bar = asof_join(
        validated,
        bars,
        ("requested_at", "request_id"),
        ("ts", "bar_no"),
        "end",
        on=_SERIES_KEYS,
    )
    # A request's initial bars only warm up the features; trading starts after the warm-up period.
    warmup_end = col("end.bar_no") - col("bar_limit") + (features.FEATURE_WINDOW - 1)
    request_bounds = materialize(
        with_end_bar.select(
            *validated.columns,
            col("end.tradable").alias("last"),
            warmup_end.alias("warmed_up"),
        )
    )
    trading_ranges = asof_join(
        request_bounds,
        tradable_bars,
        ("warmed_up", "request_id"),
        ("bar_no", "bar_no"),
        "first",
        on=_SERIES_KEYS,
        after=True,
    )
    return trading_ranges.select(
        "request_id", *_result_columns(col("first"), col("last"))
    )


def _compute_phase_equity_curves(prices: DataFrame) -> DataFrame:
    """Number each series' bars and forward-fill the latest tradable bar as a ``tradable`` struct.

    The struct holds that bar's ``step``, ``returns`` and ``log_values``: for each phase, the
    cumulative log return of an account that started the schedule at a step of that phase.
    """
    series = Series.of(
        prices.select(*_SERIES_KEYS, "ts", "close"),
        _SERIES_KEYS,
        ["ts"],
        has_copies=False,
    )
    is_tradable = col("is_tradable")
    step = col("step")
    close = col("close")
    numbered_bars = (
        features.with_features(features.nullify_invalid_prices(series))
        .with_columns(is_tradable=features.has_complete_features())
        .running(
            bar_no=running.count(),
            step=running.count(is_tradable),
            last_close=running.previous(when(is_tradable, close)),
        )
    )

    def cumulative_log_return(phase: int) -> running.RunningAggregate:
        was_in_market = is_tradable & (
            pmod(step - 1 - phase, lit(len(LABELS))) < _HOLDING_STEPS
        )
        log_return = when(was_in_market, log(close / col("last_close")))
        return running.total(coalesce(log_return, lit(0.0)))

    log_values = {
        f"phase_{phase}": cumulative_log_return(phase) for phase in range(len(LABELS))
    }
    last_return = running.last(when(is_tradable, col("returns")))
    equity_curves = numbered_bars.running(returns=last_return, **log_values)
    tradable = struct("step", "returns", array(*log_values).alias("log_values"))
    return equity_curves.select(
        *_SERIES_KEYS, "ts", "bar_no", "is_tradable", tradable.alias("tradable")
    )


def _result_columns(first_bar: Column, last_bar: Column) -> list[Column]:
    """Build a request's result columns from its first and last tradable bars."""
    n_bars = last_bar["step"] - first_bar["step"] + 1
    is_ok = col("fault").isNull() & (n_bars > 0)
    is_backtest = col("run_mode") == "backtest"
    phase = pmod(first_bar["step"], lit(len(LABELS))).cast("int")
    growth = exp(
        get(last_bar["log_values"], phase) - get(first_bar["log_values"], phase)
    )
    last_step = when(is_backtest, n_bars - 1).otherwise(0)
    return [
        coalesce("fault", when(is_ok, "ok").otherwise("no_data")).alias("status"),
        when(is_ok, n_bars).otherwise(0).alias("n_bars"),
        when(is_ok, last_bar["returns"]).alias("latest_return"),
        when(is_ok, label_to_action(scheduled_label(last_step))).alias("action"),
        when(is_ok & is_backtest, INITIAL_CASH * growth).alias("final_value"),
    ]
