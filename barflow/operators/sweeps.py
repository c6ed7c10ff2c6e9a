"""Parameter sweeps that backtest a table of strategy configs.

Window lengths must be known when the query plan is built, so distinct window settings are fetched
in batches, and each batch is backtested in one pass over the bars. Initial cash only scales the
result, so it is applied afterwards and configs that differ only in cash share one backtest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_diff,
    lag,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    when,
)

from barflow.functions.prices import exceeds, is_valid_price, ratio_or_zero
from barflow.functions.signals import (
    realised_direction,
    regime,
    regime_signal,
    threshold_signal,
)
from barflow.functions.times import week_start
from barflow.operators import features, running
from barflow.operators.backtests import RESULT_TOLERANCE
from barflow.operators.frames import union_all
from barflow.operators.portfolio import (
    INITIAL_CASH,
    Strategy,
    backtest_strategies,
    ledger,
)
from barflow.operators.series import Series
from barflow.session import materialize

SETTINGS_PER_PASS = 24

# Key columns that identify a series in closes resampled to multiple intervals.
INTERVAL_SERIES = ("symbol", "interval_minutes")

DEFAULTS = {
    "short_window": features.SHORT_WINDOW,
    "long_window": features.LONG_WINDOW,
    "feature_window": features.FEATURE_WINDOW,
    "initial_cash": INITIAL_CASH,
}

# Each strategy's window parameters and their minimum lengths, in bars.
SHORTEST_WINDOWS = {
    "crossover": {"short_window": 1, "long_window": 1},
    "threshold": {"feature_window": 2},
}


def validate_configs(configs: DataFrame, strategy: str) -> DataFrame:
    """Fill in defaults and set ``skip_reason`` on configs that are invalid for ``strategy``."""
    strategy_col = col("strategy")
    reason = when(
        strategy_col.isNull() | ~strategy_col.isin(*SHORTEST_WINDOWS),
        "unknown_strategy",
    )
    reason = reason.when(strategy_col != strategy, "other_strategy")
    for window_param, min_length in SHORTEST_WINDOWS[strategy].items():
        reason = reason.when(col(window_param) < min_length, "bad_window")
    reason = reason.when(~is_valid_price(col("initial_cash")), "bad_cash")
    with_defaults = configs.withColumns(
        {name: coalesce(name, lit(v)) for name, v in DEFAULTS.items()}
    )
    return with_defaults.withColumn("skip_reason", reason)


def skipped_configs(configs: DataFrame, strategy: str) -> DataFrame:
    """Return the configs excluded from a sweep of ``strategy``, with their ``skip_reason``."""
    return validate_configs(configs, strategy).where(col("skip_reason").isNotNull())


def run_crossover_sweep(bars: Series, configs: DataFrame) -> DataFrame:
    """Return ``n_signals``, ``n_fills`` and ``final_value`` per crossover config and symbol."""
    results = _run_sweep(
        configs, "crossover", lambda settings: _backtest_crossovers(bars, settings)
    )
    return results.select("config_id", "symbol", "n_signals", "n_fills", _final_value())


def run_threshold_sweep(series: Series, configs: DataFrame) -> DataFrame:
    """Return prediction counts, ``accuracy`` and ``final_value`` per threshold config and symbol."""
    results = _run_sweep(
        configs, "threshold", lambda settings: _backtest_thresholds(series, settings)
    )
    return results.select(
        "config_id",
        "symbol",
        col("n_signals").alias("n_predictions"),
        "n_correct",
        ratio_or_zero(col("n_correct"), col("n_signals")).alias("accuracy"),
        _final_value(),
    )


def run_walk_forward(bars: Series, configs: DataFrame) -> DataFrame:
    """Select the previous week's best crossover config for each symbol and week.

    Returns its growth in the previous (train) and current (test) week. Ties are broken by the
    lowest ``config_id``.
    """
    bars_with_week = bars.with_columns(week_start=week_start(col("ts")))
    results = _run_sweep(
        configs,
        "crossover",
        lambda settings: _backtest_crossovers(bars_with_week, settings, "week_start"),
    )
    week_window = Window.partitionBy("symbol", "config_id").orderBy("week_start")
    is_consecutive = date_diff("week_start", lag("week_start").over(week_window)) == 7
    max_train_growth = F.max("train_growth").over(
        Window.partitionBy("symbol", "week_start")
    )
    return (
        results.withColumn(
            "train_growth", when(is_consecutive, lag("growth").over(week_window))
        )
        .where(col("train_growth").isNotNull())
        .withColumn("best", max_train_growth)
        .where(~exceeds(col("best"), col("train_growth"), RESULT_TOLERANCE))
        .groupBy("symbol", "week_start")
        .agg(
            F.min("config_id").alias("config_id"),
            min_by("train_growth", "config_id").alias("train_growth"),
            min_by("growth", "config_id").alias("test_growth"),
        )
    )


def select_best_crossover_runs(closes: DataFrame, configs: DataFrame) -> DataFrame:
    """Select each symbol's highest-growth run across all configs and ``interval_minutes``.

    Ties are broken by the shortest interval, then the lowest ``config_id``.
    If ``closes`` is already partitioned by symbol, backtesting and ranking do not shuffle it.
    """
    bars = Series.bounded(closes, INTERVAL_SERIES, ["ts"])
    results = _run_sweep(
        configs, "crossover", lambda settings: _backtest_crossovers(bars, settings)
    )
    symbol_window = Window.partitionBy("symbol")
    setting_cols = [
        "interval_minutes",
        "config_id",
        "short_window",
        "long_window",
        "initial_cash",
    ]
    return (
        results.withColumn("best", F.max("growth").over(symbol_window))
        .where(~exceeds(col("best"), col("growth"), RESULT_TOLERANCE))
        .withColumn("place", row_number().over(symbol_window.orderBy(*setting_cols)))
        .where(col("place") == 1)
        .select("symbol", *setting_cols, _final_value())
    )


def backtest_selected_runs(closes: DataFrame, choices: DataFrame) -> DataFrame:
    """Backtest the runs chosen by :func:`select_best_crossover_runs`.

    Returns every bar with its moving averages, signal and portfolio value. If ``closes`` is already
    partitioned by ``INTERVAL_SERIES``, the join and backtest do not shuffle it.
    """
    # With a hash join, each task holds one choice per symbol and sorts only the selected closes.
    selected_closes = closes.join(choices.hint("shuffle_hash"), list(INTERVAL_SERIES))
    window_cols = {"short_ma": "short_window", "long_ma": "long_window"}

    def backtest_batch(settings: Sequence[Row]) -> DataFrame:
        lengths = sorted({length for pair in settings for length in pair})
        means_by_length = map_from_arrays(
            lit(lengths), array(*(f"_mean_{n}" for n in lengths))
        )
        batch_closes = selected_closes.where(
            array(*window_cols.values()).isin([lit(list(s)) for s in settings])
        )
        with_signals = Series.bounded(batch_closes, INTERVAL_SERIES, ["ts"]).look_back(
            max(lengths),
            *features.moving_average_steps(**{f"_mean_{n}": n for n in lengths}),
            lambda _: {
                name: means_by_length[col(column)]
                for name, column in window_cols.items()
            },
            lambda _: {"_regime": regime(col("short_ma"), col("long_ma"))},
            lambda bars: {"_previous": lag("_regime", 1, 0).over(bars)},
            lambda _: {"signal": regime_signal(col("_regime"), col("_previous"))},
        )
        scaled_value = col("portfolio_value") * col("initial_cash")
        return (
            ledger(with_signals, initial_cash=1.0)
            .with_columns(portfolio_value=scaled_value)
            .rows
        )

    return _run_in_batches(choices.select(*window_cols.values()), backtest_batch)


def _final_value() -> Column:
    return (col("initial_cash") * col("growth")).alias("final_value")


def _run_sweep(
    configs: DataFrame, strategy: str, backtest_fn: Callable[[Sequence[Row]], DataFrame]
) -> DataFrame:
    """Run ``backtest_fn`` on batches of distinct window settings and join the results to configs."""
    window_cols = list(SHORTEST_WINDOWS[strategy])
    valid_configs = validate_configs(configs, strategy).where(
        col("skip_reason").isNull()
    )
    return _run_in_batches(valid_configs.select(*window_cols), backtest_fn).join(
        valid_configs, window_cols
    )


def _run_in_batches(
    settings: DataFrame, backtest_fn: Callable[[Sequence[Row]], DataFrame]
) -> DataFrame:
    settings_iter = settings.distinct().toLocalIterator()
    results = []
    while batch := list(islice(settings_iter, SETTINGS_PER_PASS)):
        if results:
            results[-1] = materialize(results[-1])
        results.append(backtest_fn(batch))
    if not results:
        results = [
            backtest_fn(
                [Row(**{name: DEFAULTS[name] for name in settings.columns})]
            ).limit(0)
        ]
    return union_all(results)


def _backtest_crossovers(
    bars: Series, settings: Sequence[Row], *group_cols: str
) -> DataFrame:
    lengths = sorted({length for pair in settings for length in pair})
    regimes = {
        f"regime_{short}_{long}": regime(col(f"mean_{short}"), col(f"mean_{long}"))
        for short, long in settings
    }
    with_regimes = bars.look_back(
        max(lengths),
        *features.moving_average_steps(**{f"mean_{n}": n for n in lengths}),
        lambda _: regimes,
        lambda window: {
            f"previous_{name}": lag(name, 1, 0).over(window) for name in regimes
        },
    )
    strategies = [
        Strategy(pair.asDict(), regime_signal(col(name), col(f"previous_{name}")))
        for name, pair in zip(regimes, settings)
    ]
    return backtest_strategies(with_regimes, strategies, *group_cols)


def _backtest_thresholds(series: Series, settings: Sequence[Row]) -> DataFrame:
    """Backtest each window length on the bars where its rolling standard deviation is not null."""
    lengths = [length for (length,) in settings]
    returns = col("returns")

    def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
        std_cols = {f"std_{n}": features.trailing_std(window, n) for n in lengths}
        return {"returns": features.bar_return(window), **std_cols}

    per_bar_cols = {"actual": realised_direction(returns)}
    lagged_signals = {}
    strategies = []
    for n in lengths:
        std = col(f"std_{n}")
        signal = col(f"signal_{n}")
        has_std = std.isNotNull()
        per_bar_cols[f"close_{n}"] = when(has_std, col("close"))
        lagged_signals[f"signal_{n}"] = running.previous(
            when(has_std, threshold_signal(returns, std))
        )
        counts = {"n_correct": has_std & (signal != "hold") & (signal == col("actual"))}
        strategies.append(Strategy({"feature_window": n}, signal, f"close_{n}", counts))

    with_features = features.nullify_invalid_prices(series).look_back(
        max(lengths) - 1, build_feature_columns
    )
    return backtest_strategies(
        with_features.with_columns(**per_bar_cols).running(**lagged_signals), strategies
    )
