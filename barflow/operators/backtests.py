"""Strategy backtests, from prices to equity curves, and strategy comparison."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    max_by,
    product,
    size,
    struct,
    when,
)

from barflow.functions.prices import exceeds, ratio_or_zero
from barflow.functions.sentiment import (
    LABELS,
    label_to_action,
    format_label_summary,
    text_to_action,
)
from barflow.functions.times import DAY
from barflow.operators import features, running, signals
from barflow.operators.asof import asof_join
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW
from barflow.operators.portfolio import (
    INITIAL_CASH,
    Strategy,
    backtest_strategies,
    ledger,
    validate_initial_cash,
)
from barflow.operators.series import Series

# Results within this relative tolerance of each other rank as tied.
RESULT_TOLERANCE = 1e-9


def compute_threshold_predictions(
    series: Series, window: int = features.FEATURE_WINDOW
) -> Series:
    """Return the tradable bars with ``actual`` and the previous bar's threshold ``signal``."""
    return signals.lag_signal(
        signals.with_threshold_signals(
            features.compute_tradable_features(series, window)
        )
    )


def threshold_backtest(
    series: Series,
    window: int = features.FEATURE_WINDOW,
    initial_cash: float = INITIAL_CASH,
) -> Series:
    """Backtest :func:`compute_threshold_predictions`; signals trade one bar after they arise."""
    return ledger(
        compute_threshold_predictions(series, window), initial_cash=initial_cash
    )


def score_predictions(backtest: DataFrame) -> DataFrame:
    """Summarise a :func:`threshold_backtest` by symbol: prediction counts, accuracy, final value.

    Signals count whether or not they fill, and a flat bar counts as incorrect. A signal is scored
    on the move into the bar at whose close it trades, so an accurate strategy can still lose money.
    """
    is_prediction = col("signal").isin("buy", "sell")
    n_predictions = count_if(is_prediction)
    n_correct = count_if(is_prediction & (col("signal") == col("actual")))
    return backtest.groupBy("symbol").agg(
        n_predictions.alias("n_predictions"),
        n_correct.alias("n_correct"),
        ratio_or_zero(n_correct, n_predictions).alias("accuracy"),
        max_by("portfolio_value", struct("ts", "seq")).alias("final_value"),
    )


def summarise_threshold_backtest(
    series: Series,
    window: int = features.FEATURE_WINDOW,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Compute :func:`score_predictions` in one pass over the features, without building a ledger.

    Each bar's signal is scored against the next bar. The account earns the return to that bar if
    the latest buy or sell signal on earlier bars was a buy. Each piece of a series is aggregated
    independently. Only its last bar and the returns before its first buy or sell depend on other
    pieces, and these are resolved from the neighbouring partial aggregates.
    """
    validate_initial_cash(initial_cash)
    signal = col("signal")
    in_market = col("in_market")
    next_row = col("following")
    target_position = when(signal != "hold", signal == "buy")
    is_prediction = (signal != "hold") & next_row.isNotNull()
    is_correct = is_prediction & (signal == next_row["outcome"]["actual"])
    price_ratio = next_row["outcome"]["close"] / col("close")

    def growth_factor(condition: Column, value: Column) -> Column:
        return coalesce(when(condition, value), lit(1.0))

    def summarise_piece(bars: Series) -> DataFrame:
        return (
            bars.with_columns(outcome=struct("close", "actual"))
            .running(
                in_market=running.previous(target_position),
                following=running.following("outcome"),
            )
            .totals(
                n_predictions=running.count(is_prediction),
                n_correct=running.count(is_correct),
                growth=running.product(growth_factor(in_market, price_ratio)),
                early_growth=running.product(
                    growth_factor(in_market.isNull(), price_ratio)
                ),
                outcome=running.first(col("outcome")),
                last_bar=running.last(struct("close", "signal", "in_market")),
            )
            .select("*", "last_bar.*")
        )

    with_signals = signals.with_threshold_signals(
        features.compute_tradable_features(series, window)
    )
    partial_aggs = with_signals.condense(summarise_piece).running(
        was_in=running.previous(coalesce(target_position, in_market)),
        following=running.following("outcome"),
    )
    n_predictions = F.sum("n_predictions") + count_if(is_prediction)
    n_correct = F.sum("n_correct") + count_if(is_correct)
    early_growth = growth_factor(col("was_in"), col("early_growth"))
    last_bar_growth = growth_factor(coalesce(in_market, "was_in"), price_ratio)
    return partial_aggs.aggregate(
        n_predictions=n_predictions,
        n_correct=n_correct,
        accuracy=ratio_or_zero(n_correct, n_predictions),
        final_value=initial_cash
        * product(early_growth * col("growth") * last_bar_growth),
    )


def get_final_values(backtest: Series) -> DataFrame:
    """Return each series' final account state, with any open position valued at the last close."""
    state = struct("ts", "cash", "units", col("portfolio_value").alias("final_value"))
    return backtest.aggregate(state=backtest.latest(state)).select(
        *backtest.keys, "state.*"
    )


def run_label_backtest(
    series: Series, label: str = "sentiment", initial_cash: float = INITIAL_CASH
) -> Series:
    """Map each tradable bar's ``label`` to an ``action`` and trade it on the same bar."""
    with_actions = features.compute_tradable_features(series).with_columns(
        action=label_to_action(col(label))
    )
    return ledger(with_actions, "action", initial_cash)


def run_schedule_backtest(series: Series, initial_cash: float = INITIAL_CASH) -> Series:
    """Backtest the periodic schedule on the tradable bars, as a baseline that ignores prices."""
    scheduled = signals.with_periodic_schedule(
        features.compute_tradable_features(series)
    )
    return ledger(scheduled, "action", initial_cash)


def build_backtest_report(
    series: Series,
    initial_cash: float = INITIAL_CASH,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> Series:
    """Return the :func:`run_schedule_backtest` ledger with crossover signals for display only.

    The moving averages start after the feature warm-up, so a clean series first signals on bar 24.
    """
    with_signals = signals.with_crossover_signals(
        features.compute_tradable_features(series), short, long
    )
    return ledger(signals.with_periodic_schedule(with_signals), "action", initial_cash)


def build_sentiment_snapshot(series: Series, label: str | None = None) -> DataFrame:
    """Return each series' latest features, with ``sentiment``, ``action`` and ``summary``.

    Sentiment comes from the ``label`` column if one is given, otherwise the schedule's first label.
    """
    sentiment = col(label) if label else lit(LABELS[0])
    with_features = features.compute_rolling_features(series).with_columns(
        sentiment=sentiment
    )
    return features.get_latest_features(with_features, "sentiment").withColumns(
        {
            "action": label_to_action(col("sentiment")),
            "summary": format_label_summary(col("sentiment")),
        }
    )


def crossover_backtest(
    bars: Series,
    initial_cash: float = INITIAL_CASH,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> Series:
    """Backtest moving-average crossovers, trading each on the bar where it occurs."""
    return ledger(
        signals.with_crossover_signals(bars, short, long), initial_cash=initial_cash
    )


def with_buy_and_hold_value(bars: Series, initial_cash: float = INITIAL_CASH) -> Series:
    """Add ``hold_value``, the value of a buy-and-hold position opened on the first bar."""
    with_entry = bars.running(hold_value=running.first(col("close")))
    return with_entry.with_columns(
        hold_value=initial_cash * (col("close") / col("hold_value"))
    )


def run_note_backtest(
    ticks: DataFrame,
    notes: DataFrame,
    ttl: timedelta = DAY,
    initial_cash: float = INITIAL_CASH,
) -> Series:
    """Trade each priced bar on the text of its symbol's latest note; notes expire after ``ttl``."""
    note_actions = notes.select(
        "symbol", "posted_at", "note_id", text_to_action(col("body")).alias("action")
    )
    matched = asof_join(
        filter_priced_ticks(ticks),
        note_actions,
        ("ts", "seq"),
        ("posted_at", "note_id"),
        "note",
    )
    active_note = when(col("ts") < col("note.posted_at") + ttl, col("note"))
    with_actions = matched.with_columns(
        note_id=active_note["note_id"],
        action=coalesce(active_note["action"], lit("HOLD")),
    )
    return ledger(with_actions.drop("note"), "action", initial_cash)


def compare_strategies(series: Series, initial_cash: float = INITIAL_CASH) -> DataFrame:
    """Run four strategies on each symbol's tradable bars; ``place`` ranks their ``final_value``."""
    predicted = compute_threshold_predictions(series).with_columns(
        prediction=col("signal")
    )
    bars = signals.with_periodic_schedule(signals.with_crossover_signals(predicted))
    action = col("action")
    signal_exprs = {
        "threshold": col("prediction"),
        "crossover": col("signal"),
        "schedule": when(action == "BUY", "buy").when(action == "SELL", "sell"),
        "buy_and_hold": lit("buy"),
    }
    strategies = [
        Strategy({"strategy": name}, signal) for name, signal in signal_exprs.items()
    ]
    final_value = initial_cash * col("growth")
    results = backtest_strategies(bars, strategies).withColumn(
        "final_value", final_value
    )

    symbol_values = collect_list("final_value").over(Window.partitionBy("symbol"))
    higher_values = F.filter(
        "rivals", lambda value: exceeds(value, final_value, RESULT_TOLERANCE)
    )
    return results.withColumn("rivals", symbol_values).select(
        "symbol",
        "strategy",
        "n_fills",
        "final_value",
        (size(higher_values) + 1).alias("place"),
    )
