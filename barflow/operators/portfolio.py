"""All-in, all-out accounts, one per series, computed with running aggregates instead of a loop.

An account starts in cash. A buy while in cash invests the full balance at the bar's close, and a
sell while invested liquidates the position. An account is therefore invested exactly when its
latest buy or sell signal was a buy, and its holding is the initial cash times a cumulative product
over its fills. Fees are not modelled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    product,
    raise_error,
    struct,
    when,
)

from barflow.functions.prices import is_valid_price
from barflow.functions.signals import signal_to_position
from barflow.operators import running
from barflow.operators.frames import make_struct, require_columns
from barflow.operators.series import CARRY, Series

INITIAL_CASH = 1000.0


def validate_initial_cash(initial_cash: float) -> None:
    """Raise ``ValueError`` unless ``initial_cash`` is finite and positive."""
    if not 0 < initial_cash < math.inf:
        raise ValueError(
            f"Starting cash must be finite and positive, not {initial_cash}."
        )


def with_positions(
    bars: Series, signal_col: str = "signal", starts_in: Column | bool = False
) -> Series:
    """Add ``was_in_market``, ``in_market`` and ``fill`` (buy or sell when a trade executes).

    Buy and sell values in ``signal_col`` are case-insensitive; any other value means hold.
    ``starts_in`` sets whether the account is invested before the first buy or sell signal.
    """
    was_in_market = col("was_in_market")
    in_market = col("in_market")
    return (
        bars.with_columns(in_market=signal_to_position(col(signal_col)))
        .running(was_in_market=running.previous(in_market))
        .with_columns(was_in_market=coalesce(was_in_market, lit(starts_in)))
        .with_columns(in_market=coalesce(in_market, was_in_market))
        .with_columns(fill=_fill_side(was_in_market, in_market))
    )


def fill_conversion_factor(price: Column) -> Column:
    """Return the factor that converts a holding between cash and units on a ``fill``, else 1."""
    fill = col("fill")
    return when(fill == "buy", 1 / price).when(fill == "sell", price).otherwise(1.0)


def ledger(
    bars: Series, signal_col: str = "signal", initial_cash: float = INITIAL_CASH
) -> Series:
    """Add positions, ``entry_price``, ``cash``, ``units`` and ``portfolio_value``.

    Positions come from :func:`with_positions`. Values reflect the account state after each bar.
    A close that is not finite and positive fails the job.
    """
    require_columns(bars.columns, "close", signal_col)
    validate_initial_cash(initial_cash)
    accounts = _apply_trades(
        replace(bars, pieces=None), signal_col, _initial_account_state()
    )
    if bars.pieces is not None:
        seeded_chunks = bars.apart(
            bars.with_carry(_compute_opening_accounts(bars, signal_col))
        )
        chunks = _apply_trades(
            seeded_chunks, signal_col, coalesce(CARRY, _initial_account_state())
        ).rows.drop(CARRY)
        accounts = replace(accounts, pieces=chunks, is_dealt=True)

    in_market = col("in_market")
    holding = initial_cash * col("_holding")
    return (
        accounts.with_columns(
            entry_price=when(in_market, col("entry_price")),
            cash=when(in_market, 0.0).otherwise(holding),
            units=when(in_market, holding).otherwise(0.0),
        )
        .with_columns(portfolio_value=col("cash") + col("units") * _validated_price())
        .drop("_holding")
    )


def _validated_price() -> Column:
    close = col("close")
    return when(is_valid_price(close), close).otherwise(
        raise_error(format_string("Cannot trade at a close of %s.", close))
    )


def _fill_side(was_in_market: Column, in_market: Column) -> Column:
    return when(in_market != was_in_market, when(in_market, "buy").otherwise("sell"))


def _buy_fill_price(price: Column) -> Column:
    return when(col("fill") == "buy", price)


def _initial_account_state() -> Column:
    return make_struct(
        in_market=False, holding=1.0, entry_price=lit(None).cast("double")
    )


def _apply_trades(bars: Series, signal_col: str, opening_state: Column) -> Series:
    """Add positions, ``entry_price`` and ``_holding``, starting from ``opening_state``."""
    return (
        with_positions(bars, signal_col, opening_state["in_market"])
        .running(
            _holding=running.product(fill_conversion_factor(_validated_price())),
            entry_price=running.last(_buy_fill_price(col("close"))),
        )
        .with_columns(
            _holding=opening_state["holding"] * col("_holding"),
            entry_price=coalesce("entry_price", opening_state["entry_price"]),
        )
    )


def _compute_opening_accounts(bars: Series, signal_col: str) -> DataFrame:
    """Compute the opening account state of each chunk after a series' first, in a single pass.

    Only a chunk's first buy or sell depends on the opening position. After that order, the position
    is known whether or not it filled.
    """
    target_position = signal_to_position(col(signal_col))
    first_order = col("first_order")
    chunk_summaries = with_positions(
        bars.apart(bars.pieces), signal_col, starts_in=target_position
    ).totals(
        first_order=running.first(
            when(
                target_position.isNotNull(),
                make_struct(wants=target_position, price=_validated_price()),
            )
        ),
        ends_in=running.last(target_position),
        later_rate=running.product(fill_conversion_factor(_validated_price())),
        later_entry=running.last(_buy_fill_price(col("close"))),
    )
    was_in_market = coalesce("was_in", lit(False))
    accounts = (
        bars.of_pieces(chunk_summaries)
        .running(was_in=running.previous(col("ends_in")))
        .with_columns(
            in_market=was_in_market,
            fill=_fill_side(was_in_market, first_order["wants"]),
        )
        .running(
            holding=running.product(
                fill_conversion_factor(first_order["price"]) * col("later_rate")
            ).before(),
            entry_price=running.previous(
                coalesce("later_entry", _buy_fill_price(first_order["price"]))
            ),
        )
        .where(col("holding").isNotNull())
    )
    return accounts.rows.withColumn(
        CARRY, struct("in_market", "holding", "entry_price")
    )


@dataclass(frozen=True)
class Strategy:
    """A trading strategy that :func:`backtest_strategies` runs in its own account.

    ``labels`` identify its result rows. ``signal`` must be lowercase. ``price`` names the price
    column, which defaults to the close; rows where it is null are skipped. ``counts`` maps output
    column names to additional conditions to count.
    """

    labels: Mapping[str, str | int]
    signal: Column
    price: str = "close"
    counts: Mapping[str, Column] = field(default_factory=dict)


def backtest_strategies(
    bars: Series, strategies: Sequence[Strategy], *group_cols: str
) -> DataFrame:
    """Backtest multiple strategies in one pass, without exploding to a row per strategy and bar.

    Returns one row per series and strategy with at least one bar, containing ``n_signals``,
    ``n_fills`` and ``growth`` (final account value divided by initial value). ``group_cols`` split
    the results into periods; account state carries over between periods.
    """
    target_cols = {}
    running_aggs = {}
    agg_exprs = {}
    result_structs = []
    for i, strategy in enumerate(strategies):
        signal = strategy.signal
        price = col(strategy.price)
        target_position = col(f"_wants_{i}")
        prev_price_col = f"_last_{strategy.price}"
        is_order = price.isNotNull() & signal.isin("buy", "sell")
        target_cols[f"_wants_{i}"] = when(is_order, signal == "buy")
        running_aggs[f"_was_in_{i}"] = running.previous(target_position)
        running_aggs[prev_price_col] = running.previous(price)

        was_in_market = coalesce(f"_was_in_{i}", lit(False))
        metrics = {
            "n_bars": count(price),
            "n_signals": count(target_position),
            "n_fills": count_if(target_position != was_in_market),
            "growth": product(
                when(was_in_market, price / col(prev_price_col)).otherwise(1.0)
            ),
            **{
                name: count_if(condition) for name, condition in strategy.counts.items()
            },
        }
        agg_exprs.update({f"{name}_{i}": expr for name, expr in metrics.items()})
        result_structs.append(
            make_struct(**strategy.labels, **{n: col(f"{n}_{i}") for n in metrics})
        )

    wide_df = (
        bars.with_columns(**target_cols)
        .running(**running_aggs)
        .aggregate(*group_cols, **agg_exprs)
    )
    return wide_df.select(
        *bars.keys, *group_cols, inline(array(*result_structs))
    ).where("n_bars > 0")
