"""Backtest a single account, rebalanced daily across all symbols in a bullish regime.

Every position is sold on its symbol's next trading day. Symbols are therefore linked only by the
daily allocation per position, which is computed from one row per pair of buy and sell dates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from barflow.operators.cutting import repartition_by_row_count
from barflow.operators.portfolio import INITIAL_CASH, validate_initial_cash
from barflow.operators.series import Series
from barflow.session import materialize

_ACCOUNT_SCHEMA = "trade_date date, stake double, cash double, n_holdings long, portfolio_value double"


class SharedAccount(NamedTuple):
    """Daily holdings, and the account's end-of-day ``cash`` and portfolio value."""

    holdings: DataFrame
    equity_curve: DataFrame


def backtest_shared_capital(
    signals: Series, initial_cash: float = INITIAL_CASH
) -> SharedAccount:
    """At each daily close, sell holdings that have a bar and split all cash over regime 1 symbols.

    A holding with no bar that day is ``frozen`` at its last close. Cash stays uninvested if no
    symbol is in regime 1.
    """
    validate_initial_cash(initial_cash)
    trade_date = col("trade_date")
    close = col("close")
    is_bought = col("is_bought")
    last_bar = signals.latest(struct("close", (col("regime") == 1).alias("is_bought")))
    closes_df = signals.aggregate(
        col("ts").cast("date").alias("trade_date"), last=last_bar
    )
    if signals.pieces is not None:
        # Co-locate the daily rows of split series. If none is split, no shuffle is needed.
        closes_df = repartition_by_row_count(closes_df, ["symbol"], signals.n_rows)
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    daily_df = materialize(
        closes_df.select("symbol", trade_date, "last.*").withColumns(
            {
                "was_held": lag(is_bought, 1, False).over(symbol_window),
                "sale_date": lead(trade_date).over(symbol_window),
                "growth": lead(close).over(symbol_window) / close,
            }
        )
    )
    account_df = materialize(_compute_daily_account(daily_df, initial_cash))

    # The account has one row per trading day, so it is small enough to broadcast.
    last_trade_date = account_df.select(F.max("trade_date")).first()[0]
    held_until = coalesce(date_sub("sale_date", 1), lit(last_trade_date))
    report_end_date = when(is_bought, held_until).otherwise(trade_date)
    status = (
        when(col("shown_on") > trade_date, "frozen")
        .when(~is_bought, "exited")
        .when(col("was_held"), "rebalanced")
        .otherwise("entered")
    )
    holdings_df = (
        daily_df.where(is_bought | col("was_held"))
        .join(broadcast(account_df.select(trade_date, "stake")), "trade_date")
        .withColumn("shown_on", explode(sequence(trade_date, report_end_date)))
        .select(
            col("shown_on").alias("trade_date"),
            "symbol",
            close,
            status.alias("status"),
            when(is_bought, col("stake") / close).otherwise(0.0).alias("units"),
        )
        .join(broadcast(account_df.select(trade_date, "portfolio_value")), "trade_date")
    )
    return SharedAccount(holdings_df, account_df.drop("stake"))


def _compute_daily_account(daily_df: DataFrame, initial_cash: float) -> DataFrame:
    """Compute each trading day's allocation per position (``stake``) and closing account state."""

    def settle_lots(lots: pa.Table) -> pa.Table:
        dates, buy_day_idx = np.unique(
            lots["trade_date"].to_numpy(), return_inverse=True
        )
        # Unsold lots have a null sale date, which sorts after the last day.
        sell_day_idx = np.searchsorted(dates, lots["sale_date"].to_numpy())
        sizes = lots["size"].to_numpy()
        growth_sums = lots["growth"].fill_null(0).to_numpy()
        proceeds, invested, n_held = np.zeros((3, len(dates) + 1))
        lots_by_day = np.split(
            np.argsort(buy_day_idx), np.cumsum(np.bincount(buy_day_idx))[:-1]
        )
        cash, rows = initial_cash, []
        for day_idx, lot_indices in enumerate(lots_by_day):
            cash += proceeds[day_idx]
            n_bought = sizes[lot_indices].sum()
            future_days = slice(day_idx + 1, None)
            stake, cash = (cash / n_bought, 0.0) if n_bought else (0.0, cash)
            proceeds[sell_day_idx[lot_indices]] += stake * growth_sums[lot_indices]
            invested[sell_day_idx[lot_indices]] += stake * sizes[lot_indices]
            n_held[sell_day_idx[lot_indices]] += sizes[lot_indices]
            rows.append(
                (
                    stake,
                    cash,
                    int(n_held[future_days].sum()),
                    cash + invested[future_days].sum(),
                )
            )
        column_names = [column.split()[0] for column in _ACCOUNT_SCHEMA.split(",")]
        return pa.table([dates, *zip(*rows)], column_names)

    is_bought = col("is_bought")
    lots_df = daily_df.groupBy("trade_date", "sale_date").agg(
        count_if(is_bought).alias("size"),
        F.sum(when(is_bought, col("growth"))).alias("growth"),
    )
    return lots_df.groupBy().applyInArrow(settle_lots, _ACCOUNT_SCHEMA)
