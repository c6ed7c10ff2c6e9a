"""An incremental crossover backtest that advances weekly from stored state.

The ``weeks`` table snapshots each symbol's account and latest bars after every week it traded.
Weeks are never finalized: a new tick triggers a replay of its symbol from the start of the tick's
week. A run can therefore stop at any point, and a late tick recomputes only the affected weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct

from barflow.functions.times import WEEK, week_start
from barflow.operators.bars import (
    BAR_KEY_COLUMNS,
    priced_bars,
    filter_priced_ticks,
    tail,
)
from barflow.operators.features import LONG_WINDOW
from barflow.operators.frames import union_all
from barflow.operators.signals import with_crossover_signals
from barflow.session import materialize
from barflow.sources.store import Append, Commit, Store, Tables, Upsert
from barflow.streaming import recent_bars
from barflow.streaming.accounts import ACCOUNT_SCHEMA, update_accounts
from barflow.streaming.lookups import filter_by_symbol_days, with_day

# ``day`` is the week's Monday.
_STATE_SCHEMA = f"{ACCOUNT_SCHEMA}, regime int, {recent_bars.BARS_SCHEMA}, day date"
_KEY = ["day", "symbol"]


def add_ticks(ticks: DataFrame, commit: Commit) -> None:
    """Append new ``ticks`` and queue the weeks to process for their symbols in ``due``."""
    ticks = with_day(filter_priced_ticks(ticks).select(*BAR_KEY_COLUMNS, "close"))
    new_weeks = ticks.select(week_start(col("ts")).alias("day"), "symbol").distinct()
    pending_weeks = commit.read("due", new_weeks.schema).where(
        col("day").isin(_get_due_weeks(commit))
    )
    changed_weeks = materialize(new_weeks.union(pending_weeks))
    restart_weeks = changed_weeks.groupBy("symbol").agg(F.min("day").alias("restart"))

    states = commit.read("weeks", _STATE_SCHEMA)
    traded_weeks = states.select(*_KEY).join(restart_weeks, "symbol")
    is_valid = col("day") < col("restart")
    last_valid_weeks = (
        traded_weeks.where(is_valid).groupBy("symbol").agg(F.max("day").alias("day"))
    )
    commit.write(
        ticks=Append(ticks),
        due=changed_weeks.union(traded_weeks.where(~is_valid).select(*_KEY)).distinct(),
        openings=filter_by_symbol_days(materialize(last_valid_weeks), states).drop(
            "day"
        ),
    )
    due_weeks = commit.read("due").select("day").distinct().collect()
    commit.progress["due_weeks"] = sorted(week.isoformat() for (week,) in due_weeks)


def trade_due_weeks(store: Store, until: date = date.max) -> None:
    """Backtest pending weeks through the week containing ``until``, with one commit per week."""
    for week in _get_due_weeks(store):
        if week <= until:
            with store.commit() as commit:
                _trade_week(week, commit)
                del commit.progress["due_weeks"][0]


def read_weekly_results(store: Tables) -> DataFrame:
    """Return each account's end-of-week state for every week in which it has bars."""
    results = store.read("weeks", _STATE_SCHEMA).withColumnRenamed("day", "week_start")
    return results.select(
        "symbol",
        "week_start",
        "n_bars",
        "n_fills",
        "regime",
        "cash",
        "units",
        "portfolio_value",
    )


def _get_due_weeks(store: Tables) -> list[date]:
    return [date.fromisoformat(week) for week in store.progress.get("due_weeks", [])]


def _trade_week(week: date, commit: Commit) -> None:
    """Backtest one week, prepending lookback bars to carry moving averages and accounts forward."""
    day = col("day")
    opening_states = commit.read("openings")
    symbols = commit.read("due").where(day == week).select("symbol")
    week_ticks = (
        commit.read("ticks").where((day >= week) & (day < week + WEEK)).drop("day")
    )
    lookback_bars = opening_states.join(symbols, "symbol", "left_semi").select(
        "symbol",
        inline("bars"),
        struct(*opening_states.drop("bars").columns).alias("account"),
    )
    ticks = week_ticks.join(symbols, "symbol", "left_semi")
    bars = priced_bars(materialize(union_all([ticks, lookback_bars])))

    accounts = update_accounts(
        with_crossover_signals(bars), lit(False), regime=bars.latest("regime")
    )
    states = materialize(
        accounts.join(recent_bars.pack_bars(tail(bars, LONG_WINDOW)), "symbol")
    )
    commit.write(
        weeks=Upsert(states.withColumn("day", lit(week)), _KEY),
        openings=opening_states.join(symbols, "symbol", "left_anti").unionByName(
            states
        ),
    )
