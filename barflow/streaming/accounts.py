"""Trading accounts whose state is persisted across batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    product,
    struct,
    when,
)

from barflow.functions.sentiment import label_to_action
from barflow.operators import running
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.frames import union_all
from barflow.operators.portfolio import (
    INITIAL_CASH,
    fill_conversion_factor,
    with_positions,
)
from barflow.operators.series import Series
from barflow.session import materialize
from barflow.sources.store import Commit, Upsert
from barflow.streaming.lookups import filter_by_batch_symbols

ACCOUNT_SCHEMA = (
    "symbol string, n_bars long, n_fills long, last_ts timestamp_ntz, last_close double,"
    " in_market boolean, cash double, units double, portfolio_value double"
)


def trade_labels(batch: DataFrame, commit: Commit) -> None:
    """Trade labelled bars, which must arrive in ``seq`` order, and update the ``accounts`` table.

    A bar that arrives after one with a later ``ts`` is stale: it is counted but not traded. A bar
    whose account has already processed a higher ``seq`` is quarantined in ``out_of_order``.
    """
    accounts = commit.read("accounts", f"{ACCOUNT_SCHEMA}, n_stale long, last_seq long")
    bars = filter_priced_ticks(batch)
    if "accounts" in commit.table_names:
        accounts = materialize(filter_by_batch_symbols(bars, accounts))
        seq, last_seq = col("seq"), col("last_seq")
        joined = materialize(
            bars.join(accounts.select("symbol", last_seq), "symbol", "left")
        )
        commit.write(
            out_of_order=Upsert(joined.where(seq < last_seq).distinct(), ["seq"])
        )
        bars = joined.where(last_seq.isNull() | (seq > last_seq))

    signal = label_to_action(col("sentiment")).alias("signal")
    seed_rows = accounts.select(
        "symbol",
        col("last_ts").alias("ts"),
        col("last_close").alias("close"),
        struct("*").alias("account"),
    )
    # Seed rows have a null seq, so they sort first.
    combined = union_all(
        [bars.select("symbol", "seq", "ts", "close", signal), seed_rows]
    )
    series = Series.of(combined, ["symbol"], ["seq"]).running(
        newest=running.highest(col("ts"))
    )
    is_stale = col("ts") < col("newest")
    updated_accounts = update_accounts(
        series,
        skipped=is_stale,
        n_stale=_stored_count("n_stale") + count_if(is_stale),
        last_seq=F.max(coalesce("seq", "account.last_seq")),
    )
    commit.write(accounts=Upsert(updated_accounts, ["symbol"]))


def _stored_count(field: str) -> Column:
    return coalesce(F.max(col("account")[field]), lit(0))


def update_accounts(bars: Series, skipped: Column, **extra_aggs: Column) -> DataFrame:
    """Trade the ``signal`` of new bars that are not ``skipped`` and return one account per series.

    A series with an existing account starts with seed rows that carry its state in ``account``.
    """
    account, close = col("account"), col("close")
    is_tradable = account.isNull() & ~skipped
    # A seed row's buy signal restores the stored position without counting as a fill.
    signal = when(is_tradable, col("signal")).when(account["in_market"], "buy")
    opening_holding = coalesce(
        F.max(account["cash"] + account["units"]), lit(INITIAL_CASH)
    )
    totals = with_positions(bars.with_columns(signal=signal)).aggregate(
        n_bars=_stored_count("n_bars") + count_if(is_tradable),
        n_fills=_stored_count("n_fills")
        + count_if(is_tradable & col("fill").isNotNull()),
        holding=opening_holding
        * product(when(is_tradable, fill_conversion_factor(close)).otherwise(1.0)),
        last=max_by(
            struct("ts", close, "in_market"), when(~skipped, struct(*bars.order))
        ),
        **extra_aggs,
    )
    in_market = col("last.in_market")
    holding = col("holding")
    cash = when(in_market, 0.0).otherwise(holding)
    units = when(in_market, holding).otherwise(0.0)
    return totals.select(
        "symbol",
        "n_bars",
        "n_fills",
        col("last.ts").alias("last_ts"),
        col("last.close").alias("last_close"),
        in_market,
        cash.alias("cash"),
        units.alias("units"),
        (cash + units * col("last.close")).alias("portfolio_value"),
        *extra_aggs,
    )
