"""DuckDB SQL equivalents of the jobs in :mod:`barflow.plans.evaluation`."""

from barflow.plans import common_sql as sql
from barflow.plans.ingest_sql import DOWNLOADED_PRICES, KLINE_PRICES

_CROSSOVERS = sql.crossovers(sql.bars())
_HOURLY_LEDGER = sql.ledger(sql.crossovers(sql.closes("hour")))

ROUND_TRIP_TRADES = f"FROM {sql.trades()}"

REGIME_SPELLS = f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY min(bar_no)) AS spell_no, regime,
        min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_bars,
        max_by(close, bar_no) / min_by(close, bar_no) AS growth
    FROM (
        SELECT *, row_number() OVER w AS bar_no,
            row_number() OVER (PARTITION BY symbol, regime ORDER BY ts, seq) AS regime_bar_no
        FROM {_CROSSOVERS} {sql.SERIES_WINDOW})
    GROUP BY symbol, regime, bar_no - regime_bar_no"""

SIGNAL_FORWARD_RETURNS = f"""
    WITH instants AS (
        SELECT symbol, ts, max_by(close, seq) AS close FROM {sql.bars()} GROUP BY symbol, ts),
    targets AS (
        SELECT *, ts + to_hours(horizon_hours) AS target
        FROM (SELECT *, max(ts) OVER (PARTITION BY symbol) AS last_ts FROM {_CROSSOVERS}),
            (SELECT unnest([1, 6, 24]) AS horizon_hours)
        WHERE signal IS NOT NULL AND target <= last_ts),
    growths AS (
        SELECT t.symbol, signal, horizon_hours, i.close / t.close AS growth
        FROM targets t ASOF JOIN instants i ON t.symbol = i.symbol AND t.target >= i.ts)
    SELECT symbol, signal, horizon_hours, count(*) AS n_signals,
        count(*) FILTER (CASE signal WHEN 'buy' THEN growth > 1 ELSE growth < 1 END) AS n_right,
        avg(growth) AS mean_growth
    FROM growths GROUP BY ALL"""

STRATEGY_RISK = f"""
    SELECT symbol, count(*) AS n_bars, avg(in_market::INT) AS exposure, min(level) AS trough_ratio,
        CASE WHEN stddev_samp(earned) >= 1e-12 THEN avg(earned) / stddev_samp(earned) END AS sharpe
    FROM (
        SELECT *, (ratio - 1) * was_in::INT AS earned,
            portfolio_value / max(portfolio_value) OVER {sql.CUMULATIVE_FRAME} AS level
        FROM {_HOURLY_LEDGER} {sql.SERIES_WINDOW})
    GROUP BY symbol"""

FEE_SENSITIVITY = f"""
    SELECT symbol, fee_bps, count(fill) AS n_fills, sum(worth / kept - worth) AS fees_paid,
        last(worth ORDER BY ts) AS final_value
    FROM (
        SELECT *, 1000 * product(kept * if(was_in, ratio, 1)) OVER {sql.CUMULATIVE_FRAME} AS worth
        FROM (
            SELECT *, CASE WHEN fill IS NULL THEN 1 ELSE 1 - fee_bps / 10000 END AS kept
            FROM {_HOURLY_LEDGER}, (SELECT unnest([0, 1, 10, 50]) AS fee_bps))
        WINDOW w AS (PARTITION BY symbol, fee_bps ORDER BY ts))
    GROUP BY symbol, fee_bps"""

THRESHOLD_CONFUSION = f"""
    SELECT rule_name, price_band, signal, actual, count(*) AS n_bars
    FROM (
        SELECT lag({sql.threshold()}) OVER w AS raw,
            lag({sql.threshold(spread="rolling_std / rolling_mean")}) OVER w AS scaled,
            CASE WHEN close < 1 THEN 'low' WHEN close >= 100 THEN 'high' ELSE 'middle'
            END AS price_band,
            {sql.DIRECTION} AS actual
        FROM {sql.tradable()} {sql.SERIES_WINDOW}
    ) UNPIVOT (signal FOR rule_name IN (raw, scaled))
    GROUP BY ALL"""

CHANNEL_HIT_RATE = f"""
    WITH calls AS (
        SELECT DISTINCT note_id, symbol, posted_at, coalesce(channel, 'unknown') AS channel,
            {sql.LABEL_ACTION} AS action
        FROM market_notes WHERE action <> 'HOLD'),
    moves AS (
        SELECT note_id, channel, action,
            max_by(close, (ts, seq)) FILTER (ts > posted_at AND ts <= posted_at + INTERVAL 24 HOUR)
                - max_by(close, (ts, seq)) FILTER (ts <= posted_at) AS change
        FROM calls LEFT JOIN {sql.bars()} USING (symbol) GROUP BY ALL)
    SELECT channel, action, count(*) AS n_calls, count(change) AS n_scored,
        count(*) FILTER (CASE action WHEN 'BUY' THEN change > 0 ELSE change < 0 END) AS n_correct,
        n_correct / greatest(n_scored, 1) AS accuracy
    FROM moves GROUP BY channel, action"""


def repaint_audit(short: int, long: int) -> str:
    """Return repaint audit SQL for the given windows, rebuilding each payload's live series."""
    payload_window = "WINDOW w AS (PARTITION BY payload_id ORDER BY ts)"
    return f"""
        WITH seen AS (FROM ({DOWNLOADED_PRICES}) WHERE source_name = 'klines'),
        newest AS (SELECT payload_id, symbol, max(ts) AS ts FROM seen GROUP BY ALL),
        known AS (
            SELECT newest.payload_id, seen.ts,
                last(close ORDER BY seen.payload_id, item_no) AS close
            FROM newest JOIN seen
                ON seen.symbol = newest.symbol AND seen.payload_id <= newest.payload_id
            GROUP BY ALL)
        SELECT newest.*, live.close AS live_close, live.regime AS live_regime,
            live.signal AS live_signal, final.close AS final_close, final.regime AS final_regime,
            final.signal AS final_signal,
            CASE WHEN live.signal = final.signal THEN 'confirmed'
                WHEN live.signal <> final.signal THEN 'reversed'
                WHEN live.signal IS NOT NULL THEN 'withdrawn'
                WHEN final.signal IS NOT NULL THEN 'missed' ELSE 'quiet' END AS outcome
        FROM newest
        JOIN {sql.crossovers("known", short, long, payload_window)} live USING (payload_id, ts)
        JOIN {sql.crossovers(f"(SELECT *, 0 AS seq FROM ({KLINE_PRICES}))", short, long)} final
            USING (symbol, ts)"""


SIGNAL_REPAINT_AUDIT = repaint_audit(5, 20)
