"""Single-batch DuckDB SQL equivalents of the jobs in :mod:`barflow.plans.live`."""

from barflow.plans import common_sql as sql
from barflow.plans.ingest_sql import DECODE_KLINES, DOWNLOADED_PRICES

PRICE_STORE_UPSERT = f"""
    SELECT source_name, symbol, ts, last(close ORDER BY payload_id, item_no) AS close,
        max(payload_id) AS payload_id, count(DISTINCT payload_id) AS n_payloads,
        min(stored_at) AS first_stored_at
    FROM ({DOWNLOADED_PRICES}) GROUP BY source_name, symbol, ts"""

FEATURE_STORE_REFRESH = f"""
    WITH dated AS (
        SELECT *, max(published_at) OVER (w ROWS 4 PRECEDING) AS known_at
        FROM {sql.series()} {sql.SERIES_WINDOW})
    SELECT symbol, ts, seq, returns, rolling_mean, rolling_std, known_at
    FROM {sql.features("dated")}"""

BACKTEST_RESUME = f"""
    SELECT symbol, date_trunc('week', ts)::DATE AS week_start, row_number() OVER w AS n_bars,
        count(fill) OVER {sql.CUMULATIVE_FRAME} AS n_fills, regime, cash, units, portfolio_value
    FROM {sql.ledger(sql.crossovers(sql.bars()))} {sql.SERIES_WINDOW}
    QUALIFY lead(week_start) OVER w IS DISTINCT FROM week_start"""

STREAM_CANDLE_INGEST = f"""
    SELECT symbol, epoch_ms(open_time) AS ts, payload_id, open, high, low, close, volume
    FROM ({DECODE_KLINES})
    QUALIFY row_number()
        OVER (PARTITION BY symbol, open_time ORDER BY payload_id DESC, candle_no DESC) = 1"""

STREAM_TICK_CLEANUP = f"""
    SELECT DISTINCT seq, symbol, ts, close,
        CASE WHEN ({sql.HAS_VALID_PRICE}) IS NOT TRUE THEN 'bad_price'
            WHEN published_at > ts + INTERVAL 10 MINUTE THEN 'late' ELSE 'clean' END AS route
    FROM price_ticks"""

STREAM_LATEST_SIGNAL = f"""
    SELECT symbol, ts, seq, returns AS latest_return, rolling_mean, rolling_std,
        {sql.threshold()} AS signal
    FROM {sql.features(sql.bars())} {sql.SERIES_WINDOW} QUALIFY lead(seq) OVER w IS NULL"""

STREAM_FEED_SESSIONS = f"""
    SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ticks
    FROM (
        SELECT *, count(*) FILTER (follows_gap) OVER {sql.CUMULATIVE_FRAME} AS session_no
        FROM (
            SELECT *, ts > lag(ts) OVER w + INTERVAL 6 HOUR AS follows_gap
            FROM {sql.bars()} {sql.SERIES_WINDOW})
        {sql.SERIES_WINDOW})
    GROUP BY symbol, session_no"""

STREAM_NOTE_FILLS = f"""
    WITH calls AS (
        SELECT DISTINCT note_id, symbol, posted_at, {sql.TEXT_ACTION} AS action
        FROM market_notes WHERE action <> 'HOLD')
    SELECT calls.*, seq AS fill_seq, ts AS fill_ts, close AS fill_price
    FROM calls LEFT JOIN {sql.bars()} bars
        ON calls.symbol = bars.symbol AND ts > posted_at AND ts <= posted_at + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY ts, seq) = 1"""

STREAM_HOURLY_BARS = f"""
    SELECT symbol, date_trunc('hour', ts) AS hour_start, first(close ORDER BY ts, seq) AS open,
        max(close) AS high, min(close) AS low, last(close ORDER BY ts, seq) AS close,
        count(*) AS n_ticks
    FROM {sql.bars()} WHERE published_at < hour_start + INTERVAL 70 MINUTE
    GROUP BY symbol, hour_start"""

STREAM_CROSSOVER_ALERTS = f"""
    WITH timely AS (FROM {sql.bars()} WHERE published_at <= ts + INTERVAL 10 MINUTE)
    SELECT symbol, ts, seq, close, short_ma, long_ma, signal
    FROM {sql.crossovers("timely")} WHERE signal IS NOT NULL"""

STREAM_PAPER_PORTFOLIO = f"""
    WITH fresh AS (
        SELECT *, count(*) OVER (PARTITION BY symbol) AS n_arrived FROM {sql.bars("labelled_bars")}
        QUALIFY ts = max(ts) OVER (PARTITION BY symbol ORDER BY seq))
    SELECT symbol, row_number() OVER w AS n_bars, n_arrived - n_bars AS n_stale,
        count(fill) OVER {sql.CUMULATIVE_FRAME} AS n_fills, ts AS last_ts, cash, units, portfolio_value
    FROM {sql.ledger("fresh", sql.LABEL_ACTION)} {sql.SERIES_WINDOW} QUALIFY lead(seq) OVER w IS NULL"""
