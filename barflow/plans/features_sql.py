"""DuckDB SQL equivalents of the jobs in :mod:`barflow.plans.features`."""

from barflow.plans import common_sql as sql

_EVERY_BAR = sql.rolling_statistics(sql.series())
_COMPLETE_BARS = sql.features(sql.series())

SIMPLE_RETURNS = f"SELECT symbol, ts, seq, close, returns FROM {_EVERY_BAR}"

ROLLING_MEAN = f"SELECT symbol, ts, seq, close, rolling_mean FROM {_EVERY_BAR}"

ROLLING_STD = f"SELECT symbol, ts, seq, close, rolling_std FROM {_EVERY_BAR}"

ROLLING_FEATURES = f"""
    SELECT symbol, ts, seq, close, returns, rolling_mean, rolling_std FROM {_COMPLETE_BARS}"""

LATEST_FEATURES = f"""
    SELECT symbol, ts, seq, returns AS latest_return, rolling_mean, rolling_std
    FROM {_COMPLETE_BARS} {sql.SERIES_WINDOW} QUALIFY lead(seq) OVER w IS NULL"""

POINT_IN_TIME_FEATURES = f"""
    SELECT symbol, ts, seq, close, lag(seq) OVER w AS feature_seq,
        lag(returns) OVER w AS latest_return,
        lag(rolling_mean) OVER w AS rolling_mean, lag(rolling_std) OVER w AS rolling_std
    FROM {_COMPLETE_BARS} {sql.SERIES_WINDOW}"""

TIME_WINDOW_FEATURES = f"""
    SELECT symbol, ts, seq, count(*) OVER w AS n_bars, avg(close) OVER w AS rolling_mean,
        stddev_samp(close) OVER w * (min(close) OVER w < max(close) OVER w)::INT AS rolling_std
    FROM {sql.bars()}
    WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)"""

FEATURES_AS_KNOWN = f"""
    WITH notes AS (SELECT DISTINCT note_id, symbol, posted_at FROM market_notes),
    known AS (
        SELECT note_id, max_by(seq, (ts, seq)) AS tick_seq, max_by(close, (ts, seq), 5) AS recent
        FROM notes JOIN {sql.bars()} USING (symbol)
        WHERE ts <= posted_at AND published_at <= posted_at GROUP BY note_id HAVING count(*) >= 5)
    SELECT note_id, symbol, posted_at, tick_seq, recent[1] / recent[2] - 1 AS latest_return,
        list_avg(recent) AS rolling_mean, {sql.sample_stddev("recent")} AS rolling_std
    FROM notes LEFT JOIN known USING (note_id)"""
