"""DuckDB SQL equivalents of the :mod:`barflow.plans.runs` jobs."""

from barflow.plans import common_sql as sql
from barflow.plans.ingest_sql import KLINE_PRICES, LOAD_PRICES, QUOTE_PRICES


def _as_ticks(prices_sql: str) -> str:
    return f"(SELECT symbol, ts, 0 AS seq, close FROM ({prices_sql}))"


def _backtest_report(prices_sql: str) -> str:
    return f"""
        SELECT symbol, ts, close, returns, rolling_mean, rolling_std, short_ma, long_ma, signal,
            action, portfolio_value
        FROM {sql.ledger(sql.schedule(sql.crossovers(sql.tradable(_as_ticks(prices_sql)))), "action")}
    """


BACKTEST_REPORT_KLINES = _backtest_report(KLINE_PRICES)

BACKTEST_REPORT_QUOTES = _backtest_report(QUOTE_PRICES)

SENTIMENT_SNAPSHOT = f"""
    SELECT symbol, ts, returns AS latest_return, rolling_mean, rolling_std,
        'Strongly Bullish' AS sentiment, 'BUY' AS action, {sql.SUMMARY} AS summary
    FROM {sql.features(_as_ticks(QUOTE_PRICES))} QUALIFY ts = max(ts) OVER (PARTITION BY symbol)"""

_REQUEST_WINDOW = "WINDOW w AS (PARTITION BY request_id ORDER BY ts)"
_REQUESTED_SCHEDULES = sql.schedule(
    sql.features("chosen", order=_REQUEST_WINDOW), _REQUEST_WINDOW
)

REQUESTED_RUNS = f"""
    WITH requests AS (
        SELECT request_id, requested_at, symbol, lower(run_mode) AS run_mode,
            CASE WHEN lower(run_mode) = 'sentiment' THEN 'quotes'
                WHEN lower(run_mode) = 'backtest' THEN coalesce(lower(source_name), 'quotes')
            END AS source_name,
            coalesce(bar_limit, 100) AS bar_limit
        FROM run_requests),
    chosen AS (
        SELECT request_id, ts, CASE WHEN close > 0 THEN close END AS close
        FROM requests JOIN ({LOAD_PRICES}) USING (source_name, symbol) WHERE ts <= requested_at
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) <= bar_limit),
    ends AS (
        FROM {sql.ledger(_REQUESTED_SCHEDULES, "action", order=_REQUEST_WINDOW)}
        QUALIFY ts = max(ts) OVER (PARTITION BY request_id))
    SELECT request_id,
        CASE WHEN source_name IS NULL THEN 'bad_mode'
            WHEN source_name NOT IN ('klines', 'quotes') THEN 'bad_source'
            WHEN step IS NULL THEN 'no_data' ELSE 'ok' END AS status,
        coalesce(step + 1, 0) AS n_bars, returns AS latest_return,
        CASE WHEN run_mode = 'backtest' THEN action WHEN step IS NOT NULL THEN 'BUY' END AS action,
        CASE WHEN run_mode = 'backtest' THEN portfolio_value END AS final_value
    FROM requests LEFT JOIN ends USING (request_id)"""
