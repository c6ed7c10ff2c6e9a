"""DuckDB reference queries for :mod:`barflow.plans.backtests`."""

from barflow.plans import common_sql as sql

_THRESHOLD_LEDGER = sql.ledger(sql.predictions(sql.tradable()))
_SCHEDULE_LEDGER = sql.ledger(sql.schedule(sql.tradable()), "action")
_INSTRUCTION_LEDGER = sql.ledger(sql.bars("labelled_bars"), "instruction")

_FINAL_VALUE = "last(portfolio_value ORDER BY ts, seq) AS final_value"
_SCORE_COLUMNS = f"""
    count(*) FILTER (signal IN ('buy', 'sell')) AS n_predictions,
    count(*) FILTER (signal IN ('buy', 'sell') AND signal = actual) AS n_correct,
    n_correct / greatest(n_predictions, 1) AS accuracy, {_FINAL_VALUE}"""

THRESHOLD_BACKTEST = f"""
    SELECT symbol, ts, seq, close, returns, rolling_std, signal, actual, cash, units,
        portfolio_value
    FROM {_THRESHOLD_LEDGER}"""

DIRECTIONAL_ACCURACY = (
    f"SELECT symbol, {_SCORE_COLUMNS} FROM {_THRESHOLD_LEDGER} GROUP BY symbol"
)

SENTIMENT_BACKTEST = f"""
    SELECT symbol, ts, seq, close, sentiment, {sql.LABEL_ACTION} AS action, fill, portfolio_value
    FROM {sql.ledger(sql.tradable("labelled_bars"), sql.LABEL_ACTION)}"""

EQUITY_CURVE = f"""
    SELECT symbol, ts, seq, step, sentiment, action, portfolio_value FROM {_SCHEDULE_LEDGER}"""

EQUITY_TAIL = f"""
    SELECT symbol, ts, seq, (count(*) OVER (PARTITION BY symbol) - step)::INT AS recency, action,
        portfolio_value
    FROM {_SCHEDULE_LEDGER} QUALIFY recency <= 5"""

POSITIONS = (
    f"SELECT symbol, ts, seq, instruction, fill, in_market FROM {_INSTRUCTION_LEDGER}"
)

PORTFOLIO_LEDGER = f"""
    SELECT symbol, ts, seq, close, fill, in_market, entry_price, cash, units, portfolio_value
    FROM {_INSTRUCTION_LEDGER}"""

FINAL_VALUE = f"""
    SELECT symbol, ts, cash, units, portfolio_value AS final_value
    FROM {_INSTRUCTION_LEDGER} {sql.SERIES_WINDOW} QUALIFY lead(seq) OVER w IS NULL"""

CROSSOVER_BACKTEST = f"""
    SELECT symbol, ts, seq, close, signal, fill, portfolio_value,
        1000 * close / first_value(close) OVER w AS hold_value
    FROM {sql.ledger(sql.crossovers(sql.bars()))} {sql.SERIES_WINDOW}"""

NOTE_DRIVEN_BACKTEST = f"""
    WITH notes AS (
        SELECT symbol, posted_at, max(note_id) AS note_id,
            max_by({sql.TEXT_ACTION}, note_id) AS action
        FROM market_notes GROUP BY symbol, posted_at),
    acted AS (
        SELECT bars.*, ts < posted_at + INTERVAL 24 HOUR AS is_fresh,
            CASE WHEN is_fresh THEN note_id END AS note_id,
            CASE WHEN is_fresh THEN action ELSE 'HOLD' END AS action
        FROM {sql.bars()} bars
        ASOF LEFT JOIN notes ON bars.symbol = notes.symbol AND ts >= posted_at)
    SELECT symbol, ts, seq, note_id, action, portfolio_value FROM {sql.ledger("acted", "action")}"""

_STRATEGY_WINDOW = "WINDOW w AS (PARTITION BY symbol, strategy ORDER BY ts, seq)"

STRATEGY_COMPARISON = f"""
    WITH kept AS {sql.tradable()},
    orders AS (
        SELECT symbol, ts, seq, close, 'threshold' AS strategy, signal
        FROM {sql.predictions("kept")}
        UNION ALL SELECT symbol, ts, seq, close, 'crossover', signal FROM {sql.crossovers("kept")}
        UNION ALL SELECT symbol, ts, seq, close, 'schedule', action FROM {sql.schedule("kept")}
        UNION ALL SELECT symbol, ts, seq, close, 'buy_and_hold', 'buy' FROM kept),
    results AS (
        SELECT symbol, strategy, count(fill) AS n_fills, {_FINAL_VALUE}
        FROM {sql.ledger("orders", order=_STRATEGY_WINDOW)} GROUP BY symbol, strategy)
    SELECT *, (
        SELECT 1 + count(*) FROM results rival
        WHERE rival.symbol = own.symbol AND rival.final_value > own.final_value * (1 + 1e-9)
    )::INT AS place
    FROM results own"""

_CONFIG_WINDOW = "WINDOW w AS (PARTITION BY config_id, symbol ORDER BY ts, seq)"
_CONFIGS = """(
    FROM (
        SELECT config_id, strategy, coalesce(short_window, 5) AS n_short,
            coalesce(long_window, 20) AS n_long, coalesce(feature_window, 5) AS n_feature,
            coalesce(initial_cash, 1000) AS initial_cash
        FROM strategy_configs)
    WHERE isfinite(initial_cash) AND initial_cash > 0)"""


def _crossover_ledgers(bars: str, window_clause: str = _CONFIG_WINDOW) -> str:
    runs = f"(FROM {bars}, {_CONFIGS} WHERE strategy = 'crossover' AND least(n_short, n_long) >= 1)"
    signals = sql.crossovers(runs, "n_short", "n_long", window_clause)
    return sql.ledger(signals, cash="initial_cash", order=window_clause)


def _threshold_ledgers() -> str:
    series = sql.series(usable=sql.HAS_VALID_PRICE)
    runs = (
        f"(FROM {series}, {_CONFIGS} WHERE strategy = 'threshold' AND n_feature >= 2)"
    )
    predictions = sql.predictions(
        sql.features(runs, "n_feature", _CONFIG_WINDOW), _CONFIG_WINDOW
    )
    return sql.ledger(predictions, cash="initial_cash", order=_CONFIG_WINDOW)


CROSSOVER_SWEEP = f"""
    SELECT config_id, symbol, count(signal) AS n_signals, count(fill) AS n_fills, {_FINAL_VALUE}
    FROM {_crossover_ledgers(sql.bars())} GROUP BY config_id, symbol"""

THRESHOLD_SWEEP = f"""
    SELECT config_id, symbol, {_SCORE_COLUMNS} FROM {_threshold_ledgers()} GROUP BY config_id, symbol"""

WALK_FORWARD_SELECTION = f"""
    WITH weeks AS (
        SELECT config_id, symbol, initial_cash, date_trunc('week', ts)::DATE AS week_start,
            {_FINAL_VALUE}
        FROM {_crossover_ledgers(sql.closes("hour"))} GROUP BY ALL),
    growths AS (
        SELECT *, final_value / coalesce(lag(final_value) OVER w, initial_cash) AS growth
        FROM weeks WINDOW w AS (PARTITION BY config_id, symbol ORDER BY week_start)),
    best AS (
        SELECT test.symbol, test.week_start, test.config_id, train.growth AS train_growth,
            test.growth AS test_growth
        FROM growths test JOIN growths train ON test.symbol = train.symbol
            AND test.config_id = train.config_id AND test.week_start = train.week_start + 7
        QUALIFY train.growth * (1 + 1e-9)
            >= max(train.growth) OVER (PARTITION BY test.symbol, test.week_start))
    FROM best QUALIFY config_id = min(config_id) OVER (PARTITION BY symbol, week_start)"""

_INTERVAL_BARS = f"""(
    SELECT symbol, interval_minutes, start AS ts, 0 AS seq, last(close ORDER BY ts, seq) AS close
    FROM (
        SELECT *, time_bucket(to_minutes(interval_minutes), ts) AS start
        FROM {sql.bars()}, (VALUES (15), (60), (240)) intervals (interval_minutes))
    GROUP BY symbol, interval_minutes, start)"""
_RUN_WINDOW = (
    "WINDOW w AS (PARTITION BY config_id, symbol, interval_minutes ORDER BY ts)"
)

TUNED_BACKTEST_REPORT = f"""
    WITH bars AS {_crossover_ledgers(_INTERVAL_BARS, _RUN_WINDOW)},
    best AS (
        SELECT symbol, interval_minutes, config_id,
            last(portfolio_value / initial_cash ORDER BY ts) AS growth
        FROM bars GROUP BY symbol, interval_minutes, config_id
        QUALIFY growth * (1 + 1e-9) >= max(growth) OVER (PARTITION BY symbol)),
    chosen AS (
        FROM best
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY interval_minutes, config_id) = 1)
    SELECT symbol, ts AS bar_start, interval_minutes, config_id, close, short_ma, long_ma,
        if(signal = 'buy', close, NULL) AS buy_marker,
        if(signal = 'sell', close, NULL) AS sell_marker, portfolio_value
    FROM bars JOIN chosen USING (symbol, interval_minutes, config_id)"""
