"""Building blocks of the DuckDB statements in the ``*_sql`` modules.

The statements are meant to be obviously right rather than fast, and take other routes than the jobs
where there is one. Each block is a parenthesised subquery.
"""

HAS_VALID_PRICE = "isfinite(close) AND close > 0"
SERIES_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq)"
CUMULATIVE_FRAME = "(w ROWS UNBOUNDED PRECEDING)"
PRECEDING_FRAME = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

LABEL_ACTION = """CASE WHEN contains(sentiment, 'Bullish') THEN 'BUY'
    WHEN contains(sentiment, 'Bearish') THEN 'SELL' ELSE 'HOLD' END"""
TEXT_ACTION = """CASE WHEN contains(lower(body), 'buy') THEN 'BUY'
    WHEN contains(lower(body), 'sell') THEN 'SELL' ELSE 'HOLD' END"""
SUMMARY = "'📊 Simulated Sentiment: ' || sentiment || chr(10) || '→ Suggested action: ' || action"
DIRECTION = (
    "CASE WHEN returns > 0 THEN 'buy' WHEN returns < 0 THEN 'sell' ELSE 'hold' END"
)


def series(table: str = "price_ticks", usable: str = "isfinite(close)") -> str:
    """The distinct rows of ``table``, with closes that are not ``usable`` set to null."""
    return f"(SELECT DISTINCT * REPLACE (CASE WHEN {usable} THEN close END AS close) FROM {table})"


def bars(table: str = "price_ticks") -> str:
    """The distinct rows of ``table`` that have a finite, positive close."""
    return f"(SELECT DISTINCT * FROM {table} WHERE {HAS_VALID_PRICE})"


def closes(unit: str) -> str:
    """The last priced tick of each symbol and hour or day."""
    return f"""(
        SELECT symbol, start AS ts, 0 AS seq, last(close ORDER BY ts, seq) AS close,
            count(*) AS n_ticks
        FROM (SELECT *, date_trunc('{unit}', ts)::TIMESTAMP AS start FROM {bars()})
        GROUP BY symbol, start)"""


def sample_stddev(values: str) -> str:
    """The sample standard deviation of a list, exactly 0 if it is flat."""
    return (
        f"list_stddev_samp({values}) * (list_min({values}) < list_max({values}))::INT"
    )


def rolling_statistics(
    source: str, window: int | str = 5, order: str = SERIES_WINDOW
) -> str:
    """Add ``returns``, ``rolling_mean`` and ``rolling_std``."""
    return f"""(
        SELECT * EXCLUDE (recent),
            CASE WHEN list_count(recent) = {window} THEN list_avg(recent) END AS rolling_mean,
            CASE WHEN list_count(recent) = {window} THEN {sample_stddev("recent")} END AS rolling_std
        FROM (
            SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS returns,
                list(close) OVER (w ROWS {window} - 1 PRECEDING) AS recent
            FROM {source} {order}))"""


def features(source: str, window: int | str = 5, order: str = SERIES_WINDOW) -> str:
    """The rows of :func:`statistics` that have all three."""
    return f"(FROM {rolling_statistics(source, window, order)} WHERE returns + rolling_std IS NOT NULL)"


def tradable(table: str = "price_ticks") -> str:
    """The bars of ``table`` whose last five closes are finite and positive, with features."""
    return features(series(table, HAS_VALID_PRICE))


def threshold(returns: str = "returns", spread: str = "rolling_std") -> str:
    """The threshold rule."""
    return f"""CASE WHEN abs({returns}) <= ({spread}) * (1 + 1e-9) THEN 'hold'
        WHEN {returns} > 0 THEN 'buy' ELSE 'sell' END"""


def predictions(source: str, order: str = SERIES_WINDOW) -> str:
    """Add the previous row's threshold rule as ``signal``, and ``actual``."""
    return f"""(
        SELECT *, lag({threshold()}, 1, '') OVER w AS signal, {DIRECTION} AS actual
        FROM {source} {order})"""


def regime_transitions(
    source: str, short: str, long: str, order: str = SERIES_WINDOW
) -> str:
    """Add ``regime``, ``previous_regime`` and ``signal`` for two averages."""
    return f"""(
        SELECT *, lag(regime, 1, 0) OVER w AS previous_regime,
            CASE WHEN regime <> lag(regime, 1, 0) OVER w
                THEN ['sell', NULL, 'buy'][regime + 2] END AS signal
        FROM (
            SELECT *, CASE WHEN abs({short} - {long}) > 1e-12 * greatest(abs({short}), abs({long}))
                THEN sign({short} - {long}) ELSE 0 END::INT AS regime
            FROM {source})
        {order})"""


def crossovers(
    source: str, short: int | str = 5, long: int | str = 20, order: str = SERIES_WINDOW
) -> str:
    """Add ``short_ma``, ``long_ma`` and their :func:`edges`."""

    def mean(n: int | str) -> str:
        frame = f"(w ROWS {n} - 1 PRECEDING)"
        return f"CASE WHEN count(close) OVER {frame} = {n} THEN avg(close) OVER {frame} END"

    averaged = f"""(
        SELECT *, {mean(short)} AS short_ma, {mean(long)} AS long_ma FROM {source} {order})"""
    return regime_transitions(averaged, "short_ma", "long_ma", order)


def schedule(source: str, order: str = SERIES_WINDOW) -> str:
    """Add ``step``, ``sentiment`` and ``action`` from the repeating schedule."""
    return f"""(
        SELECT *,
            ['Strongly Bullish', 'Slightly Bullish', 'Neutral', 'Slightly Bearish',
                'Strongly Bearish'][step % 5 + 1] AS sentiment,
            ['BUY', 'BUY', 'HOLD', 'SELL', 'SELL'][step % 5 + 1] AS action
        FROM (SELECT *, row_number() OVER w - 1 AS step FROM {source} {order}))"""


def ledger(
    source: str, signal: str = "signal", cash: str = "1000", order: str = SERIES_WINDOW
) -> str:
    """Add an account's state. Its value compounds the price ratio of each bar it is invested in."""
    wants = f"CASE lower({signal}) WHEN 'buy' THEN true WHEN 'sell' THEN false END"
    return f"""(
        SELECT *, CASE WHEN in_market THEN 0 ELSE portfolio_value END AS cash,
            CASE WHEN in_market THEN portfolio_value / close ELSE 0 END AS units
        FROM (
            SELECT *,
                CASE WHEN in_market > was_in THEN 'buy' WHEN in_market < was_in THEN 'sell'
                END AS fill,
                CASE WHEN in_market THEN
                    last_value(if(in_market > was_in, close, NULL) IGNORE NULLS) OVER {CUMULATIVE_FRAME}
                END AS entry_price,
                {cash} * product(CASE WHEN was_in THEN ratio ELSE 1 END) OVER {CUMULATIVE_FRAME}
                    AS portfolio_value
            FROM (
                SELECT *, close / lag(close) OVER w AS ratio,
                    coalesce(last_value({wants} IGNORE NULLS) OVER {CUMULATIVE_FRAME}, false) AS in_market,
                    coalesce(last_value({wants} IGNORE NULLS) OVER {PRECEDING_FRAME}, false) AS was_in
                FROM {source} {order})
            {order}))"""


def trades() -> str:
    """The crossover strategy's trades."""
    return f"""(
        SELECT symbol, trade_no, min(ts) AS entry_ts, min(entry_price) AS entry_price,
            min(ts) FILTER (fill = 'sell') AS exit_ts,
            min(close) FILTER (fill = 'sell') AS exit_price,
            count(*) - 1 AS bars_held, last(close ORDER BY ts, seq) / min(entry_price) AS growth,
            min(close) AS lowest_close, max(close) AS highest_close
        FROM (
            SELECT *, count(*) FILTER (fill = 'buy') OVER {CUMULATIVE_FRAME} AS trade_no
            FROM {ledger(crossovers(bars()))} {SERIES_WINDOW})
        WHERE in_market OR was_in GROUP BY symbol, trade_no)"""


def daily_returns() -> str:
    """Each symbol's return from one calendar day's last close to the next day's."""
    return f"""(
        WITH days AS {closes("day")}
        SELECT today.symbol, today.ts::DATE AS trade_date, today.close,
            today.close / yesterday.close - 1 AS daily_return
        FROM days today JOIN days yesterday
            ON today.symbol = yesterday.symbol AND today.ts = yesterday.ts + INTERVAL 1 DAY)"""
