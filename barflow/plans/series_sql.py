"""DuckDB SQL equivalents of the :mod:`barflow.plans.series` jobs."""

from barflow.plans import common_sql as sql

DROP_INCOMPLETE = """
    FROM labelled_bars
    WHERE NOT isnan(close) AND sentiment IS NOT NULL AND instruction IS NOT NULL"""

SERIES_LENGTH = f"""
    SELECT symbol, count(*) AS n_rows, count(DISTINCT seq) AS n_bars,
        count(DISTINCT seq) FILTER ({sql.HAS_VALID_PRICE}) AS n_priced,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM price_ticks GROUP BY symbol"""

INTERVAL_CLOSES = (
    f"SELECT symbol, ts AS hour_start, close, n_ticks FROM {sql.closes('hour')}"
)

GAP_FILLED_CLOSES = f"""
    WITH hourly AS {sql.closes("hour")},
    grid AS (
        SELECT symbol, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS hour_start
        FROM hourly GROUP BY symbol)
    SELECT grid.symbol, hour_start, close, date_diff('hour', ts, hour_start) AS stale_hours
    FROM grid ASOF JOIN hourly ON grid.symbol = hourly.symbol AND hour_start >= ts"""

RECENT_HISTORY = """
    SELECT symbol, ts, seq, close,
        (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC))::INT AS recency
    FROM (SELECT DISTINCT * FROM price_ticks) QUALIFY recency <= 100"""

PRICE_SPIKES = f"""
    SELECT *, CASE WHEN close > local_median THEN 'up' ELSE 'down' END AS direction
    FROM (
        SELECT symbol, ts, seq, close, median(close) OVER w AS local_median FROM {sql.bars()}
        WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
        QUALIFY count(*) OVER w = 5)
    WHERE close > 1.25 * local_median OR local_median > 1.25 * close"""

LATE_TICK_REPORT = f"""
    SELECT symbol, published_at::DATE AS publish_date, count(*) AS n_ticks,
        sum(n_copies - 1)::BIGINT AS n_repeats, count(*) FILTER (delay > 600000000) AS n_late,
        count(*) FILTER (ts < newest) AS n_out_of_order, max(delay) AS max_delay_us
    FROM (
        SELECT *, epoch_us(published_at) - epoch_us(ts) AS delay,
            max(ts) OVER {sql.PRECEDING_FRAME} AS newest
        FROM (SELECT * EXCLUDE (close), count(*) AS n_copies FROM price_ticks GROUP BY ALL)
        WINDOW w AS (PARTITION BY symbol ORDER BY seq))
    GROUP BY symbol, publish_date"""

CHART_DOWNSAMPLE = f"""
    FROM (
        SELECT symbol,
            (100 * (micros - min(micros) OVER w)
                // (max(micros) OVER w - min(micros) OVER w + 1))::INT AS bucket,
            ts, seq, close
        FROM (SELECT *, epoch_us(ts)::HUGEINT AS micros FROM {sql.bars()})
        WINDOW w AS (PARTITION BY symbol))
    WINDOW b AS (PARTITION BY symbol, bucket)
    QUALIFY 1 IN (
        row_number() OVER (b ORDER BY ts, seq), row_number() OVER (b ORDER BY ts DESC, seq DESC),
        row_number() OVER (b ORDER BY close, ts, seq),
        row_number() OVER (b ORDER BY close DESC, ts, seq))"""
