"""DuckDB equivalents of the :mod:`barflow.plans.models` jobs that can be expressed in SQL."""

from barflow.plans import common_sql as sql

NEXT_RETURN_REGRESSION = f"""
    SELECT symbol, count(*) AS n_examples,
        if(abs(regr_intercept(y, x)) < 1e-12, 0, regr_intercept(y, x)) AS intercept,
        if(abs(regr_slope(y, x)) < 1e-12, 0, regr_slope(y, x)) AS slope,
        last(close ORDER BY ts, seq) * (1 + intercept + slope * last(y ORDER BY ts, seq))
            AS forecast_close
    FROM (
        SELECT *, close / lag(close) OVER w - 1 AS y,
            lag(close) OVER w / lag(close, 2) OVER w - 1 AS x
        FROM {sql.bars()} {sql.SERIES_WINDOW})
    WHERE x IS NOT NULL GROUP BY symbol HAVING n_examples >= 20 AND max(x) - min(x) > 1e-12"""
