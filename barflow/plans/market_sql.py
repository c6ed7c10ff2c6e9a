"""DuckDB SQL equivalents of the jobs in :mod:`barflow.plans.market`."""

from barflow.plans import common_sql as sql

MARKET_BREADTH = f"""
    SELECT coalesce(sector, 'unknown') AS sector, ts::DATE AS trade_date,
        count(DISTINCT symbol) AS n_symbols,
        count(*) FILTER (ends_day AND regime = 1) AS n_rising,
        count(*) FILTER (ends_day AND regime = -1) AS n_falling,
        count(*) FILTER (signal = 'buy') AS n_buys, count(*) FILTER (signal = 'sell') AS n_sells
    FROM (
        SELECT *, lead(ts::DATE) OVER w IS DISTINCT FROM ts::DATE AS ends_day
        FROM {sql.crossovers(sql.bars())} {sql.SERIES_WINDOW}
    ) LEFT JOIN instruments USING (symbol)
    GROUP BY 1, 2"""

BOOK_DAILY_VALUE = f"""
    WITH closings AS (
        SELECT symbol, ts::DATE AS closed_on, in_market, portfolio_value
        FROM {sql.ledger(sql.tradable("labelled_bars"), sql.LABEL_ACTION)} {sql.SERIES_WINDOW}
        QUALIFY lead(ts::DATE) OVER w IS DISTINCT FROM ts::DATE),
    calendar AS (
        SELECT unnest(generate_series(min(closed_on), max(closed_on), INTERVAL 1 DAY))::DATE
            AS trade_date
        FROM closings),
    states AS (
        FROM calendar JOIN closings ON closed_on <= trade_date
        QUALIFY closed_on = max(closed_on) OVER (PARTITION BY symbol, trade_date))
    SELECT coalesce(sector, 'unknown') AS sector, trade_date, count(*) AS n_accounts,
        count(*) FILTER (in_market) AS n_invested, sum(portfolio_value) AS book_value
    FROM states LEFT JOIN instruments USING (symbol) GROUP BY 1, 2"""

DAILY_TOP_MOVERS = f"""
    SELECT trade_date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
        (row_number() OVER w)::INT AS place, symbol, close, daily_return
    FROM {sql.daily_returns()} WHERE daily_return <> 0
    WINDOW w AS (PARTITION BY trade_date, daily_return > 0 ORDER BY abs(daily_return) DESC, symbol)
    QUALIFY place <= 10"""

MARKET_BETA = f"""
    SELECT symbol, count(*) AS n_days,
        CASE WHEN max(market) - min(market) <= 1e-12 THEN NULL
            WHEN max(own) - min(own) <= 1e-12 THEN 0 ELSE regr_slope(own, market) END AS beta,
        CASE WHEN least(max(market) - min(market), max(own) - min(own)) > 1e-12
            THEN corr(own, market) END AS correlation
    FROM (
        SELECT symbol, daily_return AS own,
            median(daily_return) OVER (PARTITION BY trade_date) AS market
        FROM {sql.daily_returns()})
    GROUP BY symbol HAVING n_days >= 10"""

PEER_CORRELATIONS = f"""
    WITH peers AS (FROM {sql.daily_returns()} JOIN instruments USING (symbol))
    SELECT peer_group_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
        corr(a.daily_return, b.daily_return) AS correlation
    FROM peers a JOIN peers b USING (peer_group_id, trade_date)
    WHERE a.symbol < b.symbol GROUP BY 1, 2, 3
    HAVING n_days >= 10 AND correlation >= 0.8
        AND max(a.daily_return) - min(a.daily_return) > 1e-12
        AND max(b.daily_return) - min(b.daily_return) > 1e-12"""

COMOVING_CLUSTERS = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer
        FROM ({PEER_CORRELATIONS})),
    reached AS (
        SELECT symbol, symbol AS origin FROM instruments
        UNION SELECT peer, origin FROM reached JOIN links USING (symbol))
    SELECT symbol, min(origin) AS cluster_symbol,
        count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY symbol"""
