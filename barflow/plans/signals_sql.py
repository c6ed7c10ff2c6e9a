"""DuckDB SQL equivalents of the :mod:`barflow.plans.signals` jobs."""

from barflow.plans import common_sql as sql

_COMPLETE_BARS = sql.features(sql.series())
_CROSSOVERS = sql.crossovers(sql.series())

THRESHOLD_SIGNAL = f"""
    SELECT symbol, ts, seq, returns, rolling_std, {sql.threshold()} AS signal,
        {sql.DIRECTION} AS actual
    FROM {_COMPLETE_BARS}"""

LAGGED_SIGNAL = (
    f"SELECT symbol, ts, seq, close, signal FROM {sql.predictions(_COMPLETE_BARS)}"
)

REALISED_DIRECTION = f"""
    SELECT symbol, ts, seq, returns, {sql.DIRECTION} AS actual
    FROM {sql.rolling_statistics(sql.series())} WHERE returns IS NOT NULL"""

CROSSOVER_SIGNALS = f"""
    SELECT symbol, ts, seq, close, short_ma, long_ma, regime, signal FROM {_CROSSOVERS}"""

MOVING_AVERAGES = f"SELECT symbol, ts, seq, close, short_ma, long_ma FROM {_CROSSOVERS}"

MA_REGIME = f"SELECT symbol, ts, seq, regime FROM {_CROSSOVERS}"

REGIME_EDGES = f"""
    SELECT symbol, ts, seq, previous_regime, regime, signal
    FROM {_CROSSOVERS} WHERE regime <> previous_regime"""

SIGNAL_EVENTS = f"""
    SELECT symbol, ts, seq, close, short_ma, long_ma, signal
    FROM {sql.crossovers(_COMPLETE_BARS)} WHERE signal IS NOT NULL"""

CHART_SERIES = f"""
    SELECT symbol, ts, seq, close, CASE WHEN signal = 'buy' THEN close END AS buy_marker,
        CASE WHEN signal = 'sell' THEN close END AS sell_marker
    FROM {sql.crossovers(_COMPLETE_BARS)}"""

PERIODIC_SCHEDULE = f"""
    SELECT symbol, ts, seq, step, sentiment, action FROM {sql.schedule(_COMPLETE_BARS)}"""

SENTIMENT_ACTION = f"""
    SELECT DISTINCT symbol, ts, seq, sentiment, {sql.LABEL_ACTION} AS action FROM labelled_bars"""

SENTIMENT_SUMMARY = f"""
    SELECT DISTINCT note_id, sentiment, {sql.LABEL_ACTION} AS action, {sql.SUMMARY} AS summary
    FROM market_notes"""

TEXT_ACTION = (
    f"SELECT DISTINCT note_id, symbol, {sql.TEXT_ACTION} AS action FROM market_notes"
)
