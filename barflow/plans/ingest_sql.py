"""DuckDB SQL equivalents of the jobs in :mod:`barflow.plans.ingest`."""

from barflow.sources.klines import CANDLE_FIELDS


def _parse_finite(text: str) -> str:
    return f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _parse_json_bodies(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc
        FROM (SELECT DISTINCT * FROM {table}))"""


def _unnest_json_array(table: str, path: str) -> str:
    return f"""(
        SELECT payload_id, symbol, stored_at, unnest(items) AS item,
            generate_subscripts(items, 1)::INT - 1 AS item_no
        FROM (SELECT *, json_extract(doc, '{path}[*]') AS items FROM {_parse_json_bodies(table)}))"""


_FIELD_PARSERS = {"long": _parse_integer, "double": _parse_finite, "string": str}
_FIELDS = ", ".join(
    _FIELD_PARSERS[dtype](f"(item ->> {index})") + f' AS "{name}"'
    for index, (name, dtype) in enumerate(CANDLE_FIELDS.items())
)

_ALL_CANDLES = f"""(
    SELECT * EXCLUDE (item), {_FIELDS},
        coalesce(json_array_length(item) <> 12, true) AS bad_shape,
        coalesce(open_time NOT BETWEEN 0 AND 253402300799999, true) AS bad_time,
        (item ->> 4) IS NOT NULL AND try_cast(item ->> 4 AS DOUBLE) IS NULL AS bad_price
    FROM {_unnest_json_array("kline_payloads", "$")})"""

KLINE_REJECTS = f"""
    SELECT payload_id, symbol, reason,
        CASE WHEN reason = 'api_error' THEN doc ->> '$.code' END AS error_code,
        CASE WHEN reason = 'api_error' THEN doc ->> '$.msg' END AS message
    FROM (
        SELECT *, CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN (doc -> '$.code')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                THEN 'api_error'
            WHEN json_type(doc) <> 'ARRAY' OR bad_shape THEN 'bad_shape'
            WHEN bad_time THEN 'bad_time'
            WHEN bad_price THEN 'bad_price' END AS reason
        FROM {_parse_json_bodies("kline_payloads")} LEFT JOIN (
            SELECT payload_id, bool_or(bad_shape) AS bad_shape, bool_or(bad_time) AS bad_time,
                bool_or(bad_price) AS bad_price
            FROM {_ALL_CANDLES} GROUP BY payload_id) USING (payload_id))
    WHERE reason IS NOT NULL"""

_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$"

_ALL_QUOTES = f"""(
    SELECT * EXCLUDE (item),
        regexp_extract(item ->> '$.timestamp', '{_ISO_TIMESTAMP_PATTERN}', ['wall', 'sign', 'h', 'm']) AS parts,
        try_cast(parts['wall'] AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(parts['sign'] || parts['h'] AS INT) * 60
                + try_cast(parts['sign'] || parts['m'] AS INT), 0)) AS ts,
        item ->> '$.quote.USD.price' AS price,
        {_parse_finite("price")} AS close,
        NOT json_exists(item, '$.quote.USD.price')
            OR (price IS NOT NULL AND try_cast(price AS DOUBLE) IS NULL) AS bad_price
    FROM {_unnest_json_array("quote_payloads", "$.data.quotes")})"""

QUOTE_REJECTS = f"""
    SELECT payload_id, symbol, CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.data.quotes') IS DISTINCT FROM 'ARRAY' THEN 'no_quotes'
            WHEN first_bad_time IS NOT NULL THEN 'bad_time'
            WHEN first_bad_price IS NOT NULL THEN 'bad_price' END AS reason,
        coalesce(first_bad_time, first_bad_price) AS quote_no
    FROM {_parse_json_bodies("quote_payloads")} LEFT JOIN (
        SELECT payload_id, min(item_no) FILTER (ts IS NULL) AS first_bad_time,
            min(item_no) FILTER (bad_price) AS first_bad_price
        FROM {_ALL_QUOTES} GROUP BY payload_id) USING (payload_id)
    WHERE reason IS NOT NULL"""

_VALID_CANDLES = f"""(
    SELECT *, epoch_ms(CASE WHEN NOT bad_time THEN open_time END) AS ts
    FROM {_ALL_CANDLES} ANTI JOIN ({KLINE_REJECTS}) USING (payload_id))"""
_VALID_QUOTES = f"(FROM {_ALL_QUOTES} ANTI JOIN ({QUOTE_REJECTS}) USING (payload_id))"
_QUALIFY_LATEST = """QUALIFY row_number()
    OVER (PARTITION BY symbol, ts ORDER BY payload_id DESC, item_no DESC) = 1"""

DOWNLOADED_PRICES = f"""
    SELECT 'klines' AS source_name, payload_id, symbol, stored_at, item_no, ts, close
    FROM {_VALID_CANDLES}
    UNION ALL SELECT 'quotes', payload_id, symbol, stored_at, item_no, ts, close FROM {_VALID_QUOTES}"""

KLINE_PRICES = (
    f"SELECT symbol, ts, close, payload_id FROM {_VALID_CANDLES} {_QUALIFY_LATEST}"
)

QUOTE_PRICES = (
    f"SELECT symbol, ts, close, payload_id FROM {_VALID_QUOTES} {_QUALIFY_LATEST}"
)

LOAD_PRICES = f"""
    SELECT 'klines' AS source_name, * FROM ({KLINE_PRICES})
    UNION ALL SELECT 'quotes', * FROM ({QUOTE_PRICES})"""

DECODE_KLINES = f"""
    SELECT payload_id, symbol, item_no AS candle_no, open_time, open, high, low, close, volume,
        close_time, quote_asset_volume, num_trades, taker_buy_base_volume, taker_buy_quote_volume,
        "ignore"
    FROM {_VALID_CANDLES}"""

PAYLOAD_FOLDER_INGEST = f"""
    WITH responses AS (
        SELECT source_name, payload_id, symbol, length(body) AS body_chars, count(*) AS n_copies
        FROM (SELECT 'klines' AS source_name, * FROM kline_payloads
            UNION ALL SELECT 'quotes', * FROM quote_payloads)
        GROUP BY ALL),
    rejects AS (
        SELECT 'klines' AS source_name, payload_id, reason FROM ({KLINE_REJECTS})
        UNION ALL SELECT 'quotes', payload_id, reason FROM ({QUOTE_REJECTS})),
    loaded AS (
        SELECT source_name, payload_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
        FROM ({DOWNLOADED_PRICES}) GROUP BY ALL)
    SELECT source_name, payload_id, symbol, n_copies,
        CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN n > 0 THEN 'loaded' ELSE 'empty' END
            AS status,
        coalesce(n, 0) AS n_prices, first_ts, last_ts, body_chars
    FROM responses LEFT JOIN rejects USING (source_name, payload_id)
        LEFT JOIN loaded USING (source_name, payload_id)"""

SOURCE_RECONCILIATION = f"""
    WITH from_klines AS (
        SELECT symbol, ts + INTERVAL 1 HOUR AS price_time, close AS kline_close
        FROM ({KLINE_PRICES}) JOIN instruments USING (symbol) WHERE close > 0),
    from_quotes AS (
        SELECT i.symbol, ts AS price_time, close AS quote_close
        FROM ({QUOTE_PRICES}) q JOIN instruments i ON q.symbol = i.asset WHERE close > 0)
    SELECT symbol, price_time, kline_close, quote_close, quote_close / kline_close AS ratio,
        CASE WHEN quote_close IS NULL THEN 'kline_only' WHEN kline_close IS NULL THEN 'quote_only'
            WHEN ratio BETWEEN 0.99 AND 1.01 THEN 'agree' ELSE 'differ' END AS status
    FROM from_klines FULL JOIN from_quotes USING (symbol, price_time)"""

CANDLE_REVISIONS = f"""
    WITH sightings AS (
        SELECT symbol, ts, payload_id, last(close ORDER BY item_no) AS close
        FROM {_VALID_CANDLES} GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY payload_id)
            - row_number() OVER (PARTITION BY symbol, ts, close ORDER BY payload_id) AS run
        FROM sightings),
    versions AS (
        SELECT symbol, ts, close, run, min(payload_id) AS first_payload_id, count(*) AS n_payloads
        FROM runs GROUP BY ALL)
    SELECT symbol, ts, (row_number() OVER w)::INT AS version_no, close, first_payload_id,
        n_payloads, lead(first_payload_id) OVER w AS replaced_by
    FROM versions WINDOW w AS (PARTITION BY symbol, ts ORDER BY first_payload_id)
    QUALIFY count(*) OVER (PARTITION BY symbol, ts) > 1"""

CANDLE_GAPS = f"""
    WITH covered AS (
        SELECT DISTINCT symbol, date_trunc('hour', ts) AS start
        FROM ({KLINE_PRICES}) WHERE close > 0)
    SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
    FROM (
        SELECT symbol, start + INTERVAL 1 HOUR AS gap_start,
            lead(start) OVER (PARTITION BY symbol ORDER BY start) AS gap_end
        FROM covered)
    WHERE gap_end > gap_start"""

CANDLE_AUDIT = f"""
    FROM (
        SELECT symbol, ts, unnest([
            CASE WHEN list_count([open_time, open, high, low, close, volume, close_time,
                quote_asset_volume, num_trades, taker_buy_base_volume, taker_buy_quote_volume]) < 11
                THEN 'missing_field' END,
            CASE WHEN low > high OR open < low OR open > high OR close < low OR close > high
                THEN 'price_range' END,
            CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END,
            CASE WHEN volume < 0 OR quote_asset_volume < 0 OR num_trades < 0
                OR taker_buy_base_volume < 0 OR taker_buy_quote_volume < 0
                THEN 'negative_amount' END,
            CASE WHEN taker_buy_base_volume > volume OR taker_buy_quote_volume > quote_asset_volume
                THEN 'taker_excess' END,
            CASE WHEN close_time <> open_time + 3599999 THEN 'bad_length' END]) AS fault, payload_id
        FROM (FROM {_VALID_CANDLES} {_QUALIFY_LATEST}))
    WHERE fault IS NOT NULL"""

DAILY_CANDLES = f"""
    SELECT symbol, ts::DATE AS trade_date, count(*) AS n_candles, first(open ORDER BY ts) AS open,
        max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close, sum(volume) AS volume,
        sum(num_trades)::BIGINT AS num_trades,
        sum(quote_asset_volume) / nullif(sum(volume), 0) AS vwap
    FROM (FROM {_VALID_CANDLES} {_QUALIFY_LATEST})
    WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
        AND volume >= 0 AND quote_asset_volume >= 0 AND num_trades >= 0
    GROUP BY symbol, trade_date"""
