"""DuckDB reference SQL for :mod:`marketlake.queries.bronze`."""

from marketlake.queries.inputs_sql import CANDLE_HISTORY, MACRO_HISTORY, MARKET_HISTORY


def _validated_responses_sql(
    table: str, array_path: str, is_known_series: str = "true"
) -> str:
    return f"""(
        SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
            CASE
                WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document, '{array_path}') IS DISTINCT FROM 'ARRAY' THEN 'bad_shape'
                WHEN NOT ({is_known_series}) THEN 'unknown_series'
            END AS reason,
            json_extract(document, '{array_path}[*]') AS elements
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {table}))"""


def _elements(validated_sql: str) -> str:
    return f"""(
        SELECT * EXCLUDE (elements, body, document), unnest(elements) AS element,
            (generate_subscripts(elements, 1) - 1)::INTEGER AS item_no
        FROM {validated_sql}
        WHERE reason IS NULL)"""


def _extract_string(path: str) -> str:
    return f"json_extract_string(element, '${path}')"


def _extract_double(path: str) -> str:
    is_decimal = rf"regexp_full_match({_extract_string(path)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    number = f"TRY_CAST({_extract_string(path)} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def _extract_long(path: str) -> str:
    return rf"CASE WHEN regexp_full_match({_extract_string(path)}, '[+-]?\d+') THEN TRY_CAST({_extract_string(path)} AS BIGINT) END"


_IS_ISO_DATE = rf"regexp_full_match({_extract_string('.date')}, '\d{{4}}-\d\d-\d\d')"
_DATE = (
    f"CASE WHEN {_IS_ISO_DATE} THEN TRY_CAST({_extract_string('.date')} AS DATE) END"
)
_INGESTION_TIME_COLUMNS = (
    "fetched_at AS ingested_at, fetched_at::DATE AS ingestion_date"
)
_MARKET_RESPONSES = _validated_responses_sql("market_responses", "$")
_CANDLE_RESPONSES = _validated_responses_sql("candle_responses", "$")
_MACRO_RESPONSES = _validated_responses_sql(
    "macro_responses",
    "$.observations",
    "series_id IN (SELECT series_id FROM series_map)",
)

INGEST_MARKETS = f"""
    SELECT response_id, item_no, {_extract_string(".id")} AS id, {_extract_string(".symbol")} AS symbol, {_extract_string(".name")} AS name,
        {_extract_string(".image")} AS image, {_extract_double(".current_price")} AS current_price,
        {_extract_double(".market_cap")} AS market_cap, {_extract_double(".total_volume")} AS total_volume,
        {_extract_double(".price_change_percentage_24h")} AS price_change_percentage_24h,
        {_extract_double(".circulating_supply")} AS circulating_supply, {_extract_double(".max_supply")} AS max_supply,
        {_extract_double(".roi.times")} AS roi_times, {_extract_string(".roi.currency")} AS roi_currency,
        {_extract_double(".roi.percentage")} AS roi_percentage, {_extract_string(".last_updated")} AS last_updated, {_INGESTION_TIME_COLUMNS}
    FROM {_elements(_MARKET_RESPONSES)}
    WHERE {_extract_string(".id")} IS NOT NULL"""

INGEST_CANDLES = f"""
    SELECT response_id, item_no, symbol, "interval", {_extract_long("[0]")} AS open_time, {_extract_double("[1]")} AS open,
        {_extract_double("[2]")} AS high, {_extract_double("[3]")} AS low, {_extract_double("[4]")} AS close, {_extract_double("[5]")} AS volume,
        {_extract_long("[6]")} AS close_time, {_extract_double("[7]")} AS quote_asset_volume, {_extract_long("[8]")} AS num_trades, {_INGESTION_TIME_COLUMNS}
    FROM {_elements(_CANDLE_RESPONSES)}
    WHERE {_extract_long("[0]")} IS NOT NULL"""

INGEST_MACRO = f"""
    SELECT response_id, item_no, series_id, indicator, {_DATE} AS date, {_extract_double(".value")} AS value, {_INGESTION_TIME_COLUMNS}
    FROM {_elements(_MACRO_RESPONSES)} JOIN series_map USING (series_id)
    WHERE {_DATE} IS NOT NULL"""

_SOURCES = (
    ("market", _MARKET_RESPONSES, INGEST_MARKETS, _extract_string(".id"), "no_id"),
    ("candle", _CANDLE_RESPONSES, INGEST_CANDLES, _extract_long("[0]"), "no_open_time"),
    ("macro", _MACRO_RESPONSES, INGEST_MACRO, _DATE, "bad_date"),
)

INGESTION_JOB = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, ingestion_date, responses, unusable_responses, coalesce(loaded, 0) AS rows_loaded
    FROM (
        SELECT fetched_at::DATE AS ingestion_date, count(*) AS responses, count(reason) AS unusable_responses
        FROM {validated_sql} GROUP BY ALL)
    LEFT JOIN (SELECT ingestion_date, count(*) AS loaded FROM ({ingest_sql}) GROUP BY ALL) USING (ingestion_date)"""
    for source, validated_sql, ingest_sql, _, _ in _SOURCES
)

REJECTED_RESPONSES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, response_id, -1 AS item_no, fetched_at, reason FROM {validated_sql} WHERE reason IS NOT NULL
    UNION ALL
    SELECT '{source}', response_id, item_no, fetched_at, '{reason}' FROM {_elements(validated_sql)} WHERE {required_field} IS NULL"""
    for source, validated_sql, _, required_field, reason in _SOURCES
)

QUARANTINE_REPLAY = f"""
    WITH added AS (SELECT series_id FROM series_map WHERE series_id NOT IN ('FEDFUNDS', 'CPIAUCSL', 'DGS10'))
    SELECT * EXCLUDE (ingestion_date), CASE WHEN series_id IN (FROM added) THEN 'replayed' ELSE 'loaded' END AS state
    FROM ({INGEST_MACRO})
    UNION ALL BY NAME
    SELECT response_id, -1 AS item_no, series_id, fetched_at AS ingested_at,
        CASE WHEN reason IS NULL THEN 'resolved' ELSE 'open' END AS state, coalesce(reason, 'unknown_series') AS reason
    FROM {_MACRO_RESPONSES} WHERE reason IS NOT NULL OR series_id IN (FROM added)
    UNION ALL BY NAME
    SELECT response_id, item_no, series_id, fetched_at AS ingested_at, 'open' AS state, 'bad_date' AS reason
    FROM {_elements(_MACRO_RESPONSES)} WHERE {_DATE} IS NULL"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH members AS (
        SELECT fetched_at, member.key AS field_name, member.type, TRY_CAST(member.value AS DOUBLE) AS number
        FROM (SELECT * FROM {_elements(_MARKET_RESPONSES)} WHERE json_type(element) = 'OBJECT'), json_each(element) AS member
        QUALIFY row_number() OVER (PARTITION BY response_id, item_no, member.key ORDER BY member.id DESC) = 1)
    SELECT field_name,
        CASE
            WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN number = floor(number) THEN 'whole'
            ELSE 'fractional'
        END AS json_type,
        count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM members
    GROUP BY ALL"""

# Bronze tables after the responses have been appended to the history.
ALL_MARKET = f"(FROM {MARKET_HISTORY} UNION ALL BY NAME {INGEST_MARKETS})"
ALL_CANDLES = f"(FROM {CANDLE_HISTORY} UNION ALL BY NAME {INGEST_CANDLES})"
ALL_MACRO = f"(FROM {MACRO_HISTORY} UNION ALL BY NAME {INGEST_MACRO})"
