"""Explicit schemas for all external inputs, so that schema inference is never needed."""

# The three polled feeds.
MARKET = "market"
CANDLE = "candle"
MACRO = "macro"
FEEDS = (MARKET, CANDLE, MACRO)

_INGESTION_TIME_FIELDS = "ingested_at string, ingestion_date string"

# One row per delivered API response, with its request parameters and raw body.
RESPONSE_SCHEMAS = {
    MARKET: "response_id bigint, fetched_at timestamp, http_status int, body string",
    CANDLE: "response_id bigint, fetched_at timestamp, symbol string, interval string, http_status int, body string",
    MACRO: "response_id bigint, fetched_at timestamp, series_id string, http_status int, body string",
}

# Sentinel HTTP status for a corrupt record in the landing zone, such as a partially written line.
CORRUPT_RECORD_STATUS = -1

# Exported bronze history, with ingestion timestamps as ISO 8601 strings.
HISTORY_SCHEMAS = {
    MARKET: (
        "id string, symbol string, name string, image string, current_price double, market_cap double, "
        "total_volume double, price_change_percentage_24h double, circulating_supply double, max_supply double, "
        f"roi struct<times: double, currency: string, percentage: double>, last_updated string, {_INGESTION_TIME_FIELDS}"
    ),
    CANDLE: (
        "symbol string, interval string, open_time bigint, open double, high double, low double, close double, "
        f"volume double, close_time bigint, quote_asset_volume double, num_trades bigint, {_INGESTION_TIME_FIELDS}"
    ),
    MACRO: f"series_id string, indicator string, date string, value double, {_INGESTION_TIME_FIELDS}",
}

LABEL_SCHEMA = "label_id bigint, coin_id string, ingested_at string, is_anomaly boolean, labeled_at timestamp"
PAIR_MAP_SCHEMA = "symbol string, coin_id string"
SERIES_MAP_SCHEMA = "series_id string, indicator string"
