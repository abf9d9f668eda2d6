"""DuckDB SQL that reproduces the results of :mod:`marketlake.queries.streams` in a single batch over all rows."""

from marketlake.queries import candles_sql, inputs_sql, silver_sql
from marketlake.queries.bronze_sql import (
    ALL_MARKET,
    INGEST_CANDLES,
    INGEST_MACRO,
    INGEST_MARKETS,
)
from marketlake.queries.inputs_sql import (
    CANDLE_HISTORY,
    SNAPSHOTS_WITH_FEATURES,
    FEATURES,
    GOLD_PER_SNAPSHOT,
    SNAPSHOTS,
)
from marketlake.queries.models_sql import distance_scores

STREAM_BRONZE_INGEST = f"""
    SELECT 'market' AS source, response_id, item_no, id AS entity, current_price AS measure, ingested_at, ingestion_date
    FROM ({INGEST_MARKETS})
    UNION ALL
    SELECT 'candle', response_id, item_no, symbol, volume, ingested_at, ingestion_date FROM ({INGEST_CANDLES})
    UNION ALL
    SELECT 'macro', response_id, item_no, series_id, value, ingested_at, ingestion_date FROM ({INGEST_MACRO})"""

STREAM_SILVER_ENRICH = silver_sql.SILVER_LATEST_CANDLE
STREAM_MACRO_TABLE = silver_sql.PIVOT_MACRO
STREAM_PRICE_BARS = candles_sql.RESAMPLE_PRICE_BARS
STREAM_GOLD_FEATURES = (
    f"SELECT coin_id, ingested_at, {FEATURES} FROM {GOLD_PER_SNAPSHOT}"
)

STREAM_CURRENT_CANDLES = f"""
    SELECT symbol, "interval", open_time, open, high, low, close, volume, num_trades, ingested_at
    FROM {inputs_sql.current_candles(f"({INGEST_CANDLES})")}"""

STREAM_SPIKE_ALERTS = f"""
    SELECT coin_id, ingested_at, symbol, current_price, vol_spike_ratio,
        CASE WHEN vol_spike_ratio > 5 THEN 'red' ELSE 'amber' END AS severity
    FROM {SNAPSHOTS_WITH_FEATURES}
    WHERE vol_spike_ratio > 2.5"""

_CLOSED_CANDLES = inputs_sql.hourly_candles(
    f"(SELECT * FROM {CANDLE_HISTORY} WHERE {candles_sql.IS_CLOSED})"
)
STREAM_SNAPSHOT_CANDLE_MATCH = f"""
    SELECT coin_id, ingested_at, open_time, current_price, close, volume
    FROM {SNAPSHOTS} JOIN {_CLOSED_CANDLES} USING (coin_id)
    WHERE epoch_us(ingested_at) // 1000 - open_time BETWEEN 0 AND 3599999"""

_ALL_SNAPSHOTS_WITH_FEATURES = inputs_sql.with_market_features(
    inputs_sql.snapshots(ALL_MARKET, also_keep=", response_id")
)
STREAM_ANOMALY_SCORES = f"""
    SELECT coin_id, ingested_at, score, is_flagged FROM {distance_scores(_ALL_SNAPSHOTS_WITH_FEATURES)} WHERE response_id IS NOT NULL"""
