"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.quality`."""

from marketlake.queries import inputs_sql
from marketlake.queries.inputs_sql import (
    COVERED_SNAPSHOTS,
    SNAPSHOTS_WITH_FEATURES,
    GOLD_WITH_COPIES,
    seconds,
)

TABLE_CHECKS = f"""
    WITH silver AS {inputs_sql.silver(only_latest=False)}, gold AS {inputs_sql.gold("silver")}
    SELECT 'market_has_rows' AS check_name, count(*)::DOUBLE AS observed, count(*) > 0 AS passed FROM market_raw
    UNION ALL SELECT 'candles_has_rows', count(*) AS n, n > 0 FROM candles_raw
    UNION ALL SELECT 'macro_has_rows', count(*) AS n, n > 0 FROM macro_raw
    UNION ALL SELECT 'silver_has_rows', count(*) AS n, n > 0 FROM silver
    UNION ALL SELECT 'silver_no_null_prices', count(*) FILTER (current_price IS NULL) AS n, n = 0 FROM silver
    UNION ALL SELECT 'gold_has_rows', count(*) AS n, n > 0 FROM gold
    UNION ALL SELECT 'gold_has_spike_ratio', count(vol_spike_ratio) AS n, n > 0 FROM gold
    UNION ALL SELECT 'gold_rsi_in_bounds', count(*) FILTER (rsi_14 NOT BETWEEN 0 AND 100) AS n, n = 0 FROM gold
    UNION ALL SELECT 'gold_dominance_sums', round(max(abs(shares - 100)), 4) AS n, coalesce(n < 0.01, false)
        FROM (SELECT sum(mcap_dominance_pct) AS shares FROM gold GROUP BY ingested_at)"""

_IS_CANDLE_IN_SCOPE = (
    """"interval" = '1h' AND symbol IN (SELECT symbol FROM pair_map)"""
)
_AUDIT_SOURCES = (
    ("market", inputs_sql.MARKET_HISTORY, "id, ingested_at", "current_price", "true"),
    (
        "candle",
        inputs_sql.CANDLE_HISTORY,
        "symbol, open_time",
        "volume",
        _IS_CANDLE_IN_SCOPE,
    ),
    ("macro", inputs_sql.MACRO_HISTORY, "series_id, date", "value", "true"),
)
CLEANING_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, ingestion_date, count(*) AS rows_in,
        count(*) FILTER (fault = 'scope') AS out_of_scope, count(*) FILTER (fault = 'value') AS missing_value,
        count(*) FILTER (fault IS NULL AND place > 1) AS superseded,
        count(*) FILTER (fault IS NULL AND place = 1) AS kept
    FROM (
        SELECT *, row_number() OVER (PARTITION BY fault, {key_cols} ORDER BY ingested_at DESC) AS place
        FROM (
            SELECT *,
                CASE WHEN NOT ({scope_filter}) THEN 'scope' WHEN isfinite({value_col}) IS NOT TRUE THEN 'value' END AS fault
            FROM {relation}))
    GROUP BY ingestion_date"""
    for source, relation, key_cols, value_col, scope_filter in _AUDIT_SOURCES
)

CHECK_SILVER_GRAIN = f"""
    SELECT coin_id, ingestion_date, snapshots, silver_rows, snapshots = silver_rows AS passed,
        copied_dominance_pct, true_dominance_pct
    FROM (
        SELECT coin_id, ingestion_date, count(*) AS snapshots, avg(mcap_dominance_pct) AS true_dominance_pct
        FROM {SNAPSHOTS_WITH_FEATURES} GROUP BY ALL)
    JOIN (
        SELECT coin_id, ingestion_date, count(*) AS silver_rows, avg(mcap_dominance_pct) AS copied_dominance_pct
        FROM {GOLD_WITH_COPIES} GROUP BY ALL) USING (coin_id, ingestion_date)"""

RECONCILE_PRICE_SOURCES = f"""
    SELECT coin_id, ingested_at::DATE AS ingestion_date, count(*) AS compared, count(*) FILTER (gap > 1) AS divergent,
        max(gap) AS max_gap_pct
    FROM (
        SELECT *, greatest(100 * (current_price - high) / high, 100 * (low - current_price) / low, 0) AS gap
        FROM {COVERED_SNAPSHOTS} WHERE low > 0 AND high >= low)
    GROUP BY ALL"""

SNAPSHOT_FRESHNESS = f"""
    SELECT coin_id, count(*) AS snapshots, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
        min(age) AS age_seconds, max(pause) AS longest_gap_seconds, count(*) FILTER (quote_age > 3600) AS stale_quotes
    FROM (
        SELECT *, max({seconds()}) OVER () - {seconds()} AS age,
            {seconds()} - lag({seconds()}) OVER (PARTITION BY coin_id ORDER BY ingested_at) AS pause,
            {seconds()} - {seconds("TRY_CAST(last_updated AS TIMESTAMP)")} AS quote_age
        FROM {inputs_sql.snapshots(also_keep=", last_updated")})
    GROUP BY coin_id"""

POLL_HEALTH = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, make_timestamp(epoch_us(fetched_at))::DATE AS ingestion_date, count(*) AS responses,
        count(*) FILTER (http_status < 400) AS answered, count(*) - count(http_status) AS timed_out,
        count(*) FILTER (http_status = 429) AS throttled,
        count(*) FILTER (http_status // 100 = 4) - throttled AS refused,
        count(*) FILTER (http_status >= 500) AS server_errors, 100 * answered / responses AS answered_pct
    FROM {source}_responses
    GROUP BY ingestion_date""" for source in ("market", "candle", "macro"))

UNMAPPED_PAIRS = f"""
    SELECT symbol, count(*) AS candles, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
        sum(quote_asset_volume) FILTER (isfinite(quote_asset_volume)) AS quote_volume
    FROM {inputs_sql.current_candles()}
    WHERE "interval" = '1h' AND symbol NOT IN (SELECT symbol FROM pair_map)
    GROUP BY symbol"""
