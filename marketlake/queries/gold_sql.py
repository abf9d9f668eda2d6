"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.gold`."""

from marketlake.queries import inputs_sql
from marketlake.queries.bronze_sql import ALL_CANDLES, ALL_MACRO, ALL_MARKET
from marketlake.queries.inputs_sql import (
    SNAPSHOTS_WITH_FEATURES,
    FEATURES,
    SNAPSHOTS,
    rate_change,
    spike_ratio,
)

FEATURE_VOLUME_SPIKE = f"SELECT coin_id, ingested_at, total_volume, vol_spike_ratio FROM {SNAPSHOTS_WITH_FEATURES}"
FEATURE_PRICE_VELOCITY = f"SELECT coin_id, ingested_at, current_price, price_velocity FROM {SNAPSHOTS_WITH_FEATURES}"
FEATURE_RSI = (
    f"SELECT coin_id, ingested_at, current_price, rsi_14 FROM {SNAPSHOTS_WITH_FEATURES}"
)
FEATURE_DOMINANCE = f"SELECT coin_id, ingested_at, market_cap, mcap_dominance_pct FROM {SNAPSHOTS_WITH_FEATURES}"

SPIKE_RATIO_LOOKBACKS = f"""
    SELECT coin_id, ingested_at,
        {spike_ratio(1)} AS ratio_1d, {spike_ratio(7)} AS ratio_7d, {spike_ratio(30)} AS ratio_30d
    FROM {SNAPSHOTS}"""

FEATURE_MACRO_DELTA = f"""
    SELECT coin_id, ingested_at, fed_funds_rate, {rate_change("fed_funds_rate")} AS macro_delta_rate,
        treasury_10y, {rate_change("treasury_10y")} AS treasury_delta
    FROM {SNAPSHOTS} LEFT JOIN {inputs_sql.macro_daily()} ON date = ingestion_date"""

GOLD_BUILD = f"SELECT * FROM {inputs_sql.GOLD_WITH_COPIES}"
GOLD_PER_SNAPSHOT = f"SELECT * FROM {inputs_sql.GOLD_PER_SNAPSHOT}"

FULL_REFRESH = f"""
    SELECT coin_id, ingested_at, open_time, ingestion_date, current_price, close, cpi, fed_funds_rate, treasury_10y,
        {FEATURES}
    FROM {inputs_sql.gold(inputs_sql.silver(False, ALL_MARKET, ALL_CANDLES, ALL_MACRO))}"""

RSI_WILDER = f"""
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT coin_id, ingested_at, row_number() OVER coin AS place,
            greatest(current_price - lag(current_price) OVER coin, 0) AS gain,
            greatest(lag(current_price) OVER coin - current_price, 0) AS loss
        FROM {SNAPSHOTS} WINDOW coin AS (PARTITION BY coin_id ORDER BY ingested_at)),
    smoothed(coin_id, place, gains, losses) AS (
        SELECT coin_id, 15::BIGINT, sum(gain) / 14, sum(loss) / 14 FROM moves WHERE place <= 15 GROUP BY coin_id
        UNION ALL
        SELECT m.coin_id, m.place, (13 * gains + gain) / 14, (13 * losses + loss) / 14
        FROM smoothed s JOIN moves m ON m.coin_id = s.coin_id AND m.place = s.place + 1)
    SELECT coin_id, ingested_at,
        CASE
            WHEN losses = 0 THEN 100
            WHEN 100 * gains / (gains + losses) < 0.000001 THEN 0
            ELSE 100 * gains / (gains + losses)
        END AS rsi_wilder
    FROM moves LEFT JOIN smoothed USING (coin_id, place)"""
