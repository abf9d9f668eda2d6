"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.markets` that have exact results."""

from marketlake.queries.inputs_sql import (
    SNAPSHOTS_WITH_FEATURES,
    SNAPSHOTS,
    macro_daily,
    value_versions,
)

DAILY_COIN_SUMMARY = f"""
    SELECT coin_id, ingestion_date, count(*) AS snapshots, arg_min(current_price, ingested_at) AS first_price,
        arg_max(current_price, ingested_at) AS last_price, min(current_price) AS low_price,
        max(current_price) AS high_price, max(vol_spike_ratio) AS max_spike_ratio,
        count(*) FILTER (vol_spike_ratio > 2.5) AS alerts, arg_max(rsi_14, ingested_at) AS last_rsi,
        avg(mcap_dominance_pct) AS avg_dominance_pct
    FROM {SNAPSHOTS_WITH_FEATURES}
    GROUP BY coin_id, ingestion_date"""

TOP_COINS_DAILY = f"""
    WITH ranked AS (
        SELECT *,
            (row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC, coin_id))::INTEGER AS cap_rank,
            100 * market_cap / sum(market_cap) OVER (PARTITION BY ingestion_date) AS share_pct
        FROM (
            SELECT coin_id, ingestion_date, arg_max(market_cap, ingested_at) AS market_cap
            FROM {SNAPSHOTS} WHERE market_cap > 0 GROUP BY ALL))
    SELECT today.ingestion_date, today.cap_rank, today.coin_id, today.market_cap, eve.cap_rank AS previous_rank,
        today.share_pct
    FROM ranked today
    LEFT JOIN ranked eve ON eve.coin_id = today.coin_id AND eve.ingestion_date = today.ingestion_date - 1
    WHERE today.cap_rank <= 10"""

MARKET_AND_MACRO_SENSITIVITY = f"""
    WITH closes AS (
        SELECT coin_id, ingestion_date AS date, arg_max(current_price, ingested_at) AS close
        FROM {SNAPSHOTS} WHERE current_price > 0 GROUP BY ALL),
    gains AS (
        SELECT today.coin_id, today.date, 100 * (today.close - eve.close) / eve.close AS gain
        FROM closes today JOIN closes eve ON eve.coin_id = today.coin_id AND eve.date = today.date - 1),
    rates AS (SELECT * FROM {macro_daily()} WHERE treasury_10y IS NOT NULL),
    factors AS (
        SELECT 'bitcoin' AS factor, date, gain AS move FROM gains WHERE coin_id = 'bitcoin'
        UNION ALL
        SELECT 'treasury_10y', today.date, today.treasury_10y - eve.treasury_10y
        FROM rates today JOIN rates eve ON eve.date = today.date - 1)
    SELECT coin_id, factor, count(*) AS days,
        CASE WHEN min(move) = max(move) THEN NULL WHEN min(gain) = max(gain) THEN 0 ELSE regr_slope(gain, move) END
            AS beta,
        CASE WHEN min(move) < max(move) AND min(gain) < max(gain) THEN corr(gain, move) END AS correlation
    FROM gains JOIN factors USING (date)
    GROUP BY coin_id, factor
    HAVING count(*) >= 10"""

COIN_SYMBOL_HISTORY = value_versions(SNAPSHOTS, "coin_id", "symbol")
