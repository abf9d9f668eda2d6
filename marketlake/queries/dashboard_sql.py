"""DuckDB reference SQL for :mod:`marketlake.queries.dashboard`."""

from marketlake.queries.bronze_sql import ALL_CANDLES, ALL_MACRO, ALL_MARKET
from marketlake.queries.inputs_sql import (
    SNAPSHOTS_WITH_FEATURES,
    GOLD_WITH_COPIES,
    gold,
    silver,
)


def _with_age(source_sql: str) -> str:
    return f"""WITH shown AS (
        SELECT *, max(ingested_at) OVER () AS as_of, (epoch_us(as_of) - epoch_us(ingested_at)) / 3600e6 AS hours_old
        FROM {source_sql})"""


_PRICES = "SELECT coin_id, symbol, ingested_at, current_price FROM shown WHERE hours_old <= 24 ORDER BY ingested_at"

_PEAKS = ", ".join(
    f"max(vol_spike_ratio) FILTER (hours_old <= {hours}) AS spike_{hours}h"
    for hours in (1, 4, 24)
)
_SPIKES = f"""
    SELECT *, CASE WHEN spike_24h > 5 THEN 'red' WHEN spike_24h > 2.5 THEN 'amber' ELSE 'none' END AS severity
    FROM (SELECT coin_id, symbol, {_PEAKS} FROM shown WHERE hours_old <= 24 GROUP BY ALL)
    ORDER BY spike_1h DESC NULLS LAST"""

_DOMINANCE = """
    SELECT coin_id, symbol, date_trunc('hour', ingested_at) AS hour, avg(mcap_dominance_pct) AS avg_dominance_pct
    FROM shown WHERE hours_old <= 168 AND coin_id IN ('bitcoin', 'ethereum') GROUP BY ALL ORDER BY hour"""

_ALERTS = """
    SELECT coin_id, symbol, ingested_at, vol_spike_ratio,
        round(price_change_percentage_24h::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS price_delta_pct_24h,
        current_price, rsi_14
    FROM shown WHERE hours_old <= 24 AND vol_spike_ratio > 2.5
    ORDER BY hours_old, vol_spike_ratio DESC, coin_id LIMIT 100"""

PANEL_PRICE_TRACKER = f"{_with_age(SNAPSHOTS_WITH_FEATURES)} {_PRICES}"
PANEL_VOLUME_SPIKES = f"{_with_age(SNAPSHOTS_WITH_FEATURES)} {_SPIKES}"
PANEL_DOMINANCE = f"{_with_age(SNAPSHOTS_WITH_FEATURES)} {_DOMINANCE}"
PANEL_SPIKE_ALERTS = f"{_with_age(SNAPSHOTS_WITH_FEATURES)} {_ALERTS}"

_POINTS = f"""
    SELECT 'price_tracker' AS dataset, coin_id, symbol, ingested_at AS shown_at, current_price AS shown_value
    FROM ({_PRICES})
    UNION ALL SELECT 'volume_spikes', coin_id, symbol, (SELECT max(as_of) FROM shown), spike_24h FROM ({_SPIKES})
    UNION ALL SELECT 'mcap_dominance', coin_id, symbol, hour, avg_dominance_pct FROM ({_DOMINANCE})
    UNION ALL SELECT 'spike_alerts', coin_id, symbol, ingested_at, vol_spike_ratio FROM ({_ALERTS})"""

DASHBOARD_REFRESH = f"{_with_age(GOLD_WITH_COPIES)} {_POINTS}"

LIVE_DASHBOARD = f"""
    {_with_age(gold(silver(True, ALL_MARKET, ALL_CANDLES, ALL_MACRO)))},
    checks(check_name, observed) AS (
        SELECT 'market_has_rows', count(*) FROM {ALL_MARKET}
        UNION ALL SELECT 'candles_has_rows', count(*) FROM {ALL_CANDLES}
        UNION ALL SELECT 'macro_has_rows', count(*) FROM {ALL_MACRO}
        UNION ALL SELECT unnest(['silver_has_rows', 'gold_has_rows']), count(*) FROM shown
        UNION ALL SELECT 'silver_no_null_prices', count(*) - count(current_price) FROM shown
        UNION ALL SELECT 'gold_has_spike_ratio', count(vol_spike_ratio) FROM shown
        UNION ALL SELECT 'gold_rsi_in_bounds', count(*) FILTER (rsi_14 NOT BETWEEN 0 AND 100) FROM shown
        UNION ALL SELECT 'gold_dominance_sums', round(max(abs(shares - 100)), 4)
        FROM (SELECT sum(mcap_dominance_pct) AS shares FROM shown GROUP BY ingested_at))
    SELECT dataset, coin_id AS subject, symbol, shown_at, shown_value FROM ({_POINTS})
    UNION ALL SELECT 'checks', check_name, NULL, (SELECT max(as_of) FROM shown), observed FROM checks"""
