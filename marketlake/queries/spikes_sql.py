"""DuckDB SQL that reproduces the exact results of :mod:`marketlake.queries.spikes`."""

from marketlake.queries.inputs_sql import SNAPSHOTS_WITH_FEATURES, LABELS, SNAPSHOTS

_HOURS = (1, 4, 24)

SPIKE_EPISODES = f"""
    WITH rated AS (
        SELECT *, count(*) FILTER (vol_spike_ratio <= 2.5) OVER (PARTITION BY coin_id ORDER BY ingested_at) AS run,
            max(ingested_at) OVER (PARTITION BY coin_id) AS last_rated
        FROM {SNAPSHOTS_WITH_FEATURES} WHERE vol_spike_ratio IS NOT NULL),
    runs AS (
        SELECT coin_id, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS snapshots,
            max(vol_spike_ratio) AS peak_ratio, arg_min(current_price, ingested_at) AS first_price,
            arg_max(current_price, ingested_at) AS last_price, max(last_rated) AS last_rated
        FROM rated WHERE vol_spike_ratio > 2.5 GROUP BY coin_id, run)
    SELECT * EXCLUDE (first_price, last_price, last_rated),
        CASE WHEN first_price > 0 THEN 100 * (last_price - first_price) / first_price END AS price_change_pct,
        ended_at = last_rated AS is_open
    FROM runs"""

_RETURNS = ", ".join(f"""
    CASE WHEN a.current_price > 0 AND a.ingested_at + INTERVAL {hours} HOUR <= (SELECT max(ingested_at) FROM rated) THEN
        100 * (
            arg_max(later.current_price, later.ingested_at)
                FILTER (later.ingested_at <= a.ingested_at + INTERVAL {hours} HOUR) - a.current_price
        ) / a.current_price
    END AS return_{hours}h_pct""" for hours in _HOURS)
ALERT_FORWARD_RETURNS = f"""
    WITH rated AS {SNAPSHOTS_WITH_FEATURES}
    SELECT a.coin_id, a.ingested_at, a.vol_spike_ratio, a.current_price, {_RETURNS}
    FROM (SELECT * FROM rated WHERE vol_spike_ratio > 2.5) a
    LEFT JOIN rated later ON later.coin_id = a.coin_id
        AND later.ingested_at > a.ingested_at AND later.ingested_at <= a.ingested_at + INTERVAL 24 HOUR
    GROUP BY a.coin_id, a.ingested_at, a.vol_spike_ratio, a.current_price"""

_PEAKS = ", ".join(
    f"max(vol_spike_ratio) FILTER (ingested_at >= as_of - INTERVAL {hours} HOUR) AS spike_{hours}h"
    for hours in _HOURS
)
SPIKE_HEATMAP_HISTORY = f"""
    SELECT coin_id, as_of, {_PEAKS}
    FROM (SELECT *, date_trunc('hour', ingested_at) + to_hours(unnest(range(26))) AS as_of FROM {SNAPSHOTS_WITH_FEATURES})
    WHERE ingested_at BETWEEN as_of - INTERVAL 24 HOUR AND as_of
    GROUP BY coin_id, as_of"""

ALERT_THRESHOLD_SWEEP = f"""
    SELECT *, true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
        true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
    FROM (
        SELECT threshold, count(coin_id) AS alerts, count(DISTINCT coin_id) AS coins,
            count(*) FILTER (label) AS true_alerts, count(*) FILTER (NOT label) AS false_alerts,
            (SELECT count(*) FROM {SNAPSHOTS} JOIN {LABELS} USING (coin_id, ingested_at) WHERE label)
                - count(*) FILTER (label) AS missed
        FROM (SELECT unnest([1.5, 2, 2.5, 3, 4, 5])::DOUBLE AS threshold)
        LEFT JOIN (FROM {SNAPSHOTS_WITH_FEATURES} LEFT JOIN {LABELS} USING (coin_id, ingested_at)) ON vol_spike_ratio > threshold
        GROUP BY threshold)"""

SPIKE_BREADTH_HOURLY = f"""
    SELECT hour, count(*) AS coins, count(*) FILTER (peak > 2.5 AND peak <= 5) AS amber_coins,
        count(*) FILTER (peak > 5) AS red_coins, 100 * count(*) FILTER (peak > 2.5) / count(*) AS spiking_pct
    FROM (
        SELECT coin_id, date_trunc('hour', ingested_at) AS hour, max(vol_spike_ratio) AS peak
        FROM {SNAPSHOTS_WITH_FEATURES} GROUP BY ALL)
    GROUP BY hour"""

CO_SPIKING_GROUPS = f"""
    WITH RECURSIVE hours AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY coin_id) AS alert_hours
        FROM (
            SELECT DISTINCT coin_id, date_trunc('hour', ingested_at) AS hour
            FROM {SNAPSHOTS_WITH_FEATURES} WHERE vol_spike_ratio > 2.5)),
    links AS MATERIALIZED (
        SELECT a.coin_id, b.coin_id AS other FROM hours a JOIN hours b USING (hour)
        GROUP BY a.coin_id, b.coin_id, a.alert_hours, b.alert_hours
        HAVING 3 * count(*) >= a.alert_hours + b.alert_hours - count(*)),
    reached(coin_id, other) AS (
        FROM links UNION SELECT r.coin_id, l.other FROM reached r JOIN links l ON l.coin_id = r.other)
    SELECT coin_id, alert_hours, min(other) AS group_id, count(*) AS group_size
    FROM reached JOIN (SELECT DISTINCT coin_id, alert_hours FROM hours) USING (coin_id)
    GROUP BY coin_id, alert_hours"""

SPIKE_FREE_BASELINE = f"""
    WITH RECURSIVE passes(coin_id, volumes, removals) AS (
        SELECT coin_id, list(total_volume), 0 FROM {SNAPSHOTS} WHERE total_volume > 0 GROUP BY coin_id
        UNION ALL
        SELECT coin_id, [volume FOR volume IN volumes IF volume <= ceiling], removals + 1
        FROM (SELECT *, 2.5 * list_avg(volumes) AS ceiling FROM passes) WHERE list_max(volumes) > ceiling)
    SELECT coin_id, max(list_avg(volumes)) AS raw_mean, min(list_avg(volumes)) AS baseline, min(len(volumes)) AS kept,
        max(len(volumes)) - min(len(volumes)) AS removed, max(removals) AS rounds
    FROM passes
    GROUP BY coin_id"""
