"""DuckDB reference SQL for :mod:`marketlake.queries.candles`."""

from marketlake.queries.inputs_sql import CANDLE_HISTORY, SNAPSHOTS, current_candles

_INTERVAL_MS = """(CASE "interval" WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 END)"""
IS_CLOSED = f"epoch_us(ingested_at) // 1000 >= open_time + {_INTERVAL_MS}"

RESAMPLE_PRICE_BARS = f"""
    SELECT coin_id, date_trunc('hour', ingested_at) AS bar_start, arg_min(current_price, ingested_at) AS open,
        max(current_price) AS high, min(current_price) AS low, arg_max(current_price, ingested_at) AS close,
        arg_max(total_volume, ingested_at) AS last_volume, count(*) AS snapshots
    FROM {SNAPSHOTS}
    GROUP BY ALL"""

ROLLUP_MINUTE_CANDLES = f"""
    SELECT symbol, date_trunc('hour', make_timestamp(open_time * 1000)) AS bar_start, arg_min(open, open_time) AS open,
        max(high) AS high, min(low) AS low, arg_max(close, open_time) AS close, sum(volume) AS volume,
        sum(num_trades)::BIGINT AS num_trades, count(*) AS minutes
    FROM {current_candles()}
    WHERE "interval" = '1m'
    GROUP BY ALL"""

CANDLE_VOLUME_SPIKES = f"""
    SELECT symbol, "interval", open_time, coin_id, volume,
        CASE WHEN avg(volume) OVER lookback > 0 THEN volume / avg(volume) OVER lookback END AS vol_spike_ratio
    FROM {current_candles()} LEFT JOIN pair_map USING (symbol)
    WINDOW lookback AS (PARTITION BY symbol, "interval" ORDER BY open_time RANGE 2592000000 PRECEDING)"""

CANDLE_GAPS = f"""
    SELECT *, ceil((gap_end - gap_start) / {_INTERVAL_MS})::BIGINT AS missing_candles
    FROM (
        SELECT symbol, "interval",
            lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) + {_INTERVAL_MS} AS gap_start,
            open_time AS gap_end
        FROM (
            SELECT DISTINCT symbol, "interval", open_time FROM {CANDLE_HISTORY}
            WHERE isfinite(volume) AND {IS_CLOSED}))
    WHERE gap_end > gap_start"""

_HAS_PRICES = "open + high + low + close IS NOT NULL"
_HAS_INVALID_CLOSE_TIME = f"close_time IS DISTINCT FROM open_time + {_INTERVAL_MS} - 1"
_PROBLEM_CONDITIONS = {
    "missing_price": "open + high + low + close IS NULL",
    "nonpositive_price": f"{_HAS_PRICES} AND least(open, high, low, close) <= 0",
    "bad_range": f"{_HAS_PRICES} AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)",
    "negative_volume": "volume < 0",
    "bad_time": f"{_INTERVAL_MS} > 0 AND (open_time % {_INTERVAL_MS} != 0 OR {_HAS_INVALID_CLOSE_TIME})",
}
CHECK_CANDLES = " UNION ALL ".join(
    f"""SELECT symbol, "interval", open_time, '{problem}' AS problem, ingested_at
    FROM {current_candles()} WHERE {condition}"""
    for problem, condition in _PROBLEM_CONDITIONS.items()
)

RECONCILE_CANDLE_INTERVALS = f"""
    WITH closed AS (SELECT * FROM {current_candles()} WHERE {IS_CLOSED}),
    sums AS (
        SELECT h.symbol, h.open_time, count(m.volume) AS minutes, sum(m.volume) AS minute_volume,
            h.volume AS hour_volume
        FROM closed h
        LEFT JOIN closed m
            ON m.symbol = h.symbol AND m."interval" = '1m' AND m.open_time - h.open_time BETWEEN 0 AND 3599999
        WHERE h."interval" = '1h'
        GROUP BY h.symbol, h.open_time, h.volume)
    SELECT *,
        CASE
            WHEN minutes != 60 THEN 'incomplete'
            WHEN abs(minute_volume - hour_volume) <= abs(hour_volume) / 1e6 THEN 'match'
            ELSE 'mismatch'
        END AS status
    FROM sums"""
