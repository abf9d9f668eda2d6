"""DuckDB SQL for intermediate results shared across queries.

Relations are passed as table names or parenthesized subqueries.
"""

from __future__ import annotations

# Deduplication order: latest poll first, then history before responses, then lowest item number.
NEWEST_FIRST = "ingested_at DESC, response_id NULLS FIRST, item_no"


def nullify_non_finite(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def seconds(timestamp_expr: str = "ingested_at") -> str:
    return f"(epoch_us({timestamp_expr}) // 1000000)"


def _typed_history(table: str, extra_casts: str = "") -> str:
    return f"""(
        SELECT * REPLACE (ingested_at::TIMESTAMP AS ingested_at, ingestion_date::DATE AS ingestion_date {extra_casts}),
            NULL::BIGINT AS response_id, NULL::INTEGER AS item_no
        FROM {table})"""


MARKET_HISTORY = _typed_history("market_raw")
CANDLE_HISTORY = _typed_history("candles_raw")
MACRO_HISTORY = _typed_history("macro_raw", ", TRY_CAST(date AS DATE) AS date")


def snapshots(market: str = MARKET_HISTORY, also_keep: str = "") -> str:
    return f"""(
        SELECT id AS coin_id, ingested_at, ingestion_date, symbol, current_price,
            {nullify_non_finite("market_cap", "total_volume", "price_change_percentage_24h", "circulating_supply")} {also_keep}
        FROM {market}
        WHERE isfinite(current_price)
        QUALIFY row_number() OVER (PARTITION BY id, ingested_at ORDER BY {NEWEST_FIRST}) = 1)"""


def current_candles(candles: str = CANDLE_HISTORY) -> str:
    return f"""(
        SELECT * REPLACE ({nullify_non_finite("open", "high", "low", "close")})
        FROM {candles}
        WHERE isfinite(volume)
        QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY {NEWEST_FIRST}) = 1)"""


def hourly_candles(candles: str = CANDLE_HISTORY) -> str:
    return f"""(
        SELECT coin_id, symbol, open_time, open, high, low, close, volume, num_trades, ingestion_date
        FROM {current_candles(candles)} JOIN pair_map USING (symbol)
        WHERE "interval" = '1h')"""


def observations(macro: str = MACRO_HISTORY) -> str:
    return f"""(
        SELECT series_id, date, indicator, value
        FROM {macro}
        WHERE isfinite(value) AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY {NEWEST_FIRST}) = 1)"""


def macro_daily(macro: str = MACRO_HISTORY) -> str:
    return f"""(
        SELECT date,
            arg_min(value, series_id) FILTER (indicator = 'cpi') AS cpi,
            arg_min(value, series_id) FILTER (indicator = 'fed_funds_rate') AS fed_funds_rate,
            arg_min(value, series_id) FILTER (indicator = 'treasury_10y') AS treasury_10y
        FROM {observations(macro)}
        GROUP BY date)"""


def silver(
    only_latest: bool,
    market: str = MARKET_HISTORY,
    candles: str = CANDLE_HISTORY,
    macro: str = MACRO_HISTORY,
) -> str:
    latest_filter = "QUALIFY row_number() OVER (PARTITION BY s.coin_id, s.ingested_at ORDER BY c.open_time DESC) = 1"
    return f"""(
        SELECT s.*, c.* EXCLUDE (coin_id, symbol, ingestion_date), m.* EXCLUDE (date)
        FROM {snapshots(market)} s
        LEFT JOIN {hourly_candles(candles)} c ON c.coin_id = s.coin_id AND c.ingestion_date = s.ingestion_date
        LEFT JOIN {macro_daily(macro)} m ON m.date = s.ingestion_date
        {latest_filter if only_latest else ""})"""


def spike_ratio(days: int = 30) -> str:
    window = f"PARTITION BY coin_id ORDER BY {seconds()} RANGE BETWEEN {days * 86400} PRECEDING AND CURRENT ROW"
    return f"CASE WHEN avg(total_volume) OVER ({window}) > 0 THEN total_volume / avg(total_volume) OVER ({window}) END"


def rate_change(rate_col: str) -> str:
    window = f"PARTITION BY coin_id ORDER BY {seconds()} RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING"
    return f"{rate_col} - arg_max({rate_col}, ingested_at) OVER ({window})"


def with_market_features(relation: str, order_by: str = "ingested_at") -> str:
    """Return a subquery that adds all gold features except the rate change to ``relation``."""
    return f"""(
        WITH steps AS (
            SELECT *, lag(current_price) OVER coin AS before, {seconds()} - lag({seconds()}) OVER coin AS elapsed
            FROM {relation} WINDOW coin AS (PARTITION BY coin_id ORDER BY {order_by})),
        sums AS (
            SELECT *,
                sum(greatest(current_price - before, 0)) OVER recent AS rises,
                sum(greatest(before - current_price, 0)) OVER recent AS falls,
                sum(market_cap) OVER (PARTITION BY ingested_at) AS poll_cap
            FROM steps WINDOW recent AS (PARTITION BY coin_id ORDER BY {order_by} ROWS 13 PRECEDING))
        SELECT * EXCLUDE (before, elapsed, rises, falls, poll_cap),
            {spike_ratio()} AS vol_spike_ratio,
            CASE WHEN before > 0 AND elapsed > 0 THEN 6000 * (current_price - before) / before / elapsed END
                AS price_velocity,
            CASE WHEN falls > 0 THEN 100 * (rises / (rises + falls)) ELSE 100 END AS rsi_14,
            CASE WHEN poll_cap > 0 THEN 100 * market_cap / poll_cap END AS mcap_dominance_pct
        FROM sums)"""


def gold(silver_relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (mcap_dominance_pct), {rate_change("fed_funds_rate")} AS macro_delta_rate, mcap_dominance_pct
        FROM {with_market_features(silver_relation, "ingested_at, open_time")})"""


def value_versions(relation: str, key_cols: str, value_col: str) -> str:
    window = f"PARTITION BY {key_cols} ORDER BY ingested_at"
    return f"""
        WITH polls AS (
            SELECT *, {value_col} IS DISTINCT FROM lag({value_col}) OVER ({window}) AS is_new
            FROM (SELECT DISTINCT {key_cols}, {value_col}, ingested_at FROM {relation} WHERE {value_col} IS NOT NULL)),
        numbered AS (SELECT *, (count_if(is_new) OVER ({window}))::INTEGER AS version_no FROM polls)
        SELECT {key_cols}, version_no, min({value_col}) AS {value_col}, min(ingested_at) AS valid_from,
            lead(min(ingested_at)) OVER (PARTITION BY {key_cols} ORDER BY version_no) AS valid_to, count(*) AS polls
        FROM numbered
        GROUP BY {key_cols}, version_no"""


SNAPSHOTS = snapshots()
SNAPSHOTS_WITH_FEATURES = with_market_features(SNAPSHOTS)
GOLD_WITH_COPIES = gold(silver(only_latest=False))
GOLD_PER_SNAPSHOT = gold(silver(only_latest=True))
FEATURES = (
    "vol_spike_ratio, price_velocity, rsi_14, macro_delta_rate, mcap_dominance_pct"
)

LABELS = """(
    SELECT coin_id, ingested_at::TIMESTAMP AS ingested_at, arg_max(is_anomaly, (labeled_at, label_id)) AS label
    FROM anomaly_labels
    WHERE is_anomaly IS NOT NULL
    GROUP BY ALL)"""

COVERED_SNAPSHOTS = f"""(
    SELECT s.coin_id, s.ingested_at, s.current_price, c.* EXCLUDE (coin_id, symbol, ingestion_date)
    FROM {SNAPSHOTS} s
    LEFT JOIN {hourly_candles()} c
        ON c.coin_id = s.coin_id AND epoch_us(s.ingested_at) // 1000 - c.open_time BETWEEN 0 AND 3599999
    QUALIFY row_number() OVER (PARTITION BY s.coin_id, s.ingested_at ORDER BY c.open_time DESC) = 1)"""
