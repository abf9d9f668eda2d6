"""DuckDB SQL that reproduces the results of :mod:`marketlake.queries.updates` as full rebuilds over old and new rows."""

from marketlake.queries import inputs_sql
from marketlake.queries.bronze_sql import (
    ALL_CANDLES,
    ALL_MACRO,
    ALL_MARKET,
    REJECTED_RESPONSES,
)
from marketlake.queries.inputs_sql import FEATURES, current_candles

_SILVER = inputs_sql.silver(True, ALL_MARKET, ALL_CANDLES, ALL_MACRO)

SILVER_INCREMENTAL = f"SELECT * FROM {_SILVER}"

GOLD_INCREMENTAL = f"""
    SELECT coin_id, ingested_at, ingestion_date, current_price, fed_funds_rate, {FEATURES}
    FROM {inputs_sql.gold(_SILVER)}"""

CANDLES_UPSERT = f"""
    SELECT symbol, "interval", open_time, open, high, low, close, volume, num_trades, ingested_at,
        CASE WHEN response_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS merge_action
    FROM {current_candles(ALL_CANDLES)}
    LEFT JOIN (SELECT symbol, "interval", open_time, true AS was_stored FROM {current_candles()})
        USING (symbol, "interval", open_time)"""

_BRONZE = {"market": ALL_MARKET, "candle": ALL_CANDLES, "macro": ALL_MACRO}
_POLLS = " UNION ALL ".join(
    f"SELECT '{feed}' AS source, response_id, make_timestamp(epoch_us(fetched_at))::DATE AS day FROM {feed}_responses"
    for feed in _BRONZE
)
_BRONZE_BY_RUN = ", ".join(
    f"""{feed}_rows AS MATERIALIZED (
        SELECT * REPLACE (coalesce(run_no, 0) AS run_no)
        FROM {relation} LEFT JOIN (FROM landed WHERE source = '{feed}') USING (response_id))"""
    for feed, relation in _BRONZE.items()
)
_SILVER_BY_RUN = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, coin_id, ingested_at, ingestion_date, whole::VARCHAR AS content
        FROM {inputs_sql.silver(True, *(f'(FROM {feed}_rows WHERE run_no <= {run_no})' for feed in _BRONZE))} whole"""
    for run_no in range(4)
)
_BRONZE_WRITES = " UNION ALL ".join(
    f"SELECT '{feed}', run_no, ingestion_date, true FROM {feed}_rows"
    for feed in _BRONZE
)

POLL_CYCLE = f"""
    WITH landed AS MATERIALIZED (
        SELECT source, response_id, CASE max(day) OVER () - day WHEN 0 THEN 2 WHEN 1 THEN 3 ELSE 1 END AS run_no
        FROM ({_POLLS})),
    {_BRONZE_BY_RUN},
    refused AS MATERIALIZED (FROM ({REJECTED_RESPONSES}) JOIN landed USING (source, response_id)),
    writes AS MATERIALIZED (
        SELECT 'silver' AS source, run_no, ingestion_date, lag(content) OVER runs IS NULL AS is_new
        FROM ({_SILVER_BY_RUN}) WINDOW runs AS (PARTITION BY coin_id, ingested_at ORDER BY run_no)
        QUALIFY content IS DISTINCT FROM lag(content) OVER runs
        UNION ALL {_BRONZE_WRITES})
    SELECT run AS run_no, table_name,
        (SELECT count(*) FROM landed WHERE source = table_name AND run_no = run) AS responses_read,
        (SELECT count(*) FROM refused WHERE source = table_name AND run_no = run) AS quarantined,
        count(*) FILTER (run_no = run AND is_new) AS rows_added,
        count(*) FILTER (run_no = run AND NOT is_new) AS rows_changed,
        count(*) FILTER (run_no <= run AND is_new) AS rows_total,
        count(DISTINCT ingestion_date) FILTER (run_no = run) AS dates_written
    FROM (FROM range(1, 5) AS r(run), unnest(['market', 'candle', 'macro', 'silver']) AS t(table_name))
    LEFT JOIN writes ON source = table_name
    GROUP BY run, table_name"""
