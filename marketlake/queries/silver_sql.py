"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.silver`."""

from marketlake.queries import inputs_sql
from marketlake.queries.inputs_sql import COVERED_SNAPSHOTS, MACRO_HISTORY, SNAPSHOTS

CLEAN_SNAPSHOTS = f"SELECT * FROM {SNAPSHOTS}"
CLEAN_CANDLES = f"SELECT * FROM {inputs_sql.hourly_candles()}"
CLEAN_OBSERVATIONS = f"SELECT * FROM {inputs_sql.observations()}"
PIVOT_MACRO = f"SELECT * FROM {inputs_sql.macro_daily()}"
SILVER_BUILD = f"SELECT * FROM {inputs_sql.silver(only_latest=False)}"
SILVER_LATEST_CANDLE = f"SELECT * FROM {inputs_sql.silver(only_latest=True)}"
ENRICH_COVERING_CANDLE = f"SELECT * FROM {COVERED_SNAPSHOTS}"

_INDICATORS = ("cpi", "fed_funds_rate", "treasury_10y")

_ASOF_COLUMNS = ", ".join(
    f"arg_max({name}, date) AS {name}, max(date) FILTER ({name} IS NOT NULL) AS {name}_date"
    for name in _INDICATORS
)
ENRICH_MACRO_ASOF = f"""
    SELECT coin_id, ingested_at, {_ASOF_COLUMNS}
    FROM {SNAPSHOTS} LEFT JOIN {inputs_sql.macro_daily()} ON date <= ingestion_date
    GROUP BY coin_id, ingested_at"""

_POINT_IN_TIME_COLUMNS = ", ".join(
    f"arg_min(value, (-epoch(date), -epoch_us(m.ingested_at), series_id)) FILTER (indicator = '{name}') AS {name}"
    for name in _INDICATORS
)
ENRICH_MACRO_AS_KNOWN = f"""
    WITH newest_of_poll AS (
        SELECT * FROM {MACRO_HISTORY}
        WHERE isfinite(value) AND indicator IN {_INDICATORS}
        QUALIFY date = max(date) OVER (PARTITION BY indicator, ingested_at)),
    known AS (
        SELECT polls.ingested_at, {_POINT_IN_TIME_COLUMNS}
        FROM (SELECT DISTINCT ingested_at FROM {SNAPSHOTS}) polls
        JOIN newest_of_poll m ON m.ingested_at <= polls.ingested_at
        GROUP BY polls.ingested_at)
    SELECT coin_id, ingested_at, {", ".join(_INDICATORS)} FROM {SNAPSHOTS} LEFT JOIN known USING (ingested_at)"""

MACRO_REVISION_HISTORY = inputs_sql.value_versions(
    f"(SELECT * FROM {MACRO_HISTORY} WHERE isfinite(value) AND date IS NOT NULL)",
    "series_id, date",
    "value",
)
