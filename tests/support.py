"""Test data builders and assertion helpers. All coins, prices and payloads are synthetic."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.operators.blocks import MAX_BROADCAST_ROWS_SETTING
from marketlake.operators.cleaning import clean_snapshots
from marketlake.operators.timeline import MAX_UNSPLIT_ROWS_SETTING
from marketlake.sources import files, lookups
from marketlake.sources.schemas import (
    CANDLE,
    HISTORY_SCHEMAS,
    MACRO,
    MARKET,
    RESPONSE_SCHEMAS,
)
from marketlake.sources.table import Table

START = datetime(2026, 1, 15, tzinfo=UTC)
NAN = math.nan
# Lower the per-task row limit so that even small test inputs are split.
TINY_SLICES_CONF = {MAX_UNSPLIT_ROWS_SETTING: "10"}
# Force the large-input code paths: split long series and use shuffle joins for lookups.
LARGE_SCALE_CONF = {
    **TINY_SLICES_CONF,
    MAX_BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def day(offset: int) -> date:
    return at(days=offset).date()


def millis(instant: datetime) -> int:
    return round(instant.timestamp() * 1000)


def ingestion_fields(polled_at: datetime) -> dict:
    return {
        "ingested_at": polled_at.isoformat(),
        "ingestion_date": polled_at.date().isoformat(),
    }


def quote(
    coin: str, polled_at: datetime, price=100.0, volume=1000.0, cap=500.0, **overrides
) -> dict:
    measures = {"current_price": price, "total_volume": volume, "market_cap": cap}
    return {
        "id": coin,
        "symbol": coin[:3],
        **measures,
        **ingestion_fields(polled_at),
        **overrides,
    }


def candle(
    opened_at: datetime,
    polled_at: datetime,
    symbol="BTCUSDT",
    interval="1h",
    **overrides,
) -> dict:
    duration_ms = 60_000 if interval == "1m" else 3_600_000
    times = {
        "open_time": millis(opened_at),
        "close_time": millis(opened_at) + duration_ms - 1,
    }
    measures = {
        "open": 100.0,
        "high": 110.0,
        "low": 90.0,
        "close": 105.0,
        "volume": 7.0,
        "num_trades": 3,
    }
    return {
        "symbol": symbol,
        "interval": interval,
        **times,
        **measures,
        **ingestion_fields(polled_at),
        **overrides,
    }


def observation(
    observation_date: date,
    polled_at: datetime,
    value,
    series="FEDFUNDS",
    indicator=None,
) -> dict:
    indicator = indicator or lookups.DEFAULT_SERIES[series]
    return {
        "series_id": series,
        "indicator": indicator,
        "date": observation_date.isoformat(),
        "value": value,
        **ingestion_fields(polled_at),
    }


def response(
    response_id: int, body, fetch_time=START, status=200, **request_params
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "fetched_at": fetch_time,
        "http_status": status,
        "body": text,
        **request_params,
    }


def arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Fields missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(schema: str, records) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, records), schema)


def market(*quotes) -> DataFrame:
    return create_df(HISTORY_SCHEMAS[MARKET], quotes)


def snapshots(*quotes) -> DataFrame:
    return clean_snapshots(market(*quotes))


def candles(*versions) -> DataFrame:
    return create_df(HISTORY_SCHEMAS[CANDLE], versions)


def macro(*observations) -> DataFrame:
    return create_df(HISTORY_SCHEMAS[MACRO], observations)


def responses(feed: str, *records) -> DataFrame:
    return create_df(RESPONSE_SCHEMAS[feed], records)


def pair_map() -> DataFrame:
    return lookups.pair_map(SparkSession.active())


def series_map() -> DataFrame:
    return lookups.series_map(SparkSession.active())


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(record.values())
        for record in collect_records(rows.select(*columns).orderBy(*columns))
    ]


def collect_in_time_order(rows: DataFrame, column: str) -> list:
    return [
        record[column]
        for record in collect_records(rows.orderBy("ingested_at", "coin_id"))
    ]


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against a directory of exported Parquet tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def about(expected):
    """Wrap floats in ``pytest.approx`` to tolerate rounding error, recursing into lists and tuples."""
    if isinstance(expected, (list, tuple)):
        return type(expected)(map(about, expected))
    return (
        pytest.approx(expected, rel=1e-9, abs=1e-9)
        if isinstance(expected, float)
        else expected
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = (
        side.select(schema.names).cast(schema).sort_by(sort_keys)
        for side in (actual, expected)
    )
    for name in schema.names:
        assert actual[name].to_pylist() == about(expected[name].to_pylist()), name


def files_by_date(table: Table) -> dict[date, set[str]]:
    """Return the data file names per date partition. Writes always use new names, so unchanged names mean no rewrite."""
    partition_dirs = Path(urlparse(table.path).path).glob(f"{table.date_column}=*")
    return {
        date.fromisoformat(folder.name.partition("=")[2]): {
            path.name for path in folder.glob("*.parquet")
        }
        for folder in partition_dirs
    }


def rewritten_dates(table: Table, before: dict[date, set[str]]) -> list[date]:
    after = files_by_date(table)
    return sorted(
        partition_date
        for partition_date in after | before
        if after.get(partition_date) != before.get(partition_date)
    )


@contextmanager
def settings(changed: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    conf = SparkSession.active().conf
    previous = {key: conf.get(key, None) for key in changed}
    for key, value in changed.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


@contextmanager
def stopped_at(method: str, table: Table, error: type[Exception] = SimulatedFailure):
    """Inject a failure when ``method`` is called on ``table``, and assert that the block raises ``error``."""
    original = getattr(Table, method)

    def fail_on_target_table(self, *args):
        if self.identifier == table.identifier:
            raise SimulatedFailure
        return original(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(Table, method, fail_on_target_table)
        yield


@contextmanager
def writes_with(column: str):
    """Capture the DataFrames containing ``column`` that the block writes to tables or scratch storage."""
    original, written_dfs = files.parquet_writer, []

    def recording_writer(rows):
        if column in rows.columns:
            written_dfs.append(rows)
        return original(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "parquet_writer", recording_writer)
        yield written_dfs


@contextmanager
def lookups_in(folder: str):
    """Capture the input files under ``folder`` for each collect, count or isEmpty action in the block that reads from it."""
    df_class = type(SparkSession.active().range(0))
    files_per_action = []

    def spy_on(action):
        def wrapper(rows):
            if paths := [
                path for path in rows.inputFiles() if urlparse(folder).path in path
            ]:
                files_per_action.append(paths)
            return action(rows)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty"):
            patch.setattr(df_class, name, spy_on(getattr(df_class, name)))
        yield files_per_action


def scan_count(rows: DataFrame, table: Table) -> int:
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return plan.getvalue().count(f"FileScan parquet spark_catalog.{table.identifier}[")


def shuffle_count(rows: DataFrame) -> int:
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue().count(") Exchange\n")
