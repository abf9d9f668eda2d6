"""Tables updated incrementally from each batch of the market feed: silver, alerts and price bars.

Only the coins or hours that a batch actually changes are recomputed, and only date partitions with changed rows
are rewritten. Late-arriving rows need no special handling, and a batch of duplicates writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.times import hour_start, utc_date
from marketlake.operators import candles, features, parsing, spikes
from marketlake.operators.cleaning import DATED_SNAPSHOT_KEY, clean_candles
from marketlake.operators.enrichment import candles_by_day, daily_macro, enrich
from marketlake.plans.runs import Backlog
from marketlake.plans.snapshot_log import SnapshotLog
from marketlake.plans.transform import silver_mode
from marketlake.session import create_empty_df
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import CANDLE, HISTORY_SCHEMAS, MACRO
from marketlake.sources.scratch import materialize
from marketlake.sources.table import collect_distinct_dates, filter_by_dates

# Returns the enrichment lookups for the given dates: materialized candles by coin and day, and daily macro values.
LookupLoader = Callable[[Sequence[date]], tuple[DataFrame, DataFrame]]


def make_bronze_lookup_loader(lake: Lake, pair_map: DataFrame) -> LookupLoader:
    """Return a lookup loader that rereads bronze on every call, so that long-running jobs see new partitions."""

    def read_bronze(feed: str) -> DataFrame:
        if not (table := lake.bronze(feed)).exists():
            return parsing.conform_history_to_bronze(
                feed, create_empty_df(lake.spark, HISTORY_SCHEMAS[feed])
            )
        table.discover_dates()
        return table.read()

    def load_lookups(dates: Sequence[date]) -> tuple[DataFrame, DataFrame]:
        # Only a later poll can supersede a candle from these dates, so earlier bronze partitions are pruned.
        raw_candles = read_bronze(CANDLE).filter(
            col("ingestion_date") >= min(dates, default=date.max)
        )
        day_candles = filter_by_dates(
            candles_by_day(clean_candles(raw_candles, pair_map), silver_mode(lake)),
            dates,
        )
        return materialize(day_candles), daily_macro(
            filter_by_dates(read_bronze(MACRO), dates, "date")
        )

    return load_lookups


def append_to_silver(lake: Lake, market: DataFrame, load_lookups: LookupLoader) -> None:
    """Append new snapshots to silver with the available candles and macro values, and queue their dates for gold."""
    dates = collect_distinct_dates(market)
    Backlog(lake.gold).add(dates)
    lake.silver.append_missing(
        enrich(market, *load_lookups(dates)), DATED_SNAPSHOT_KEY, dates
    )


def update_alerts(lake: Lake, market: DataFrame) -> None:
    """Insert, update and delete volume alerts based on new market rows."""
    log = SnapshotLog(lake, "alerts", also_keep=["symbol"])
    log.follow(market, lake.spike_alerts, [features.volume_spike()], spikes.alerts)


def update_price_bars(lake: Lake, market: DataFrame) -> None:
    """Rebuild the hourly price bars affected by new market rows."""
    log = SnapshotLog(lake, "price_bars")
    bar_start = hour_start("ingested_at")
    with log.recording(market) as change:
        bar_keys = change.rows.select(
            "coin_id", bar_start.alias("bar_start")
        ).distinct()
        snapshots = log.snapshots.read(change.dates).withColumn("bar_start", bar_start)
        bars = candles.price_bars(
            snapshots.join(bar_keys, bar_keys.columns, "left_semi")
        )
        bars = bars.withColumn("ingestion_date", utc_date("bar_start"))
        if lake.price_bars.exists():
            bars = bars.unionByName(
                lake.price_bars.read(change.dates).join(
                    bar_keys, bar_keys.columns, "left_anti"
                )
            )
        # No staging is needed: after an interruption, every hour of these dates is treated as changed.
        lake.price_bars.overwrite_dates(bars, change.dates)
