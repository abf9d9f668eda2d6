"""Build the silver table's rows by joining snapshots with exchange candles and macro indicators."""

from __future__ import annotations

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    struct,
    unix_millis,
)

from marketlake.functions.times import HOUR_MS, floor_to
from marketlake.operators import cleaning
from marketlake.operators.blocks import (
    POLLS,
    join_lookup_after_shuffle,
    select_with_block,
)
from marketlake.operators.candles import explode_clock_hours, open_date
from marketlake.operators.cleaning import CANDLE_COLUMNS, COIN_DAY, SNAPSHOT_COLUMNS
from marketlake.operators.macro import INDICATORS, join_daily_macro, pivot_macro
from marketlake.operators.relational import attach, top_n_per_key
from marketlake.operators.timeline import Timeline
from marketlake.session import run_concurrently
from marketlake.sources.schemas import CANDLE, MACRO, MARKET
from marketlake.sources.scratch import materialize

SILVER_COLUMNS = (*SNAPSHOT_COLUMNS, *CANDLE_COLUMNS, *INDICATORS)
_COIN_HOUR = ("coin_id", "clock_hour")


class CandleMode(StrEnum):
    """Controls which of the candles polled on a snapshot's date are joined to it."""

    # One silver row per snapshot and candle. Every gold feature counts the fanned-out rows individually.
    ALL = "all"
    # Exactly one silver row per snapshot.
    LATEST = "latest"


def candles_by_day(
    candles: DataFrame, mode: CandleMode, by_opening: bool = False
) -> DataFrame:
    """Build a lookup of cleaned candles, keyed by coin and latest poll date, or open date if ``by_opening`` is set."""
    if by_opening:
        candles = candles.withColumn("ingestion_date", open_date())
    lookup = candles.select(*COIN_DAY, *CANDLE_COLUMNS)
    return (
        top_n_per_key(lookup, COIN_DAY, [desc("open_time")])
        if mode == CandleMode.LATEST
        else lookup
    )


def enrich(
    market: DataFrame,
    day_candles: DataFrame,
    macro_daily: DataFrame,
    polls: Timeline = POLLS,
) -> DataFrame:
    """Clean bronze market rows and join same-day materialized candles and macro values, partitioned into blocks."""
    polls = polls.balanced_for(cleaning.typed_snapshots(market))

    def deduplicate_and_join_macro(snapshots: DataFrame) -> DataFrame:
        return join_daily_macro(
            cleaning.deduplicate_in_blocks(snapshots, polls), macro_daily
        )

    enriched = join_lookup_after_shuffle(
        deduplicate_and_join_macro,
        cleaning.priced_snapshots(market),
        day_candles,
        COIN_DAY,
        polls,
    )
    return select_with_block(enriched, *SILVER_COLUMNS)


def daily_macro(macro: DataFrame) -> DataFrame:
    """Build the daily indicator table from bronze macro rows."""
    return pivot_macro(cleaning.clean_observations(macro))


def materialize_day_candles(
    candles: DataFrame, pair_map: DataFrame, mode: CandleMode
) -> DataFrame:
    """Materialize the candle lookup per coin and day from bronze candle rows, so it is computed only once."""
    return materialize(candles_by_day(cleaning.clean_candles(candles, pair_map), mode))


def silver_rows(
    bronze: Mapping[str, DataFrame],
    pair_map: DataFrame,
    mode: CandleMode,
    day_candles: DataFrame | None = None,
) -> DataFrame:
    """Clean and join the three bronze feeds. The result is block-partitioned and ready to write.

    Pass the result of :func:`materialize_day_candles` as ``day_candles`` to avoid recomputing it.
    """
    polls, candles = run_concurrently(
        pair_map.sparkSession,
        lambda: cleaning.poll_timeline(bronze[MARKET]),
        lambda: (
            materialize_day_candles(bronze[CANDLE], pair_map, mode)
            if day_candles is None
            else day_candles
        ),
    )
    return enrich(bronze[MARKET], candles, daily_macro(bronze[MACRO]), polls)


def attach_covering_candle(
    snapshots: DataFrame, hourly_candles: DataFrame
) -> DataFrame:
    """Left-join the latest hourly candle covering each snapshot's timestamp, regardless of when it was polled."""
    # The arrays stay small: one candle per coin and clock hour, or a few if some aren't aligned to the hour.
    candles_by_hour = (
        explode_clock_hours(hourly_candles)
        .groupBy(*_COIN_HOUR)
        .agg(collect_list(struct(*CANDLE_COLUMNS)).alias("candles"))
    )
    latest_candle = array_max(
        F.filter("candles", lambda candle: _covers_snapshot(candle["open_time"]))
    )
    joined = attach(
        _with_clock_hour(snapshots), candles_by_hour, _COIN_HOUR
    ).withColumn("candle", latest_candle)
    return joined.select(*snapshots.columns, "candle.*")


def match_covering_candles(
    snapshots: DataFrame, hourly_candles: DataFrame
) -> DataFrame:
    """Join each snapshot to all of its coin's hourly candles that cover it. Unmatched snapshots are dropped."""
    joined = attach(
        _with_clock_hour(snapshots),
        explode_clock_hours(hourly_candles),
        _COIN_HOUR,
        "inner",
    )
    return joined.filter(_covers_snapshot(col("open_time"))).drop("clock_hour")


def _with_clock_hour(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "clock_hour", floor_to(unix_millis("ingested_at"), HOUR_MS)
    )


def _covers_snapshot(open_time: Column) -> Column:
    return (unix_millis("ingested_at") - open_time).between(0, HOUR_MS - 1)
