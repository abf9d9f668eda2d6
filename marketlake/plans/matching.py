"""Incrementally matches each snapshot to the closed hourly candle that covers it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.operators import cleaning
from marketlake.operators.candles import is_closed, open_date
from marketlake.operators.cleaning import HOURLY, SNAPSHOT_KEY
from marketlake.operators.enrichment import match_covering_candles
from marketlake.operators.history import of_coins
from marketlake.operators.parsing import LINEAGE_COLUMNS, add_null_lineage
from marketlake.operators.relational import union_all
from marketlake.plans.patches import patch_partitions
from marketlake.plans.snapshot_log import SnapshotLog
from marketlake.plans.upserts import upserted
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize

_ONE_DAY = timedelta(days=1)


def update_matches(
    lake: Lake, market: DataFrame, candles: DataFrame, pair_map: DataFrame
) -> None:
    """Record new bronze snapshots and candles, and recompute matches for the coins and dates where either changed."""
    log = SnapshotLog(lake, "matches")
    candle_state = lake.state("matches_candles", "open_date")
    batch = _get_closed_candles(candles, pair_map)
    with (
        log.recording(market) as new_snapshots,
        upserted(
            candle_state,
            batch,
            ["symbol", "open_time"],
            cleaning.latest_poll_order(batch),
        ) as new_candles,
    ):
        # A candle that doesn't open on the hour can span midnight.
        affected_dates = {
            *new_snapshots.dates,
            *new_candles.dates,
            *(day + _ONE_DAY for day in new_candles.dates),
        }
        dates = sorted(affected_dates.intersection(log.snapshots.dates()))
        coins = materialize(
            union_all(
                change.rows.select("coin_id") for change in (new_snapshots, new_candles)
            ).distinct()
        )
        candidate_candles = candle_state.read(
            {*dates, *(day - _ONE_DAY for day in dates)}
        )
        matches = match_covering_candles(
            of_coins(log.snapshots.read(dates), coins).select(
                *SNAPSHOT_KEY, "current_price", "ingestion_date"
            ),
            candidate_candles.select("coin_id", "open_time", "close", "volume"),
        )
        patch_partitions(lake.candle_matches, matches, coins, dates)


def _get_closed_candles(candles: DataFrame, pair_map: DataFrame) -> DataFrame:
    hourly_candles = cleaning.candle_versions(
        add_null_lineage(candles).filter(col("interval") == HOURLY)
    )
    closed_candles = hourly_candles.filter(is_closed()).join(pair_map, "symbol")
    output_cols = (
        "coin_id",
        "symbol",
        "open_time",
        "close",
        "volume",
        "ingested_at",
        *LINEAGE_COLUMNS,
    )
    return closed_candles.select(*output_cols, open_date().alias("open_date"))
