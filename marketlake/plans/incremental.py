"""Incremental silver and gold updates that rewrite only affected dates and give the same result as a full rebuild."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from marketlake.operators import cleaning, features, history
from marketlake.operators.blocks import POLLS, repartition_into_blocks
from marketlake.operators.cleaning import COIN_DAY
from marketlake.operators.enrichment import daily_macro, enrich
from marketlake.operators.features import COINS, add_gold_features
from marketlake.operators.macro import find_stale_macro_dates
from marketlake.operators.relational import union_all
from marketlake.plans.ingestion import (
    load_new_responses,
    newly_landed,
    rows_of_responses,
)
from marketlake.plans.live import make_bronze_lookup_loader
from marketlake.plans.patches import FeatureSource, find_changed_keys, patch_partitions
from marketlake.plans.runs import Backlog
from marketlake.plans.update_log import UpdateLogEntry
from marketlake.session import run_concurrently
from marketlake.sources.lake import Lake
from marketlake.sources.landing import LandingZone
from marketlake.sources.schemas import CANDLE, FEEDS, MACRO, MARKET
from marketlake.sources.scratch import materialize
from marketlake.sources.table import (
    BLOCK,
    Table,
    collect_distinct_dates,
    mark_prepartitioned,
    filter_by_dates,
)


def run_update(
    lake: Lake, landing: LandingZone, pair_map: DataFrame, series_map: DataFrame
) -> None:
    """Process data that has landed since the last completed update through bronze, silver and gold."""
    run_cycle(lake, landing, pair_map, series_map)
    update_gold(lake)


def run_cycle(
    lake: Lake, landing: LandingZone, pair_map: DataFrame, series_map: DataFrame
) -> None:
    """Load data that has landed since the last completed update into bronze and silver, and log the changes."""
    log_entry = UpdateLogEntry(lake)
    with ExitStack() as stack:
        responses = {
            feed: stack.enter_context(newly_landed(lake, landing, feed, "update"))
            for feed in FEEDS
        }
        update_silver(lake, responses, pair_map, series_map, log_entry)
        log_entry.write(responses)


def update_silver(
    lake: Lake,
    responses: Mapping[str, DataFrame],
    pair_map: DataFrame,
    series_map: DataFrame,
    log_entry: UpdateLogEntry | None = None,
) -> list[date]:
    """Load a batch of responses, rewrite the silver partitions that it changes, and return their dates.

    A date is checked if it gets a new snapshot or candle, if one of its candles is superseded by a later poll, or if
    one of its macro values has changed. Changes are attributed to ``log_entry``, if given.
    """
    silver = lake.silver.read()
    existing_dates = set(lake.silver.dates())

    def load_feed(feed: str) -> DataFrame:
        polled = load_new_responses(
            lake,
            feed,
            responses[feed],
            series_map,
            log_entry.run_no if log_entry else None,
        )
        return rows_of_responses(lake, feed, responses[feed], polled)

    snapshot_dates, candles, macro_dates = run_concurrently(
        lake.spark,
        lambda: set(
            collect_distinct_dates(cleaning.priced_snapshots(load_feed(MARKET)))
        ),
        lambda: cleaning.clean_candles(load_feed(CANDLE), pair_map),
        lambda: collect_distinct_dates(load_feed(MACRO), "date"),
    )
    # Dates with new snapshots are always rebuilt, so only the others are checked for stale values.
    other_dates = existing_dates - snapshot_dates
    stale_date_lists = run_concurrently(
        lake.spark,
        lambda: _find_dates_affected_by_candles(candles, silver, other_dates),
        lambda: _find_dates_with_revised_macro(
            lake.bronze(MACRO).read(), silver, other_dates.intersection(macro_dates)
        ),
    )
    affected_dates = snapshot_dates.union(*stale_date_lists)

    backlog, changed_dates = Backlog(lake.silver), []
    if pending_dates := backlog.add(
        affected_dates.intersection(lake.bronze(MARKET).dates())
    ):
        changed_dates = _rewrite_silver(
            lake, pending_dates, snapshot_dates - existing_dates, pair_map, log_entry
        )
        backlog.clear()
    return changed_dates


def update_gold(lake: Lake) -> None:
    """Propagate silver changes since the last call to gold, creating the table if needed.

    Coins whose rows differ between the two tables are recomputed over the range that the change can affect. A date
    partition is rewritten, with its dominance recomputed, only if at least one of its rows changes.
    """
    lake.gold.finish_rewrite()
    backlog = Backlog(lake.gold)
    source = FeatureSource(lake, lake.silver)
    pending_dates = backlog.add(set(lake.silver.dates()).difference(lake.gold.dates()))
    source.note_change(pending_dates)
    silver = lake.silver.read(pending_dates)
    existing_gold = (
        lake.gold.read(pending_dates) if lake.gold.exists() else silver.filter("false")
    )
    changed_keys = materialize(find_changed_keys(silver, existing_gold, COIN_DAY))

    coins = changed_keys.select("coin_id").distinct()
    stale_dates = collect_distinct_dates(changed_keys)
    updates, dates = source.recompute(coins, stale_dates, *features.coin_features())
    poll_timeline = POLLS.balanced_for(lake.silver.read(dates))
    patch_partitions(
        lake.gold,
        updates,
        coins,
        dates,
        lambda df: features.add_dominance(repartition_into_blocks(df, poll_timeline)),
        stale_dates,
    )
    backlog.clear()


def backfill_gold(gold: Table, silver: DataFrame, start: date, end: date) -> None:
    """Recompute the dates from ``start`` to ``end`` inclusive from silver, and overwrite only those in gold."""
    if start > end:
        raise ValueError(f"the first date, {start}, lies after the last, {end}")
    in_range = history.dated(start, end)
    dates, coin_timeline, poll_timeline = run_concurrently(
        gold.spark,
        lambda: collect_distinct_dates(silver.filter(in_range)),
        lambda: COINS.balanced_for(silver.filter(history.with_lookback(start, end))),
        lambda: POLLS.balanced_for(silver.filter(in_range)),
    )
    gold_df = add_gold_features(
        history.needed_for(silver, start, end),
        coin_timeline,
        poll_timeline,
        wanted=in_range,
    )
    gold.overwrite_dates(gold_df, dates)
    gold.empty_dates(
        [day for day in gold.dates() if start <= day <= end and day not in dates]
    )


def _find_dates_affected_by_candles(
    new_candles: DataFrame, silver: DataFrame, dates: Collection[date]
) -> list[date]:
    """Return the candles' ingestion dates, plus any of ``dates`` on which silver holds another version of them."""
    join_keys = ["coin_id", "open_time"]
    candles = materialize(new_candles.select(*join_keys, "ingestion_date"))
    poll_dates, earliest = candles.agg(
        collect_set("ingestion_date"), F.min("open_time")
    ).first()
    # This filter lets Parquet statistics skip history that predates the batch's candles.
    recent_df = filter_by_dates(silver, set(dates).difference(poll_dates)).filter(
        col("open_time") >= lit(earliest)
    )
    return sorted(
        [
            *poll_dates,
            *collect_distinct_dates(recent_df.join(candles, join_keys, "left_semi")),
        ]
    )


def _find_dates_with_revised_macro(
    macro: DataFrame, silver: DataFrame, dates: Collection[date]
) -> list[date]:
    """Return the subset of ``dates`` on which silver's macro values differ from the current ones in bronze."""
    daily_df = daily_macro(filter_by_dates(macro, dates, "date"))
    return collect_distinct_dates(
        find_stale_macro_dates(filter_by_dates(silver, dates), daily_df)
    )


def _rewrite_silver(
    lake: Lake,
    dates: list[date],
    missing_dates: set[date],
    pair_map: DataFrame,
    log_entry: UpdateLogEntry | None,
) -> list[date]:
    """Rebuild ``dates`` from bronze, then overwrite and return those that differ from silver.

    ``missing_dates`` are known to be absent from silver and are written without a comparison.
    """
    rebuilt_df = enrich(
        lake.bronze(MARKET).read(dates),
        *make_bronze_lookup_loader(lake, pair_map)(dates),
    )
    rebuilt_df = materialize(rebuilt_df.drop(BLOCK))
    dates_to_compare = set(dates) - missing_dates
    changed_keys = find_changed_keys(
        filter_by_dates(rebuilt_df, dates_to_compare),
        lake.silver.read(dates_to_compare),
        ["ingestion_date"],
    )
    if changed_dates := sorted(
        missing_dates.union(collect_distinct_dates(changed_keys))
    ):
        Backlog(lake.gold).add(changed_dates)
        if log_entry:
            log_entry.remember_silver(changed_dates)
        lake.silver.overwrite_dates(
            mark_prepartitioned(filter_by_dates(rebuilt_df, changed_dates)),
            changed_dates,
        )
    return changed_dates
