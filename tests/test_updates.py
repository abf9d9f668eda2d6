"""Tests that incremental updates rewrite few date partitions, recover from failures, and match a full rebuild."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when
from marketlake.operators.features import add_gold_features
from marketlake.plans import incremental, live, upserts
from marketlake.plans.update_log import UpdateLogEntry
from marketlake.sources.schemas import CANDLE, MACRO, MARKET
from marketlake.sources.table import BLOCK
from marketlake.streaming import jobs
from tests import support
from tests.support import (
    at,
    candle,
    day,
    millis,
    quote,
    response,
    responses,
    stopped_at,
    collect_sorted_tuples,
)


def late_and_revised_records():
    """Build responses with a late day 2 snapshot, a revised day 4 rate, and a day 6 candle re-polled on day 8."""
    revision = {
        "observations": [
            {"date": day(offset).isoformat(), "value": "5.5"} for offset in (3, 4)
        ]
    }
    repolled_candles = [[millis(at(days=6)), "1", "1", "1", "1", "9"]]
    return {
        MARKET: responses(
            MARKET,
            response(1, [{"id": "bitcoin", "current_price": 1}], at(days=2, hours=1)),
        ),
        CANDLE: responses(
            CANDLE,
            response(1, repolled_candles, at(days=8), symbol="BTCUSDT", interval="1h"),
        ),
        MACRO: responses(
            MACRO, response(1, revision, at(days=9), series_id="FEDFUNDS")
        ),
    }


def test_backfill_uses_earlier_history_and_removes_misdated_rows(lake):
    quotes = [
        quote("sleeper", at(days=offset), price)
        for offset, price in {0: 9.0, 1: 5.0, 50: 6.0, 60: 7.0}.items()
    ]
    silver_df = support.snapshots(*quotes).withColumn("fed_funds_rate", lit(5.0))
    expected_df = add_gold_features(silver_df).drop(BLOCK)
    corrupted_date = when(col("ingestion_date") == day(50), day(51)).otherwise(
        col("ingestion_date")
    )
    lake.gold.replace(expected_df.withColumn("ingestion_date", corrupted_date))
    files_before = support.files_by_date(lake.gold)

    incremental.backfill_gold(lake.gold, silver_df, day(49), day(52))
    support.assert_same_rows(lake.gold.read(), expected_df)
    assert support.rewritten_dates(lake.gold, files_before) == [day(50), day(51)]
    with pytest.raises(ValueError, match="lies after"):
        incremental.backfill_gold(lake.gold, silver_df, day(2), day(1))


def add_snapshots(lake, *quotes):
    live.append_to_silver(
        lake,
        support.market(*quotes),
        live.make_bronze_lookup_loader(lake, support.pair_map()),
    )
    incremental.update_gold(lake)


def test_candle_upsert_updates_only_when_source_is_strictly_newer(lake):
    existing_rows = [
        candle(at(hours=hour), at(hours=9), volume=1.0) for hour in (-48, 0, 1, 2)
    ]
    incoming_rows = [
        candle(at(hours=hour), at(hours=poll_hour), volume=2.0)
        for hour, poll_hour in enumerate([8, 9, 10, 10])
    ]
    upserts.merge_candles(lake, support.candles(*existing_rows), "first")
    files_before = support.files_by_date(lake.current_candles)

    with stopped_at("overwrite_dates", lake.current_candles):
        upserts.merge_candles(lake, support.candles(*incoming_rows), "second")
    upserts.merge_candles(lake, support.candles(*incoming_rows), "second")

    merged_rows = collect_sorted_tuples(
        upserts.get_candles_with_merge_action(lake, "second"),
        "open_time",
        "volume",
        "merge_action",
    )
    assert [row[1:] for row in merged_rows] == [(1.0, "kept")] * 3 + [
        (2.0, "updated"),
        (2.0, "inserted"),
    ]
    assert support.rewritten_dates(lake.current_candles, files_before) == [day(0)]


def test_update_log_records_silver_checksums_without_shuffle(lake):
    lake.silver.replace(support.snapshots(quote("bitcoin", at())))
    with support.writes_with("checksum") as written_dfs:
        UpdateLogEntry(lake).remember_silver([day(0)])
    assert list(map(support.shuffle_count, written_dfs)) == [0]
