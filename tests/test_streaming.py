"""Tests for streaming jobs with late-arriving data, duplicates, failures and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.operators import spikes
from marketlake.operators.cleaning import SNAPSHOT_KEY, clean_candles
from marketlake.operators.enrichment import CandleMode, candles_by_day, daily_macro
from marketlake.operators.features import FEATURE_COLUMNS, add_gold_features
from marketlake.operators.macro import join_daily_macro
from marketlake.plans import live
from marketlake.queries import gold, streams
from marketlake.session import run_concurrently
from marketlake.sources.schemas import CANDLE, HISTORY_SCHEMAS, MACRO, MARKET
from marketlake.sources.table import LostRowsError, Table
from marketlake.streaming import jobs
from tests import support
from tests.support import at, candle, day, observation, quote, collect_sorted_tuples


class BronzeStreamHarness:
    """Input directory and Parquet streaming source for one bronze feed."""

    def __init__(self, spark, base_dir, feed):
        self.folder = base_dir / feed
        self.schema = HISTORY_SCHEMAS[feed]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def deliver(self, *rows):
        support.create_df(self.schema, rows).write.mode("append").parquet(
            str(self.folder)
        )


@pytest.fixture
def quotes(spark, tmp_path):
    return BronzeStreamHarness(spark, tmp_path, MARKET)


def test_late_row_retracts_alert_and_duplicates_are_ignored(lake, quotes):
    def process_and_collect_alerts(*rows):
        quotes.deliver(*rows)
        jobs.await_all(
            [
                jobs.raise_alerts(lake, quotes.stream),
                jobs.maintain_price_bars(lake, quotes.stream),
            ]
        )
        return collect_sorted_tuples(
            lake.spike_alerts.read(), "vol_spike_ratio", "severity"
        )

    history = [
        quote("bitcoin", at(days=1, minutes=minute), volume=1.0) for minute in range(3)
    ]
    spike_quote = quote("bitcoin", at(days=2), volume=9.0)
    assert process_and_collect_alerts(*history) == []
    assert process_and_collect_alerts(spike_quote, history[0]) == [(3.0, "amber")]
    files_before = [
        support.files_by_date(table) for table in (lake.spike_alerts, lake.price_bars)
    ]
    assert process_and_collect_alerts(spike_quote) == [(3.0, "amber")]
    assert [
        support.files_by_date(table) for table in (lake.spike_alerts, lake.price_bars)
    ] == files_before
    assert process_and_collect_alerts(quote("bitcoin", at(), volume=8.0)) == []
    assert collect_sorted_tuples(lake.price_bars.read(), "bar_start", "snapshots") == [
        (at(), 1),
        (at(days=1), 3),
        (at(days=2), 1),
    ]


def test_streaming_features_match_batch_after_failure_and_out_of_order_rows(
    lake, quotes
):
    timestamps = [
        at(days=offset, hours=hour)
        for offset in (0, 5, 35, 36, 80)
        for hour in range(0, 20)
    ]
    rows = [
        quote(
            coin,
            ingested_at,
            100.0 + step * 7 % 11,
            1.0 + step * 5 % 13,
            cap=1.0 + step % len(coin),
        )
        for step, ingested_at in enumerate(timestamps)
        for coin in ("bitcoin", "other")
    ]
    rates_df = daily_macro(
        support.macro(
            *[observation(day(offset), at(), offset / 10) for offset in (0, 5, 35, 36)]
        )
    )
    empty_candles_df = candles_by_day(
        clean_candles(support.candles(), support.pair_map()), CandleMode.LATEST
    )

    def process_batch(*batch_rows):
        quotes.deliver(*batch_rows)
        jobs.await_all(
            [
                jobs.maintain_features(
                    lake, quotes.stream, lambda dates: (empty_candles_df, rates_df)
                )
            ]
        )

    process_batch(*rows[41:101])
    with support.stopped_at("overwrite_dates", lake.gold, StreamingQueryException):
        process_batch(*rows[:45])
    process_batch(*rows[101:160])
    process_batch(*rows[160:])

    columns = [*SNAPSHOT_KEY, *FEATURE_COLUMNS]
    expected_df = add_gold_features(
        join_daily_macro(support.snapshots(*rows), rates_df)
    )
    support.assert_same_rows(
        lake.gold.read().select(columns), expected_df.select(columns)
    )


def test_concurrent_replays_and_rebuild_lose_no_alerts(spark, dirty_dir):
    queries = [*[streams.stream_spike_alerts] * 3, gold.gold_per_snapshot]
    *replayed_dfs, rebuilt_df = run_concurrently(
        spark, *[partial(query, spark, dirty_dir) for query in queries]
    )
    for alerts_df in replayed_dfs:
        support.assert_same_rows(
            alerts_df, spikes.alerts(rebuilt_df).select(alerts_df.columns)
        )


def test_stale_or_null_observation_does_not_overwrite_macro_value(
    spark, lake, tmp_path
):
    macro_source = BronzeStreamHarness(spark, tmp_path, MACRO)
    batches = [
        [observation(day(0), at(days=2), 5.25)],
        [
            observation(day(0), at(days=1), 5.0),
            observation(day(0), at(), 4.0, series="DGS10"),
        ],
        [observation(day(0), at(days=3), None)],
    ]
    for rows in batches:
        macro_source.deliver(*rows)
        jobs.await_all([jobs.maintain_macro_daily(lake, macro_source.stream)])
    assert collect_sorted_tuples(
        lake.macro_daily.read(), "date", "fed_funds_rate", "treasury_10y"
    ) == [(day(0), 5.25, 4.0)]


def test_candle_join_matches_regardless_of_arrival_order(spark, lake, quotes, tmp_path):
    candle_source = BronzeStreamHarness(spark, tmp_path, CANDLE)

    def process_and_collect_matches():
        jobs.await_all(
            [
                jobs.match_candles(
                    lake, quotes.stream, candle_source.stream, support.pair_map()
                )
            ]
        )
        return collect_sorted_tuples(
            lake.candle_matches.read(), "ingested_at", "volume"
        )

    quotes.deliver(quote("bitcoin", at(minutes=10)))
    candle_source.deliver(
        candle(at(minutes=-30), at(minutes=29), volume=1.0),
        candle(at(days=3), at(days=4), volume=3.0),
    )
    assert process_and_collect_matches() == []
    quotes.deliver(quote("bitcoin", at(days=3)))
    candle_source.deliver(candle(at(minutes=-30), at(minutes=30), volume=2.0))
    assert process_and_collect_matches() == [(at(minutes=10), 2.0), (at(days=3), 3.0)]


def test_next_batch_restores_price_bars_lost_in_interrupted_overwrite(lake):
    live.update_price_bars(
        lake, support.market(quote("bitcoin", at()), quote("other", at(hours=1)))
    )
    live.update_price_bars(lake, support.market(quote("bitcoin", at(minutes=1))))
    assert collect_sorted_tuples(lake.price_bars.read(), "coin_id", "snapshots") == [
        ("bitcoin", 2),
        ("other", 1),
    ]
    with support.stopped_at("overwrite_dates", lake.price_bars):
        live.update_price_bars(lake, support.market(quote("bitcoin", at(minutes=2))))
    lake.price_bars.empty_dates([day(0)])
    live.update_price_bars(lake, support.market())
    assert collect_sorted_tuples(lake.price_bars.read(), "coin_id", "snapshots") == [
        ("bitcoin", 3),
        ("other", 1),
    ]


def test_lost_log_append_raises_and_interrupted_batch_completes_on_retry(lake):
    live.update_alerts(
        lake,
        support.market(
            *[quote("bitcoin", at(minutes=minute), volume=1.0) for minute in range(3)]
        ),
    )
    spike_df = support.market(quote("bitcoin", at(hours=1), volume=9.0))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        LostRowsError, match="haven't reached"
    ):
        patch.setattr(Table, "append", lambda *_: None)
        live.update_alerts(lake, spike_df)
    with support.stopped_at("rewrite_dates", lake.spike_alerts):
        live.update_alerts(lake, spike_df)
    live.update_alerts(lake, spike_df)
    assert collect_sorted_tuples(lake.spike_alerts.read(), "vol_spike_ratio") == [
        (3.0,)
    ]
