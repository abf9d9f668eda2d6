"""Tests for cleaning and joining the market, candle and macro feeds."""

import math

from marketlake.operators import cleaning, enrichment
from marketlake.operators.enrichment import CandleMode, daily_macro, silver_rows
from marketlake.operators.macro import (
    join_macro_point_in_time,
    join_macro_asof,
    build_revision_history,
)
from marketlake.operators.parsing import (
    conform_history_to_bronze,
    get_valid_rows,
    parse_markets,
)
from marketlake.sources.schemas import CANDLE, LABEL_SCHEMA, MACRO, MARKET
from tests import support
from tests.support import (
    NAN,
    at,
    candle,
    candles,
    day,
    macro,
    market,
    millis,
    observation,
    quote,
    snapshots,
    collect_sorted_tuples,
)


def test_snapshots_are_deduplicated_and_require_valid_price_and_timestamp():
    snapshots_df = snapshots(
        *[quote("twice", at(), volume=NAN)] * 2,
        quote("twice", at(microseconds=1), price=0.0, volume=math.inf),
        *[
            quote("unpriced", at(seconds=second), price)
            for second, price in enumerate([None, NAN, -math.inf])
        ],
        quote("unstamped", at(), ingested_at="some time ago"),
    )
    assert collect_sorted_tuples(
        snapshots_df, "coin_id", "ingested_at", "current_price", "total_volume"
    ) == [
        ("twice", at(), 100.0, None),
        ("twice", at(microseconds=1), 0.0, None),
    ]


def test_snapshot_deduplication_prefers_history_then_first_loaded():
    def make_payload(*prices):
        return [
            {"id": coin, "current_price": price}
            for price in prices
            for coin in ("old", "new")
        ]

    responses_df = support.responses(
        MARKET,
        support.response(9, make_payload(9)),
        support.response(2, make_payload(2, 3)),
    )
    valid_df = get_valid_rows(parse_markets(responses_df))
    bronze_df = conform_history_to_bronze(
        MARKET, market(quote("old", at(), price=1.0))
    ).unionByName(valid_df)
    for clean_fn in (cleaning.clean_snapshots, cleaning.clean_snapshots_in_blocks):
        assert collect_sorted_tuples(
            clean_fn(bronze_df), "coin_id", "current_price"
        ) == [("new", 2.0), ("old", 1.0)]


def test_keeps_latest_valid_version_of_mapped_hourly_candle():
    versions_df = candles(
        candle(at(), at(minutes=30), volume=1.0),
        candle(at(), at(days=1), volume=2.0, high=NAN),
        candle(at(), at(days=2), volume=NAN),
        candle(at(), at(days=3), interval="1m"),
        candle(at(), at(days=3), symbol="btcusdt"),
    )
    cleaned_df = cleaning.clean_candles(versions_df, support.pair_map())
    assert collect_sorted_tuples(
        cleaned_df, "coin_id", "volume", "high", "ingestion_date"
    ) == [("bitcoin", 2.0, None, day(1))]


def test_keeps_latest_non_missing_observation():
    observations_df = macro(
        *[
            observation(day(0), at(days=lag_days), value)
            for lag_days, value in enumerate([5.0, 5.25, None, NAN])
        ],
        observation(day(1), at(days=1), None),
    )
    assert collect_sorted_tuples(
        cleaning.clean_observations(observations_df), "date", "value"
    ) == [(day(0), 5.25)]


def test_daily_macro_has_one_row_per_observed_date():
    observations_df = macro(
        observation(day(0), at(), 5.0),
        observation(day(0), at(), 5.1, series="DFF", indicator="fed_funds_rate"),
        observation(day(0), at(), 310.0, series="CPIAUCSL"),
        observation(day(1), at(), 4.0, series="UNRATE", indicator="unemployment"),
    )
    daily_df = daily_macro(observations_df)
    assert collect_sorted_tuples(daily_df, *daily_df.columns) == [
        (day(0), 310.0, 5.1, None),
        (day(1), None, None, None),
    ]


def test_silver_joins_candles_on_ingestion_date():
    bronze_dfs = {
        MARKET: market(
            quote("bitcoin", at(hours=5)),
            quote("bitcoin", at(days=1)),
            quote("other", at()),
        ),
        CANDLE: candles(
            candle(at(hours=-1), at(hours=9)), candle(at(hours=8), at(hours=9))
        ),
        MACRO: macro(observation(day(0), at(days=3), 5.0)),
    }
    columns = ("coin_id", "ingestion_date", "open_time", "fed_funds_rate")
    expected_all_candles = [
        ("bitcoin", day(0), millis(at(hours=-1)), 5.0),
        ("bitcoin", day(0), millis(at(hours=8)), 5.0),
        ("bitcoin", day(1), None, None),
        ("other", day(0), None, 5.0),
    ]
    assert (
        collect_sorted_tuples(
            silver_rows(bronze_dfs, support.pair_map(), CandleMode.ALL), *columns
        )
        == expected_all_candles
    )
    assert (
        collect_sorted_tuples(
            silver_rows(bronze_dfs, support.pair_map(), CandleMode.LATEST), *columns
        )
        == expected_all_candles[1:]
    )


def test_candle_date_can_be_derived_from_open_time():
    candles_df = cleaning.clean_candles(
        candles(candle(at(hours=-1), at(hours=9))), support.pair_map()
    )
    assert collect_sorted_tuples(
        enrichment.candles_by_day(candles_df, CandleMode.ALL, by_opening=True),
        "ingestion_date",
    ) == [(day(-1),)]


def test_candle_interval_includes_start_and_excludes_end():
    open_times = [at(), at(minutes=40)]
    candles_df = cleaning.clean_candles(
        candles(*[candle(start, at(days=5)) for start in open_times]),
        support.pair_map(),
    )
    timestamps = [
        at(microseconds=-1),
        at(),
        at(minutes=50),
        at(minutes=100, microseconds=-1),
        at(minutes=100),
    ]
    snapshots_df = snapshots(*[quote("bitcoin", timestamp) for timestamp in timestamps])
    first_open_ms, second_open_ms = map(millis, open_times)

    joined_df = enrichment.attach_covering_candle(snapshots_df, candles_df)
    assert support.collect_in_time_order(joined_df, "open_time") == [
        None,
        first_open_ms,
        second_open_ms,
        second_open_ms,
        None,
    ]
    assert collect_sorted_tuples(
        enrichment.match_covering_candles(snapshots_df, candles_df),
        "ingested_at",
        "open_time",
    ) == [
        (timestamps[1], first_open_ms),
        (timestamps[2], first_open_ms),
        (timestamps[2], second_open_ms),
        (timestamps[3], second_open_ms),
    ]


def test_asof_join_forward_fills_latest_macro_value():
    daily_df = daily_macro(
        macro(
            observation(day(1), at(days=90), 5.0),
            observation(day(60), at(days=90), 5.5),
        )
    )
    joined_df = join_macro_asof(
        snapshots(*[quote("bitcoin", at(days=offset)) for offset in (0, 1, 59, 60)]),
        daily_df,
    )
    assert support.collect_in_time_order(joined_df, "fed_funds_rate") == [
        None,
        5.0,
        5.0,
        5.5,
    ]
    assert support.collect_in_time_order(joined_df, "fed_funds_rate_date") == [
        None,
        day(1),
        day(1),
        day(60),
    ]


def test_point_in_time_macro_join_has_no_lookahead_bias():
    observations_df = macro(
        observation(day(-1), at(hours=6), 5.0),
        observation(day(-9), at(hours=8), 1.0),
        observation(day(-1), at(days=2), 5.25),
    )
    timestamps = [
        at(hours=6, microseconds=-1),
        at(hours=6),
        at(hours=9),
        at(days=1),
        at(days=2),
    ]
    joined_df = join_macro_point_in_time(
        snapshots(*[quote("bitcoin", timestamp) for timestamp in timestamps]),
        observations_df,
    )
    assert support.collect_in_time_order(joined_df, "fed_funds_rate") == [
        None,
        5.0,
        5.0,
        5.0,
        5.25,
    ]


def test_reverting_to_earlier_value_creates_new_version():
    observations = [
        observation(day(0), at(days=lag_days), value)
        for lag_days, value in enumerate([5.0, 5.0, None, 6.0, 5.0])
    ]
    versions_df = build_revision_history(macro(*observations, *observations))
    assert collect_sorted_tuples(
        versions_df, "version_no", "value", "valid_from", "valid_to", "polls"
    ) == [
        (1, 5.0, at(), at(days=3), 2),
        (2, 6.0, at(days=3), at(days=4), 1),
        (3, 5.0, at(days=4), None, 1),
    ]


def test_final_label_is_latest_non_null_label():
    label_records = [
        (1, False, at(days=1)),
        (3, True, at(days=2)),
        (2, False, at(days=2)),
        (4, None, at(days=3)),
    ]
    labels_df = support.create_df(
        LABEL_SCHEMA,
        [
            (label_id, "bitcoin", at().isoformat(), *rest)
            for label_id, *rest in label_records
        ],
    )
    assert collect_sorted_tuples(
        cleaning.final_labels(labels_df), "ingested_at", "label"
    ) == [(at(), True)]
