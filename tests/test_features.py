"""Tests for the five gold features against hand-computed values."""

import random

from marketlake.operators import features
from marketlake.operators.cleaning import clean_snapshots, clean_snapshots_in_blocks
from marketlake.operators.enrichment import CandleMode, silver_rows
from marketlake.sources.schemas import CANDLE, MACRO, MARKET
from marketlake.sources.scratch import materialize
from marketlake.sources.table import BLOCK
from tests import support
from tests.support import (
    about,
    at,
    candle,
    day,
    create_df,
    market,
    observation,
    quote,
    collect_sorted_tuples,
)


def collect_by_coin(df, column):
    values = {}
    for coin, _, value in collect_sorted_tuples(df, "coin_id", "ingested_at", column):
        values.setdefault(coin, []).append(value)
    return values


def compute_feature(feature, measure, **series):
    """Compute a feature for each named series of (timestamp, value) pairs of the given measure."""
    quotes = [
        quote(coin, timestamp, **{measure: value})
        for coin, points in series.items()
        for timestamp, value in points
    ]
    return collect_by_coin(
        features.build_snapshot_features(market(*quotes, *quotes[::2]), feature),
        feature.name,
    )


def hourly_series(*values):
    return [(at(hours=hour), value) for hour, value in enumerate(values)]


def test_volume_spike_ratio():
    ratios = compute_feature(
        features.volume_spike(),
        "volume",
        rising=hourly_series(1000.0, 2000.0, 3000.0),
        lone=hourly_series(5000.0),
        patchy=hourly_series(0.0, None, 6.0),
        on_edge=[(at(), 1.0), (at(days=30, microseconds=999_999), 3.0)],
        past_edge=[(at(microseconds=999_999), 1.0), (at(days=30, seconds=1), 3.0)],
        same_second=[(at(), 1.0), (at(microseconds=5), 3.0)],
    )
    assert ratios == {
        "rising": about([1.0, 4 / 3, 1.5]),
        "lone": [1.0],
        "patchy": [None, None, 2.0],
        "on_edge": [1.0, 1.5],
        "past_edge": [1.0, 1.0],
        "same_second": [0.5, 1.5],
    }


def test_extreme_volume_does_not_affect_ratio_after_leaving_window():
    outlier_series = [(at(), 0.1), (at(hours=1), 1e19), (at(hours=2), 0.7)]
    ratios = compute_feature(
        features.volume_spike(),
        "volume",
        traded=[*outlier_series, (at(days=40), 0.001), (at(days=41), 0.003)],
        idle=[*outlier_series, (at(days=40), 0.0)],
    )
    assert ratios["traded"][3:] == about([1.0, 1.5])
    assert ratios["idle"][3:] == [None]


def test_price_velocity():
    velocities = compute_feature(
        features.price_velocity(),
        "price",
        rising=[(at(), 100.0), (at(minutes=15), 110.0)],
        falling=[(at(), 100.0), (at(minutes=1), None), (at(minutes=10), 90.0)],
        flat=[(at(), 100.0), (at(days=90), 100.0)],
        from_zero=hourly_series(0.0, 5.0),
        same_second=[
            (at(), 100.0),
            (at(microseconds=999_999), 200.0),
            (at(seconds=1), 202.0),
        ],
    )
    assert velocities == {
        "rising": about([None, 2 / 3]),
        "falling": about([None, -1.0]),
        "flat": [None, 0.0],
        "from_zero": [None, None],
        "same_second": about([None, None, 60.0]),
    }


def test_rsi():
    rsi_values = compute_feature(
        features.rsi(),
        "price",
        rising=hourly_series(*[100.0 + 10 * step for step in range(15)]),
        falling=hourly_series(*[300.0 - 10 * step for step in range(15)]),
        mixed=hourly_series(100.0, 130.0, 120.0),
        one_fall=hourly_series(100.0, *[90.0] * 15),
    )
    assert rsi_values == {
        "rising": [100.0] * 15,
        "falling": [100.0] + [0.0] * 14,
        "mixed": [100.0, 100.0, 75.0],
        "one_fall": [100.0] + [0.0] * 14 + [100.0],
    }


def test_rate_change_uses_latest_prior_rate_within_one_week():
    series = {
        "recent": [(at(hours=-200), 5.0), (at(hours=-144), 5.25), (at(), 5.25)],
        "on_edge": [(at(hours=-168), 5.0), (at(hours=-1), None), (at(), 5.5)],
        "past_edge": [(at(hours=-168, seconds=-1), 5.0), (at(), 5.5)],
        "same_second": [(at(), 5.0), (at(microseconds=1), 5.5), (at(seconds=1), 6.5)],
    }
    rates = [(coin, *point) for coin, points in series.items() for point in points]
    df = create_df(
        "coin_id string, ingested_at timestamp, fed_funds_rate double", rates
    )
    assert collect_by_coin(
        features.add_features(df, features.rate_change()), "macro_delta_rate"
    ) == {
        "recent": [None, 0.25, 0.0],
        "on_edge": [None, None, 0.5],
        "past_edge": [None, None],
        "same_second": [None, None, 1.0],
    }


def test_dominance_is_market_cap_share_per_poll():
    caps = {
        at(): (900.0, 100.0),
        at(microseconds=1): (600.0, None),
        at(hours=1): (0.0, 0.0),
    }
    quotes = [
        quote(coin, polled_at, cap=cap)
        for polled_at, pair in caps.items()
        for coin, cap in zip("ab", pair)
    ]
    bronze_df = market(*quotes, quotes[0], quote("unpriced", at(), price=None))
    for clean in (clean_snapshots, clean_snapshots_in_blocks):
        shares = collect_by_coin(
            features.add_dominance(clean(bronze_df)), "mcap_dominance_pct"
        )
        assert shares == {"a": [90.0, 100.0, None], "b": [10.0, None, None]}


def silver_with_duplicates():
    """Build silver rows with daily Bitcoin candle counts ranging from zero to more than the RSI window size."""
    rng = random.Random(3)
    candles_per_day = [0, 2, 13, 14, 15, 0, 24, 1, 5]
    poll_times = [
        at(days=offset, hours=hour)
        for offset in range(len(candles_per_day))
        for hour in (1, 2, 3, 4)
    ]
    quotes = [
        quote(coin, polled_at, *[rng.uniform(1, 9) for _ in range(3)])
        for polled_at in poll_times
        for coin in ("bitcoin", "other")
    ]
    candle_rows = [
        candle(at(days=offset, hours=hour), at(days=offset, hours=23))
        for offset, count in enumerate(candles_per_day)
        for hour in range(count)
    ]
    rates_df = support.macro(
        *[observation(day(offset), at(), 4 + offset / 4) for offset in (0, 2, 3)]
    )
    bronze = {
        MARKET: market(*quotes),
        CANDLE: support.candles(*candle_rows),
        MACRO: rates_df,
    }
    return materialize(
        silver_rows(bronze, support.pair_map(), CandleMode.ALL).drop(BLOCK)
    )
