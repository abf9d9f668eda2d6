"""Tests that sketches stay within their error bounds on groups large enough to force approximation."""

import math
from datetime import timedelta

import numpy as np

from marketlake.operators import estimates
from tests.support import at, day, create_df, market, quote, collect_records

SIZES = {"hot": 40_000, "few": 4, "lone": 1}


def skewed_values(size, seed=0):
    """Return a long-tailed sample with many duplicates and zeros."""
    return np.random.default_rng(seed).lognormal(size=size).round(2).tolist()


def is_near_quantile(estimate, values, quantile, rank_error):
    sorted_values, count = sorted(values), len(values)
    ranks = math.floor((quantile - rank_error) * count), math.ceil(
        (quantile + rank_error) * count
    )
    lower_bound, upper_bound = (
        sorted_values[min(max(rank, 1), count) - 1] for rank in ranks
    )
    return lower_bound <= estimate <= upper_bound


def test_spike_quantiles_are_within_rank_error_bound():
    ratios = {coin: skewed_values(size) for coin, size in SIZES.items()}
    rows = [(coin, ratio) for coin in ratios for ratio in [*ratios[coin], None]] + [
        ("unrated", None)
    ]
    actual = collect_records(
        estimates.spike_quantiles(
            create_df("coin_id string, vol_spike_ratio double", rows)
        )
    )
    assert {row["coin_id"]: row["ratios"] for row in actual} == SIZES
    for row in actual:
        for name, quantile in estimates.QUANTILES.items():
            assert is_near_quantile(row[name], ratios[row["coin_id"]], quantile, 0.002)


def test_median_baseline_is_within_one_percent_rank_error():
    volumes = {
        (coin, day(offset)): [
            volume * (1 + offset) for volume in skewed_values(size // 4 or 1, offset)
        ]
        for coin, size in SIZES.items()
        for offset in (0, 1, 29, 30)
    }
    volumes["idle", day(0)] = [0.0, 0.0]
    rows = [(*key, volume) for key in volumes for volume in [*volumes[key], None]]
    actual = collect_records(
        estimates.median_baseline(
            create_df("coin_id string, ingestion_date date, total_volume double", rows)
        )
    )

    assert len(actual) == len(volumes)
    for coin, end_date, count, max_volume, median, ratio in (
        row.values() for row in actual
    ):
        window_volumes = [
            volume
            for lag in range(30)
            for volume in volumes.get((coin, end_date - timedelta(lag)), [])
        ]
        assert (count, max_volume) == (
            len(window_volumes),
            max(volumes[coin, end_date]),
        )
        assert is_near_quantile(median, window_volumes, 0.5, 0.01)
        assert ratio == (max_volume / median if median else None)


def test_feed_coverage_is_within_five_percent_and_ignores_duplicates():
    coin_ids = [f"coin-{index}" for index in range(20000)]
    coins_by_day = {0: ["", "a", "A", "a "], 1: coin_ids[:9000], 30: coin_ids[7000:]}
    quotes = [
        quote(coin, at(days=offset, seconds=index // 10), price=None)
        for offset in coins_by_day
        for index, coin in enumerate(coins_by_day[offset])
    ]
    actual, with_duplicates = (
        collect_records(estimates.feed_coverage(market(*rows)).orderBy(1))
        for rows in (quotes, quotes[::-1] * 2)
    )

    exact_counts = [(4, 1, 4), (9000, 900, 9004), (13000, 1300, 20000)]
    for row, row_with_duplicates, offset, counts in zip(
        actual, with_duplicates, coins_by_day, exact_counts, strict=True
    ):
        assert (row["ingestion_date"], row["raw_rows"]) == (
            day(offset),
            len(coins_by_day[offset]),
        )
        assert row_with_duplicates == {**row, "raw_rows": 2 * row["raw_rows"]}
        for name, count in zip(("coins", "polls", "coins_30d"), counts):
            assert abs(row[name] - count) <= 0.05 * count
