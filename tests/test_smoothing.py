"""Tests that Wilder RSI and price downsampling match a sequential reference, with and without slicing."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest

from marketlake.operators.cleaning import priced_snapshots
from marketlake.operators.smoothing import (
    COIN_DAY_TIMELINE,
    downsample_prices,
    compute_wilder_rsi,
)
from marketlake.operators.timeline import MAX_UNSPLIT_ROWS_SETTING
from tests.support import (
    TINY_SLICES_CONF,
    about,
    at,
    day,
    create_df,
    collect_in_time_order,
    market,
    quote,
    settings,
    collect_sorted_tuples,
)

TINY_BATCHES_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def price_histories():
    rng, random_walk = random.Random(2), [100.0]
    for _ in range(400):
        random_walk.append(
            random_walk[-1]
            * rng.choice([1.0, rng.uniform(0.995, 1.005), rng.uniform(0.98, 1.02)])
        )
    prices = {
        "wandering": random_walk,
        "glitching": [
            rng.choice([0.0, 0.0, -5.0, -5.01, 5.0, 5.01, 10.0]) for _ in range(60)
        ],
        "flat": [1.0] * 40,
        "young": [1.0, 2.0] * 7,
    }
    return {
        coin: [
            (at(minutes=20 * step), price) for step, price in enumerate(prices[coin])
        ]
        for coin in prices
    }


@pytest.fixture(params=[{}, TINY_SLICES_CONF], ids=["whole", "in slices"])
def prices(request):
    quotes = [
        quote(coin, *point)
        for coin, points in price_histories().items()
        for point in points
    ]
    with settings(request.param):
        yield priced_snapshots(market(*quotes, *quotes[::3]))


def test_wilder_rsi_matches_recursive_formula(prices):
    expected = []
    for coin, points in sorted(price_histories().items()):
        gain = loss = 0.0
        for step, (ingested_at, price) in enumerate(points):
            delta = price - points[max(step - 1, 0)][1]
            decay = 1 if step <= 14 else 13 / 14
            gain = gain * decay + max(delta, 0) / 14
            loss = loss * decay + max(-delta, 0) / 14
            expected.append(
                (
                    coin,
                    ingested_at,
                    (
                        None
                        if step < 14
                        else 100 * gain / (gain + loss) if loss else 100.0
                    ),
                )
            )
    assert collect_sorted_tuples(
        compute_wilder_rsi(prices), "coin_id", "ingested_at", "rsi_wilder"
    ) == about(expected)


def test_downsampling_keeps_only_day_boundaries_and_prices_outside_tolerance(prices):
    expected = []
    for coin, points in sorted(price_histories().items()):
        dates = [None, *(ingested_at.date() for ingested_at, _ in points), None]
        last_kept_price = None
        for step, (ingested_at, price) in enumerate(points):
            if len(set(dates[step : step + 3])) > 1 or abs(
                price - last_kept_price
            ) > 0.01 * abs(last_kept_price):
                last_kept_price = price
                expected.append((coin, ingested_at, price))
    assert (
        collect_sorted_tuples(
            downsample_prices(prices), "coin_id", "ingested_at", "current_price"
        )
        == expected
    )


def test_wilder_rsi_preserves_state_across_long_series_and_flat_periods():
    rng = random.Random(3)
    deltas = (
        [0] * 20 + rng.choices([-3, -1, 0, 2, 5], k=5000) + [0] * 25_000 + [-1, 0, 2]
    )
    expected = [None]
    gain = Decimal(0)
    loss = Decimal(0)
    for step, delta in enumerate(deltas, 1):
        decay = Decimal(13) / 14 if step > 14 else 1
        gain = gain * decay + max(delta, 0)
        loss = loss * decay + max(-delta, 0)
        expected.append(
            None if step < 14 else float(100 * gain / (gain + loss)) if loss else 100.0
        )
    with settings({MAX_UNSPLIT_ROWS_SETTING: "1000"}):
        assert collect_in_time_order(
            compute_wilder_rsi(single_day_prices(accumulate(deltas, initial=1e6))),
            "rsi_wilder",
        ) == about(expected)


def single_day_prices(prices):
    rows = [
        ("hot", at(seconds=step), day(0), price) for step, price in enumerate(prices)
    ]
    return create_df(
        "coin_id string, ingested_at timestamp, ingestion_date date, current_price double",
        rows,
    )


@pytest.mark.parametrize(
    ("drift", "greedy_points"), [(1.0001, 49), (1.0, 2)], ids=["drifting", "flat"]
)
def test_downsampling_job_count_for_skewed_day_is_independent_of_slice_count(
    spark, drift, greedy_points
):
    prices = [drift**step for step in range(4800)]
    job_counts = []
    for num_slices in (12, 48):
        prices_df = single_day_prices(prices)
        job_group = f"thinning {drift} in {num_slices}"
        with settings(
            TINY_SLICES_CONF
            | TINY_BATCHES_CONF
            | {"spark.sql.shuffle.partitions": str(num_slices // 3)}
        ):
            timeline = COIN_DAY_TIMELINE.balanced_for(prices_df)
            assert abs(len(timeline.cuts.positions) - num_slices) <= 2
            spark.sparkContext.setJobGroup(job_group, job_group)
            downsampled = dict(
                collect_sorted_tuples(
                    downsample_prices(prices_df, timeline=timeline),
                    "ingested_at",
                    "current_price",
                )
            )
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )

        assert {at(), at(seconds=4799)} <= set(downsampled) and len(
            downsampled
        ) <= 2 * greedy_points
        last_kept_price = None
        for step, price in enumerate(prices):
            last_kept_price = downsampled.get(at(seconds=step), last_kept_price)
            assert abs(price - last_kept_price) <= 0.01 * last_kept_price
    assert job_counts[0] == job_counts[1]
