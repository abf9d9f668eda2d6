"""Tests for daily market rankings and factor sensitivities."""

from marketlake.operators import daily
from tests.support import (
    about,
    at,
    day,
    create_df,
    quote,
    snapshots,
    collect_sorted_tuples,
)


def test_top_coins_includes_previous_rank_outside_top_n():
    caps_by_day = {
        0: {"a": 50.0, "b": 50.0, "c": 1.0},
        1: {"a": 20.0, "b": 0.0, "c": 70.0, "d": 10.0},
        3: {"a": 1.0},
    }
    quotes = [
        quote(coin, at(days=offset), cap=cap)
        for offset in caps_by_day
        for coin, cap in caps_by_day[offset].items()
    ]
    ranking_df = daily.top_coins(snapshots(*quotes), count=2)
    assert collect_sorted_tuples(
        ranking_df, "ingestion_date", "cap_rank", "coin_id", "previous_rank"
    ) == [
        (day(0), 1, "a", None),
        (day(0), 2, "b", None),
        (day(1), 1, "c", 3),
        (day(1), 2, "a", 1),
        (day(3), 1, "a", None),
    ]


def test_sensitivities_recover_known_beta_and_are_null_when_undefined():
    prices, quotes = {"bitcoin": 100.0, "levered": 100.0, "stable": 1.0}, []
    for offset, daily_return in enumerate(
        [0.0, 0.01, -0.02, 0.03, 0.0, 0.05, -0.01, 0.02, -0.04, 0.01, 0.02]
    ):
        prices |= {
            "bitcoin": prices["bitcoin"] * (1 + daily_return),
            "levered": prices["levered"] * (1 - 2 * daily_return),
        }
        quotes += [
            quote(coin, at(days=offset), price) for coin, price in prices.items()
        ]
    constant_rate_df = create_df(
        "date date, treasury_10y double", [(day(offset), 4.0) for offset in range(11)]
    )

    result_df = daily.sensitivities(
        snapshots(*quotes, quote("young", at()), quote("young", at(days=1))),
        constant_rate_df,
    )
    assert collect_sorted_tuples(
        result_df, "factor", "coin_id", "days", "beta", "correlation"
    ) == about(
        [
            ("bitcoin", "bitcoin", 10, 1.0, 1.0),
            ("bitcoin", "levered", 10, -2.0, -1.0),
            ("bitcoin", "stable", 10, 0.0, None),
            *[("treasury_10y", coin, 10, None, None) for coin in prices],
        ]
    )
