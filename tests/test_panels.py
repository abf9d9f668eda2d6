"""Tests for the dashboard panels."""

from marketlake.plans.dashboard import DATASETS, refresh_dashboard
from tests.support import (
    at,
    day,
    create_df,
    market,
    collect_records,
    collect_sorted_tuples,
)

GOLD_SCHEMA = (
    "coin_id string, ingested_at timestamp, ingestion_date date, symbol string, current_price double, "
    "price_change_percentage_24h double, vol_spike_ratio double, rsi_14 double, mcap_dominance_pct double"
)


def row(coin, polled_at, **values):
    return {
        "coin_id": coin,
        "ingested_at": polled_at,
        "ingestion_date": polled_at.date(),
        **values,
    }


def shown(df, *columns):
    return [tuple(record[name] for name in columns) for record in collect_records(df)]


def test_refresh_overwrites_previous_results(lake):
    polls = {"bitcoin": at(), "ethereum": at(days=9)}
    lake.gold.replace(
        create_df(
            GOLD_SCHEMA,
            [
                row(coin, polled_at, vol_spike_ratio=3.0)
                for coin, polled_at in polls.items()
            ],
        )
    )
    for as_of, coin in ((None, "ethereum"), (at(hours=1), "bitcoin")):
        assert refresh_dashboard(lake, as_of) == (as_of or at(days=9))
        for name in DATASETS:
            assert collect_sorted_tuples(lake.dashboard(name).read(), "coin_id") == [
                (coin,)
            ]


def test_refresh_falls_back_to_latest_non_empty_partition(lake):
    lake.gold.replace(
        create_df(GOLD_SCHEMA, [row("bitcoin", at()), row("bitcoin", at(days=2))])
    )
    lake.gold.empty_dates([day(2)])
    assert refresh_dashboard(lake) == at()
    assert lake.dashboard("price_tracker").read().count() == 1
