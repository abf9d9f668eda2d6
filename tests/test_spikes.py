"""Tests for volume spike analytics."""

import random
from itertools import combinations

import pytest

from marketlake.operators import spikes
from marketlake.operators.baselines import spike_free_baseline
from marketlake.operators.co_spiking import co_spiking_groups
from marketlake.operators.components import connected_components
from tests.support import about, at, create_df, quote, snapshots, collect_sorted_tuples

SPIKE_RATIO_SCHEMA = "coin_id string, ingested_at timestamp, vol_spike_ratio double, current_price double"


def create_spike_ratio_df(*points):
    return create_df(SPIKE_RATIO_SCHEMA, [("bitcoin", *point) for point in points])


def test_episode_ends_only_on_non_null_ratio_at_or_below_threshold():
    points = [
        (3.0, 100.0),
        (None, 1.0),
        (6.0, 150.0),
        (2.5, 1.0),
        (1.0, 1.0),
        (4.0, 0.0),
    ]
    episodes_df = spikes.find_spike_episodes(
        create_spike_ratio_df(
            *[(at(days=offset), *point) for offset, point in enumerate(points)]
        )
    )
    assert collect_sorted_tuples(episodes_df, *episodes_df.columns[1:]) == [
        (at(), at(days=2), 2, 6.0, 50.0, False),
        (at(days=5), at(days=5), 1, 4.0, None, True),
    ]


def test_forward_return_requires_later_price_and_elapsed_horizon():
    points = [
        (at(), 3.0, 100.0),
        (at(hours=4), 1.0, 110.0),
        (at(hours=4, microseconds=1), 1.0, 999.0),
    ]
    returns_df = spikes.compute_forward_returns(
        create_spike_ratio_df(*points), known_until=at(hours=23)
    )
    assert collect_sorted_tuples(
        returns_df, "return_1h_pct", "return_4h_pct", "return_24h_pct"
    ) == about([(None, 10.0, None)])


def test_heatmap_history_window_bounds_are_inclusive():
    heatmap_df = spikes.compute_heatmap_history(
        create_spike_ratio_df((at(), 9.0, 1.0), (at(microseconds=1), 3.0, 1.0))
    )
    rows = collect_sorted_tuples(
        heatmap_df, "as_of", "spike_1h", "spike_4h", "spike_24h"
    )
    assert [row[0] for row in rows] == [at(hours=hour) for hour in range(25)]
    assert [row[1:] for row in rows[:6]] == [(9.0, 9.0, 9.0)] * 2 + [
        (None, 9.0, 9.0)
    ] * 3 + [(None, None, 9.0)]


def test_hourly_breadth_counts_each_coin_once():
    ratios = {"red": [3.0, 6.0, 7.0], "amber": [5.0], "calm": [2.5], "unrated": [None]}
    rows = [
        (coin, at(minutes=minute), ratio)
        for coin in ratios
        for minute, ratio in enumerate(ratios[coin])
    ]
    breadth_df = spikes.compute_hourly_breadth(create_df(SPIKE_RATIO_SCHEMA, rows))
    assert collect_sorted_tuples(breadth_df, *breadth_df.columns) == [
        (at(), 4, 1, 1, 50.0)
    ]


def test_baseline_removes_spikes_iteratively():
    volumes = {
        "layered": [1.0] * 8 + [10.0, 100.0, 10_000.0, 0.0],
        "steady": [2.0, 4.0],
    }
    quotes = [
        quote(coin, at(hours=hour), volume=volume)
        for coin in volumes
        for hour, volume in enumerate(volumes[coin])
    ]
    baselines_df = spike_free_baseline(snapshots(*quotes))
    assert collect_sorted_tuples(baselines_df, *baselines_df.columns) == about(
        [("layered", 10_118 / 11, 1.0, 8, 3, 3), ("steady", 3.0, 3.0, 2, 0, 0)]
    )


def test_long_chain_forms_one_connected_component():
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = create_df(
        "node int, other int", [*zip(nodes, nodes[1:]), (70, 71), (80, 80)]
    )
    assert collect_sorted_tuples(connected_components(edges_df), "node", "root") == [
        (node, 0) for node in range(1, 60)
    ] + [(71, 70)]


@pytest.mark.parametrize("tile_nodes", [4, 1000], ids=["crowded hours", "quiet hours"])
def test_co_spiking_groups_match_brute_force_pairwise_comparison(tile_nodes):
    rng = random.Random(5)
    shared_spike_hours = [set(), {0}, {0}, {0, 1}, {2}]
    spike_hours = {
        f"coin-{i:02}": rng.choice(shared_spike_hours)
        | set(rng.sample(range(90), rng.choice([1, 1, 2, 3, 6])))
        for i in range(70)
    }
    spike_hours["twin"] = spike_hours["coin-07"]

    expected_groups = {coin: {coin} for coin in spike_hours}
    for coin, other in combinations(spike_hours, 2):
        if 3 * len(spike_hours[coin] & spike_hours[other]) >= len(
            spike_hours[coin] | spike_hours[other]
        ):
            merged_group = expected_groups[coin] | expected_groups[other]
            expected_groups |= dict.fromkeys(merged_group, merged_group)
    assert 5 < len({min(group) for group in expected_groups.values()}) < 60

    alerts = [
        (coin, at(hours=hour + offset), 3.0)
        for coin in spike_hours
        for hour in spike_hours[coin]
        for offset in (0, 0.99)
    ]
    groups_df = co_spiking_groups(
        create_df(SPIKE_RATIO_SCHEMA, [*alerts, ("calm", at(), 2.5)]),
        tile_nodes=tile_nodes,
    )
    assert collect_sorted_tuples(groups_df, *groups_df.columns) == [
        (
            coin,
            len(spike_hours[coin]),
            min(expected_groups[coin]),
            len(expected_groups[coin]),
        )
        for coin in sorted(spike_hours)
    ]
