"""Tests that lookbacks match a reference loop over each full series, regardless of split points."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlake.operators.lookbacks import (
    RowWindow,
    RunningAggregate,
    RollingMean,
    asof_join,
    apply_lookbacks,
    previous,
)
from marketlake.operators.timeline import TICK, SplitPoints, Timeline
from tests.support import about, create_df, collect_sorted_tuples

SCHEMA = "series string, serial bigint, time bigint, value double"
TIMELINE = Timeline(keys=("series",), order=("serial",), tick="time")
SPANS = (3, 25)
LOOKBACK_ROWS = 5


def random_rows(rng):
    """Generate series with multiple rows per tick, gaps longer than any window span, nulls and zeros."""
    rows = []
    for series, length in {"hot": 120, "warm": 40, "lone": 1}.items():
        time = rng.randrange(-50, 50)
        for serial in range(length):
            time += rng.choice([0, 0, 1, 1, 2, 3, 4, 26 * (rng.random() < 0.2)])
            rows.append(
                (
                    series,
                    serial,
                    time,
                    rng.choice([None, 0.0, rng.uniform(-1, 9), rng.uniform(0, 1e6)]),
                )
            )
    return rows


def slice_timeline(ticks, **split_options):
    """Return the timeline split at the given ticks, which are keyed by series."""
    splits_df = create_df(
        f"series string, {TICK} bigint",
        [(series, tick) for series in ticks for tick in ticks[series]],
    )
    positions = frozenset(
        position for (position,) in splits_df.select(TIMELINE.position()).collect()
    )
    return replace(
        TIMELINE,
        cuts=SplitPoints(
            frozenset((series,) for series in ticks),
            positions,
            tasks=3,
            **split_options,
        ),
    )


def slice_timeline_randomly(rng, rows, num_splits, **split_options):
    def sample_ticks(series):
        return rng.choices(
            [row[2] + rng.choice([0, 0, 1]) for row in rows if row[0] == series],
            k=num_splits,
        )

    return slice_timeline(
        {series: sample_ticks(series) for series in ("hot", "warm") if num_splits},
        **split_options,
    )


def recent_sum(rows, in_order):
    return rows.withColumn(
        "recent", F.sum("value").over(in_order.rowsBetween(-LOOKBACK_ROWS, -1))
    )


def reference_lookbacks(rows):
    def non_null_values(frame):
        return [row[3] for row in frame if row[3] is not None]

    def sum_values(frame):
        return math.fsum(non_null_values(frame)) if non_null_values(frame) else None

    for series, serial, time, _ in sorted(rows):
        series_rows = [row for row in rows if row[0] == series]
        frames = [
            [row for row in series_rows if time - span <= row[2] <= time]
            for span in SPANS
        ]
        means = [
            (
                sum_values(rows) / len(non_null_values(rows))
                if non_null_values(rows)
                else None
            )
            for rows in frames
        ]
        preceding = series_rows[:serial]
        peak = max(
            non_null_values(row for row in preceding if row[2] < time), default=None
        )
        yield series, serial, *means, (
            preceding[-1][3] if preceding else None
        ), sum_values(preceding[-LOOKBACK_ROWS:]), sum_values(preceding), peak


@pytest.mark.parametrize(
    ("cuts", "repeats", "has_pileup"),
    [
        (0, 0, False),
        (0, 60, False),
        (1, 0, False),
        (2, 60, False),
        (7, 0, False),
        (20, 60, True),
        (300, 60, False),
    ],
)
def test_lookbacks_match_reference_for_any_split_points(cuts, repeats, has_pileup):
    rng = random.Random(cuts)
    value_col = col("value")
    rows = random_rows(rng)
    lookbacks = [
        *[RollingMean(f"mean_{span}", value_col, span) for span in SPANS],
        previous(last="value"),
        RowWindow(LOOKBACK_ROWS, ["value"], ["recent"], recent_sum),
        RunningAggregate({"so_far": value_col}, F.sum),
        RunningAggregate({"peak": value_col}, skip_same_tick=True),
    ]
    timeline = slice_timeline_randomly(rng, rows, cuts, has_pileup=has_pileup)
    input_df = create_df(
        SCHEMA, rng.choices(rows, k=repeats) + rng.sample(rows, len(rows))
    )
    result_df = apply_lookbacks(
        input_df, timeline, *lookbacks, drop_repeats=repeats > 0
    )

    output_columns = [name for lookback in lookbacks for name in lookback.outputs]
    assert collect_sorted_tuples(
        result_df, "series", "serial", *output_columns
    ) == about(list(reference_lookbacks(rows)))


def test_rolling_mean_includes_single_preceding_slice():
    df = create_df(
        SCHEMA, [("hot", 0, 0, 2.0), ("hot", 1, 1, 4.0), ("hot", 2, 10, 9.0)]
    )
    result_df = apply_lookbacks(
        df, slice_timeline({"hot": [5]}), RollingMean("mean", col("value"), 100)
    )
    assert collect_sorted_tuples(result_df, "serial", "mean") == [
        (0, 2.0),
        (1, 3.0),
        (2, 5.0),
    ]


def test_asof_join_forward_fills_updates_within_series():
    df = create_df(
        "series string, time bigint",
        [("hot", time) for time in (0, 5, 50, 99)] + [("other", 99)],
    )
    updates_df = create_df(
        "series string, time bigint, version int",
        [("hot", 5, 1), ("hot", 60, 2), ("hot", 100, 3)],
    )
    timeline = replace(slice_timeline({"hot": [5, 20, 30, 70]}), order=("time",))
    result_df = asof_join(df, updates_df, timeline)
    assert [
        version
        for *_, version in collect_sorted_tuples(result_df, "series", "time", "version")
    ] == [None, 1, 1, 2, None]


@pytest.mark.parametrize(
    "ticks", [{}, {"hot": [1, 2, 3, 50, 150, 200, 300]}], ids=["whole", "cut"]
)
def test_extreme_values_do_not_affect_mean_after_leaving_window(ticks):
    values = [1e40, 3.3e22, 1e308, 1e308, *[0.7] * 400]
    df = create_df(
        SCHEMA, [("hot", serial, serial, value) for serial, value in enumerate(values)]
    )
    result_df = apply_lookbacks(
        df, slice_timeline(ticks), RollingMean("mean", col("value"), 200)
    ).filter("time > 203")
    assert collect_sorted_tuples(result_df, "mean") == about([(0.7,)] * 200)
