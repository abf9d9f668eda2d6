"""Tests for price bars, candle rollups, gap detection and consistency checks."""

from marketlake.operators.candles import (
    find_candle_gaps,
    price_bars,
    find_candle_violations,
    reconcile_intervals,
    rollup_minutes,
)
from marketlake.operators.cleaning import candle_versions, current_candles
from tests.support import (
    NAN,
    at,
    candle,
    candles,
    millis,
    quote,
    snapshots,
    collect_sorted_tuples,
)

LATER = at(days=1)


def minute_candle(minute, polled_at=LATER, **overrides):
    return candle(at(minutes=minute), polled_at, interval="1m", **overrides)


def test_price_bars_align_to_hour_boundaries():
    points = [
        (0, 5.0, 1.0),
        (10, 9.0, 2.0),
        (20, 0.0, 3.0),
        (59, 7.0, None),
        (60, 1.0, None),
    ]
    bars_df = price_bars(
        snapshots(
            *[
                quote("bitcoin", at(minutes=minute), *values)
                for minute, *values in points
            ]
        )
    )
    assert collect_sorted_tuples(bars_df, *bars_df.columns[1:]) == [
        (at(), 5.0, 9.0, 0.0, 7.0, 3.0, 4),
        (at(hours=1), 1.0, 1.0, 1.0, 1.0, None, 1),
    ]


def test_rollup_counts_repolled_minute_once():
    versions = [
        minute_candle(0, at(), volume=99.0),
        minute_candle(0, open=NAN, close=1.0),
        minute_candle(59, open=2.0, close=None),
    ]
    hourly_df = rollup_minutes(current_candles(candles(*versions, candle(at(), LATER))))
    assert collect_sorted_tuples(
        hourly_df, "bar_start", "open", "close", "volume", "minutes"
    ) == [(at(), 2.0, 1.0, 14.0, 2)]


def test_rollup_keeps_hours_separate_for_extreme_timestamps():
    far_future_ms = 480_000_000 * 3_600_000
    versions = [
        minute_candle(0, open_time=open_time)
        for open_time in (
            far_future_ms,
            far_future_ms + 60_000,
            far_future_ms + 3_600_000,
            2**62,
            2**63 - 1,
        )
    ]
    hourly_df = rollup_minutes(current_candles(candles(*versions))).selectExpr(
        "unix_millis(bar_start) AS start", "minutes"
    )
    assert collect_sorted_tuples(hourly_df, "start", "minutes") == [
        (None, 1),
        (None, 1),
        (far_future_ms, 2),
        (far_future_ms + 3_600_000, 1),
    ]


def test_candle_without_closed_version_counts_as_gap():
    versions = [
        minute_candle(0),
        minute_candle(1, at(minutes=2)),
        minute_candle(2, at(seconds=179)),
        minute_candle(3, volume=None),
        minute_candle(5),
    ]
    gaps_df = find_candle_gaps(candle_versions(candles(*versions)))
    start = millis(at(minutes=2))
    end = millis(at(minutes=5))
    assert collect_sorted_tuples(
        gaps_df, "gap_start", "gap_end", "missing_candles"
    ) == [(start, end, 3)]


def test_reports_every_violation_in_current_candles():
    versions = [
        minute_candle(0, at(), low=0.0),
        minute_candle(0),
        minute_candle(1, open=None, low=-1.0, volume=-1.0),
        minute_candle(2, low=0.0),
        minute_candle(3, high=90.0, low=110.0),
        minute_candle(4, close_time=None),
        minute_candle(5.5),
    ]
    violations_df = find_candle_violations(current_candles(candles(*versions)))
    assert [
        problem
        for _, problem in collect_sorted_tuples(violations_df, "open_time", "problem")
    ] == [
        "missing_price",
        "negative_volume",
        "nonpositive_price",
        "bad_range",
        "bad_time",
        "bad_time",
    ]


def test_reconciliation_only_compares_hours_with_all_minutes_present():
    hourly_candles = [
        candle(at(hours=hour), LATER, volume=volume)
        for hour, volume in enumerate([60.0, 61.0, 59.0, 1.0])
    ]
    minute_candles = [minute_candle(minute, volume=1.0) for minute in range(179)]
    reconciled_df = reconcile_intervals(
        current_candles(candles(*hourly_candles, *minute_candles))
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            reconciled_df, "open_time", "minutes", "minute_volume", "status"
        )
    ] == [
        (60, 60.0, "match"),
        (60, 60.0, "mismatch"),
        (59, 59.0, "incomplete"),
        (0, None, "incomplete"),
    ]
