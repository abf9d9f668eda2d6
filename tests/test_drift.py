"""Tests that drift is within its error bound of the exact Kolmogorov-Smirnov distance and that counts are exact."""

import numpy as np
import pytest

from marketlake.models.drift import MONITORED_FEATURES, daily_drift
from marketlake.queries.inputs_sql import SNAPSHOTS_WITH_FEATURES
from marketlake.queries.models import feature_drift
from tests.support import (
    about,
    day,
    create_df,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

COLUMNS = ("ingestion_date", "day_values", "day_nulls", "baseline_values", "distance")


def drift(values_by_day, last, days):
    rows = [
        (day(offset), value)
        for offset, values in values_by_day.items()
        for value in values
    ]
    return collect_sorted_tuples(
        daily_drift(
            create_df("ingestion_date date, x double", rows), day(last), ["x"], days
        ),
        *COLUMNS,
    )


def exact_ks_distance(values, baseline):
    points = np.concatenate([values, baseline])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (values, baseline)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_distances_match_hand_computed_values():
    values_by_day = {
        0: [1.0, 2.0, None],
        1: [3.0, 4.0],
        2: [1.0, 2.0, 3.0000001, 4.0],
        3: [2.5, None],
        5: [9.0],
        6: [None],
    }
    assert drift(values_by_day | {7: [0.0]}, last=6, days=5) == about(
        [
            (day(2), 4, 0, 4, 0.0),
            (day(3), 1, 1, 4, 0.5),
            (day(5), 1, 0, 4, 1.0),
            (day(6), 0, 1, 4, None),
        ]
    )


def test_distance_is_null_without_baseline():
    assert drift({1: [1.0, None]}, last=1, days=2) == [(day(1), 1, 1, 0, None)]
    assert drift({}, last=1, days=2) == []


def test_detects_small_shift_near_frequent_value():
    rng = np.random.default_rng(0)
    baseline = np.concatenate(
        [rng.lognormal(0, 3, 20_000), np.full(20_000, 100.0)]
    ).round(6)
    daily_samples = [
        np.full(50, 99.999999),
        np.full(50, 100.000001),
        rng.lognormal(1, 2, 3000).round(6),
        baseline[::7],
    ]
    actual = drift(
        {
            offset: values.tolist()
            for offset, values in enumerate([baseline, *daily_samples])
        },
        last=4,
        days=4,
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [exact_ks_distance(values, baseline) for values in daily_samples], abs=0.002
    )


def test_feature_drift_query_approximates_exact_ks_distance(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    rows = run_sql(
        f"SELECT *, max(ingestion_date) OVER () - ingestion_date AS age FROM {SNAPSHOTS_WITH_FEATURES}",
        data_dir,
    )
    rows = rows.to_pandas().round(dict.fromkeys(MONITORED_FEATURES, 6))
    actual = collect_records(feature_drift(spark, data_dir))
    assert len(actual) == len(MONITORED_FEATURES) * rows.age[rows.age < 14].nunique()
    for row in actual:
        column = rows[row["feature"]]
        values = column[rows.ingestion_date == row["ingestion_date"]]
        baseline = column[rows.age >= 14].dropna()
        assert [row[name] for name in COLUMNS[1:4]] == [
            values.count(),
            values.isna().sum(),
            len(baseline),
        ]
        assert row["distance"] == pytest.approx(
            exact_ks_distance(values.dropna(), baseline), abs=0.002
        )
