"""Feature drift between recent days and the baseline that the models were trained on.

Drift is measured by the Kolmogorov-Smirnov distance. Sorting all values would put a whole feature into one window
partition, so they are binned instead, which allows map-side aggregation. Bins are cut at baseline quantiles, and
each cut point gets its own bin, so that a frequent value, such as an RSI of 100, cannot mask drift. Every other bin
holds at most 0.2% of the baseline, which bounds how far the result can underestimate the true distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    nvl2,
    sequence,
    try_divide,
    when,
)

MONITORED_FEATURES = ("vol_spike_ratio", "price_velocity", "rsi_14")
MONITORED_DAYS = 14

# Round values so that floating-point noise in equal ratios doesn't count as drift.
_DECIMAL_PLACES = 6
_QUANTILES = [step / 1000 for step in range(1001)]
_RANK_ERROR = 0.0005
_KEY = ("feature", "ingestion_date")


def daily_drift(
    df: DataFrame,
    end_date: date,
    features: Sequence[str] = MONITORED_FEATURES,
    days: int = MONITORED_DAYS,
) -> DataFrame:
    """Compare each of the ``days`` dates up to ``end_date`` with the baseline, which is all rows before these dates.

    Returns one row per feature and date with data, with exact ``day_values``, ``day_nulls`` and ``baseline_values``
    counts. ``distance`` ranges from 0 to 1, and is null if either side has no values. ``df`` is scanned twice, so
    it should come from storage.
    """
    start_date = end_date - timedelta(days=days - 1)
    day = col("ingestion_date")
    values = df.filter(day <= end_date).select(
        day, *[F.round(name, _DECIMAL_PLACES).alias(name) for name in features]
    )
    cuts = values.filter(day < start_date).approxQuantile(
        list(features), _QUANTILES, _RANK_ERROR
    )
    bin_cols = [f"{name}_bin" for name in features]
    bucketizer = Bucketizer(
        splitsArray=list(map(_bin_edges, cuts)),
        inputCols=list(features),
        outputCols=bin_cols,
    )
    binned = (
        bucketizer.setHandleInvalid("keep")
        .transform(values)
        .select(when(day >= start_date, day), *bin_cols)
    )
    counts = binned.toDF("day", *features).unpivot(
        "day", list(features), "feature", "bin"
    )
    counts = counts.groupBy("feature", "day", "bin").count()

    # Baseline rows have a null day. Replicate their few thousand bin counts for every monitored date.
    target_dates = nvl2("day", array("day"), sequence(lit(start_date), lit(end_date)))
    histograms = counts.withColumn("ingestion_date", explode(target_dates)).withColumns(
        {
            "day_values": expr("if(day IS NOT NULL AND bin IS NOT NULL, count, 0)"),
            "day_nulls": expr("if(day IS NOT NULL AND bin IS NULL, count, 0)"),
            "baseline_values": expr("if(day IS NULL AND bin IS NOT NULL, count, 0)"),
        }
    )
    cdf_diffs = histograms.withColumn(
        "gap",
        F.abs(
            _cumulative_fraction("day_values") - _cumulative_fraction("baseline_values")
        ),
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("day_values", "day_nulls", "baseline_values")
    ]
    return (
        cdf_diffs.groupBy(*_KEY)
        .agg(*totals, F.max("gap").alias("distance"))
        .filter("day_values + day_nulls > 0")
    )


def _bin_edges(cuts: Sequence[float]) -> list[float]:
    """Return bin edges at and just above each cut point. The edge at zero ensures two bins even without a baseline."""
    return sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *cuts,
            *(math.nextafter(cut, math.inf) for cut in cuts),
        }
    )


def _cumulative_fraction(count_col: str) -> Column:
    window = Window.partitionBy(*_KEY)
    return try_divide(
        F.sum(count_col).over(window.orderBy("bin")), F.sum(count_col).over(window)
    )
