"""Per-coin baseline volume, computed by iteratively removing spikes until none remain."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, ln, when

from marketlake.functions.severity import AMBER_RATIO
from marketlake.operators.relational import attach
from marketlake.sources.scratch import iterate_until, materialize

# Volumes are bucketed into log-scale bands, each about 5% wide.
_BANDS_PER_LOG_UNIT = 20


def spike_free_baseline(
    snapshots: DataFrame, spike_ratio: float = AMBER_RATIO
) -> DataFrame:
    """Return each coin's mean volume after iteratively removing volumes above ``spike_ratio`` times the mean.

    The mean never increases, so the remaining volumes are those at or below the latest threshold. Each
    iteration is therefore one filtered aggregation, with volumes that can never be removed pre-aggregated.
    """
    if spike_ratio <= 1:
        raise ValueError("a ratio of 1 or less would remove ordinary volumes too")
    volumes = materialize(
        snapshots.filter("total_volume > 0").select("coin_id", "total_volume")
    )
    row_stats = volumes.selectExpr(
        "coin_id", "total_volume AS total", "1L AS kept", "total_volume AS peak"
    )
    pooled_stats = materialize(_pool_safe_volumes(row_stats, spike_ratio))
    threshold = expr("total / kept") * spike_ratio
    has_spike = col("peak") > threshold

    def remove_spikes(stats: DataFrame) -> DataFrame:
        spiking = stats.filter(has_spike).select(
            "coin_id", "raw_mean", "volumes", "rounds", threshold.alias("ceiling")
        )
        remaining = attach(pooled_stats, spiking, ["coin_id"], "inner").filter(
            "peak <= ceiling"
        )
        trimmed = _aggregate_volumes(
            remaining.groupBy(
                "coin_id", "raw_mean", "volumes", expr("rounds + 1 AS rounds")
            )
        )
        return stats.filter(~has_spike).unionByName(trimmed)

    initial_stats = _aggregate_volumes(pooled_stats.groupBy("coin_id")).selectExpr(
        "*", "total / kept AS raw_mean", "kept AS volumes", "0 AS rounds"
    )
    return iterate_until(
        initial_stats, remove_spikes, lambda stats: stats.filter(has_spike).isEmpty()
    ).selectExpr(
        "coin_id",
        "raw_mean",
        "total / kept AS baseline",
        "kept",
        "volumes - kept AS removed",
        "rounds",
    )


def _pool_safe_volumes(row_stats: DataFrame, spike_ratio: float) -> DataFrame:
    """Pre-aggregate each coin's identical volumes, and all volumes too small to ever be removed.

    If the volumes up to a given band contain no spike relative to their own mean, none is ever removed, because
    larger volumes can only raise the mean. The number of bands per coin is bounded by the range of a double.
    """
    bands = _aggregate_volumes(
        row_stats.groupBy(
            "coin_id", floor(ln("peak") * _BANDS_PER_LOG_UNIT).alias("band")
        )
    )
    running_window = Window.partitionBy("coin_id").orderBy("band")
    running_mean = F.sum("total").over(running_window) / F.sum("kept").over(
        running_window
    )
    flagged_bands = bands.withColumn(
        "safe_peak", when(col("peak") <= running_mean * spike_ratio, col("peak"))
    )
    safe_limits = flagged_bands.groupBy("coin_id").agg(
        F.max("safe_peak").alias("safe_peak")
    )
    joined = attach(row_stats, materialize(safe_limits), ["coin_id"], "inner")
    return _aggregate_volumes(
        joined.groupBy("coin_id", greatest("peak", "safe_peak").alias("pool"))
    ).drop("pool")


def _aggregate_volumes(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("total").alias("total"),
        F.sum("kept").alias("kept"),
        F.max("peak").alias("peak"),
    )
