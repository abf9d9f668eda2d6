"""Approximate quantiles and distinct counts, using sketches whose size doesn't grow with the rows per coin or day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from marketlake.functions.numbers import ratio
from marketlake.operators.cleaning import COIN_DAY
from marketlake.operators.features import VOLUME_DAYS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# KLL sketches of this size have a rank error below 0.3% with 99% confidence.
_KLL_SIZE = 1024
# 2^16 HyperLogLog registers give a standard error of 0.4%.
_HLL_BITS = 16


def spike_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of each coin's spike ratio."""
    estimates = percentile_approx(
        "vol_spike_ratio", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_coin = snapshots.filter("vol_spike_ratio IS NOT NULL").groupBy("coin_id")
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    return by_coin.agg(count("*").alias("ratios"), *quantiles)


def median_baseline(snapshots: DataFrame, days: int = VOLUME_DAYS) -> DataFrame:
    """Compare each coin's daily maximum volume with its approximate median volume over the trailing ``days``.

    Volumes are scanned once to build a sketch per coin and day. The sketches are then merged over the window.
    """
    daily = (
        snapshots.filter("total_volume IS NOT NULL")
        .groupBy(*COIN_DAY)
        .agg(
            F.max("total_volume").alias("max_volume"),
            kll_sketch_agg_double("total_volume", _KLL_SIZE).alias("sketch"),
        )
    )
    window = (
        Window.partitionBy("coin_id")
        .orderBy(unix_date("ingestion_date"))
        .rangeBetween(1 - days, 0)
    )
    merged = daily.withColumn(
        "sketch", kll_merge_agg_double("sketch", _KLL_SIZE).over(window)
    ).select(
        *COIN_DAY,
        kll_sketch_get_n_double("sketch").alias("volumes"),
        "max_volume",
        kll_sketch_get_quantile_double("sketch", lit(0.5)).alias("median_volume"),
    )
    return merged.withColumn(
        "robust_ratio", ratio(col("max_volume"), col("median_volume"))
    )


def feed_coverage(market: DataFrame, days: int = 30) -> DataFrame:
    """Count bronze rows per day, and estimate daily distinct coins and polls and trailing-window distinct coins."""
    # HLL sketches ignore empty strings, so hash the values first.
    sketch_inputs = {"coins": xxhash64("id"), "polls": xxhash64("ingested_at")}
    daily = market.groupBy(
        col("ingestion_date").cast("date").alias("ingestion_date")
    ).agg(
        count("*").alias("raw_rows"),
        *[
            hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    is_same_day = col("age") == 0
    merged = exploded.groupBy(
        date_add("ingestion_date", "age").alias("ingestion_date")
    ).agg(
        *[
            F.max(when(is_same_day, col(name))).alias(name)
            for name in ("raw_rows", *sketch_inputs)
        ],
        hll_union_agg("coins").alias(f"coins_{days}d"),
    )
    # Union each sketch with itself: a merged sketch is estimated from its registers alone, independent of row order.
    return merged.filter("raw_rows IS NOT NULL").select(
        "ingestion_date",
        "raw_rows",
        *[
            hll_sketch_estimate(hll_union(name, name)).alias(name)
            for name in (*sketch_inputs, f"coins_{days}d")
        ],
    )
