"""Candle and bar operators: resampling, spike ratios, gap detection and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    try_add,
    unix_millis,
    when,
)

from marketlake.functions.numbers import ratio
from marketlake.functions.times import (
    DAY,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    from_epoch_millis,
    hour_start,
    partition_date,
)
from marketlake.operators.cleaning import CANDLE_KEY, CANDLE_PRICES, HOURLY, MINUTELY
from marketlake.operators.features import VOLUME_DAYS
from marketlake.operators.lookbacks import RollingMean, apply_lookbacks, previous
from marketlake.operators.timeline import ROLLING_MEAN_SLICE_ROWS, Timeline

CANDLE_SERIES = Timeline(
    keys=("symbol", "interval"),
    order=("open_time",),
    tick="open_time",
    ticks_per_second=1000,
    max_slice_rows=ROLLING_MEAN_SLICE_ROWS,
)

# Tolerance for reconciling hourly and summed minute volumes, relative to the hourly volume.
_VOLUME_TOLERANCE = 1e-6


def interval_length() -> Column:
    """Return the candle duration in milliseconds, or null for intervals other than one minute or one hour."""
    return expr(
        f"CASE `interval` WHEN '{MINUTELY}' THEN {MINUTE_MS}L WHEN '{HOURLY}' THEN {HOUR_MS}L END"
    )


def is_closed() -> Column:
    """Return whether this version was polled after the candle closed, meaning its values are final."""
    return unix_millis("ingested_at") - interval_length() >= col("open_time")


def open_date() -> Column:
    """Return the candle's UTC open date. Unlike the ingestion date, it is the same across versions."""
    return partition_date(col("open_time"))


def explode_clock_hours(hourly_candles: DataFrame) -> DataFrame:
    """Explode each hourly candle into the one or two clock hours it overlaps, turning range joins into equi-joins."""
    first_hour = floor_to(col("open_time"), HOUR_MS)
    last_hour = floor_to(try_add("open_time", lit(HOUR_MS - 1)), HOUR_MS)
    return hourly_candles.withColumn(
        "clock_hour", explode(array_distinct(array(first_hour, last_hour)))
    )


def price_bars(snapshots: DataFrame) -> DataFrame:
    """Resample snapshots into hourly OHLC bars. Volume is a 24-hour figure, so the last non-null value is used."""
    return snapshots.groupBy(
        "coin_id", hour_start("ingested_at").alias("bar_start")
    ).agg(
        min_by("current_price", "ingested_at").alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        max_by("current_price", "ingested_at").alias("close"),
        max_by("total_volume", _time_if_not_null("total_volume", "ingested_at")).alias(
            "last_volume"
        ),
        count("*").alias("snapshots"),
    )


def rollup_minutes(latest_candles: DataFrame) -> DataFrame:
    """Roll up deduplicated minute candles into hourly candles. ``minutes`` indicates how complete each hour is."""
    minute_candles = latest_candles.filter(col("interval") == MINUTELY)
    hourly_candles = minute_candles.groupBy(
        "symbol", floor_to(col("open_time"), HOUR_MS).alias("bar_start")
    ).agg(
        min_by("open", _time_if_not_null("open", "open_time")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", _time_if_not_null("close", "open_time")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
        count("*").alias("minutes"),
    )
    return hourly_candles.withColumn("bar_start", from_epoch_millis(col("bar_start")))


def volume_spikes(
    latest_candles: DataFrame,
    pair_map: DataFrame,
    days: int = VOLUME_DAYS,
    timeline: Timeline = CANDLE_SERIES,
) -> DataFrame:
    """Compute the ratio of each candle's volume to the trailing mean for its pair and interval."""
    baseline = RollingMean(
        "baseline", col("volume"), days * DAY * timeline.ticks_per_second
    )
    with_baseline = apply_lookbacks(
        latest_candles.select(*CANDLE_KEY, "volume"), timeline, baseline
    )
    return with_baseline.join(pair_map, "symbol", "left").select(
        *CANDLE_KEY,
        "coin_id",
        "volume",
        ratio(col("volume"), col("baseline")).alias("vol_spike_ratio"),
    )


def find_candle_gaps(
    versions: DataFrame, timeline: Timeline = CANDLE_SERIES
) -> DataFrame:
    """Find gaps between consecutive closed candles. A candle never polled after its close counts as missing."""
    closed_keys = versions.filter(is_closed()).select(*CANDLE_KEY).distinct()
    with_previous = apply_lookbacks(
        closed_keys, timeline, previous(last_open="open_time")
    )
    candidate_gaps = with_previous.select(
        "symbol",
        "interval",
        (col("last_open") + interval_length()).alias("gap_start"),
        col("open_time").alias("gap_end"),
    )
    missing_count = ceil(expr("gap_end - gap_start") / interval_length())
    return candidate_gaps.filter("gap_end > gap_start").withColumn(
        "missing_candles", missing_count
    )


def find_candle_violations(latest_candles: DataFrame) -> DataFrame:
    """Validate prices, volume and timestamps, returning one row per candle and failed check."""
    has_prices = expr(" AND ".join(f"{name} IS NOT NULL" for name in CANDLE_PRICES))
    interval_ms = interval_length()
    is_aligned = pmod("open_time", interval_ms) == 0
    has_valid_close_time = col("close_time").eqNullSafe(
        try_add("open_time", interval_ms - 1)
    )
    checks = {
        "missing_price": ~has_prices,
        "nonpositive_price": has_prices & (least(*CANDLE_PRICES) <= 0),
        "bad_range": has_prices
        & expr("greatest(open, close) > high OR least(open, close) < low"),
        "negative_volume": col("volume") < 0,
        "bad_time": interval_ms.isNotNull() & ~(is_aligned & has_valid_close_time),
    }
    violation = explode(
        array(*[when(failed, problem) for problem, failed in checks.items()])
    )
    return latest_candles.select(
        *CANDLE_KEY, violation.alias("problem"), "ingested_at"
    ).filter("problem IS NOT NULL")


def reconcile_intervals(latest_candles: DataFrame) -> DataFrame:
    """Compare each closed hourly candle's volume with the sum over its closed minute candles."""
    closed = latest_candles.filter(is_closed())
    hourly_candles = closed.filter(col("interval") == HOURLY).selectExpr(
        "symbol", "open_time", "volume AS hour_volume"
    )
    minute_candles = closed.filter(col("interval") == MINUTELY).select(
        "symbol",
        floor_to(col("open_time"), HOUR_MS).alias("clock_hour"),
        col("open_time").alias("minute_open"),
        "volume",
    )
    volume_in_hour = when(
        expr("minute_open - open_time").between(0, HOUR_MS - 1), col("volume")
    )
    totals = (
        explode_clock_hours(hourly_candles)
        .join(minute_candles, ["symbol", "clock_hour"], "left")
        .groupBy("symbol", "open_time", "hour_volume")
        .agg(
            count(volume_in_hour).alias("minutes"),
            F.sum(volume_in_hour).alias("minute_volume"),
        )
    )
    status = (
        when(col("minutes") != HOUR_MS // MINUTE_MS, "incomplete")
        .when(
            expr("abs(minute_volume - hour_volume)")
            <= F.abs("hour_volume") * _VOLUME_TOLERANCE,
            "match",
        )
        .otherwise("mismatch")
    )
    return totals.select(
        "symbol",
        "open_time",
        "minutes",
        "minute_volume",
        "hour_volume",
        status.alias("status"),
    )


def _time_if_not_null(value_col: str, time_col: str) -> Column:
    """Return an ordering expression that makes ``min_by`` and ``max_by`` skip null values."""
    return expr(f"if({value_col} IS NULL, null, {time_col})")
