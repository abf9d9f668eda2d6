"""Volume spike analyses. Input snapshots must have a ``vol_spike_ratio`` column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from marketlake.functions.numbers import percent_change, percent_of, ratio
from marketlake.functions.severity import is_alert, severity
from marketlake.functions.times import HOUR, hour_start, plus_seconds
from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.features import COINS
from marketlake.operators.lookbacks import RunningAggregate, apply_lookbacks
from marketlake.operators.panels import SPIKE_HOURS
from marketlake.operators.relational import union_all
from marketlake.operators.timeline import Timeline
from marketlake.sources.scratch import materialize

SWEEP_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0)


def alerts(rated: DataFrame) -> DataFrame:
    """Return the snapshots that trigger an alert, with their severity."""
    return rated.filter(is_alert()).select(
        *SNAPSHOT_KEY,
        "symbol",
        "current_price",
        "vol_spike_ratio",
        severity().alias("severity"),
        "ingestion_date",
    )


def find_spike_episodes(rated: DataFrame, timeline: Timeline = COINS) -> DataFrame:
    """Return one row per episode, a run of consecutive alerts for a coin.

    Alerts are grouped by the last non-alert snapshot before them. The non-alert snapshot that ends
    an episode falls in the same group, and an episode without one is still open.
    """
    df, timeline = _prepare_for_second_window(
        rated.filter("vol_spike_ratio IS NOT NULL"), timeline
    )
    df = df.withColumn("alert_at", when(is_alert(), col("ingested_at")))
    last_seen = RunningAggregate(
        {
            "last_alert": col("alert_at"),
            "last_calm": when(~is_alert(), col("ingested_at")),
        }
    )
    follows_alert = "last_alert = greatest(last_alert, last_calm)"
    episode_rows = apply_lookbacks(df, timeline, last_seen).filter(
        f"alert_at IS NOT NULL OR {follows_alert}"
    )
    first_price = min_by("current_price", "alert_at")
    last_price = max_by("current_price", "alert_at")
    episodes = episode_rows.groupBy("coin_id", "last_calm").agg(
        F.min("alert_at").alias("started_at"),
        F.max("alert_at").alias("ended_at"),
        count("alert_at").alias("snapshots"),
        F.max("vol_spike_ratio").alias("peak_ratio"),
        percent_change(first_price, last_price).alias("price_change_pct"),
        expr("every(alert_at IS NOT NULL) AS is_open"),
    )
    return episodes.drop("last_calm")


def compute_forward_returns(
    rated: DataFrame,
    known_until: datetime,
    hours: Sequence[int] = SPIKE_HOURS,
    timeline: Timeline = COINS,
) -> DataFrame:
    """Compute the price change from each alert to the last snapshot within each horizon.

    This works like an as-of join: each alert adds a probe row at the end of each horizon, which takes the latest
    quote up to that time. A horizon that ends after ``known_until`` is incomplete and yields null.
    """
    df, timeline = _prepare_for_second_window(rated, timeline)
    horizons = when(is_alert(), lit([0, *hours])).otherwise(lit([0]))
    exploded_df = df.select(
        "*", col("ingested_at").alias("alert_at"), explode(horizons).alias("horizon")
    )
    exploded_df = exploded_df.withColumn(
        "ingested_at", plus_seconds("alert_at", col("horizon") * HOUR)
    )

    latest_quote = RunningAggregate(
        {"quote": when(col("horizon") == 0, struct("ingested_at", "current_price"))}
    )
    timeline = timeline.with_room_for(horizon * HOUR for horizon in hours).then_by(
        "horizon"
    )
    probes = apply_lookbacks(exploded_df, timeline, latest_quote).filter("horizon > 0")

    is_known = expr("quote.ingested_at > alert_at") & (
        col("ingested_at") <= known_until
    )
    return_pct = when(
        is_known, percent_change(col("current_price"), col("quote.current_price"))
    )
    per_alert = probes.groupBy(
        "coin_id",
        col("alert_at").alias("ingested_at"),
        "vol_spike_ratio",
        "current_price",
    )
    return per_alert.agg(
        *[
            F.max(when(col("horizon") == horizon, return_pct)).alias(
                f"return_{horizon}h_pct"
            )
            for horizon in hours
        ]
    )


def compute_heatmap_history(
    rated: DataFrame, hours: Sequence[int] = SPIKE_HOURS
) -> DataFrame:
    """Compute each coin's spike heatmap values as of every hour boundary.

    Snapshots are pre-aggregated to two maxima per coin and hour. Those taken exactly on the hour are
    grouped separately, because ranges are inclusive and so pick them up one hour earlier than the rest.
    """
    start = hour_start("ingested_at")
    first_offset = (col("ingested_at") > start).cast("int")
    hourly = rated.groupBy(
        "coin_id", start.alias("hour"), first_offset.alias("first_shown")
    ).agg(F.max("vol_spike_ratio").alias("peak"))
    # Hourly rows per coin are bounded by the date range. Repartitioning first avoids shuffling their 25 copies.
    exploded = hourly.repartition("coin_id").withColumn(
        "age", explode(sequence("first_shown", lit(max(hours))))
    )
    return exploded.groupBy(
        "coin_id", plus_seconds("hour", col("age") * HOUR).alias("as_of")
    ).agg(
        *[
            expr(f"max(if(age <= {span}, peak, null)) AS spike_{span}h")
            for span in hours
        ]
    )


def compute_hourly_breadth(rated: DataFrame) -> DataFrame:
    """Count the spiking coins in each hour. Each coin is counted once, by its highest ratio."""
    hourly_peaks = rated.groupBy(
        "coin_id", hour_start("ingested_at").alias("hour")
    ).agg(F.max("vol_spike_ratio").alias("peak"))
    counts = hourly_peaks.groupBy("hour").agg(
        count("*").alias("coins"),
        *[
            count_if(severity("peak") == level).alias(f"{level}_coins")
            for level in ("amber", "red")
        ],
    )
    return counts.withColumn(
        "spiking_pct", percent_of(expr("amber_coins + red_coins"), col("coins"))
    )


def sweep_thresholds(
    rated: DataFrame, labels: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute each threshold's alert counts, precision and recall against the labels.

    Snapshots are pre-aggregated by the highest threshold they exceed, so only the counts are exploded per threshold.
    """
    cutoffs = [float(threshold) for threshold in thresholds]
    max_exceeded = array_max(
        array(*[when(col("vol_spike_ratio") > cutoff, cutoff) for cutoff in cutoffs])
    )
    labeled_df = rated.join(labels, list(SNAPSHOT_KEY), "left")
    counts = labeled_df.groupBy(
        "coin_id", "label", max_exceeded.alias("highest")
    ).count()
    # A zero-count placeholder ensures that each threshold gets a row even if there are no snapshots.
    placeholder_df = rated.sparkSession.sql("SELECT 0L AS count")
    threshold_counts = union_all([counts, placeholder_df]).withColumn(
        "threshold", explode(lit(cutoffs))
    )
    is_raised = expr("coalesce(highest >= threshold, false)")
    is_anomaly = col("label")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = threshold_counts.groupBy("threshold").agg(
        sum_counts_if(is_raised).alias("alerts"),
        count_distinct(when(is_raised, col("coin_id"))).alias("coins"),
        sum_counts_if(is_raised & is_anomaly).alias("true_alerts"),
        sum_counts_if(is_raised & ~is_anomaly).alias("false_alerts"),
        sum_counts_if(~is_raised & is_anomaly).alias("missed"),
    )
    return metrics.withColumns(
        {
            "alert_precision": ratio(
                col("true_alerts"), expr("true_alerts + false_alerts")
            ),
            "alert_recall": ratio(col("true_alerts"), expr("true_alerts + missed")),
        }
    )


def _prepare_for_second_window(
    rated: DataFrame, timeline: Timeline
) -> tuple[DataFrame, Timeline]:
    """Select the required columns, and materialize them if the next window would otherwise recompute the ratios."""
    df = rated.select(*SNAPSHOT_KEY, "current_price", "vol_spike_ratio")
    if timeline.cuts is None or timeline.is_cut:
        df = materialize(df)
    return df, timeline.balanced_for(df)
