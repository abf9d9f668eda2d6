"""Sequential computations over a coin's prices: Wilder RSI and downsampling. Input may contain duplicate snapshots."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from marketlake.operators.cleaning import COIN_DAY, SNAPSHOT_KEY
from marketlake.operators.features import COINS, RSI_LENGTH, rsi_sql
from marketlake.operators.lookbacks import RunningAggregate, apply_lookbacks, previous
from marketlake.operators.timeline import Timeline
from marketlake.sources.scratch import materialize

# Maximum deviation of a downsampled chart from the true price, as a fraction of the displayed price.
CHART_TOLERANCE = 0.01
COIN_DAY_TIMELINE = Timeline(keys=COIN_DAY)

# RSI values that have decayed below this are reported as zero.
_RSI_EPSILON = 1e-6
# A price change decays by a factor of e ** -150 over one segment of rows. Ten segments span the full range of doubles.
_DECAY_PER_SEGMENT = 150
_MAX_LOOKBACK_SEGMENTS = 10


def compute_wilder_rsi(
    snapshots: DataFrame, length: int = RSI_LENGTH, timeline: Timeline = COINS
) -> DataFrame:
    """Compute the RSI with Wilder's recursive smoothing. It is null until a coin has ``length`` price changes.

    The smoothing is linear: each average is an exponentially weighted sum of all earlier changes. Scaling both
    averages by the same factor leaves the RSI unchanged, so changes are decayed to the end of their segment of about
    two thousand rows. The recursion then reduces to running sums per segment, plus carryover from earlier segments.
    """
    if length < 2:
        raise ValueError("smoothing takes a length of at least 2")
    decay = (length - 1) / length
    segment_rows = int(_DECAY_PER_SEGMENT / -math.log(decay))
    lookbacks = previous(last_price="current_price"), RunningAggregate(
        {"moves": lit(1)}, F.sum
    )
    df = apply_lookbacks(
        snapshots.select(*SNAPSHOT_KEY, "current_price"),
        timeline,
        *lookbacks,
        drop_repeats=True,
    )

    # Seed with a simple average: the initial changes share one position and therefore one weight.
    position = greatest("moves", lit(length))
    price_change = expr("current_price - last_price")
    decayed = price_change * F.pow(lit(decay), segment_rows - position % segment_rows)
    gain_loss = {
        "gain": greatest(decayed, lit(0.0)),
        "loss": greatest(-decayed, lit(0.0)),
    }
    df = df.withColumns({"stretch": floor(position / segment_rows), **gain_loss})
    df = materialize(df.drop("current_price", "last_price"))

    running_window = Window.partitionBy("coin_id", "stretch").orderBy("ingested_at")
    df = df.join(
        _compute_segment_carryover(df, decay**segment_rows), ["coin_id", "stretch"]
    )
    df = df.withColumns({name: F.sum(name).over(running_window) for name in gain_loss})
    # A flat price decays both averages equally. Skipping the decay keeps the RSI correct where they would underflow.
    carry_decay = expr("if(gain + loss > 0, fading, 1D)")
    df = df.withColumns(
        {
            name: col(name) + zeroifnull(col(f"earlier_{name}") * carry_decay)
            for name in gain_loss
        }
    )
    df = df.withColumn(
        "index", when(col("moves") >= length, expr(rsi_sql("gain", "loss")))
    )
    return df.select(
        *SNAPSHOT_KEY, expr(f"if(index < {_RSI_EPSILON}D, 0D, index) AS rsi_wilder")
    )


def _compute_segment_carryover(df: DataFrame, segment_decay: float) -> DataFrame:
    """For each segment, return the sums as of the last earlier non-flat segment and their decay since (``fading``)."""
    segments = df.groupBy("coin_id", "stretch").agg(
        F.sum("gain").alias("gain"), F.sum("loss").alias("loss")
    )
    has_change = expr("gain + loss > 0")
    recent_window = (
        Window.partitionBy("coin_id", has_change)
        .orderBy("stretch")
        .rowsBetween(-_MAX_LOOKBACK_SEGMENTS, 0)
    )
    preceding_window = (
        Window.partitionBy("coin_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent_segments = when(
        has_change, collect_list(struct("stretch", "gain", "loss")).over(recent_window)
    )
    segments = segments.repartition("coin_id").withColumn("recent", recent_segments)
    segments = segments.withColumn(
        "earlier", last("recent", ignorenulls=True).over(preceding_window)
    )

    latest = "element_at(earlier, -1).stretch"
    weight = f"pow({segment_decay}D, {latest} - one.stretch)"
    totals = [
        f"aggregate(earlier, 0D, (total, one) -> total + one.{name} * {weight}) AS earlier_{name}"
        for name in ("gain", "loss")
    ]
    return segments.selectExpr(
        "coin_id",
        "stretch",
        *totals,
        f"pow({segment_decay}D, stretch - {latest}) AS fading",
    )


def downsample_prices(
    snapshots: DataFrame,
    tolerance: float = CHART_TOLERANCE,
    timeline: Timeline = COIN_DAY_TIMELINE,
) -> DataFrame:
    """Keep each coin's first and last snapshot per day, plus those a step chart needs to stay within ``tolerance``.

    Days are independent, so they are downsampled in parallel. So are the slices of a day that is too large for one
    task, at the cost of an extra pass and one extra point for each slice in which the displayed price must change.
    """
    timeline = timeline.balanced_for(snapshots)
    prices = snapshots.select(*COIN_DAY, "ingested_at", "current_price")
    sliced_df = timeline.with_slices(
        prices.distinct() if timeline.cuts.has_pileup else prices
    )
    slice_window = Window.partitionBy(*timeline.slice_keys).orderBy("ingested_at")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_cols = {
        "before": lag("ingested_at").over(slice_window),
        "end": F.max("ingested_at").over(full_window),
    }
    df = (
        timeline.gather(sliced_df)
        .withColumns(boundary_cols)
        .filter("NOT before <=> ingested_at")
    )
    if timeline.is_cut:
        df = df.join(
            broadcast(_compute_slice_boundary_state(sliced_df, timeline, tolerance)),
            list(timeline.slice_keys),
            "left",
        )
    else:
        df = df.withColumns({"shown": lit(None).cast("double"), "keeps_end": lit(True)})

    is_continuation = f"(before IS NULL AND abs(current_price - shown) <= {tolerance}D * abs(shown)) IS TRUE"
    candidates = df.selectExpr(
        *SNAPSHOT_KEY,
        "current_price",
        "before IS NULL AS starts",
        f"{is_continuation} AS goes_on",
        f"if({is_continuation}, shown, current_price) AS level",
        "ingested_at = end AND keeps_end IS NOT FALSE AS is_required",
    )
    return candidates.mapInArrow(
        _make_downsampler(tolerance),
        "coin_id string, ingested_at timestamp, current_price double",
    )


def _compute_slice_boundary_state(
    sliced_df: DataFrame, timeline: Timeline, tolerance: float
) -> DataFrame:
    """For each slice of a split day, return the price displayed at its start (``shown``) and its ``keeps_end`` flag.

    A slice whose prices all stay within tolerance carries the displayed price forward. Any other slice keeps its last
    snapshot, so its outgoing price is known without a sequential scan. Collects one small row per slice to the driver.
    """
    slices = sliced_df.filter(timeline.in_cut_series()).groupBy(*timeline.slice_keys)
    slices = slices.agg(
        F.min("current_price"),
        F.max("current_price"),
        max_by("current_price", "ingested_at"),
    )
    boundary_states = []
    for _, day_slices in groupby(
        sorted(slices.collect()), key=lambda row: row[: len(timeline.keys)]
    ):
        day_slices, shown_price = list(day_slices), None
        for row in day_slices:
            *slice_key, low, high, last_price = row
            deviates = shown_price is None or max(
                high - shown_price, shown_price - low
            ) > tolerance * abs(shown_price)
            boundary_states.append(
                (*slice_key, shown_price, deviates or row is day_slices[-1])
            )
            shown_price = last_price if deviates else shown_price
    schema = slices.selectExpr(
        *timeline.slice_keys, "double(null) AS shown", "true AS keeps_end"
    ).schema
    return sliced_df.sparkSession.createDataFrame(boundary_states, schema)


def _make_downsampler(tolerance: float) -> Callable:
    """Build a vectorized downsampler for sorted batches. It is a closure, so executors don't need this package."""

    def compute_keep_mask(levels: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Mark the first row and each row that starts a slice or is out of tolerance of the last marked row."""
        size = len(levels)
        bounds = tolerance * np.abs(levels)
        strides = [1 << power for power in range(size.bit_length())]
        # Min and max of the next 1, 2, 4, ... rows. A slice start or the batch end in range gives NaN, blocking a skip.
        sparse_table = [(np.append(np.where(is_start, np.nan, levels), np.nan),) * 2]
        for stride in strides[:-1]:
            (lows, highs), shifted_idx = sparse_table[-1], np.minimum(
                np.arange(size + 1) + stride, size
            )
            sparse_table.append(
                (
                    np.minimum(lows, lows[shifted_idx]),
                    np.maximum(highs, highs[shifted_idx]),
                )
            )
        next_idx = np.arange(1, size + 1)
        for stride, (lows, highs) in zip(strides[::-1], sparse_table[::-1]):
            next_idx += stride * (
                (highs[next_idx] - levels <= bounds)
                & (levels - lows[next_idx] <= bounds)
            )

        next_idx = np.append(next_idx, size)
        reachable = np.arange(size + 1) == 0
        for _ in strides:
            reachable[next_idx[reachable]] = True
            next_idx = next_idx[next_idx]
        return reachable[:-1]

    def downsample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shown_price = 0.0
        for batch in batches:
            is_start, is_continuation, levels, is_required = (
                column.to_numpy(False) for column in batch.columns[3:]
            )
            levels = np.append(shown_price, levels)
            keep_mask = compute_keep_mask(levels, np.append(True, is_start))
            shown_price = levels[keep_mask][-1]
            yield batch.select([0, 1, 2]).filter(
                (keep_mask[1:] & ~is_continuation) | is_required
            )

    return downsample_batches
