"""Time series definitions and skew handling for series that are too large for one task.

A window over ``PARTITION BY coin_id`` sends a coin's entire history to one task, and one coin may account
for a third of the table. A :class:`Timeline` therefore samples the data and splits each oversized series
into slices of roughly equal size. Splits are based on row counts, not time intervals, so a burst within one
hour is split as evenly as a long, sparse history. Other series are not split and incur no overhead.

Split points only affect how work is distributed. Operator results do not depend on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from marketlake.functions.times import HOUR
from marketlake.session import get_shuffle_partitions
from marketlake.sources.scratch import cached

TICK = "_tick"
SLICE = "_slice"

# Series with up to this many rows are never split, because the overhead would outweigh the benefit.
MAX_UNSPLIT_ROWS_SETTING = "spark.marketlake.wholeSeriesRows"
_MAX_UNSPLIT_ROWS = 300_000
_MAX_SLICE_ROWS = 2_000_000
# Each rolling mean sorts a task's rows three more times, and every sort buffers a copy of them.
ROLLING_MEAN_SLICE_ROWS = 75_000
_MAX_SLICES = 200_000
_SLICES_PER_PARTITION = 3
_SAMPLES_PER_SLICE = 100

# Each series is hashed to a bucket spanning about 270 years on a shared axis, so that a single sorted list
# holds all split points. Hash collisions only cause series to be split more often than necessary.
_SERIES_BUCKETS = 2**19
_SERIES_BUCKET_SECONDS = 2**33


@dataclass(frozen=True)
class SplitPoints:
    """The keys of the ``series`` to split, and the split ``positions`` on the shared axis.

    ``has_pileup`` is true if a single tick, which cannot be split, has more rows than the target slice size.
    ``tasks`` is the number of slices needed to hold all rows.
    """

    series: frozenset[tuple] = frozenset()
    positions: frozenset[float] = frozenset()
    has_pileup: bool = False
    tasks: int = 1


@dataclass(frozen=True)
class Timeline:
    """Partitioning and ordering of rows into time series.

    ``keys`` identify a series and ``order`` sorts its rows without ties. Without keys, all rows form one series.

    ``tick`` is a SQL expression for a row's time as an integer, in the unit used for time ranges.
    It must be non-decreasing along ``order``. Rows with the same tick always share a slice.

    Slice size grows with the input up to ``max_slice_rows``. Beyond that, the number of tasks grows instead.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("ingested_at",)
    tick: str = "unix_seconds(ingested_at)"
    ticks_per_second: int = 1
    cuts: SplitPoints | None = None
    max_slice_rows: int = _MAX_SLICE_ROWS

    def then_by(self, *tie_breakers: str) -> Timeline:
        return replace(self, order=self.order + tie_breakers)

    def balanced_for(self, df: DataFrame) -> Timeline:
        """Compute the split points unless they are already set. This counts the rows and samples large inputs.

        Any DataFrame with the same distribution as the real data works, so prefer a plain scan to shuffle
        output. Collects one small row per slice to the driver, up to about ``_MAX_SLICES``.
        """
        if self.cuts is not None:
            return self
        total = df.count()
        slice_rows, unsplit_limit = _compute_slice_sizes(
            df.sparkSession, total, self.max_slice_rows
        )
        if total <= 2 * unsplit_limit:
            return replace(self, cuts=SplitPoints())

        splits = self._sample_cuts(df, slice_rows, unsplit_limit)
        positions = frozenset(split.position for split in splits)
        split_points = SplitPoints(
            series=frozenset(split.series for split in splits),
            positions=positions,
            has_pileup=len(positions) < len(splits),
            tasks=max(total // slice_rows, len(positions) + 1),
        )
        return replace(self, cuts=split_points)

    def with_room_for(self, offsets: Iterable[int]) -> Timeline:
        """Add split points to also balance copies of the rows shifted forward by each of ``offsets``, in ticks."""
        seconds = [0.0, *(offset / self.ticks_per_second for offset in offsets)]
        positions = frozenset(
            position + offset for position in self.cuts.positions for offset in seconds
        )
        return replace(self, cuts=replace(self.cuts, positions=positions))

    @property
    def is_cut(self) -> bool:
        return bool(self.cuts.series)

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice in the output of :meth:`with_slices`."""
        return (*self.keys, SLICE) if self.is_cut else self.keys

    def in_cut_series(self) -> Column:
        """Return a predicate that is true for all split series. Keys are tested separately to allow pushdown."""
        predicates = [
            col(key).isin(*set(values))
            for key, values in zip(self.keys, zip(*self.cuts.series))
        ]
        return reduce(and_, predicates, lit(True))

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the ``TICK`` column and, if any series is split, the ``SLICE`` ID."""
        tick_df = df.withColumn(TICK, expr(self.tick))
        if not self.is_cut:
            return tick_df
        slice_id = when(self.in_cut_series(), col(SLICE)).otherwise(expr(self._lane))
        return self.with_slice_at(tick_df, SLICE).withColumn(SLICE, slice_id)

    def gather(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition the output of :meth:`with_slices` so that each slice is in one partition, sorted by time."""
        # Null out ticks that can be derived from the other columns to reduce shuffle size.
        derived_tick = expr(self.tick)
        sliced_df = sliced_df.withColumn(
            TICK, when(~derived_tick.eqNullSafe(col(TICK)), col(TICK))
        )
        if self.is_cut:
            # Assign slices round-robin. Hash partitioning would give some tasks several and others none.
            shuffled_df = sliced_df.repartitionById(self.cuts.tasks, SLICE)
        elif self.cuts.tasks > 1:
            # Without an explicit count, Spark coalesces partitions by compressed size, far beyond the slice size.
            shuffled_df = sliced_df.repartition(self.cuts.tasks, *self.slice_keys)
        else:
            shuffled_df = sliced_df.repartition(*self.slice_keys)
        # A radix sort on one numeric key is cheap, and it makes the sort for a downstream window almost free.
        return shuffled_df.withColumn(
            TICK, coalesce(TICK, derived_tick)
        ).sortWithinPartitions(self.position())

    def with_slice_at(
        self, df: DataFrame, output_col: str, offset: int = 0
    ) -> DataFrame:
        """Add a split series' slice ID at ``offset`` ticks after each row. Slice IDs increase with time."""
        splits = [-math.inf, *sorted(self.cuts.positions), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        bucketed_df = bucketizer.transform(
            df.withColumn("_position", self.position(offset))
        )
        return bucketed_df.withColumn(output_col, col("_bucket").cast("int")).drop(
            "_position", "_bucket"
        )

    def position(self, offset: int = 0) -> Column:
        """Return a row's position on the shared axis, shifted forward by ``offset`` ticks. Requires ``TICK``."""
        return expr(
            f"{self._lane} * {_SERIES_BUCKET_SECONDS} + ({TICK} + {offset}) / {self.ticks_per_second}"
        )

    def _sample_cuts(
        self, df: DataFrame, slice_rows: int, unsplit_limit: int
    ) -> list[Row]:
        """Return the ``series`` and ``position`` of each sampled row that starts a new slice of an oversized series."""
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = df.sample(step / slice_rows, seed=0).withColumn(TICK, expr(self.tick))
        positions = sample.select(
            struct(*self.keys).alias("series"), self.position().alias("position")
        )
        with cached(
            positions.filter("position IS NOT NULL")
            .groupBy("series", "position")
            .count()
        ) as counts:
            return select_every_nth_position(
                counts, step, step * unsplit_limit // slice_rows
            ).collect()

    @property
    def _lane(self) -> str:
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return f"pmod(hash({quoted_keys}), {_SERIES_BUCKETS})" if self.keys else "0"


def balance_timelines(
    df: DataFrame,
    *timelines: Timeline,
    total: int | None = None,
    longest: float = math.inf,
) -> list[Timeline]:
    """Compute split points for all timelines from one count and one sample of ``df``, which holds just keys and times.

    Pass the ``total`` row count and the row count of the ``longest`` series if they are known. ``df`` is then
    read only if a series has to be split.
    """
    total = df.count() if total is None else total
    sizes = [
        _compute_slice_sizes(df.sparkSession, total, timeline.max_slice_rows)
        for timeline in timelines
    ]
    # Size the sample for the timeline with the smallest slices. The others subsample it.
    scale = max(min(slice_rows for slice_rows, _ in sizes) // _SAMPLES_PER_SLICE, 1)

    def find_splits(
        timeline: Timeline, sample: DataFrame, slice_rows: int, unsplit_limit: int
    ) -> SplitPoints:
        if total <= 2 * unsplit_limit:
            return SplitPoints()
        splits = (
            timeline._sample_cuts(sample, slice_rows // scale, unsplit_limit // scale)
            if longest > unsplit_limit
            else []
        )
        series = frozenset(split.series for split in splits)
        positions = frozenset(split.position for split in splits)
        num_tasks = max(total // slice_rows, len(positions) + 1)
        return SplitPoints(
            series, positions, has_pileup=len(positions) < len(splits), tasks=num_tasks
        )

    with cached(df.sample(1 / scale, seed=0)) as sample:
        return [
            replace(timeline, cuts=find_splits(timeline, sample, *size))
            for timeline, size in zip(timelines, sizes)
        ]


def select_every_nth_position(
    counts: DataFrame, step: int, size_threshold: int
) -> DataFrame:
    """Return the ``series`` and ``position`` of the row after every ``step`` rows of series above ``size_threshold``.

    ``counts`` holds the row ``count`` at each position of a series. Positions are ranked within each hour and only
    the hourly totals are combined, so no task sorts an entire series.
    """
    counts = counts.withColumn("hour", floor(col("position") / HOUR))
    window = Window.partitionBy("series")
    hourly = counts.groupBy("series", "hour").agg(F.sum("count").alias("rows"))
    hourly = hourly.withColumns(
        {
            "start": F.sum("rows").over(window.orderBy("hour")) - col("rows"),
            "size": F.sum("rows").over(window),
        }
    )
    end_rank = col("start") + F.sum("count").over(
        Window.partitionBy("series", "hour").orderBy("position")
    )
    ranked = counts.join(
        hourly.filter(col("size") > size_threshold), ["series", "hour"]
    ).withColumn("end", end_rank)
    num_splits = expr(
        f"int((end - 1) div {step} - greatest(end - count - 1, 0) div {step})"
    )
    return ranked.select(
        "series", explode(array_repeat("position", num_splits)).alias("position")
    )


def _compute_slice_sizes(
    spark: SparkSession, total: int, max_slice_rows: int
) -> tuple[int, int]:
    """Return the target row count per slice and the maximum row count of an unsplit series.

    A slice is a fraction of an average shuffle partition, bounded so that slices are neither too small nor too many.
    A series is split once it exceeds one core's share of the work or is too large to sort efficiently.
    """
    configured_limit = int(
        spark.conf.get(MAX_UNSPLIT_ROWS_SETTING, str(_MAX_UNSPLIT_ROWS))
    )
    target_rows = total // (_SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    slice_rows = max(
        min(target_rows, max_slice_rows), configured_limit // 4, total // _MAX_SLICES, 1
    )
    rows_per_core = min(
        total // spark.sparkContext.defaultParallelism, 2 * max_slice_rows
    )
    return slice_rows, max(configured_limit, rows_per_core, 2 * slice_rows)
