"""Lookback windows over a :class:`Timeline`, computed in linear time with one shuffle.

Each slice of a series is processed independently. The state it needs from earlier slices is
pre-aggregated and added as *overlap* rows, which sort before the slice's own rows, take part in the
windows and are then dropped. An overlap row is null in every column except those its lookback uses.
Steps that span an entire split series operate only on aggregates, a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketlake.functions.times import floor_to
from marketlake.operators.relational import top_n_per_key, union_all
from marketlake.operators.timeline import SLICE, TICK, Timeline

_IS_ORIGINAL_ROW = "_is_own"
_EXPIRES_IN = "_expires_in"
_MIN_TICK = -(2**62)


class Lookback:
    """Base class for window calculations. :func:`apply_lookbacks` calls these optional hooks in order."""

    outputs: Sequence[str]

    def inputs(self) -> dict[str, Column]:
        """Return the helper columns to add to every row."""
        return {}

    def guests(self, df: DataFrame, timeline: Timeline) -> list[DataFrame]:
        """Build each slice's overlap rows from the rows of the series that are split."""
        return []

    def over_rows(self, df: DataFrame, row_window: WindowSpec) -> DataFrame:
        """Add the columns that use row-based window frames."""
        return df

    def over_ticks(self, df: DataFrame, tick_window: WindowSpec) -> DataFrame:
        """Add the columns that use range-based window frames over ticks."""
        return df

    def over_slices(self, df: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
        """Add the columns that need a different sort order within the slice."""
        return df


class RollingMean(Lookback):
    """Rolling mean of the non-null ``value`` over the current tick and the preceding ``span`` ticks.

    For pre-aggregated rows, pass the sum as ``value`` and the count as ``weight``.

    Spark recomputes a sliding frame for every row, which takes quadratic time. Instead, time is bucketed into
    frame-length periods, so each frame is a suffix of one period plus a prefix of the next. Both are running
    sums. Nothing is subtracted, so even very large values cause no precision loss once they leave the frame.
    """

    def __init__(
        self, name: str, value: Column, span: int, weight: Column | None = None
    ):
        self.name = name
        self.span = span
        self.outputs = [name]
        self._total = f"{name}_total"
        self._count = f"{name}_count"
        self._carried = f"{name}_carried"
        self._inputs = {
            self._total: value,
            self._count: value.isNotNull().cast("long") if weight is None else weight,
        }

    def inputs(self) -> dict[str, Column]:
        return self._inputs

    def guests(self, df: DataFrame, timeline: Timeline) -> list[DataFrame]:
        """Build one overlap row per earlier tick that expires within a slice, and one sum of those expiring later."""
        sum_exprs = [F.sum(name).alias(name) for name in self._inputs]
        ticks_df = timeline.with_slice_at(
            df.groupBy(*timeline.slice_keys, TICK).agg(*sum_exprs),
            _EXPIRES_IN,
            self.span + 1,
        )
        # Filter with explode, which isn't pushed below the shuffle, so both kinds of overlap rows reuse that shuffle.
        expiry_slice = explode(
            expr(f"if({_EXPIRES_IN} > {SLICE}, array({_EXPIRES_IN}), array())")
        )
        expiring_df = ticks_df.select(
            *timeline.keys, expiry_slice.alias(SLICE), TICK, *self._inputs
        )
        return [
            expiring_df,
            self._outlasting(
                ticks_df.groupBy(*timeline.slice_keys, _EXPIRES_IN).agg(*sum_exprs),
                timeline,
            ),
        ]

    def over_ticks(self, df: DataFrame, tick_window: WindowSpec) -> DataFrame:
        has_carryover = self._carried in df.columns
        return (
            df.withColumn(self._carried, F.max(self._carried).over(tick_window))
            if has_carryover
            else df
        )

    def over_slices(self, df: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
        period_col, prefix_col, suffix_col = (
            f"{self.name}_{part}" for part in ("period", "so_far", "rest")
        )
        period_window = Window.partitionBy(*slice_keys, period_col)

        def build_running_sums(window: WindowSpec) -> Column:
            return struct(
                period_col,
                *[F.sum(name).over(window).alias(name) for name in self._inputs],
            )

        df = df.withColumn(period_col, floor_to(col(TICK), self.span + 1))
        df = df.withColumn(prefix_col, build_running_sums(period_window.orderBy(TICK)))
        df = df.withColumn(
            suffix_col, build_running_sums(period_window.orderBy(desc(TICK)))
        )
        # In descending order, the frame's oldest row is the last row of an expanding window, which takes linear time.
        reverse_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(desc(TICK))
            .rangeBetween(Window.unboundedPreceding, self.span)
        )
        df = df.withColumn(suffix_col, last(suffix_col).over(reverse_window))

        partial_sums = [
            col(prefix_col),
            when(col(suffix_col)[period_col] < col(period_col), col(suffix_col)),
        ]
        partial_sums += [col(self._carried)] if self._carried in df.columns else []
        total, count = (
            sum(zeroifnull(part[name]) for part in partial_sums)
            for name in self._inputs
        )
        return df.withColumn(self.name, nanvl(try_divide(total, count), lit(None)))

    def _outlasting(self, range_sums_df: DataFrame, timeline: Timeline) -> DataFrame:
        """Compute the totals shared by every frame of a slice, from sums grouped by source and expiry slice.

        Each sum applies to all slices strictly between those two. It is added to the few segment tree nodes
        that cover exactly this range, and each slice then sums the nodes on its path to the root.
        """
        widths = explode(
            lit(
                [
                    1 << level
                    for level in range(len(timeline.cuts.positions).bit_length() + 1)
                ]
            )
        )
        levels_df = range_sums_df.withColumn("width", widths)
        bounds_df = levels_df.selectExpr(
            "*",
            f"({SLICE} + width) div width AS low",
            f"{_EXPIRES_IN} div width AS high",
        )
        boundary_node = expr(
            "explode(array_compact(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null))))"
        )
        node_keys = [*timeline.keys, "width", "node"]
        sum_exprs = [F.sum(name).alias(name) for name in self._inputs]
        nodes_df = (
            bounds_df.filter("low < high")
            .withColumn("node", boundary_node)
            .groupBy(*node_keys)
            .agg(*sum_exprs)
        )

        ancestors_df = levels_df.selectExpr(
            *timeline.slice_keys, "width", f"{SLICE} div width AS node"
        ).distinct()
        carryover_df = (
            ancestors_df.join(nodes_df, node_keys)
            .groupBy(*timeline.slice_keys)
            .agg(struct(*sum_exprs).alias(self._carried))
        )
        return carryover_df.withColumn(TICK, lit(_MIN_TICK))


@dataclass(frozen=True, eq=False)
class RunningAggregate(Lookback):
    """Running maximum or sum of each named value over all preceding rows of the series.

    The maximum of a struct whose first field is a timestamp is the latest value, which gives an as-of
    lookup. ``skip_same_tick`` excludes rows that share the current row's tick.
    """

    values: Mapping[str, Column]
    combine: Callable[[str], Column] = F.max
    skip_same_tick: bool = False

    @property
    def outputs(self) -> list[str]:
        return list(self.values)

    def inputs(self) -> dict[str, Column]:
        return {f"{name}_input": value for name, value in self.values.items()}

    def guests(self, df: DataFrame, timeline: Timeline) -> list[DataFrame]:
        """Build one leading overlap row per slice with the aggregate of all preceding slices."""
        totals_df = df.groupBy(*timeline.slice_keys).agg(
            *[self.combine(name).alias(name) for name in self.inputs()]
        )
        preceding_window = (
            Window.partitionBy(*timeline.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_aggs = [
            self.combine(name).over(preceding_window).alias(name)
            for name in self.inputs()
        ]
        return [
            totals_df.select(
                *timeline.slice_keys, lit(_MIN_TICK).alias(TICK), *running_aggs
            )
        ]

    def over_rows(self, df: DataFrame, row_window: WindowSpec) -> DataFrame:
        return (
            df
            if self.skip_same_tick
            else self._over(df, row_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def over_ticks(self, df: DataFrame, tick_window: WindowSpec) -> DataFrame:
        return (
            self._over(df, tick_window.rangeBetween(Window.unboundedPreceding, -1))
            if self.skip_same_tick
            else df
        )

    def _over(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: self.combine(f"{name}_input").over(window) for name in self.values}
        )


@dataclass(frozen=True, eq=False)
class RowWindow(Lookback):
    """A calculation that reads ``columns`` from at most ``depth`` preceding rows, regardless of their age.

    ``compute`` takes a DataFrame and an ordered window, and returns the DataFrame with ``outputs`` added.
    It must treat an all-null row at the start of a series as absent.
    """

    depth: int
    columns: Sequence[str]
    outputs: Sequence[str]
    compute: Callable[[DataFrame, WindowSpec], DataFrame]

    def over_rows(self, df: DataFrame, row_window: WindowSpec) -> DataFrame:
        return self.compute(df, row_window)


def previous(**columns: str) -> RowWindow:
    """Build a lookback for the previous row's values, e.g. ``previous(last_price="current_price")``."""

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: lag(column).over(window) for name, column in columns.items()}
        )

    return RowWindow(1, list(columns.values()), list(columns), compute)


def apply_lookbacks(
    df: DataFrame, timeline: Timeline, *lookbacks: Lookback, drop_repeats: bool = False
) -> DataFrame:
    """Add the output columns of all lookbacks to ``df``.

    With ``drop_repeats``, rows that tie in the timeline's order are assumed identical and deduplicated. This
    needs no extra shuffle, unless the duplicates cause so much skew that they must be dropped beforehand.
    """
    spans = [
        lookback.span for lookback in lookbacks if isinstance(lookback, RollingMean)
    ]
    timeline = timeline.balanced_for(df).with_room_for(spans)
    inputs = {
        name: value
        for lookback in lookbacks
        for name, value in lookback.inputs().items()
    }

    if drop_repeats and timeline.cuts.has_pileup:
        df = df.dropDuplicates([*timeline.order, *timeline.keys])
    sliced_df = timeline.with_slices(df.withColumn(_IS_ORIGINAL_ROW, lit(True)))
    if timeline.is_cut:
        sliced_df = union_all(
            [
                sliced_df,
                *_build_overlap_rows(
                    sliced_df.withColumns(inputs), timeline, lookbacks
                ),
            ]
        )
    # Only overlap rows carry helper columns through the shuffle. Original rows compute theirs afterwards.
    for name in inputs.keys() & sliced_df.columns:
        inputs[name] = when(col(_IS_ORIGINAL_ROW), inputs[name]).otherwise(col(name))
    sliced_df = timeline.gather(sliced_df).withColumns(inputs)

    slice_window = Window.partitionBy(*timeline.slice_keys)
    row_window = slice_window.orderBy(TICK, *timeline.order)
    tick_window = slice_window.orderBy(TICK)
    if drop_repeats:
        tie_conditions = [
            col(name).eqNullSafe(lag(name).over(row_window)) for name in timeline.order
        ]
        sliced_df = sliced_df.withColumn("_ties", reduce(and_, tie_conditions)).filter(
            f"{_IS_ORIGINAL_ROW} IS NULL OR NOT _ties"
        )
    for lookback in lookbacks:
        sliced_df = lookback.over_rows(sliced_df, row_window)
    for lookback in lookbacks:
        sliced_df = lookback.over_ticks(sliced_df, tick_window)
    for lookback in lookbacks:
        sliced_df = lookback.over_slices(sliced_df, timeline.slice_keys)

    output_cols = [
        name
        for lookback in lookbacks
        for name in lookback.outputs
        if name not in df.columns
    ]
    return sliced_df.filter(_IS_ORIGINAL_ROW).select(*df.columns, *output_cols)


def asof_join(df: DataFrame, updates_df: DataFrame, timeline: Timeline) -> DataFrame:
    """As-of join: add each column found only in ``updates_df``, taking its maximum at or before the row.

    Both sides must have the timeline's columns. They are unioned and sorted rather than matched pairwise,
    so the cost is linear in the number of rows and updates in a series.
    """
    update_cols = {
        name: col(name) for name in updates_df.columns if name not in df.columns
    }
    combined_df = union_all(
        [df.withColumn("_asks", lit(True)), updates_df.withColumn("_asks", lit(False))]
    )
    return (
        apply_lookbacks(
            combined_df, timeline.then_by("_asks"), RunningAggregate(update_cols)
        )
        .filter("_asks")
        .drop("_asks")
    )


def _build_overlap_rows(
    sliced_df: DataFrame, timeline: Timeline, lookbacks: Sequence[Lookback]
) -> list[DataFrame]:
    """Build the overlap rows for all lookbacks. Row windows depend on row offsets, so they must share one set."""
    row_lookbacks = [
        lookback for lookback in lookbacks if isinstance(lookback, RowWindow)
    ]
    source_cols = [
        name
        for lookback in row_lookbacks
        for name in lookback.columns
        if name not in timeline.keys
    ]
    row_cols = list(dict.fromkeys([*timeline.order, *source_cols]))
    input_cols = [name for lookback in lookbacks for name in lookback.inputs()]
    # Besides deduplicating, distinct() gives all overlap rows a shared shuffle, so the input is scanned once for them.
    distinct_df = (
        sliced_df.filter(timeline.in_cut_series())
        .select(*timeline.slice_keys, TICK, *row_cols, *input_cols)
        .distinct()
    )

    overlap_dfs = [
        overlap_df
        for lookback in lookbacks
        for overlap_df in lookback.guests(distinct_df, timeline)
    ]
    if row_lookbacks:
        overlap_dfs.append(
            _get_preceding_rows(
                distinct_df,
                timeline,
                row_cols,
                max(lookback.depth for lookback in row_lookbacks),
            )
        )
    return overlap_dfs


def _get_preceding_rows(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], depth: int
) -> DataFrame:
    """Return copies of the last ``depth`` rows before each slice, which may span several short slices.

    All copies get the tick of the last row, so no other overlap row can sort between them.
    """
    descending_order = [desc(name) for name in timeline.order]
    tails_df = top_n_per_key(
        df.select(*timeline.slice_keys, TICK, *columns),
        timeline.slice_keys,
        descending_order,
        depth,
    )

    series_window = Window.partitionBy(*timeline.keys).orderBy(*timeline.order)
    boundaries_df = tails_df.select(
        *timeline.slice_keys,
        TICK,
        lead(SLICE).over(series_window).alias("_next_slice"),
        collect_list(struct(*columns))
        .over(series_window.rowsBetween(1 - depth, 0))
        .alias("_tail"),
    ).filter(f"_next_slice != {SLICE}")
    return boundaries_df.select(
        *timeline.keys, col("_next_slice").alias(SLICE), TICK, inline("_tail")
    )
