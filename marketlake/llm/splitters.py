"""Splitter selection for histogram sort: find key boundaries that partition rows into runs of a target weight.

No sampling is used. Each pass computes the exact weight between candidate boundaries across all partitions, and
adds candidates only where a boundary is still too far from its target. The driver collects one row per candidate.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

from marketlake.llm.frames import collection_literal, count_up_to

# Composite sort key: (key, tie-breaker). Both are 64-bit integers.
Position = tuple[int, int]

_MIN_INT64 = -(2**63)
_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_CELL = 8


class SplitTarget(NamedTuple):
    """The target cumulative ``weight`` for a boundary, with an absolute tolerance of ``slack``.

    Rows with the same key are split only if the boundary would otherwise be off by more than ``tie_slack``.
    """

    weight: float
    slack: float
    tie_slack: float = 0.0


class Splitter(NamedTuple):
    """A boundary, with the exact cumulative weight and row count before it."""

    position: Position
    weight_below: int
    rows_below: int


class _HistogramBin(NamedTuple):
    """The bin between two adjacent candidates, with the min and max of its keys and tie-breakers."""

    start: Splitter
    end: Splitter | None
    lowest: Position
    highest: Position

    def nearest(self, target: SplitTarget) -> Splitter:
        return min(
            filter(None, (self.start, self.end)),
            key=lambda edge: abs(edge.weight_below - target.weight),
        )

    def settles(self, target: SplitTarget) -> bool:
        max_error = (
            max(target.slack, target.tie_slack)
            if self.lowest[0] == self.highest[0]
            else target.slack
        )
        return (
            self.lowest == self.highest
            or abs(self.nearest(target).weight_below - target.weight) <= max_error
        )

    def probes(self, num_probes: int) -> set[Position]:
        """Return evenly spaced candidates, at least one of which splits the bin's rows."""
        (min_key, min_tie), (max_key, max_tie) = self.lowest, self.highest
        if min_key == max_key:
            return {
                (min_key, max_tie - (max_tie - min_tie) * step // num_probes)
                for step in range(num_probes)
            }
        return {
            (max_key - (max_key - min_key) * step // num_probes, _MIN_INT64)
            for step in range(num_probes)
        }


def position(key: Column, tie_breaker: Column) -> Column:
    """Build a row's composite sort key. Nulls sort first."""
    key, tie_breaker = (
        coalesce(col.cast("long"), lit(_MIN_INT64)) for col in (key, tie_breaker)
    )
    return struct(key.alias("key"), tie_breaker.alias("tie"))


def run_number(sort_key: Column, boundaries: Sequence[Position]) -> Column:
    """Count the boundaries at or before ``sort_key``. ``boundaries`` must be sorted in ascending order."""
    bounds = collection_literal(
        [{"key": key, "tie": tie} for key, tie in boundaries],
        "array<struct<key:long,tie:long>>",
    )
    return count_up_to(bounds, sort_key, len(boundaries))


def even_split_targets(
    total: int, num_runs: int, tolerance: float, tie_slack: float = 0.0
) -> list[SplitTarget]:
    """Return targets that split the total weight into equal runs. ``tolerance`` is a fraction of one run's weight."""
    return [
        SplitTarget(total * i / num_runs, tolerance * total / num_runs, tie_slack)
        for i in range(1, num_runs)
    ]


def find_splitters(df: DataFrame, targets: Sequence[SplitTarget]) -> list[Splitter]:
    """Find one splitter per target in a materialized DataFrame with a ``position`` and a positive ``weight``.

    If no boundary between two rows is within a target's tolerance, the nearest one is used.
    """
    # Hashed keys are nearly uniform, so an initial pass over the full key range often resolves most targets.
    candidates = {
        (_MIN_INT64 + 2**64 * step // _PROBES_PER_PASS, _MIN_INT64)
        for step in range(_PROBES_PER_PASS)
    }
    while targets and (bins := _histogram(df, sorted(candidates))):
        start_weights = [bin_.start.weight_below for bin_ in bins]
        target_bins = [
            bins[bisect_right(start_weights, target.weight) - 1] for target in targets
        ]
        unresolved = {
            bin_
            for bin_, target in zip(target_bins, targets)
            if not bin_.settles(target)
        }
        if not unresolved:
            return [bin_.nearest(target) for bin_, target in zip(target_bins, targets)]
        num_probes = max(_PROBES_PER_PASS // len(unresolved), _MIN_PROBES_PER_CELL)
        candidates = {
            edge.position
            for bin_ in target_bins
            for edge in (bin_.start, bin_.end)
            if edge
        }
        candidates = candidates.union(
            [(_MIN_INT64, _MIN_INT64)],
            *(bin_.probes(num_probes) for bin_ in unresolved),
        )
    return [Splitter((_MIN_INT64, _MIN_INT64), 0, 0)] * len(targets)


def _histogram(df: DataFrame, candidates: Sequence[Position]) -> list[_HistogramBin]:
    """Return the non-empty bins in order. The first candidate must be a lower bound for all rows."""
    min_max_aggs = [
        agg_fn(f"position.{field}")
        for agg_fn in (F.min, F.max)
        for field in ("key", "tie")
    ]
    stats = df.groupBy(run_number(F.col("position"), candidates).alias("cell"))
    stats = sorted(stats.agg(F.sum("weight"), count("*"), *min_max_aggs).collect())

    starts, weight_below, rows_below = [], 0, 0
    for bin_number, weight, row_count, *_ in stats:
        starts.append(Splitter(candidates[bin_number - 1], weight_below, rows_below))
        weight_below = weight_below + weight
        rows_below = rows_below + row_count
    return [
        _HistogramBin(start, end, row[3:5], row[5:7])
        for start, end, row in zip(starts, [*starts[1:], None], stats)
    ]
