"""Incremental updates of derived tables, whose cost scales with the change rather than the full history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, xxhash64, zeroifnull

from marketlake.operators import history
from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.features import COINS, RSI_LENGTH, Feature, add_features
from marketlake.operators.history import LOOKBACK, of_coins
from marketlake.operators.relational import union_all
from marketlake.operators.timeline import balance_timelines
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize
from marketlake.sources.table import Table, collect_distinct_dates, filter_by_dates

# The tail cache ends this long before the lookback window, so rows arriving a few days late don't invalidate it.
_TAIL_MARGIN = timedelta(days=7)


def compute_row_checksums(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row's key and ``checksum``, a null-aware hash of all columns."""
    return df.select(
        *key, xxhash64(*df.columns, *map(isnull, df.columns)).alias("checksum")
    )


def compare_checksums(
    new_df: DataFrame, old_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare row checksums per key, returning the ``new_rows`` and ``old_rows`` counts and a ``differ`` flag."""
    signed_df = union_all(
        [new_df.withColumn("sign", lit(1)), old_df.withColumn("sign", lit(-1))]
    )
    # Sum the high and low 32 bits separately so that the sums fit in a long without overflowing.
    high_sum, low_sum = (
        f"sum(sign * shiftright({bits}, 32))"
        for bits in ("checksum", "shiftleft(checksum, 32)")
    )
    return signed_df.groupBy(*key).agg(
        expr("count_if(sign > 0) AS new_rows"),
        expr("count_if(sign < 0) AS old_rows"),
        expr(f"{high_sum} != 0 OR {low_sum} != 0 AS differ"),
    )


def find_changed_keys(
    new_df: DataFrame, old_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in the columns of ``new_df``. Only keys and checksums are shuffled."""
    new_checksums, old_checksums = (
        compute_row_checksums(df.select(*new_df.columns), key)
        for df in (new_df, old_df)
    )
    return (
        compare_checksums(new_checksums, old_checksums, key)
        .filter("differ")
        .select(*key)
    )


def patch_partitions(
    table: Table,
    updates_df: DataFrame,
    scope_df: DataFrame,
    dates: Sequence[date],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    stale_dates: Sequence[date] = (),
) -> None:
    """In the given partitions, replace the rows matching ``scope_df`` (e.g. a set of coins) with ``updates_df``.

    Only changed partitions are rewritten. ``finalize`` adds the columns that depend on other rows of a partition.
    Partitions in ``stale_dates`` are rewritten without checking for changes.
    """
    table.finish_rewrite()
    if set(dates).isdisjoint(table.dates()):
        if dates or not table.exists():
            table.overwrite_dates(finalize(updates_df), dates)
        return
    existing_df = table.read(dates).select(*updates_df.columns)
    matched_df, unmatched_df = (
        existing_df.join(scope_df, scope_df.columns, how)
        for how in ("left_semi", "left_anti")
    )
    if dates_to_check := set(dates).difference(stale_dates):
        updates_df = materialize(updates_df)
        changed_df = find_changed_keys(
            filter_by_dates(updates_df, dates_to_check),
            filter_by_dates(matched_df, dates_to_check),
            ["ingestion_date"],
        )
        stale_dates = [*stale_dates, *collect_distinct_dates(changed_df)]
    if stale_dates:
        table.rewrite_dates(
            finalize(
                filter_by_dates(union_all([unmatched_df, updates_df]), stale_dates)
            ),
            stale_dates,
        )


@dataclass(frozen=True)
class FeatureSource:
    """A snapshot table that supports recomputing features for a subset of coins without a full scan.

    A coin that is new or has gaps needs rows from before the lookback window, which could be in any partition. For
    these coins, a *tail cache* stores every coin's last 14 rows before a cutoff date that advances over time.
    """

    lake: Lake
    table: Table

    def recompute(
        self, coins_df: DataFrame, changed_dates: Sequence[date], *features: Feature
    ) -> tuple[DataFrame, list[date]]:
        """Recompute the coins' features on all dates that the changes can affect, and return the rows and dates."""
        snapshots_df = self.table.read()
        stored_dates = self.table.dates()
        if not (changed_dates and stored_dates):
            return add_features(snapshots_df.filter("false"), *features), list(
                changed_dates
            )
        self.note_change(changed_dates)
        start, end = min(changed_dates), max(changed_dates) + LOOKBACK
        if stored_dates[-1] > end:
            following_df = snapshots_df.filter(
                history.dated(max(changed_dates) + timedelta(days=1), end)
            )
            end = (
                end
                if history.sparse_coins(
                    history.row_counts(coins_df, following_df)
                ).isEmpty()
                else stored_dates[-1]
            )

        # Reuse the per-coin counts both to find the coins that need older rows and to balance the partitions.
        counts_df = materialize(
            history.lookback_counts(coins_df, snapshots_df, start, end)
        )
        padded_count = col("rows") + RSI_LENGTH
        total_rows, max_rows = counts_df.agg(
            zeroifnull(F.sum(padded_count)), zeroifnull(F.max(padded_count))
        ).first()
        input_df = of_coins(
            history.dates_and_lookback(snapshots_df, start, end), coins_df
        )
        (timeline,) = balance_timelines(
            input_df.select(*SNAPSHOT_KEY), COINS, total=total_rows, longest=max_rows
        )
        if (
            stored_dates[0] < start - LOOKBACK
            and (sparse_df := history.needing_older_rows(counts_df)) is not None
        ):
            input_df = union_all(
                [
                    input_df,
                    history.last_prices(
                        of_coins(self._before(start - LOOKBACK), sparse_df)
                    ),
                ]
            )
        features_df = add_features(input_df, *features, timeline=timeline).filter(
            history.dated(start, end)
        )
        return features_df, sorted(
            {*changed_dates, *(day for day in stored_dates if start <= day <= end)}
        )

    def note_change(self, dates: Sequence[date]) -> None:
        """Invalidate the tail cache if it covers any of the dates."""
        if dates and min(dates) < self._horizon():
            self._tails.replace(self._tails.read().filter("false"))

    @property
    def _tails(self) -> Table:
        return self.lake.state(f"{self.table.name.removeprefix('state_')}_tails", None)

    def _horizon(self) -> date:
        """Return the tail cache's exclusive cutoff date. Rebuilding the table invalidates the cache."""
        cache_version = self._tails.version()
        token, _, cutoff = (cache_version.remark if cache_version else "").partition(
            " "
        )
        return (
            date.fromisoformat(cutoff)
            if token == self.table.version().token
            else date.min
        )

    def _before(self, end: date) -> DataFrame:
        """Return rows before ``end``, including every coin's last 14. Refresh the tail cache if needed."""
        if self._horizon() < end - 2 * _TAIL_MARGIN:
            cutoff = end - _TAIL_MARGIN
            self._tails.replace(
                history.last_prices(self._abridged(cutoff)),
                f"{self.table.version().token} {cutoff}",
            )
        return self._abridged(end)

    def _abridged(self, end: date) -> DataFrame:
        df = self.table.read().filter(col("ingestion_date") < end)
        cutoff = self._horizon()
        if not date.min < cutoff <= end:
            return df
        return union_all(
            [self._tails.read(), df.filter(col("ingestion_date") >= cutoff)]
        )
