"""State persisted between batches by jobs that consume the market feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from marketlake.operators import cleaning
from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.features import Feature
from marketlake.operators.parsing import LINEAGE_COLUMNS, add_null_lineage
from marketlake.plans.patches import FeatureSource, patch_partitions
from marketlake.plans.upserts import MergeResult, upsert, upserted
from marketlake.session import alongside
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize
from marketlake.sources.table import LostRowsError, Table, collect_distinct_dates


class SnapshotLog:
    """A deduplicated log of the snapshots a job has processed, with price, volume and the ``also_keep`` columns.

    Each job has its own log, so jobs can run concurrently at different positions in the feed.
    """

    def __init__(self, lake: Lake, job_name: str, also_keep: Sequence[str] = ()):
        self.lake = lake
        self.snapshots = lake.state(f"{job_name}_snapshots")
        self._columns = (
            *SNAPSHOT_KEY,
            "current_price",
            "total_volume",
            *also_keep,
            *LINEAGE_COLUMNS,
            "ingestion_date",
        )

    def preload(self, market_df: DataFrame) -> None:
        """Seed the log with historical snapshots from bronze market rows before the job starts."""
        batch_df = self._batch(market_df)
        upsert(self.snapshots, batch_df, SNAPSHOT_KEY, cleaning.load_order(batch_df))

    @contextmanager
    def recording(self, market_df: DataFrame) -> Iterator[MergeResult]:
        """Upsert snapshots from bronze market rows, and yield the merge result while checking for missing rows."""
        batch_df = self._batch(market_df)
        dates = collect_distinct_dates(batch_df)

        def verify_batch_written() -> None:
            if missing_count := batch_df.join(
                self.snapshots.read(dates), list(SNAPSHOT_KEY), "left_anti"
            ).count():
                raise LostRowsError(
                    f"{missing_count} rows of the batch haven't reached {self.snapshots.identifier}"
                )

        # If the check fails, the changed dates stay in the backlog and the next attempt reprocesses them.
        with (
            upserted(
                self.snapshots,
                batch_df,
                SNAPSHOT_KEY,
                cleaning.load_order(batch_df),
                dates,
            ) as result,
            alongside(self.lake.spark, verify_batch_written),
        ):
            yield result

    def follow(
        self,
        market_df: DataFrame,
        table: Table,
        features: Sequence[Feature],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch, and incrementally update a table derived from snapshots with the given features."""
        with self.recording(market_df) as result:
            coins_df = materialize(result.rows.select("coin_id").distinct())
            features_df, dates = FeatureSource(self.lake, self.snapshots).recompute(
                coins_df, result.dates, *features
            )
            patch_partitions(table, transform(features_df), coins_df, dates)

    def _batch(self, market_df: DataFrame) -> DataFrame:
        return cleaning.priced_snapshots(add_null_lineage(market_df)).select(
            *self._columns
        )
