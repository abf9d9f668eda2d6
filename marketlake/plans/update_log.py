"""Audit log of what each scheduled update read and wrote.

Metrics are computed from the stored tables when an update finishes. An interrupted update has no entry, so its
retry reuses the run number and logs the work of both attempts once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.relational import union_all
from marketlake.plans.ingestion import handled_by
from marketlake.plans.patches import compare_checksums, compute_row_checksums
from marketlake.session import run_concurrently
from marketlake.sources.lake import Lake
from marketlake.sources.table import Table

_METRIC_COLUMNS = (
    "responses_read",
    "quarantined",
    "rows_added",
    "rows_changed",
    "rows_total",
    "dates_written",
)


class UpdateLogEntry:
    """The log entry for the current update, with one row per bronze table and one for silver."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._before = lake.state("silver_before_update", None)
        last_version = lake.update_log.version()
        self.run_no = int(last_version.remark) + 1 if last_version else 1

    def remember_silver(self, dates: Collection[date]) -> None:
        """Save row checksums of the partitions about to be rewritten, preserving those from an earlier attempt."""
        saved_dates = self._rewritten_dates()
        if new_dates := set(dates) - saved_dates:
            saved_dfs = [self._before.read()] if saved_dates else []
            remark = " ".join(map(str, [self.run_no, *sorted(saved_dates | new_dates)]))
            self._before.replace(
                union_all([*saved_dfs, self._silver_checksums(new_dates)]), remark
            )

    def write(self, responses_by_feed: Mapping[str, DataFrame]) -> None:
        """Atomically add the log entry for the update that processed the given responses."""
        metric_tasks = [
            partial(self._bronze_row, feed, df)
            for feed, df in responses_by_feed.items()
        ]
        metric_dfs = run_concurrently(self._lake.spark, *metric_tasks, self._silver_row)
        log = self._lake.update_log
        # Each update adds only four rows, so coalesce the log into a single file.
        log.replace(
            union_all(
                [*metric_dfs, log.read()] if log.exists() else metric_dfs
            ).coalesce(1),
            str(self.run_no),
        )

    def _bronze_row(self, feed: str, responses_df: DataFrame) -> DataFrame:
        processed_df = handled_by(self._lake, feed, responses_df, self.run_no)
        read_by_date = _count_rows_per_date(processed_df)
        added_by_date, quarantined_by_date = (
            (
                _count_rows_per_date(
                    table.read(read_by_date).join(
                        processed_df, "response_id", "left_semi"
                    )
                )
                if read_by_date
                else {}
            )
            for table in (self._lake.bronze(feed), self._lake.quarantine(feed))
        )
        return self._row(
            feed,
            self._lake.bronze(feed),
            responses_read=sum(read_by_date.values()),
            quarantined=sum(quarantined_by_date.values()),
            rows_added=sum(added_by_date.values()),
            dates_written=len(added_by_date),
        )

    def _silver_row(self) -> DataFrame:
        if not (dates := self._rewritten_dates()):
            return self._row("silver", self._lake.silver)
        diff_df = compare_checksums(
            self._silver_checksums(dates), self._before.read(), SNAPSHOT_KEY
        )
        count_exprs = (
            "sum(if(old_rows = 0, new_rows, 0))",
            "count_if(differ AND old_rows > 0 AND new_rows > 0)",
        )
        added, changed = diff_df.selectExpr(*count_exprs).first()
        return self._row(
            "silver",
            self._lake.silver,
            rows_added=added,
            rows_changed=changed,
            dates_written=len(dates),
        )

    def _row(self, table_name: str, table: Table, **metrics: int) -> DataFrame:
        # An unfiltered count only reads the file footers, not column data.
        metrics["rows_total"] = table.read().count()
        metrics_sql = ", ".join(
            f"{metrics.get(metric) or 0}L AS {metric}" for metric in _METRIC_COLUMNS
        )
        return self._lake.spark.sql(
            f"SELECT {self.run_no} AS run_no, '{table_name}' AS table_name, {metrics_sql}"
        )

    def _silver_checksums(self, dates: Collection[date]) -> DataFrame:
        return compute_row_checksums(self._lake.silver.read(dates), SNAPSHOT_KEY)

    def _rewritten_dates(self) -> set[date]:
        version = self._before.version()
        run_no, *dates = version.remark.split() if version else [""]
        return (
            set(map(date.fromisoformat, dates)) if run_no == str(self.run_no) else set()
        )


def _count_rows_per_date(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("ingestion_date").count().collect())
