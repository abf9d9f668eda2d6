"""Upserts into tables that hold one current row per key.

Precedence depends only on row values, never on arrival order, so batches can be late, duplicated or
out of order. A merge reads only the date partitions in its batch, and writes only those that change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, max_by, trunc, when

from marketlake.operators import cleaning
from marketlake.operators.candles import open_date
from marketlake.operators.cleaning import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    OBSERVATION_KEY,
    latest_poll_order,
    time_first_key,
)
from marketlake.operators.macro import pivot_macro
from marketlake.operators.parsing import LINEAGE_COLUMNS, add_null_lineage
from marketlake.operators.relational import top_n_per_key, union_all
from marketlake.plans.runs import Backlog
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize
from marketlake.sources.table import Table, collect_distinct_dates

CURRENT_CANDLE_COLUMNS = ("symbol", "interval", *CANDLE_COLUMNS, "ingested_at")


class MergeResult(NamedTuple):
    """The date partitions changed by a merge, and rows from them that include at least every upserted row."""

    dates: list[date]
    rows: DataFrame


def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    reconcile: Callable[[DataFrame], DataFrame] = lambda df: df,
    before_writing: Callable[[list[date]], object] = lambda dates: None,
    dates: list[date] | None = None,
) -> MergeResult:
    """Upsert a batch, keeping the stored or incoming row that ranks first by ``order`` for each key.

    Each key must belong to a single date partition. Ties keep the stored row. ``reconcile`` may adjust each key's
    stored row and top-ranked incoming row, distinguished by ``is_stored``, before one is selected.
    Pass the batch's ``dates`` if they are already known.
    """
    table.finish_rewrite()
    key = list(time_first_key(key))
    dates = dates or collect_distinct_dates(batch, table.date_column)
    deduped_df = top_n_per_key(batch, key, order)
    if set(dates).isdisjoint(table.dates()):
        before_writing(dates)
        table.overwrite_dates(deduped_df, dates)
        return MergeResult(dates, table.read(dates))

    sources = ((table.read(dates), True), (deduped_df, False))
    candidates_df = reconcile(
        union_all(
            df.withColumn("is_stored", lit(is_stored)) for df, is_stored in sources
        )
    )
    window = Window.partitionBy(*key).orderBy(*order, desc("is_stored"))
    lag_lead_columns = {
        "_better": lag("is_stored").over(window),
        "_replaces": lead("is_stored").over(window),
    }
    upserts_df = materialize(
        candidates_df.withColumns(lag_lead_columns).filter(
            "NOT is_stored AND _better IS NULL"
        )
    )
    has_updates_by_date = dict(
        upserts_df.groupBy(table.date_column).agg(F.max("_replaces")).collect()
    )

    result = MergeResult(sorted(has_updates_by_date), upserts_df.select(*batch.columns))
    before_writing(result.dates)
    if any(has_updates_by_date.values()):
        unchanged_df = table.read(result.dates).join(result.rows, key, "left_anti")
        table.rewrite_dates(union_all([unchanged_df, result.rows]), result.dates)
    elif result.dates:
        table.append(result.rows, result.dates)
    return result


@contextmanager
def upserted(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    dates: list[date] | None = None,
) -> Iterator[MergeResult]:
    """Upsert a batch and yield the result, so the ``with`` block can propagate it to downstream tables.

    After a failure, merging the same batch again would be a no-op. The changed dates therefore stay in the backlog
    until the block succeeds, and all rows on dates still pending from an earlier run are treated as changed.
    """
    backlog = Backlog(table)
    is_resumed = bool(backlog.dates())
    result = upsert(table, batch, key, order, before_writing=backlog.add, dates=dates)
    yield (
        MergeResult(backlog.dates(), table.read(backlog.dates()))
        if is_resumed
        else result
    )
    backlog.clear()


def merge_candles(lake: Lake, candles_df: DataFrame, batch_name: str) -> None:
    """Merge bronze candle rows into the current candles, recording which batch inserted and last wrote each row."""
    versions_df = cleaning.candle_versions(add_null_lineage(candles_df)).select(
        *CURRENT_CANDLE_COLUMNS, *LINEAGE_COLUMNS
    )
    name_col = lit(batch_name)
    batch_df = versions_df.withColumns(
        {"open_date": open_date(), "inserted_by": name_col, "written_by": name_col}
    )

    def preserve_inserted_by(candidates_df: DataFrame) -> DataFrame:
        candle_window = Window.partitionBy(*time_first_key(CANDLE_KEY))
        return candidates_df.withColumn(
            "inserted_by", max_by("inserted_by", "is_stored").over(candle_window)
        )

    upsert(
        lake.current_candles,
        batch_df,
        CANDLE_KEY,
        latest_poll_order(batch_df),
        preserve_inserted_by,
    )


def get_candles_with_merge_action(lake: Lake, batch_name: str) -> DataFrame:
    """Return the current candles with the ``merge_action`` that the given batch applied to each."""
    action = (
        when(col("inserted_by") == batch_name, "inserted")
        .when(col("written_by") == batch_name, "updated")
        .otherwise("kept")
    )
    return lake.current_candles.read().select(
        *CURRENT_CANDLE_COLUMNS, action.alias("merge_action")
    )


def update_macro_daily(lake: Lake, macro_df: DataFrame) -> None:
    """Merge bronze macro rows into the current observations, and refresh the daily indicator table."""
    latest_df = add_null_lineage(cleaning.current_observations(macro_df))
    batch_df = _with_year_start(
        latest_df.select(
            *OBSERVATION_KEY, "indicator", "value", "ingested_at", *LINEAGE_COLUMNS
        )
    )
    with upserted(
        lake.observations, batch_df, OBSERVATION_KEY, latest_poll_order(batch_df)
    ) as (years, _):
        lake.macro_daily.overwrite_dates(
            _with_year_start(pivot_macro(lake.observations.read(years))), years
        )


def _with_year_start(df: DataFrame) -> DataFrame:
    """Add the ``year_start`` partition column. Partitions are yearly, as a day has a few dozen observations at most."""
    return df.withColumn("year_start", trunc("date", "year"))
