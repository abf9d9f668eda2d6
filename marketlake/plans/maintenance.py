"""Small-file compaction for bronze, where every poll writes a new file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from marketlake.operators.relational import union_all
from marketlake.session import run_concurrently
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import FEEDS
from marketlake.sources.scratch import materialize
from marketlake.sources.table import BLOCK, Table

ROWS_PER_FILE = 1_000_000


def compact(
    table: Table, dates: Sequence[date] | None = None, file_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the given date partitions (default: all) into fewer files, dropping exact duplicates.

    Returns each date's row counts before and after, and its poll count. An interruption never loses data: readers
    are served the staged copy, and the next write to the table completes the rewrite from it.
    """
    table.finish_rewrite()
    dates = table.dates() if dates is None else dates
    source_df = table.read(dates)
    counts_before = materialize(
        source_df.groupBy("ingestion_date").agg(count("*").alias("rows_before"))
    )
    table.rewrite_dates(
        _repartition_for_compaction(source_df, counts_before, file_rows).distinct(),
        dates,
    )
    counts_after = (
        table.read(dates)
        .groupBy("ingestion_date")
        .agg(
            count("*").alias("rows_after"), count_distinct("ingested_at").alias("polls")
        )
    )
    return counts_before.join(counts_after, "ingestion_date")


def compact_bronze(lake: Lake, dates: Sequence[date] | None = None) -> DataFrame:
    """Compact the three bronze tables, then write and return a report broken down by ``source``."""
    reports = run_concurrently(
        lake.spark, *[partial(compact, lake.bronze(feed), dates) for feed in FEEDS]
    )
    tagged_reports = (
        report.select(lit(feed).alias("source"), "*")
        for feed, report in zip(FEEDS, reports)
    )
    lake.compaction_report.replace(union_all(tagged_reports))
    return lake.compaction_report.read()


def _repartition_for_compaction(
    df: DataFrame, row_counts: DataFrame, file_rows: int
) -> DataFrame:
    """Give each date one partition per ``file_rows`` rows, co-locating duplicates to avoid another shuffle."""
    file_counts = row_counts.select(
        "ingestion_date", ceil(col("rows_before") / file_rows).alias("_files")
    )
    # There is only one row per date, so both the unpartitioned window and the broadcast stay small.
    layout = file_counts.withColumn(
        "_first", F.sum("_files").over(Window.orderBy("ingestion_date")) - col("_files")
    )
    block_id = (col("_first") + pmod(xxhash64(*df.columns), "_files")).cast("int")
    assigned_df = df.join(broadcast(layout), "ingestion_date").select(
        *df.columns, block_id.alias(BLOCK)
    )
    return assigned_df.repartitionById(
        file_counts.agg(F.sum("_files")).first()[0] or 1, BLOCK
    )
