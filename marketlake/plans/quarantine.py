"""Replay of macro responses that were quarantined because their series wasn't mapped yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from marketlake.operators.macro import INDICATORS
from marketlake.operators.parsing import LINEAGE_COLUMNS, UNKNOWN_SERIES
from marketlake.operators.relational import union_all
from marketlake.plans.ingestion import load_responses, rows_of_responses
from marketlake.plans.runs import Backlog
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import MACRO
from marketlake.sources.scratch import materialize
from marketlake.sources.table import collect_distinct_dates


def replay_mapped_series(lake: Lake, series_map: DataFrame) -> int:
    """Load the quarantined responses whose series is now mapped, and return their count.

    Responses are parsed from the raw text stored in quarantine, and only their partitions are written. Entries are
    marked as resolved last, so an interrupted replay can be completed by rerunning it. Affected silver partitions
    are added to the backlog for the next update to rewrite.
    """
    quarantine = lake.quarantine(MACRO)
    quarantine.finish_rewrite()
    unresolved_df = quarantine.read().filter(
        (col("reason") == UNKNOWN_SERIES) & ~col("is_resolved")
    )
    replay_df = materialize(unresolved_df.join(series_map, "series_id", "left_semi"))
    if not (dates := collect_distinct_dates(replay_df)):
        return 0

    # The series is validated last, so these responses have already passed the HTTP status check.
    responses_df = replay_df.selectExpr(
        "response_id",
        "fetched_at",
        "series_id",
        "200 AS http_status",
        "rejected_text AS body",
    )
    load_responses(lake, MACRO, responses_df, series_map)
    if silver_dates := set(lake.silver.dates()):
        indicators_df = rows_of_responses(lake, MACRO, responses_df).filter(
            col("indicator").isin(*INDICATORS)
        )
        Backlog(lake.silver).add(
            silver_dates.intersection(collect_distinct_dates(indicators_df, "date"))
        )

    unchanged_df = quarantine.read(dates).join(
        replay_df, list(LINEAGE_COLUMNS), "left_anti"
    )
    quarantine.rewrite_dates(
        union_all([unchanged_df, replay_df.withColumn("is_resolved", lit(True))]), dates
    )
    return replay_df.count()


def build_macro_ledger(lake: Lake) -> DataFrame:
    """Return all bronze macro rows ("loaded" or "replayed") and quarantine entries ("open" or "resolved")."""
    quarantine_df = (
        lake.quarantine(MACRO).read().withColumnRenamed("fetched_at", "ingested_at")
    )
    resolved_df = quarantine_df.filter("is_resolved").select(
        "response_id", "is_resolved"
    )
    bronze_df = lake.bronze(MACRO).read().join(resolved_df, "response_id", "left")
    dfs = [
        bronze_df.withColumn("state", expr("if(is_resolved, 'replayed', 'loaded')")),
        quarantine_df.withColumn("state", expr("if(is_resolved, 'resolved', 'open')")),
    ]
    return union_all(dfs).select(
        *LINEAGE_COLUMNS,
        "state",
        "reason",
        "series_id",
        "indicator",
        "date",
        "value",
        "ingested_at",
    )
