"""Version history (SCD Type 2) for a slowly changing value that is reported in every poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketlake.operators.lookbacks import RunningAggregate, apply_lookbacks, previous
from marketlake.operators.relational import union_all
from marketlake.operators.timeline import Timeline
from marketlake.sources.scratch import materialize


def build_value_versions(
    df: DataFrame, value_col: str, timeline: Timeline
) -> DataFrame:
    """Return one row per series and run of consecutive polls with the same ``value_col``. Nulls are ignored.

    Versions are numbered from 1. Each is valid from its first poll to the next version's first poll; the
    latest version is open-ended. Duplicate rows are counted once.
    """
    keys = timeline.keys
    non_null_df = df.filter(col(value_col).isNotNull())
    timeline = timeline.balanced_for(df)
    polls = non_null_df.select(*keys, "ingested_at", value_col).distinct()

    lagged_df = apply_lookbacks(
        polls,
        timeline,
        previous(last_value=value_col),
        RunningAggregate({"polls_before": lit(1)}, F.sum),
    )
    changes = lagged_df.filter(~col(value_col).eqNullSafe(col("last_value"))).fillna(
        {"polls_before": 0}
    )
    # Each version is emitted by the boundary row that follows it, so the latest version needs a sentinel row.
    sentinels = polls.groupBy(*keys).agg(
        F.max("ingested_at").alias("ingested_at"), count("*").alias("polls_before")
    )
    boundaries = union_all(
        [
            changes.withColumn("is_end", lit(False)),
            sentinels.withColumn("is_end", lit(True)),
        ]
    )
    versions = apply_lookbacks(
        materialize(boundaries) if timeline.is_cut else boundaries,
        timeline.then_by("is_end"),
        previous(
            version_value=value_col,
            valid_from="ingested_at",
            polls_before_version="polls_before",
        ),
        RunningAggregate({"version_no": lit(1)}, F.sum),
    )
    return versions.filter("valid_from IS NOT NULL").selectExpr(
        *keys,
        "CAST(version_no AS int) AS version_no",
        f"version_value AS {value_col}",
        "valid_from",
        "if(is_end, null, ingested_at) AS valid_to",
        "polls_before - polls_before_version AS polls",
    )
