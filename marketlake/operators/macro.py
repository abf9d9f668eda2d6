"""Macroeconomic indicators: the daily table, three ways to join it, and revision history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from marketlake.operators.cleaning import OBSERVATION_KEY, observation_versions
from marketlake.operators.lookbacks import asof_join
from marketlake.operators.relational import union_all
from marketlake.operators.timeline import Timeline
from marketlake.operators.versions import build_value_versions

# Indicators that become columns in silver.
INDICATORS = ("cpi", "fed_funds_rate", "treasury_10y")

DAILY_POLL_TIMELINE = Timeline(keys=("ingestion_date",))
_OBSERVATION_TIMELINE = Timeline(keys=OBSERVATION_KEY)


def pivot_macro(
    observations_df: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Pivot to one row per observation date and one column per indicator, breaking ties by lowest series ID."""
    pivot_exprs = [
        min_by("value", _when_indicator(name, col("series_id"))).alias(name)
        for name in indicators
    ]
    return observations_df.groupBy("date").agg(*pivot_exprs)


def join_daily_macro(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Left join a table with one row per ``date`` to ``df`` on the exact ingestion date."""
    # Safe to broadcast: one narrow row per day is about a megabyte per century, regardless of the poll count.
    lookup_df = broadcast(daily_df.withColumnRenamed("date", "ingestion_date"))
    value_cols = [name for name in daily_df.columns if name != "date"]
    return df.join(lookup_df, "ingestion_date", "left").select(*df.columns, *value_cols)


def find_stale_macro_dates(enriched_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the ingestion dates whose indicator values differ from the current daily table."""
    indicators = [name for name in daily_df.columns if name != "date"]
    existing_df = enriched_df.select("ingestion_date", *indicators).distinct()
    comparison_df = join_daily_macro(
        existing_df.select("ingestion_date", struct(*indicators).alias("carried")),
        daily_df,
    )
    return comparison_df.filter(col("carried") != struct(*indicators)).select(
        "ingestion_date"
    )


def join_macro_asof(
    df: DataFrame, daily_df: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Add each indicator's latest value as of the row's date, with its observation date in ``<indicator>_date``."""
    observations_df = daily_df.unpivot(
        "date", list(indicators), "indicator", "value"
    ).filter("value IS NOT NULL")
    updates_df = observations_df.select(
        "indicator", "date", struct("date", "value").alias("news")
    )
    joined_df = join_daily_macro(
        df, _forward_fill_indicators(updates_df, df, indicators)
    )
    date_cols = {f"{name}_date": col(f"{name}.date") for name in indicators}
    return joined_df.withColumns(
        {**date_cols, **{name: col(f"{name}.value") for name in indicators}}
    )


def join_macro_point_in_time(
    df: DataFrame,
    macro_df: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    timeline: Timeline = DAILY_POLL_TIMELINE,
) -> DataFrame:
    """Add each indicator's value as known at the row's ingestion time, ignoring later polls.

    Uses the more recent of the value known at midnight and the latest intraday update.
    """
    polls_df = (
        observation_versions(macro_df.filter(col("indicator").isin(*indicators)))
        .groupBy("indicator", "ingestion_date", "ingested_at", "date")
        .agg(min_by("value", "series_id").alias("value"))
        .withColumn("news", struct("date", "ingested_at", "value"))
    )
    start_of_day_df = polls_df.groupBy(
        "indicator", date_add("ingestion_date", 1).alias("date")
    ).agg(F.max("news").alias("news"))
    intraday_df = polls_df.select(
        "ingestion_date",
        "ingested_at",
        *[
            _when_indicator(name, col("news")).alias(f"{name}_today")
            for name in indicators
        ],
    )
    joined_df = join_daily_macro(
        asof_join(df, intraday_df, timeline),
        _forward_fill_indicators(start_of_day_df, df, indicators),
    )
    return joined_df.select(
        *df.columns,
        *[greatest(name, f"{name}_today")["value"].alias(name) for name in indicators],
    )


def build_revision_history(macro_df: DataFrame) -> DataFrame:
    """Return one row per version of each observation's value, with its validity period."""
    return build_value_versions(
        observation_versions(macro_df), "value", _OBSERVATION_TIMELINE
    )


def _when_indicator(indicator: str, value: Column) -> Column:
    return when(col("indicator") == indicator, value)


def _forward_fill_indicators(
    updates_df: DataFrame, df: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """For each ingestion date in ``df``, return a column per indicator with its maximum ``news`` up to that date.

    ``updates_df`` has at most one row per indicator and date, so the number of days bounds the window size.
    """
    dates_df = df.select(col("ingestion_date").alias("date")).distinct()
    date_spine_df = dates_df.select(
        "date",
        explode(lit(list(indicators))).alias("indicator"),
        lit(True).alias("is_asked"),
    )
    latest_update = F.max("news").over(Window.partitionBy("indicator").orderBy("date"))
    filled_df = (
        union_all([updates_df, date_spine_df])
        .withColumn("news", latest_update)
        .filter("is_asked")
    )
    return filled_df.groupBy("date").agg(
        *[F.max(_when_indicator(name, col("news"))).alias(name) for name in indicators]
    )
