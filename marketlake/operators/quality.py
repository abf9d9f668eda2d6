"""Data quality checks and audits. Failures are reported as rows, never raised as exceptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    unix_seconds,
)

from marketlake.functions.numbers import finite_or_null, is_finite, percent_of
from marketlake.functions.payloads import json_type
from marketlake.functions.times import HOUR, parse_iso_timestamp, utc_date
from marketlake.operators.blocks import join_lookup
from marketlake.operators.cleaning import (
    COIN_DAY,
    HOURLY,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
)
from marketlake.operators.features import COINS, with_poll_totals
from marketlake.operators.lookbacks import apply_lookbacks, previous
from marketlake.operators.parsing import explode_responses
from marketlake.operators.relational import union_all
from marketlake.operators.timeline import Timeline
from marketlake.sources.schemas import CANDLE, FEEDS, MACRO, MARKET
from marketlake.sources.scratch import materialize

# A price is divergent if it falls outside its candle's range by more than this percentage.
DIVERGENCE_THRESHOLD_PCT = 1.0
# A quote is stale if it is older than this many seconds when polled.
STALE_SECONDS = HOUR


@dataclass(frozen=True)
class QualityCheck:
    """A table-level check: ``observed`` is a SQL aggregate and ``expected`` is the SQL comparison it must pass."""

    name: str
    observed: str
    expected: str


def run_checks(df: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Run all checks in a single pass and return one row per check. A check that evaluates to null fails."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            expr(f"CAST({check.observed} AS double) AS observed"),
            expr(f"coalesce({check.observed} {check.expected}, false) AS passed"),
        )
        for check in checks
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def run_acceptance_checks(
    bronze_dfs: Mapping[str, DataFrame], silver_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Run the nine checks that a newly built lake must pass."""

    def build_non_empty_check(table_name: str) -> QualityCheck:
        return QualityCheck(f"{table_name}_has_rows", "count(*)", "> 0")

    # Dominance must be summed per poll. The other metrics share that aggregation, so gold is scanned once.
    poll_metrics_df = gold_df.groupBy("ingested_at").agg(
        count("*").alias("gold_rows"),
        count("vol_spike_ratio").alias("ratios"),
        count_if(~col("rsi_14").between(0, 100)).alias("out_of_bounds"),
        F.sum("mcap_dominance_pct").alias("shares"),
    )
    gold_checks = [
        QualityCheck("gold_has_rows", "coalesce(sum(gold_rows), 0)", "> 0"),
        QualityCheck("gold_has_spike_ratio", "coalesce(sum(ratios), 0)", "> 0"),
        QualityCheck("gold_rsi_in_bounds", "coalesce(sum(out_of_bounds), 0)", "= 0"),
        QualityCheck(
            "gold_dominance_sums", "round(max(abs(shares - 100)), 4)", "< 0.01D"
        ),
    ]
    suites = [
        (bronze_dfs[MARKET], [build_non_empty_check("market")]),
        (bronze_dfs[CANDLE], [build_non_empty_check("candles")]),
        (bronze_dfs[MACRO], [build_non_empty_check("macro")]),
        (
            silver_df,
            [
                build_non_empty_check("silver"),
                QualityCheck(
                    "silver_no_null_prices", "count(*) - count(current_price)", "= 0"
                ),
            ],
        ),
        (poll_metrics_df, gold_checks),
    ]
    return union_all(run_checks(df, checks) for df, checks in suites)


def find_duplicate_snapshots(silver_df: DataFrame) -> DataFrame:
    """Return the snapshot keys that have more than one row, with their ``count``."""
    return silver_df.groupBy(*SNAPSHOT_KEY).count().filter("count > 1")


def cleaning_audit(
    bronze_dfs: Mapping[str, DataFrame], pair_map: DataFrame
) -> DataFrame:
    """Count the bronze rows that cleaning keeps and drops, by feed, day and drop reason."""
    all_in_scope = lit(True)
    candles_df = bronze_dfs[CANDLE].join(pair_map, "symbol", "left")
    candle_in_scope = (col("interval") == HOURLY) & col("coin_id").isNotNull()
    flags_by_feed = {
        MARKET: _build_audit_flags(
            bronze_dfs[MARKET], ("id", "ingested_at"), "current_price", all_in_scope
        ),
        CANDLE: _build_audit_flags(
            candles_df, ("symbol", "open_time"), "volume", candle_in_scope
        ),
        MACRO: _build_audit_flags(
            bronze_dfs[MACRO], OBSERVATION_KEY, "value", all_in_scope
        ),
    }
    flags_df = union_all(
        flags_by_feed[feed].withColumn("source", lit(feed)) for feed in FEEDS
    )
    daily_counts_df = flags_df.groupBy("source", "ingestion_date").agg(
        *[
            count_if(name).alias(name)
            for name in ("arrived", "in_scope", "usable", "kept")
        ]
    )
    return daily_counts_df.selectExpr(
        "source",
        "ingestion_date",
        "arrived AS rows_in",
        "arrived - in_scope AS out_of_scope",
        "in_scope - usable AS missing_value",
        "usable - kept AS superseded",
        "kept",
    )


def audit_silver_grain(snapshots_df: DataFrame, candles_df: DataFrame) -> DataFrame:
    """Measure the fan-out from joining all candles to snapshots, and how it distorts dominance, per coin and day.

    The fan-out is never materialized: each snapshot is weighted by the number of rows it would produce.
    """
    candle_counts_df = materialize(
        candles_df.groupBy(*COIN_DAY).agg(count("*").alias("copies"))
    )
    weighted_df = join_lookup(snapshots_df, candle_counts_df, COIN_DAY).fillna(
        {"copies": 1}
    )
    market_cap = col("market_cap")
    totals_df = with_poll_totals(
        weighted_df, copied_total=market_cap * col("copies"), true_total=market_cap
    )
    return totals_df.groupBy(*COIN_DAY).agg(
        count("*").alias("snapshots"),
        F.sum("copies").alias("silver_rows"),
        expr("max(copies) = 1 AS passed"),
        avg(percent_of(market_cap, col("copied_total"))).alias("copied_dominance_pct"),
        avg(percent_of(market_cap, col("true_total"))).alias("true_dominance_pct"),
    )


def compute_price_divergence(matched_df: DataFrame) -> DataFrame:
    """Measure how far snapshot prices fall outside their matching candle's range, per coin and day."""
    pct_above_high = percent_of(expr("current_price - high"), col("high"))
    pct_below_low = percent_of(expr("low - current_price"), col("low"))
    gaps_df = matched_df.filter("low > 0 AND high >= low").withColumn(
        "gap", greatest(pct_above_high, pct_below_low, lit(0.0))
    )
    return gaps_df.groupBy(*COIN_DAY).agg(
        count("*").alias("compared"),
        count_if(col("gap") > DIVERGENCE_THRESHOLD_PCT).alias("divergent"),
        F.max("gap").alias("max_gap_pct"),
    )


def compute_freshness(
    snapshots_df: DataFrame, as_of: datetime, timeline: Timeline = COINS
) -> DataFrame:
    """Compute each coin's data age, longest gap between snapshots and stale quote count at ``as_of``.

    The snapshots must include ``last_updated`` and may contain duplicates.
    """
    epoch_seconds = unix_seconds("ingested_at")
    quote_age = epoch_seconds - unix_seconds(parse_iso_timestamp(col("last_updated")))
    as_of_df = snapshots_df.filter(col("ingested_at") <= as_of)
    polls_df = as_of_df.select(
        *SNAPSHOT_KEY, (quote_age > STALE_SECONDS).alias("is_stale")
    )
    return (
        apply_lookbacks(
            polls_df, timeline, previous(last_seen="ingested_at"), drop_repeats=True
        )
        .groupBy("coin_id")
        .agg(
            count("*").alias("snapshots"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            (unix_seconds(lit(as_of)) - F.max(epoch_seconds)).alias("age_seconds"),
            F.max(epoch_seconds - unix_seconds("last_seen")).alias(
                "longest_gap_seconds"
            ),
            count_if("is_stale").alias("stale_quotes"),
        )
    )


def detect_schema_drift(market_responses: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last seen times for each market payload field and JSON type."""
    explode_expr = explode(col("element").try_cast("map<string, variant>")).alias(
        "field_name", "value"
    )
    fields_df = explode_responses(market_responses).select("fetched_at", explode_expr)
    return fields_df.groupBy(
        "field_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("occurrences"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def poll_health(responses_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize HTTP outcomes per feed and day. Response bodies aren't read, so this is cheap to run frequently."""
    outcome_conditions = {
        "answered": "http_status < 400",
        "timed_out": "http_status IS NULL",
        "throttled": "http_status = 429",
        "refused": "http_status BETWEEN 400 AND 499 AND http_status != 429",
        "server_errors": "http_status >= 500",
    }
    polls_df = union_all(
        df.select(
            lit(feed).alias("source"),
            utc_date("fetched_at").alias("ingestion_date"),
            "http_status",
        )
        for feed, df in responses_by_feed.items()
    )
    daily_counts_df = polls_df.groupBy("source", "ingestion_date").agg(
        count("*").alias("responses"),
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in outcome_conditions.items()
        ],
    )
    return daily_counts_df.withColumn(
        "answered_pct", percent_of(col("answered"), col("responses"))
    )


def unmapped_pairs(current_candles_df: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Summarize current hourly candles and volume for pairs excluded from silver because they have no coin mapping."""
    unmapped_df = current_candles_df.filter(col("interval") == HOURLY).join(
        pair_map, "symbol", "left_anti"
    )
    return unmapped_df.groupBy("symbol").agg(
        count("*").alias("candles"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
        F.sum(finite_or_null(col("quote_asset_volume"))).alias("quote_volume"),
    )


def _build_audit_flags(
    df: DataFrame, key_cols: Sequence[str], measure_col: str, in_scope: Column
) -> DataFrame:
    """Build flags to count by date: three per input row, plus one ``kept`` row per key on its last usable date."""
    flagged_df = df.withColumn(
        "ingestion_date", col("ingestion_date").try_cast("date")
    ).withColumns(
        {
            "arrived": lit(True),
            "in_scope": in_scope,
            "usable": in_scope & is_finite(col(measure_col)),
        }
    )
    latest_df = (
        flagged_df.filter("usable")
        .groupBy(*key_cols)
        .agg(F.max("ingestion_date").alias("ingestion_date"))
    )
    retained_df = latest_df.selectExpr("ingestion_date", "true AS kept")
    return union_all(
        [
            flagged_df.select("ingestion_date", "arrived", "in_scope", "usable"),
            retained_df,
        ]
    )
