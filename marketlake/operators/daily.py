"""Daily market aggregates. With one row per coin and day, window partitions are bounded by the number of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    date_add,
    datediff,
    desc,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    stddev_pop,
    var_pop,
    when,
)

from marketlake.functions.numbers import percent_change, percent_of, ratio
from marketlake.functions.severity import is_alert
from marketlake.operators.cleaning import COIN_DAY
from marketlake.operators.relational import top_n_per_key
from marketlake.sources.scratch import materialize

TOP_COINS = 10
MARKET_LEADER = "bitcoin"
RATE_FACTOR = "treasury_10y"
MIN_SHARED_DAYS = 10


def previous_day_value(value_col: str, series_col: str = "coin_id") -> Column:
    """Return the previous calendar day's value, or null if missing. Assumes one row per series and date."""
    window = Window.partitionBy(series_col).orderBy("ingestion_date")
    return when(
        datediff("ingestion_date", lag("ingestion_date").over(window)) == 1,
        lag(value_col).over(window),
    )


def coin_summary(features: DataFrame, dominance: DataFrame) -> DataFrame:
    """Summarize prices, spikes, RSI and dominance per coin and day.

    ``features`` holds snapshots with spike ratio and RSI, and ``dominance`` the same snapshots with market cap
    dominance. A gold table can be passed as both. Separate inputs let each be aggregated by day before the join.
    """
    daily_stats = features.groupBy(*COIN_DAY).agg(
        F.count("*").alias("snapshots"),
        min_by("current_price", "ingested_at").alias("first_price"),
        max_by("current_price", "ingested_at").alias("last_price"),
        F.min("current_price").alias("low_price"),
        F.max("current_price").alias("high_price"),
        F.max("vol_spike_ratio").alias("max_spike_ratio"),
        count_if(is_alert()).alias("alerts"),
        max_by("rsi_14", "ingested_at").alias("last_rsi"),
    )
    daily_dominance = dominance.groupBy(*COIN_DAY).agg(
        avg("mcap_dominance_pct").alias("avg_dominance_pct")
    )
    return daily_stats.join(daily_dominance, list(COIN_DAY), "left")


def top_coins(snapshots: DataFrame, count: int = TOP_COINS) -> DataFrame:
    """Return each day's top coins by market cap, with their market share and previous day's rank.

    To avoid ranking every coin, the previous rank is computed by counting the coins that ranked higher.
    """
    caps = materialize(_last_positive(snapshots, "market_cap"))
    top_caps = top_n_per_key(
        caps,
        ["ingestion_date"],
        [desc("market_cap"), "coin_id"],
        count,
        rank_as="cap_rank",
    )
    totals = caps.groupBy("ingestion_date").agg(F.sum("market_cap").alias("total_cap"))

    # Both broadcasts hold at most ``count`` rows per calendar day.
    previous_caps = caps.withColumn("ingestion_date", date_add("ingestion_date", 1))
    top_coin_previous_caps = previous_caps.join(
        broadcast(top_caps), list(COIN_DAY), "left_semi"
    )
    previous_ranks = (
        previous_caps.selectExpr(
            "ingestion_date", "coin_id AS rival", "market_cap AS rival_cap"
        )
        .join(broadcast(top_coin_previous_caps), "ingestion_date")
        .filter(
            "rival_cap > market_cap OR (rival_cap = market_cap AND rival <= coin_id)"
        )
        .groupBy(*COIN_DAY)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    share = percent_of(col("market_cap"), col("total_cap")).alias("share_pct")
    ranking = top_caps.join(previous_ranks, list(COIN_DAY), "left").join(
        totals, "ingestion_date"
    )
    return ranking.select(
        "ingestion_date", "cap_rank", "coin_id", "market_cap", "previous_rank", share
    )


def sensitivities(
    snapshots: DataFrame, macro_daily: DataFrame, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute the beta and correlation of each coin's daily returns against bitcoin returns and rate changes."""
    closes = _last_positive(snapshots, "current_price")
    daily_return = percent_change(
        previous_day_value("current_price"), col("current_price")
    )
    returns = closes.select(*COIN_DAY, daily_return.alias("gain")).filter(
        "gain IS NOT NULL"
    )

    market_factor = returns.filter(col("coin_id") == MARKET_LEADER).toDF(
        "factor", "ingestion_date", "move"
    )
    rates = macro_daily.select(
        lit(RATE_FACTOR).alias("factor"),
        col("date").alias("ingestion_date"),
        RATE_FACTOR,
    )
    previous_rates = macro_daily.selectExpr(
        "date_add(date, 1) AS ingestion_date", f"{RATE_FACTOR} AS rate_before"
    )
    rate_change = f"{RATE_FACTOR} - rate_before AS move"
    rate_factor = rates.join(previous_rates, "ingestion_date").selectExpr(
        "factor", "ingestion_date", rate_change
    )
    # Small enough to broadcast: two rows per calendar day.
    factors = broadcast(
        market_factor.unionByName(rate_factor).filter("move IS NOT NULL")
    )

    covariance = covar_pop("gain", "move")
    factor_varies = expr("min(move) < max(move)")
    return_varies = expr("min(gain) < max(gain)")
    beta = when(return_varies, ratio(covariance, var_pop("move"))).otherwise(0.0)
    correlation = ratio(covariance, stddev_pop("gain") * stddev_pop("move"))
    regressions = (
        returns.join(factors, "ingestion_date")
        .groupBy("coin_id", "factor")
        .agg(
            F.count("*").alias("days"),
            when(factor_varies, beta).alias("beta"),
            when(factor_varies & return_varies, correlation).alias("correlation"),
        )
    )
    return regressions.filter(col("days") >= min_days)


def _last_positive(snapshots: DataFrame, measure: str) -> DataFrame:
    """Return the last positive value of a measure per coin and day. Duplicate snapshots don't affect the result."""
    positive = snapshots.filter(col(measure) > 0)
    return positive.groupBy(*COIN_DAY).agg(
        max_by(measure, "ingested_at").alias(measure)
    )
