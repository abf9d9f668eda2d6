"""Clean and deduplicate bronze data, which holds every poll, to one row per snapshot, candle and observation.

Invalid rows are dropped before deduplication, so a newer poll with a missing value never overrides
an older valid one. The cleaning functions accept both exported history and the lake's bronze tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    expr,
    max_by,
    when,
)

from marketlake.functions.numbers import finite_or_null, is_finite
from marketlake.functions.times import parse_poll_timestamp
from marketlake.operators.blocks import (
    POLL_IN_BLOCK,
    POLLS,
    repartition_into_blocks,
    has_block_column,
    select_with_block,
)
from marketlake.operators.parsing import LINEAGE_COLUMNS
from marketlake.operators.relational import top_n_per_key
from marketlake.operators.timeline import Timeline

SNAPSHOT_KEY = ("coin_id", "ingested_at")
# The date is derived from the timestamp. Including it in the key lets date filters be pushed down to the scan.
DATED_SNAPSHOT_KEY = ("ingested_at", "coin_id", "ingestion_date")
COIN_DAY = ("coin_id", "ingestion_date")
SNAPSHOT_MEASURES = (
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "circulating_supply",
)
SNAPSHOT_COLUMNS = (*SNAPSHOT_KEY, "ingestion_date", "symbol", *SNAPSHOT_MEASURES)

CANDLE_KEY = ("symbol", "interval", "open_time")
CANDLE_PRICES = ("open", "high", "low", "close")
CANDLE_COLUMNS = ("open_time", *CANDLE_PRICES, "volume", "num_trades")
HOURLY = "1h"
MINUTELY = "1m"

OBSERVATION_KEY = ("series_id", "date")


def time_first_key(key: Sequence[str]) -> Sequence[str]:
    """Reverse a key that ends with a time column. Spark sorts fastest with a high-cardinality leading column."""
    return key[::-1]


def load_order(df: DataFrame) -> list[Column]:
    """Return the tie-breaking sort order: imported history first, then ascending by response and element position."""
    return [asc_nulls_first(name) for name in LINEAGE_COLUMNS if name in df.columns]


def latest_poll_order(df: DataFrame) -> list[Column]:
    """Return the sort order for candle or observation versions: latest poll first, then load order."""
    return [desc("ingested_at"), *load_order(df)]


def snapshot_fields(market: DataFrame) -> DataFrame:
    """Prune the bronze market columns that snapshots don't need, including all long text columns."""
    columns_to_keep = {"id", *SNAPSHOT_COLUMNS, *LINEAGE_COLUMNS}
    return market.select(*[name for name in market.columns if name in columns_to_keep])


def typed_snapshots(market: DataFrame) -> DataFrame:
    """Rename and cast bronze market columns to the snapshot schema, without filtering or deduplicating."""
    return _cast_columns(market.withColumnRenamed("id", "coin_id"), SNAPSHOT_MEASURES)


def priced_snapshots(market: DataFrame) -> DataFrame:
    """Return typed snapshots with a finite price and a valid timestamp, including duplicates."""
    return _drop_invalid_timestamps(
        typed_snapshots(_filter_finite(market, "current_price"))
    )


def latest_timestamp_candidates(history: DataFrame) -> DataFrame:
    """Return two ``ingested_at`` values, one of which is the latest snapshot timestamp in exported history.

    UTC timestamp strings sort chronologically, so only their maximum needs to be parsed.
    """
    raw_ts = col("ingested_at")
    is_utc = raw_ts.rlike(
        r"\A\d{4}-[01]\d-[0-3]\dT[0-2]\d:[0-5]\d:[0-5]\d(\.\d+)?\+00:00\z"
    )
    latest = array(
        parse_poll_timestamp(F.max(when(is_utc, raw_ts))),
        F.max(when(~is_utc, parse_poll_timestamp(raw_ts))),
    )
    return (
        _filter_finite(history, "current_price")
        .agg(latest.alias("both"))
        .select(explode("both").alias("ingested_at"))
    )


def clean_snapshots(market: DataFrame, polls: Timeline = POLLS) -> DataFrame:
    """Return one typed snapshot per coin and poll, dropping rows without a price.

    Long histories are deduplicated per block, so more polls increase the task count rather than the task size.
    """
    polls = polls.balanced_for(typed_snapshots(market))
    priced = priced_snapshots(market)
    return (
        deduplicate_in_blocks(priced, polls)
        if polls.is_cut
        else _deduplicate_snapshots(priced)
    ).select(*SNAPSHOT_COLUMNS)


def clean_snapshots_in_blocks(market: DataFrame) -> DataFrame:
    """Like :func:`clean_snapshots`, but the same shuffle also partitions for per-poll aggregation and writing."""
    return select_with_block(
        deduplicate_in_blocks(priced_snapshots(market), poll_timeline(market)),
        *SNAPSHOT_COLUMNS,
    )


def poll_timeline(market: DataFrame) -> Timeline:
    """Return the balanced timeline used to partition these bronze market rows into blocks."""
    return POLLS.balanced_for(typed_snapshots(market))


def deduplicate_in_blocks(snapshots: DataFrame, polls: Timeline) -> DataFrame:
    """Deduplicate priced snapshots, keeping all columns. The result is block-partitioned unless a poll is too large."""
    df = repartition_into_blocks(snapshots, polls)
    if not has_block_column(df):
        return _deduplicate_snapshots(df)
    return top_n_per_key(df, [*POLL_IN_BLOCK, "coin_id"], load_order(df) or ["coin_id"])


def candle_versions(candles: DataFrame) -> DataFrame:
    """Return all polled candle versions with a finite volume and a valid timestamp."""
    return _drop_invalid_timestamps(
        _cast_columns(_filter_finite(candles, "volume"), CANDLE_PRICES)
    )


def current_candles(candles: DataFrame) -> DataFrame:
    """Return the latest valid version of each candle, for all pairs and intervals."""
    return top_n_per_key(
        candle_versions(candles), time_first_key(CANDLE_KEY), latest_poll_order(candles)
    )


def clean_candles(
    candles: DataFrame, pair_map: DataFrame, interval: str = HOURLY
) -> DataFrame:
    """Return deduplicated candles of one interval for pairs mapped to a coin, with their latest poll's date."""
    mapped = candles.filter(col("interval") == interval).join(pair_map, "symbol")
    return current_candles(mapped).select(
        "coin_id", "symbol", *CANDLE_COLUMNS, "ingestion_date"
    )


def observation_versions(macro: DataFrame) -> DataFrame:
    """Return all polled macro observation versions with a finite value and a valid timestamp and date."""
    df = _drop_invalid_timestamps(_cast_columns(_filter_finite(macro, "value")))
    return df.withColumn("date", col("date").try_cast("date")).filter(
        "date IS NOT NULL"
    )


def current_observations(macro: DataFrame) -> DataFrame:
    """Return the latest valid version of each macro observation, with its timestamp and any lineage columns."""
    versions = observation_versions(macro)
    if not load_order(macro):
        # Every poll repeats each observation, and an aggregation deduplicates them far faster than a sort.
        latest_aggs = [
            max_by("value", "ingested_at").alias("value"),
            F.max("ingested_at").alias("ingested_at"),
        ]
        versions = (
            versions.groupBy(*OBSERVATION_KEY, "indicator")
            .agg(*latest_aggs)
            .repartition("date")
        )
    return top_n_per_key(
        versions, time_first_key(OBSERVATION_KEY), latest_poll_order(macro)
    )


def clean_observations(macro: DataFrame) -> DataFrame:
    """Return the latest value of each macro observation, so revisions supersede earlier values."""
    return current_observations(macro).select(*OBSERVATION_KEY, "indicator", "value")


def final_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_anomaly`` value for each snapshot as ``label``."""
    labeled = labels.filter("is_anomaly IS NOT NULL").withColumn(
        "ingested_at", _ingestion_timestamp(labels)
    )
    latest = top_n_per_key(
        labeled, time_first_key(SNAPSHOT_KEY), [desc("labeled_at"), desc("label_id")]
    )
    return latest.select(*SNAPSHOT_KEY, col("is_anomaly").alias("label"))


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    key = list(DATED_SNAPSHOT_KEY)
    tie_breakers = load_order(snapshots)
    return (
        top_n_per_key(snapshots, key, tie_breakers)
        if tie_breakers
        else snapshots.dropDuplicates(key)
    )


def _ingestion_timestamp(df: DataFrame) -> Column:
    raw_ts = col("ingested_at")
    return (
        parse_poll_timestamp(raw_ts)
        if ("ingested_at", "string") in df.dtypes
        else raw_ts
    )


def _filter_finite(df: DataFrame, measure: str) -> DataFrame:
    return df.filter(is_finite(col(measure)))


def _cast_columns(df: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    return df.withColumns(
        {
            "ingested_at": _ingestion_timestamp(df),
            "ingestion_date": expr("try_cast(ingestion_date AS date)"),
            **{name: finite_or_null(col(name)) for name in measures},
        }
    )


def _drop_invalid_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows whose timestamp could not be parsed."""
    # The explode blocks predicate pushdown, which would otherwise cause the timestamp to be parsed twice.
    return df.withColumn("ingested_at", explode(array("ingested_at"))).filter(
        "ingested_at IS NOT NULL"
    )
