"""Gold-layer features: volume spike ratio, price velocity, RSI, rate change and market-cap dominance.

The first four are window calculations over a coin's history. Features passed to the same
:func:`add_features` call share a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, unix_seconds, when

from marketlake.functions.numbers import percent_change, percent_of, ratio
from marketlake.functions.times import DAY, MINUTE
from marketlake.operators import cleaning
from marketlake.operators.blocks import (
    POLL_IN_BLOCK,
    POLLS,
    repartition_into_blocks,
    has_block_column,
)
from marketlake.operators.lookbacks import (
    Lookback,
    RowWindow,
    RunningAggregate,
    RollingMean,
    apply_lookbacks,
    previous,
)
from marketlake.operators.relational import attach
from marketlake.operators.timeline import ROLLING_MEAN_SLICE_ROWS, Timeline
from marketlake.session import run_concurrently

# Default lookback window sizes.
VOLUME_DAYS = 30
RSI_LENGTH = 14
RATE_DAYS = 7

FEATURE_COLUMNS = (
    "vol_spike_ratio",
    "price_velocity",
    "rsi_14",
    "macro_delta_rate",
    "mcap_dominance_pct",
)
COINS = Timeline(keys=("coin_id",), max_slice_rows=ROLLING_MEAN_SLICE_ROWS)


@dataclass(frozen=True, eq=False)
class Feature:
    """A feature column ``name``, defined by the expression ``value`` over a row and its ``lookback`` outputs."""

    name: str
    lookback: Lookback
    value: Column


def coin_timeline(market_df: DataFrame) -> Timeline:
    """Return a coin timeline balanced for the given bronze rows, without cleaning them first."""
    return COINS.balanced_for(cleaning.typed_snapshots(market_df))


def volume_spike(
    days: int = VOLUME_DAYS,
    name: str = "vol_spike_ratio",
    sum_and_count: tuple[Column, Column] | None = None,
) -> Feature:
    """Define the ratio of volume to the coin's mean over the trailing ``days``, including the current second.

    For pre-aggregated rows, ``sum_and_count`` supplies the volume sum and count to average instead.
    """
    volume = col("total_volume")
    total, count = sum_and_count or (volume, None)
    baseline = RollingMean(f"_{name}_baseline", total, days * DAY, count)
    return Feature(name, baseline, ratio(volume, col(baseline.name)))


def price_velocity(name: str = "price_velocity") -> Feature:
    """Define the price change from the previous row in percent per minute; null if both are in the same second."""
    pct_change = percent_change(col("_last_price"), col("current_price"))
    minutes = (unix_seconds("ingested_at") - unix_seconds("_last_seen")) / MINUTE
    return Feature(
        name,
        previous(_last_price="current_price", _last_seen="ingested_at"),
        ratio(pct_change, minutes),
    )


def price_move(window: WindowSpec) -> Column:
    """Return the price difference from the previous row."""
    return col("current_price") - lag("current_price").over(window)


def rsi_sql(gains: str, losses: str) -> str:
    """Return SQL for the RSI: gains as a percentage of total price movement, or 100 if there are no losses."""
    return f"if({losses} > 0, 100D * ({gains} / ({gains} + {losses})), 100D)"


def rsi(length: int = RSI_LENGTH) -> Feature:
    """Define the relative strength index over the last ``length`` price changes."""
    name = f"rsi_{length}"

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rowsBetween(1 - length, 0)
        sums_df = df.withColumn("_move", price_move(window)).withColumns(
            {
                "_rises": expr("sum(greatest(_move, 0D))").over(trailing_window),
                "_falls": expr("sum(greatest(-_move, 0D))").over(trailing_window),
            }
        )
        return sums_df.withColumn(name, expr(rsi_sql("_rises", "_falls")))

    return Feature(
        name, RowWindow(length, ["current_price"], [name], compute), col(name)
    )


def has_full_rsi(length: int = RSI_LENGTH, name: str = "has_full_rsi") -> Feature:
    """Define a flag for rows with a complete RSI window, whose RSI older rows cannot change."""

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            name, lag("current_price", length).over(window).isNotNull()
        )

    return Feature(
        name, RowWindow(length, ["current_price"], [name], compute), col(name)
    )


def rate_change(
    rate_col: str = "fed_funds_rate",
    name: str = "macro_delta_rate",
    days: int = RATE_DAYS,
) -> Feature:
    """Define the change from the coin's latest non-null rate in an earlier second, at most ``days`` ago."""
    epoch_seconds = unix_seconds("ingested_at")
    rate = col(rate_col)
    prev_col = f"_{name}_last"
    observation = when(rate.isNotNull(), struct("ingested_at", rate.alias("rate")))
    is_recent = unix_seconds(f"{prev_col}.ingested_at") >= epoch_seconds - days * DAY
    return Feature(
        name,
        RunningAggregate({prev_col: observation}, skip_same_tick=True),
        when(is_recent, rate - col(f"{prev_col}.rate")),
    )


def coin_features() -> tuple[Feature, ...]:
    """Return the four gold features computed from a coin's own history."""
    return volume_spike(), price_velocity(), rsi(), rate_change()


def add_features(
    df: DataFrame,
    *features: Feature,
    timeline: Timeline = COINS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add one column per feature, omitting helper columns. ``drop_repeats`` also deduplicates the rows."""
    lookback_df = apply_lookbacks(
        df,
        timeline,
        *[feature.lookback for feature in features],
        drop_repeats=drop_repeats,
    )
    return lookback_df.select(
        *df.columns, *[feature.value.alias(feature.name) for feature in features]
    )


def build_snapshot_features(
    market_df: DataFrame, *features: Feature, timeline: Timeline = COINS
) -> DataFrame:
    """Clean bronze market rows into snapshots and add features. Exported history needs only one shuffle."""
    timeline = timeline.balanced_for(cleaning.typed_snapshots(market_df))
    if cleaning.load_order(market_df):
        return add_features(
            cleaning.clean_snapshots(market_df), *features, timeline=timeline
        )
    snapshots_df = cleaning.priced_snapshots(market_df).select(
        *cleaning.SNAPSHOT_COLUMNS
    )
    return add_features(snapshots_df, *features, timeline=timeline, drop_repeats=True)


def with_poll_totals(df: DataFrame, **measures: Column) -> DataFrame:
    """Add the per-poll sum of each measure as a column named after its keyword."""
    if has_block_column(df):
        poll_window = Window.partitionBy(*POLL_IN_BLOCK)
        return df.withColumns(
            {
                name: F.sum(measure).over(poll_window)
                for name, measure in measures.items()
            }
        )
    totals_df = df.groupBy("ingested_at").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    return attach(df, totals_df, ["ingested_at"])


def add_dominance(df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Add each row's percentage of its poll's total market cap, counting the row ``weight`` times in the total."""
    market_cap = col("market_cap")
    totals_df = with_poll_totals(df, _poll_cap=market_cap * weight)
    return totals_df.select(
        *df.columns,
        percent_of(market_cap, col("_poll_cap")).alias("mcap_dominance_pct"),
    )


def add_gold_features(
    silver_df: DataFrame,
    per_coin_timeline: Timeline = COINS,
    poll_timeline: Timeline = POLLS,
    wanted: Column | None = None,
) -> DataFrame:
    """Add all five features and repartition the result into blocks for writing.

    Rows of the same snapshot, one per candle, are ordered by ``open_time``. ``wanted`` filters the polls
    to return; the others are used only as lookback history.
    """
    per_coin_timeline, poll_timeline = run_concurrently(
        silver_df.sparkSession,
        *[
            partial(timeline.balanced_for, silver_df)
            for timeline in (per_coin_timeline, poll_timeline)
        ],
    )
    if "open_time" in silver_df.columns:
        per_coin_timeline = per_coin_timeline.then_by("open_time")
    features_df = add_features(silver_df, *coin_features(), timeline=per_coin_timeline)
    return add_dominance(
        repartition_into_blocks(
            features_df if wanted is None else features_df.filter(wanted), poll_timeline
        )
    )
