"""Block partitioning, which lets deduplication, per-poll aggregation and date-partitioned writes share one shuffle.

A *block* is a time range with about enough rows for one task, or a whole date for small inputs. A poll is
never split across blocks. The ``BLOCK`` column marks a DataFrame as block-partitioned, so downstream
operators and table writers can skip repartitioning. DataFrames without it need an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline_outer,
    lit,
    struct,
)

from marketlake.operators.relational import attach
from marketlake.operators.timeline import SLICE, Timeline
from marketlake.sources.table import BLOCK

POLLS = Timeline(keys=(), max_slice_rows=300_000)
# The key of a poll in block-partitioned data. Windows partitioned by these columns need no shuffle.
POLL_IN_BLOCK = ("ingestion_date", BLOCK, "ingested_at")

MAX_BROADCAST_ROWS_SETTING = "spark.marketlake.maxBroadcastRows"
_MAX_BROADCAST_ROWS = 500_000


def repartition_into_blocks(df: DataFrame, polls: Timeline = POLLS) -> DataFrame:
    """Repartition into blocks. Return the input unchanged if a single second has too many rows for one block."""
    polls = polls.balanced_for(df)
    if polls.cuts.has_pileup:
        return df
    if not polls.is_cut:
        return df.repartition("ingestion_date").withColumn(BLOCK, lit(0))
    return polls.gather(polls.with_slices(df)).select(
        *df.columns, col(SLICE).alias(BLOCK)
    )


def has_block_column(df: DataFrame) -> bool:
    return BLOCK in df.columns


def select_with_block(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, plus ``BLOCK`` if present."""
    return df.select(*columns, BLOCK) if has_block_column(df) else df.select(*columns)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a narrow lookup table has few enough rows to broadcast. Triggers a count."""
    return lookup.count() <= int(
        lookup.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS)
        )
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a narrow lookup table that is cheap to count, such as a materialized one.

    A small lookup is broadcast, which preserves block partitioning. A large one uses a shuffle join,
    which does not.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), "left")
    return attach(df.drop(BLOCK), lookup, join_keys)


def join_lookup_after_shuffle(
    final_shuffle: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    polls: Timeline,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a materialized lookup with a few rows per key, deferring the fan-out until after the final shuffle.

    ``final_shuffle`` must partition into the blocks of the balanced ``polls`` timeline. The lookup is aggregated into
    one array per key, and each block receives only the arrays it needs. This rescans the keys and timestamps of ``df``,
    or of ``key_source`` if that provides the same values more cheaply. Unlike a broadcast join, this keeps rows with
    the same key adjacent, which compresses far better. A small lookup is broadcast only if ``df`` isn't split into blocks.
    """
    is_sliced = polls.is_cut and not polls.cuts.has_pileup
    if not is_sliced and fits_broadcast(lookup):
        return final_shuffle(df).join(broadcast(lookup), list(join_keys), "left")
    values = struct(*[name for name in lookup.columns if name not in join_keys])
    grouped_lookup = lookup.groupBy(*join_keys).agg(
        collect_list(values).alias("_matches")
    )
    if not is_sliced:
        return _explode_matches(final_shuffle(attach(df, grouped_lookup, join_keys)))

    # With the date first, the join output is already ordered for a partitioned write, avoiding a sort after fan-out.
    block_keys = list(dict.fromkeys(["ingestion_date", BLOCK, *join_keys]))
    with_block_ids = polls.with_slices(
        df if key_source is None else key_source
    ).withColumnRenamed(SLICE, BLOCK)
    block_lookup = attach(
        with_block_ids.select(*block_keys).distinct(),
        grouped_lookup,
        join_keys,
        "inner",
    )
    partitioned_lookup = _explode_matches(
        block_lookup.repartitionById(polls.cuts.tasks, BLOCK)
    )
    return final_shuffle(df).join(partitioned_lookup.hint("merge"), block_keys, "left")


def _explode_matches(df: DataFrame) -> DataFrame:
    return df.select("*", inline_outer("_matches")).drop("_matches")
