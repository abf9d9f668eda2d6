"""Skew-tolerant deduplication, joins and ranking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from marketlake.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a rank column if ``rank_as`` is set.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``n`` rows per
    key, regardless of how many it reads.
    """
    rank_col = rank_as or "_rank"
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    top_df = ranked_df.filter(col(rank_col) <= n)
    return top_df if rank_as else top_df.drop(rank_col)


def attach(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-key values, typically an aggregate, to a large table whose join keys may be skewed.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits the skewed
    partitions, but it only splits a join when both sides come directly from a shuffle. Adding a hash
    of the keys to the join condition prevents Spark from reusing the aggregate's partitioning.
    """
    hashed_dfs = [
        side_df.withColumn("_key_hash", F.hash(*join_keys))
        for side_df in (df, lookup_df)
    ]
    return (
        hashed_dfs[0]
        .join(hashed_dfs[1], [*join_keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number for a total order, without moving all rows to a single partition.

    Each range partition is sorted and numbered independently, then offset by the row counts of the
    preceding partitions. Only one offset per shuffle partition is broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        numbered_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    cumulative_count = 0
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = cumulative_count + 1 - min_row_id
        cumulative_count += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return numbered_df.withColumn(rank_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )
