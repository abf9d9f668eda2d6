"""Column expressions and joins shared by the operators. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_count,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.session import get_shuffle_partitions
from marketlake.sources.scratch import materialize

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that don't collide with any column in ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def document_key() -> Column:
    """Build a join key that distinguishes documents even with duplicate or null ids. Duplicate rows share a key."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("digest"))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient. Unlike ``/``, this is exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dictionary of any size as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used in a higher-order array function."""
    return transform(array(value), lambda x: func(x))[0]


def count_up_to(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements ``<= value`` by binary search in an ascending array of at most ``max_length`` elements."""
    strides = lit([1 << bit for bit in range(max_length.bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def with_running_total(
    df: DataFrame, group_key: Column, order_hash: Column, size: Column, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``output_col``, the exclusive prefix sum of ``size`` per group. Also return each ``group`` and its ``total``.

    ``order_hash`` must be a 64-bit hash. Its leading bits split each group into buckets that are summed and sorted
    independently, so no task processes a whole group. The result doesn't depend on the number of buckets.
    """
    bucket, sort_key, amount, offset = unused_column_names(
        df.withColumn(output_col, size), "stretch", "rank", "amount", "before"
    )
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucket_id = shiftright(sort_key, 64 - bucket_bits)
    # Use a string key rather than a struct so that the join and the window below share one shuffle.
    df = df.withColumns({sort_key: order_hash, amount: size}).withColumn(
        bucket, concat_ws(" ", bucket_id, group_key)
    )

    subtotals = df.groupBy(
        bucket, group_key.alias("group"), bucket_id.alias("number")
    ).agg(F.sum(amount).alias("total"))
    subtotals = materialize(subtotals)
    group_window = Window.partitionBy("group").orderBy("number")
    bucket_offsets = subtotals.select(
        bucket, (F.sum("total").over(group_window) - col("total")).alias(offset)
    )
    bucket_window = (
        Window.partitionBy(bucket)
        .orderBy(sort_key, amount)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col(offset) + F.sum(amount).over(bucket_window) - col(amount)
    return (
        df.join(bucket_offsets, bucket)
        .withColumn(output_col, running_total)
        .drop(bucket, sort_key, amount, offset),
        subtotals.groupBy("group").agg(F.sum("total").alias("total")),
    )
