"""Partition documents into shards of nearly equal byte size using histogram sort.

Splitters are refined on a narrow table of keys and sizes, so the full documents are shuffled only once.
Each shard is sorted in several runs whose row counts are known from the splitter search. This spreads the work
across all shuffle partitions regardless of the shard count.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, row_number, xxhash64

from marketlake.llm.frames import collection_literal, unused_column_names
from marketlake.llm.splitters import (
    even_split_targets,
    find_splitters,
    position,
    run_number,
)
from marketlake.session import get_shuffle_partitions
from marketlake.sources.scratch import materialize

# Per-record overhead in addition to the text: the 64-bit id.
_RECORD_BYTES = 8
_RUNS_PER_PARTITION = 4
_RUN_TOLERANCE = 0.5
# Limits the number of candidate splitters per pass. At 100 TB, each run is about 1.5 GB.
_MAX_RUNS = 65_536


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), ``shard`` (zero-based) and ``slot`` (zero-based index within the shard).

    Documents are sorted by the integer ``key``, then by id. The default key is a seeded hash of the text, which
    randomizes the order and keeps identical texts adjacent. Each boundary deviates from its target by at most
    ``tolerance`` times the shard size, or half the largest document. Equal keys are split only to meet that bound.

    All rows are preserved. Null text has size 8, and null keys and ids sort first. Rows with the same key and id
    share a shard but get distinct slots. If there are fewer documents than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_col, run_col = unused_column_names(docs, "place", "run")
    key = xxhash64(lit(seed), "text") if key is None else key
    size = coalesce(octet_length("text"), lit(0)).cast("long") + _RECORD_BYTES
    docs = docs.withColumns({sort_col: position(key, col("doc_id")), "size": size})

    weights = materialize(
        docs.select(col(sort_col).alias("position"), col("size").alias("weight"))
    )
    total_bytes, max_doc_bytes = (
        value or 0 for value in weights.agg(F.sum("weight"), F.max("weight")).first()
    )
    shard_targets = even_split_targets(
        total_bytes, num_shards, tolerance, tie_slack=max_doc_bytes / 2
    )
    num_runs = min(
        _RUNS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), _MAX_RUNS
    )
    splitters = find_splitters(
        weights,
        shard_targets + even_split_targets(total_bytes, num_runs, _RUN_TOLERANCE),
    )

    run_starts = sorted(set(splitters))
    shard_offsets = [
        0,
        *(splitter.rows_below for splitter in splitters[: num_shards - 1]),
    ]
    run_layout = []
    for run_offset in [0, *(splitter.rows_below for splitter in run_starts)]:
        shard = bisect_right(shard_offsets, run_offset) - 1
        run_layout.append(
            {"shard": shard, "first_slot": run_offset - shard_offsets[shard]}
        )

    run = collection_literal(run_layout, "array<struct<shard:int,first_slot:long>>")[
        col(run_col)
    ]
    row_num = row_number().over(Window.partitionBy(run_col).orderBy(sort_col, "size"))
    docs = docs.withColumn(
        run_col,
        run_number(col(sort_col), [splitter.position for splitter in run_starts]),
    )
    return docs.withColumns(
        {"shard": run["shard"], "slot": run["first_slot"] + row_num - 1}
    ).drop(sort_col, run_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`shard_by_bytes` to one new Parquet directory per shard, without another shuffle."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
