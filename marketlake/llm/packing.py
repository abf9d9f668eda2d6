"""Bin packing of documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split into multiple chunks. Packing is planned globally from the chunk
length histogram, which has one entry per length regardless of corpus size. Each chunk is then placed by its rank
among chunks of the same length, using a single shuffle that also avoids skew on the most common length.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from marketlake.llm.batches import Kernel, map_texts
from marketlake.llm.bin_plan import Placement, plan_bins
from marketlake.llm.frames import (
    unused_column_names,
    integer_divide,
    with_running_total,
)
from marketlake.llm.token_ids import ID_BYTES, TokenIds, as_bytes
from marketlake.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian 32-bit integers. ``tokenizer`` is any ``tokenizers`` tokenizer serialized as JSON.
    Null or empty text yields one chunk containing only ``eos_id``. Duplicate rows yield duplicate chunks.
    """
    chunk_bytes = capacity * ID_BYTES
    eos = as_bytes([eos_id])

    def split_into_chunks(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        ]

    def make_kernel() -> Kernel:
        encode = TokenIds(tokenizer)
        return lambda texts: (split_into_chunks(ids + eos) for ids in encode(texts))

    chunks = docs.select(
        "doc_id", map_texts(make_kernel, "array<binary>").alias("pieces")
    )
    chunks = chunks.select("doc_id", posexplode("pieces").alias("piece", "ids"))
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_BYTES).cast("long")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``. The
    input is materialized, so drop unneeded columns first. The seed determines the placement of equal-length
    chunks. Duplicate rows are placed separately, and empty input returns no rows.
    """
    rank_col, plan_col = unused_column_names(chunks, "rank", "plan")
    order_hash = xxhash64(lit(seed), "doc_id", "piece")
    length = col("length")
    ranked, totals = with_running_total(
        materialize(chunks), length, order_hash, lit(1), rank_col
    )
    histogram = dict(totals.limit(capacity + 1).collect())
    if not all(size is not None and 1 <= size <= capacity for size in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")

    placements = chunks.sparkSession.createDataFrame(
        _with_ranks(plan_bins(histogram, capacity))
    )
    plan = col(plan_col)
    slot_index = col(rank_col) - plan["first_rank"]
    join_condition = (
        (length == plan["length"])
        & (slot_index >= 0)
        & (slot_index < plan["bins"] * plan["per_bin"])
    )
    # Safe to broadcast: there are only a few placements per length, so the capacity alone bounds their count.
    placed = ranked.join(
        broadcast(placements.select(struct("*").alias(plan_col))), join_condition
    )
    output_cols = {
        "sequence_id": plan["first_bin"] + integer_divide(slot_index, plan["per_bin"]),
        "offset": plan["offset"] + slot_index % plan["per_bin"] * length,
    }
    return placed.withColumns(output_cols).drop(rank_col, plan_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    output_cols = {
        "ids": ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    return sequences.withColumns(output_cols).drop("pieces")


def _with_ranks(placements: list[Placement]) -> pa.Table:
    """Convert placements to a table, adding ``first_rank``: each one's starting rank among chunks of its length."""
    next_rank, rows = Counter(), []
    for placement in placements:
        rows.append({**placement._asdict(), "first_rank": next_rank[placement.length]})
        next_rank[placement.length] += placement.bins * placement.per_bin
    return pa.Table.from_pylist(
        rows,
        pa.schema((name, pa.int64()) for name in (*Placement._fields, "first_rank")),
    )
