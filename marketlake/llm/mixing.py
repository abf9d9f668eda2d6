"""Weighted source mixing using Sainte-Lague apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the resulting stream is
split into blocks with a fixed word count. Blocks are allocated to sources by highest quotient, cumulatively across
shards, so each shard gets integer quotas close to the weights and rounding errors don't accumulate. Seeded sampling
then selects each source's blocks and assigns them to shards by quota. The selected blocks are contiguous, so no
word repeats until all other words in its source are used, and at most two documents per source are truncated.

This scales to one source per site in a web crawl. Targets are computed from global aggregates, and blocks are then
apportioned on the executors in batches of a thousand sources (``district``), each with a block budget equal to the
sum of its targets. Large sources are distributed across all tasks. Documents are shuffled once, or twice if the
sampling plans are too large to broadcast.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.apportionment import water_filling_level, sainte_lague
from marketlake.llm.frames import (
    WHITESPACE,
    WORD,
    collection_literal,
    count_up_to,
    unused_column_names,
    integer_divide,
    with_running_total,
    word_count,
)
from marketlake.operators.relational import attach, with_global_rank
from marketlake.sources.scratch import materialize

# A mapping from source name to weight, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_DISTRICT_SOURCES = 1000
# Broadcast sampling plans up to about 16 MB. Each holds one number per shard plus about 24 numbers of overhead.
_MAX_BROADCAST_NUMBERS = 2_000_000
_RECIPE_OVERHEAD = 24
_BLOCK_WORDS = 2048
_MIN_BLOCKS_PER_SOURCE = 4096
_RECIPE = pa.schema(
    [
        ("source", pa.string()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        # The sample is ``blocks`` contiguous blocks. Block n is permuted to (n * stride + shift) mod blocks.
        ("first_block", pa.int64()),
        ("blocks", pa.int64()),
        ("stride", pa.int64()),
        ("shift", pa.int64()),
        # Cumulative sum of the source's per-shard block quotas.
        ("quota_ends", pa.list_(pa.int64())),
    ]
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 24,
    block_words: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``share`` times the corpus word count, using each word at most ``max_epochs`` times.

    Adds the word counts ``size`` and ``source_size``, the source's ``target``, ``taken`` (words sampled from the
    document, including repeats) and ``passages`` (the sampled word spans, each with ``epoch``, ``shard``, ``start``
    and ``length``). Each source ends up within about one block of its target. ``block_words`` defaults to 2048, or
    less if the average source would have fewer than 4096 blocks. The result is deterministic for a given input
    and seed, regardless of partitioning.

    All rows are returned, and duplicate rows are treated as separate documents. Null and blank texts have size 0
    and no passages. Null is treated as a regular source. Sources missing from a weight mapping get zero weight.
    """
    if share < 0:
        raise ValueError("the share can't be negative")
    start_col, key_col, plan_col = unused_column_names(
        docs, "start", "source", "recipe"
    )
    source_name = col("source").cast("string")
    docs = docs.withColumn("size", word_count(col("text")))
    docs, totals = with_running_total(
        docs, source_name, xxhash64(lit(seed), "doc_id", "text"), col("size"), start_col
    )
    sources, tier_weights = _weighted_sources(totals, weights)
    n_sources, n_words = sources.agg(
        count("*"), zeroifnull(F.sum("source_size"))
    ).first()
    tier_targets = _tier_targets(
        sources, tier_weights, Fraction(share) * n_words, max_epochs
    )
    block_words = block_words or min(
        max(n_words // (max(n_sources, 1) * _MIN_BLOCKS_PER_SOURCE), 1), _BLOCK_WORDS
    )

    def plan_batch(batch: pa.Table) -> pa.Table:
        return _build_sampling_plans(
            batch, tier_targets, max_epochs, shards, block_words, seed
        )

    batches = sources.withColumn(
        "district", integer_divide(col("rank") - 1, _DISTRICT_SOURCES)
    ).groupBy("district")
    plans = materialize(batches.applyInArrow(plan_batch, from_arrow_schema(_RECIPE)))
    plans = plans.select(struct("source").alias(key_col), struct("*").alias(plan_col))
    docs = docs.withColumn(key_col, struct(source_name.alias("source")))
    can_broadcast = n_sources * (shards + _RECIPE_OVERHEAD) <= _MAX_BROADCAST_NUMBERS
    docs = (
        docs.join(broadcast(plans), key_col)
        if can_broadcast
        else attach(docs, plans, [key_col], "inner")
    )

    plan = col(plan_col)
    passages = _sampled_spans(
        plan, col(start_col), col("size"), max_epochs, shards, block_words
    )
    n_sampled_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, passage: acc + passage["length"]
    )
    docs = docs.withColumns(
        {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "passages": passages,
        }
    )
    return docs.withColumn("taken", n_sampled_words).drop(start_col, key_col, plan_col)


def apply_mix_plan(mix_plan: DataFrame) -> DataFrame:
    """Apply a plan from :func:`mix_sources`, returning one row per document and ``epoch`` in which it is sampled.

    ``text`` contains only the sampled words, and ``size`` is their count.
    """
    doc_epochs = mix_plan.drop("taken").withColumn(
        "epoch", explode(array_distinct("passages.epoch"))
    )
    epoch_passages = F.filter(
        "passages", lambda passage: passage["epoch"] == col("epoch")
    )
    first = element_at(epoch_passages, 1)
    last = element_at(epoch_passages, -1)
    length = last["start"] + last["length"] - first["start"]
    words = regexp_extract_all("text", lit(f"{WORD}{WHITESPACE}*"), 0)
    excerpt = array_join(
        F.slice(words, (first["start"] + 1).cast("int"), length.cast("int")), ""
    )
    text = when(length == col("size"), col("text")).otherwise(excerpt)
    return doc_epochs.withColumns({"text": text, "size": length}).drop("passages")


def _weighted_sources(
    totals: DataFrame, weights: Weights
) -> tuple[DataFrame, list[Fraction]]:
    """Return each ``source`` with its ``source_size``, 1-based ``rank`` and ``tier``, plus the weight of each tier."""
    weight_values = list(
        map(Fraction, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not weight_values or min(weight_values) < 0:
        raise ValueError("there must be weights, and none can be negative")
    tier_by_weight = {
        weight: tier
        for tier, weight in enumerate(sorted({Fraction(0), *weight_values}))
    }
    tiers = [tier_by_weight[weight] for weight in weight_values]

    sources = with_global_rank(
        totals.toDF("source", "source_size"), [asc_nulls_last("source")], "rank"
    )
    if isinstance(weights, Mapping):
        tier_lookup = totals.sparkSession.createDataFrame(
            list(zip(weights, tiers)), "name string, tier int"
        )
        sources = sources.join(
            tier_lookup, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")
        tier = zeroifnull("tier")
    else:
        tier = collection_literal(tiers, "array<int>")[(col("rank") - 1) % len(tiers)]
    return sources.withColumn("tier", tier), list(tier_by_weight)


def _tier_targets(
    sources: DataFrame, weights: Sequence[Fraction], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Compute each tier's uncapped per-source word target by water-filling. Each pass collects one row per tier."""

    def evaluate_level(level: Fraction) -> tuple[int, Fraction]:
        targets = collection_literal(
            [min(math.floor(level * weight), 2**63 - 1) for weight in weights],
            "array<long>",
        )
        limit = col("source_size") * max_epochs
        is_capped = limit <= targets[col("tier")]
        stats = (
            sources.groupBy("tier")
            .agg(F.sum(when(is_capped, limit)), count_if(~is_capped))
            .collect()
        )
        return sum(capped_words or 0 for _, capped_words, _ in stats), sum(
            weights[tier] * n_uncapped for tier, _, n_uncapped in stats
        )

    level = water_filling_level(budget, evaluate_level)
    return [level * weight for weight in weights]


def _build_sampling_plans(
    batch: pa.Table,
    tier_targets: Sequence[Fraction],
    max_epochs: int,
    shards: int,
    block_words: int,
    seed: int,
) -> pa.Table:
    """Build a sampling plan for each source: its target, per-shard block quotas and seeded block selection."""
    names, sizes, tiers = (
        batch.sort_by("rank")
        .select(["source", "source_size", "tier"])
        .to_pydict()
        .values()
    )
    limits = [max_epochs * size for size in sizes]
    targets = [
        min(tier_targets[tier], Fraction(limit)) for tier, limit in zip(tiers, limits)
    ]

    # A source at its epoch limit is weighted by its full block count, including the final partial block.
    caps = [-(-limit // block_words) for limit in limits]
    block_targets = [
        Fraction(cap) if target == limit else target / block_words
        for target, limit, cap in zip(targets, limits, caps)
    ]
    total_blocks = round(sum(block_targets))
    allocations = [
        sainte_lague(block_targets, total_blocks * (shard + 1) // shards, caps)
        for shard in range(shards)
    ]

    plans = []
    for name, size, target, limit, quota_ends in zip(
        names, sizes, targets, limits, zip(*allocations)
    ):
        rng = random.Random(repr((seed, name)))
        n_blocks = quota_ends[-1]
        first_block = rng.randint(0, max(limit // block_words - n_blocks, 0))
        stride = rng.randrange(1, 1 << 20)
        while n_blocks and math.gcd(stride, n_blocks) > 1:
            stride += 1
        values = (
            name,
            size,
            float(target),
            first_block,
            n_blocks,
            stride,
            rng.randint(0, n_blocks),
            quota_ends,
        )
        plans.append(dict(zip(_RECIPE.names, values)))
    return pa.Table.from_pylist(plans, _RECIPE)


def _sampled_spans(
    plan: Column,
    start: Column,
    size: Column,
    max_epochs: int,
    shards: int,
    block_words: int,
) -> Column:
    """Return the spans where a document at word offset ``start`` in its source overlaps the sampled blocks."""

    def build_epoch_spans(epoch: Column) -> Column:
        offset = start + epoch * plan["source_size"]
        first = greatest(integer_divide(offset, block_words), plan["first_block"])
        last = least(
            integer_divide(offset + size - 1, block_words),
            plan["first_block"] + plan["blocks"] - 1,
        )

        def build_block_span(block: Column) -> Column:
            permuted_index = (
                (block - plan["first_block"]) * plan["stride"] + plan["shift"]
            ) % plan["blocks"]
            low = greatest(offset, block * block_words)
            high = least(offset + size, (block + 1) * block_words)
            shard = count_up_to(plan["quota_ends"], permuted_index, shards)
            fields = {
                "epoch": epoch,
                "shard": shard,
                "start": low - offset,
                "length": high - low,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return when(
            (size > 0) & (first <= last),
            transform(sequence(first, last), build_block_span),
        )

    return flatten(
        array_compact(
            transform(sequence(lit(0), lit(max_epochs - 1)), build_epoch_spans)
        )
    )
