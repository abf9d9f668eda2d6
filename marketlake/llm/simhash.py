"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. To avoid probing every tree, the 64 bits are split into blocks:
two fingerprints within Hamming distance r differ in at most r blocks, so they share the bucket for at least one
combination of blocks. Each bucket is indexed in a BK-tree and probed with its own members. Oversized buckets are
split into shards of bounded size, whose trees are broadcast for cross-shard probing. No matches are missed.

Tasks return a spanning forest of the edges they find rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from marketlake.llm.batches import map_texts
from marketlake.llm.bk_tree import NODE_SCHEMA, build_trees, search_trees
from marketlake.llm.forest import UnionFind
from marketlake.llm.frames import document_key, unused_column_names
from marketlake.operators.components import connected_components, with_root
from marketlake.operators.relational import attach
from marketlake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 60_000
_SHARD_SIZE = 2048
# Target maximum bucket size from random collisions. Smaller buckets require more block combinations.
_CHANCE_MEMBERS = 256
# Broadcast trees up to this total node count (13 bytes per node). Above it, use a shuffle join.
_MAX_BROADCAST_NODES = 1_000_000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the XXH64 of more
    than half of the shingles, including repeats. Text shorter than ``shingle_words`` forms a single shingle, and
    text with no words hashes to 0.
    """

    def kernel(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_texts(lambda: kernel, "long")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_size: int = _SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's smallest id) for each row.

    Documents match if their fingerprints differ in at most ``max_distance`` bits. Null, empty and whitespace-only
    texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. ``component_id`` is null only
    if every id in the component is null.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, shard_size)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.document.doc_id").alias("component_id")
    )
    lookup = attach(clusters, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return attach(fingerprints, lookup, ["fingerprint"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`simhash_components` component, preserving all columns."""
    (key_col,) = unused_column_names(docs, "key")
    clusters = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance, _SHARD_SIZE
    )
    # A string join key, unlike a struct, lets the join and dropDuplicates share one shuffle.
    canonical_keys = clusters.groupBy("root").agg(
        F.min("first")["document"].cast("string").alias(key_col)
    )
    canonical_docs = docs.withColumn(key_col, document_key().cast("string")).join(
        canonical_keys, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def hamming_links(
    fingerprints: DataFrame, radius: int, shard_size: int = _SHARD_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges that give the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and distinct.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    masks = _bucket_masks(fingerprints.count(), radius)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    oversized_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > shard_size)
    )

    num_shards = coalesce(ceil(col("count") / shard_size), lit(1))
    members = members.join(oversized_buckets, "bucket", "left").withColumn(
        "shards", num_shards
    )
    members = members.withColumn("shard", pmod(xxhash64("fingerprint"), "shards"))
    shards = members.groupBy("bucket", "shards", "shard").agg(
        collect_list("fingerprint").alias("members")
    )
    shards = shards.filter((size("members") > 1) | (col("shards") > 1))
    build_tree_udf = arrow_udf(
        lambda batch: build_trees(batch), f"array<{NODE_SCHEMA}>"
    )
    trees = materialize(
        shards.select(
            "bucket", "shards", "shard", build_tree_udf("members").alias("tree")
        )
    )

    searches = trees.select("tree", col("tree.fingerprint").alias("probes"))
    if num_nodes := oversized_buckets.agg(F.sum("count")).first()[0]:
        searches = searches.unionByName(
            _cross_shard_probes(trees.filter(col("shards") > 1), num_nodes)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(batch["tree"], batch["probes"], radius) for batch in batches
        )

    return searches.mapInArrow(search_partition, "node long, other long")


def _cross_shard_probes(trees: DataFrame, num_nodes: int) -> DataFrame:
    """Pair each shard's members (``probes``) with the ``tree`` of every lower-numbered shard in the same bucket."""
    probes = trees.filter(col("shard") > 0).select(
        "bucket",
        col("shard").alias("home"),
        col("tree.fingerprint").alias("probes"),
        explode(sequence(lit(0), col("shard") - 1)).alias("shard"),
    )
    targets = trees.select("bucket", "shard", "tree")
    shuffle_keys = ["bucket", "shard", "home"]
    if num_nodes <= _MAX_BROADCAST_NODES:
        return (
            probes.repartition(*shuffle_keys)
            .join(broadcast(targets), ["bucket", "shard"])
            .select("tree", "probes")
        )
    return (
        probes.join(targets, ["bucket", "shard"])
        .repartition(*shuffle_keys)
        .select("tree", "probes")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(signed: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its component's ``root`` fingerprint."""
    sort_key = struct(col("document.doc_id").isNull().alias("is_nameless"), "document")
    distinct_fingerprints = materialize(
        signed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        hamming_links(distinct_fingerprints, radius, shard_size)
    )
    return with_root(
        distinct_fingerprints.withColumn("node", col("fingerprint")), components
    ).drop("node")


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one."""
    key_blocks = 1
    while key_blocks < radius and count > _CHANCE_MEMBERS * 2 ** (
        64 * key_blocks / (key_blocks + radius)
    ):
        key_blocks += 1
    bounds = [
        1 << 64 * i // (key_blocks + radius) for i in range(key_blocks + radius + 1)
    ]
    block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    return [
        (sum(masks) + 2**63) % 2**64 - 2**63
        for masks in combinations(block_masks, key_blocks)
    ]


def _spanning_links(
    trees: pa.ListArray, probes: pa.ListArray, radius: int
) -> pa.RecordBatch:
    probe_hashes = probes.flatten().to_numpy()
    tree_hashes = trees.flatten().field("fingerprint").to_numpy()
    unique_hashes, inverse = np.unique(
        np.concatenate([probe_hashes, tree_hashes]), return_inverse=True
    )
    union_find = UnionFind(len(unique_hashes))
    for probe_idx, node_idx in search_trees(trees, probes, radius):
        union_find.link(inverse[probe_idx], inverse[len(probe_hashes) + node_idx])
    roots = unique_hashes[union_find.roots(np.arange(len(unique_hashes)))]
    return pa.record_batch(
        {
            "node": unique_hashes[roots != unique_hashes],
            "other": roots[roots != unique_hashes],
        }
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
