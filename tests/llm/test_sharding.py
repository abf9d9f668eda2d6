"""Tests that histogram sort produces ordered, balanced shards with contiguous slot numbers."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from marketlake.llm.sharding import shard_by_bytes, write_shards
from marketlake.llm.splitters import even_split_targets, find_splitters, position
from marketlake.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import count_rows_by, documents, documents_from_texts
from tests.support import create_df, collect_records


def collect_in_shard_order(sharded_df):
    records = sorted(
        collect_records(sharded_df),
        key=lambda record: (record["shard"], record["slot"]),
    )
    counts = Counter(record["shard"] for record in records)
    assert [record["slot"] for record in records] == [
        slot for count in counts.values() for slot in range(count)
    ]
    return records


def test_splitters_on_skewed_keys_are_optimal_with_exact_totals():
    rng = random.Random(0)
    keys = [
        -(2**63),
        2**63 - 1,
        *(2**power for power in range(62)),
        *range(100),
        *[7] * 100,
    ]
    rows = sorted(
        (key, tiebreaker, rng.randint(1, 50)) for tiebreaker, key in enumerate(keys)
    )
    weighted_df = materialize(create_df("key bigint, tie bigint, weight bigint", rows))
    prefix_sums = [0, *accumulate(row[2] for row in rows)]
    targets = even_split_targets(prefix_sums[-1], 9, tolerance=0)

    splitters = find_splitters(
        weighted_df.withColumn("position", position(col("key"), col("tie"))), targets
    )
    for target, splitter in zip(targets, splitters, strict=True):
        assert splitter.rows_below == sum(row[:2] < splitter.position for row in rows)
        assert splitter.weight_below == prefix_sums[splitter.rows_below]
        assert abs(splitter.weight_below - target.weight) == min(
            abs(total - target.weight) for total in prefix_sums
        )


def test_shards_are_balanced_and_only_oversized_groups_are_split():
    rng = random.Random(1)
    texts = (
        [corpus.random_text(rng, rng.randint(1, 20)) for _ in range(600)] * 2
        + ["copied " * 10] * 600
        + ["y" * 400]
    )
    records = collect_in_shard_order(shard_by_bytes(documents_from_texts(texts), 6))

    sizes = Counter()
    shards_by_text = defaultdict(set)
    for record in records:
        assert record["size"] == len(record["text"].encode()) + 8
        sizes[record["shard"]] += record["size"]
        shards_by_text[record["text"]].add(record["shard"])
    assert len(records) == len(texts)
    assert all(abs(sizes[shard] - sizes.total() / 6) <= 408 for shard in range(6))
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "copied " * 10
    ]


def test_sort_key_orders_rows_globally_with_one_exchange(spark, tmp_path, capsys):
    sharded_df = shard_by_bytes(
        documents_from_texts(["same size"] * 120), 4, key=-col("doc_id")
    )
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    records = collect_in_shard_order(spark.read.parquet(str(tmp_path / "shards")))
    assert [(record["doc_id"], record["shard"]) for record in records] == [
        (119 - n, n // 30) for n in range(120)
    ]


@pytest.mark.parametrize("shards", [1, 24])
def test_handles_edge_case_rows_and_clashing_columns(shards):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, None),
        (None, "nameless"),
        (4, "one"),
        (4, "other"),
    ]
    records = collect_in_shard_order(
        shard_by_bytes(
            corpus.with_clashing_columns(documents(*rows), "size", "shard", "slot"),
            shards,
        )
    )
    assert count_rows_by(records, "doc_id", "text") == Counter(rows)
    assert all(
        0 <= record["shard"] < shards and (record["text"] or record["size"] == 8)
        for record in records
    )
    corpus.assert_clashing_columns_survive(records)


def test_empty_input_returns_no_rows():
    assert shard_by_bytes(documents(), 24).count() == 0
