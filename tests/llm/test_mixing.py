"""Tests that source mixing meets each source's target, both overall and per shard."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlake.llm import mixing
from marketlake.llm.apportionment import water_filling_level, sainte_lague
from marketlake.llm.mixing import mix_sources, apply_mix_plan
from tests.llm import corpus
from tests.llm.corpus import WORD_PATTERN, count_rows_by, documents
from tests.support import collect_records, settings

WEIGHT_CAP_PAIRS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 60)), min_size=1, max_size=6
)


@given(WEIGHT_CAP_PAIRS, st.integers(0, 150))
def test_sainte_lague_matches_sequential_allocation(entries, total_seats):
    votes, caps = zip(*entries)
    seats = [0] * len(votes)
    for _ in range(total_seats):
        if eligible := [
            i for i in range(len(votes)) if votes[i] and seats[i] < caps[i]
        ]:
            seats[
                max(eligible, key=lambda i: Fraction(votes[i], 2 * seats[i] + 1))
            ] += 1
    assert sainte_lague(votes, total_seats, caps) == seats


def reference_allocation(amount, weights, caps):
    shares, uncapped = [0] * len(weights), {
        i for i, weight in enumerate(weights) if weight
    }
    while uncapped and (remaining := amount - sum(shares)):
        per_weight = Fraction(remaining) / sum(weights[i] for i in uncapped)
        for i in uncapped:
            shares[i] = min(shares[i] + per_weight * weights[i], caps[i])
        uncapped = {i for i in uncapped if shares[i] < caps[i]}
    return shares


@given(WEIGHT_CAP_PAIRS, st.integers(0, 150))
def test_water_filling_matches_reference_allocation(entries, amount):
    def totals_at_level(level):
        capped_total = sum(cap for weight, cap in entries if cap <= level * weight)
        return capped_total, sum(
            weight for weight, cap in entries if cap > level * weight
        )

    level = water_filling_level(Fraction(amount), totals_at_level)
    assert [
        min(level * weight, cap) for weight, cap in entries
    ] == reference_allocation(amount, *zip(*entries))


@pytest.fixture(scope="module")
def docs():
    """Return 50-word documents. Cycling the weights (5, 2, 1) over their sources in code point order gives 5, 2, 1, 5, 2."""
    rng = random.Random(0)
    counts = {"B": 2, "a": 60, "b": 30, "é": 30, None: 28}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        *[
            (doc_id, corpus.random_text(rng, 50), source)
            for doc_id, source in enumerate(sources)
        ]
    )


def test_shard_quotas_are_whole_blocks_close_to_target(docs):
    records = collect_records(mix_sources(docs, (5, 2, 1), shards=4, block_words=20))
    targets = {"B": 300, "a": 1440, "b": 720, "é": 3600, None: 1440}
    assert {record["source"]: record["target"] for record in records} == targets

    quotas = Counter()
    repeat_counts = defaultdict(set)
    for record in records:
        position_counts = Counter()
        for passage in record["passages"]:
            quotas[record["source"], passage["shard"]] += passage["length"]
            position_counts.update(
                range(passage["start"], passage["start"] + passage["length"])
            )
        assert position_counts.total() == record["taken"] and set(
            position_counts
        ) <= set(range(50))
        repeat_counts[record["source"]].update(
            position_counts[position] for position in range(50)
        )
    for source, target in targets.items():
        assert sum(quotas[source, shard] for shard in range(4)) == target
        assert all(quotas[source, shard] % 20 == 0 for shard in range(4))
        assert all(abs(quotas[source, shard] - target / 4) <= 20 for shard in range(4))
    assert repeat_counts == {
        "B": {3},
        "a": {0, 1},
        "b": {0, 1},
        "é": {2, 3},
        None: {1, 2},
    }


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def get_sample_counts(df, seed):
        return count_rows_by(mix_sources(df, (5, 2, 1), seed=seed), "doc_id", "taken")

    baseline = get_sample_counts(docs, 0)
    with settings({"spark.sql.shuffle.partitions": "9"}):
        assert (
            get_sample_counts(docs.repartition(3), 0)
            == baseline
            != get_sample_counts(docs, 1)
        )


def test_apply_mix_plan_outputs_exactly_the_sampled_words(docs):
    plan_df = mix_sources(docs, {"a": 1, "é": 2}, share=0.5)
    plan_by_doc = {record["doc_id"]: record for record in collect_records(plan_df)}
    word_counts, partial_counts = Counter(), Counter()
    for record in collect_records(apply_mix_plan(plan_df)):
        assert record["text"] in plan_by_doc[record["doc_id"]]["text"]
        word_counts[record["doc_id"]] += len(WORD_PATTERN.findall(record["text"]))
        partial_counts[record["source"]] += record["size"] < 50
    assert word_counts == Counter(
        {doc_id: record["taken"] for doc_id, record in plan_by_doc.items()}
    )
    assert (
        word_counts.total() == 3750
        and set(partial_counts) == {"a", "é"}
        and max(partial_counts.values()) <= 2
    )


def test_many_skewed_sources_mix_identically_with_and_without_broadcast(monkeypatch):
    rng = random.Random(0)
    names = [*(f"site {i:04}" for i in range(2400)), None]
    sources = [*names, *[names[7]] * 1200]
    rows = [
        (doc_id, "word " * rng.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    targets = dict(
        zip(
            names,
            reference_allocation(
                sizes.total(), weights, [3 * sizes[name] for name in names]
            ),
        )
    )

    records = collect_records(mix_sources(documents(*rows), (5, 2, 1)))
    sampled_words = Counter()
    for record in records:
        assert (
            record["target"] == float(targets[record["source"]])
            and record["taken"] <= 3 * record["size"]
        )
        sampled_words[record["source"]] += record["taken"]
    assert len(records) == len(rows) and all(
        abs(sampled_words[name] - targets[name]) <= 1 for name in names
    )
    assert abs(sampled_words.total() - sizes.total()) <= 1

    monkeypatch.setattr(mixing, "_MAX_BROADCAST_NUMBERS", 0)
    with settings(corpus.FORCE_SHUFFLE_CONF):
        assert count_rows_by(
            mix_sources(documents(*rows), (5, 2, 1)), "doc_id", "taken"
        ) == count_rows_by(records, "doc_id", "taken")


def test_weight_mapping_supports_null_source(docs):
    targets = dict(
        set(
            count_rows_by(
                mix_sources(docs, {None: 3, "b": 1, "absent": 9}, share=0.5),
                "source",
                "target",
            )
        )
    )
    assert targets == {"B": 0, "a": 0, "b": 937.5, "é": 0, None: 2812.5}


def test_source_smaller_than_a_block_is_sampled_up_to_its_cap():
    docs = documents((0, "word " * 5000, "large"), (1, "two words", "tiny"))
    assert (
        count_rows_by(mix_sources(docs, (1,), block_words=100), "source", "taken")[
            ("tiny", 6)
        ]
        == 1
    )


def test_handles_edge_case_rows_and_clashing_columns():
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "no id", "a"),
        *[(8, "said twice", "a")] * 2,
        (9, None, "wordless"),
    ]
    docs = corpus.with_clashing_columns(
        documents(*rows), "size", "target", "taken", "passages", "blocks"
    )
    records = collect_records(mix_sources(docs, (1,)))
    assert count_rows_by(records, "doc_id", "size") == Counter(
        (row[0], len(WORD_PATTERN.findall(row[1] or ""))) for row in rows
    )
    assert set(count_rows_by(records, "source", "source_size", "target")) == {
        ("a", 6, 6.0),
        (None, 6, 6.0),
        ("wordless", 0, 0.0),
    }
    assert all(record["taken"] == record["size"] for record in records)
    corpus.assert_clashing_columns_survive(records)


def test_empty_input_returns_no_rows():
    assert apply_mix_plan(mix_sources(documents(), (5, 2, 1))).count() == 0
