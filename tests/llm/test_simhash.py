"""Tests SimHash fingerprints against a reference implementation, and BK-tree search against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from marketlake.llm import simhash
from marketlake.llm.bk_tree import build_trees, search_trees
from tests.llm import corpus
from tests.llm.corpus import (
    WORD_PATTERN,
    count_rows_by,
    documents,
    documents_from_texts,
)
from tests.support import create_df, collect_records, settings, collect_sorted_tuples


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint_by_loop(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


FINGERPRINTS = st.sets(
    st.integers(-(2**9), 2**9) | st.integers(-(2**63), 2**63 - 1),
    min_size=1,
    max_size=25,
).map(list)


@given(
    st.lists(st.tuples(FINGERPRINTS, FINGERPRINTS), min_size=1, max_size=3),
    st.integers(0, 6),
)
def test_tree_search_returns_exactly_the_members_within_radius(shards, radius):
    members, probes = (pa.array(side, pa.list_(pa.int64())) for side in zip(*shards))
    probe_values = probes.flatten().to_numpy()
    member_values = members.flatten().to_numpy()
    actual = Counter()
    for probe, node in search_trees(build_trees(members), probes, radius):
        actual.update(zip(probe_values[probe].tolist(), member_values[node].tolist()))
    pairs = (
        (probe, member)
        for shard_members, shard_probes in shards
        for probe in shard_probes
        for member in shard_members
    )
    assert actual == Counter(pair for pair in pairs if distance(*pair) <= radius)


@pytest.mark.parametrize(
    ("shard_size", "changed"),
    [
        (2048, {}),
        (8, {}),
        (8, {"_MAX_BROADCAST_NODES": 0}),
        (30, {"_CHANCE_MEMBERS": 0.001}),
    ],
    ids=["whole buckets", "broadcast shards", "shuffled shards", "finer buckets"],
)
def test_hamming_link_components_match_brute_force(monkeypatch, shard_size, changed):
    for name, value in changed.items():
        monkeypatch.setattr(simhash, name, value)
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(20)] + [
        rng.getrandbits(24) for _ in range(150)
    ]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    values = sorted(set(map(signed, values)))

    with settings(corpus.FORCE_SHUFFLE_CONF):
        links_df = simhash.hamming_links(
            create_df("fingerprint bigint", zip(values)), 4, shard_size
        )
        actual = corpus.connected_components(
            values, collect_sorted_tuples(links_df, "node", "other")
        )
    close_pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 4]
    assert actual == corpus.connected_components(values, close_pairs)


def test_fingerprints_and_components_match_reference():
    rng = random.Random(1)
    originals = [corpus.random_text(rng, 150) for _ in range(12)]
    edited = [
        text + " " + corpus.random_text(rng, num_words)
        for text in originals
        for num_words in (1, 3, 8)
    ]
    special_cases = [
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        "a b c d e",
        corpus.random_text(rng, 70_000),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *originals,
        *edited,
        *special_cases,
        *[originals[0]] * 30,
    ]

    fingerprints = list(map(fingerprint_by_loop, texts))
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = corpus.connected_components(range(len(texts)), close_pairs)
    actual = collect_sorted_tuples(
        simhash.simhash_components(documents_from_texts(texts)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], root) for doc_id, root in roots.items()
    ]
    assert len(set(roots.values())) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_component_with_duplicate_or_null_ids():
    rows = [*[(1, "twice")] * 2, (1, "same id"), (None, "same id"), (None, "nameless")]
    rows += [(3, None), (2, ""), (4, "TWICE")]
    docs = corpus.with_clashing_columns(documents(*rows), "fingerprint", "document")
    deduplicated = collect_records(simhash.drop_near_duplicates(docs))
    assert count_rows_by(deduplicated, "doc_id", "text") == Counter(
        [(1, "twice"), (1, "same id"), (None, "nameless"), (2, "")]
    )
    corpus.assert_clashing_columns_survive(deduplicated)
    components = count_rows_by(
        simhash.simhash_components(docs), "doc_id", "component_id"
    )
    assert components == Counter(
        [*[(1, 1)] * 3, (None, 1), (None, None), (3, 2), (2, 2), (4, 1)]
    )


def test_empty_input_returns_no_rows():
    assert simhash.simhash_components(documents()).count() == 0
