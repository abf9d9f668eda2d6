"""Tests that packing keeps every token and respects sequence capacity, and that dominance reduction preserves optimality."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm.bin_plan import plan_bins, reduce_by_dominance
from marketlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from marketlake.llm.token_ids import TokenIds
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import create_df, collect_records, settings

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0'.1ΣİJ̌́é🙂",
    "The",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def optimal_bin_count(lengths, capacity):
    @cache
    def search(num_placed, loads):
        if num_placed == len(lengths):
            return len(loads)
        length = lengths[num_placed]
        choices = [
            (*loads[:n], load + length, *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            search(num_placed + 1, tuple(sorted(choice)))
            for choice in choices
            if max(choice) <= capacity
        )

    return search(0, ())


def run_reduction(lengths, capacity):
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    fixed_bins = [
        items
        for items, num_bins in reduce_by_dominance(counts)
        for _ in range(num_bins)
    ]
    return fixed_bins, np.repeat(np.arange(capacity + 1), counts)[::-1].tolist()


def assert_contiguous(spans, capacity):
    """Assert that the (offset, length) spans are contiguous from offset 0 and fit within the capacity."""
    end = 0
    for offset, length in sorted(spans):
        assert offset == end
        end += length
    assert end <= capacity


@given(st.lists(st.integers(3, 17) | st.integers(1, 30), max_size=10))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = run_reduction(lengths, 30)
    assert len(fixed_bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(
        sorted(lengths, reverse=True), 30
    )


def test_reduction_fixes_bins_of_one_two_and_three_items():
    assert run_reduction([99, 60, 40, 50, 26, 24], 100) == (
        [(99,), (60, 40), (50, 26, 24)],
        [],
    )


@given(st.lists(st.integers(1, 12) | st.integers(1, 40), max_size=80))
def test_histogram_plan_matches_sequential_best_fit(lengths):
    fixed_bins, remaining = run_reduction(lengths, 40)
    loads = []
    for length in remaining:
        best_load = max((load for load in loads if load + length <= 40), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)

    bins = defaultdict(list)
    for length, first_bin, count, per_bin, offset in plan_bins(Counter(lengths), 40):
        for bin_id in range(first_bin, first_bin + count):
            bins[bin_id] += [
                (offset + slot * length, length) for slot in range(per_bin)
            ]
    for spans in bins.values():
        assert_contiguous(spans, 40)
    assert sorted(length for spans in bins.values() for _, length in spans) == sorted(
        lengths
    )
    assert sorted(
        sum(length for _, length in spans) for spans in bins.values()
    ) == sorted([*map(sum, fixed_bins), *loads])


def test_plan_stays_compact_for_a_trillion_chunks():
    histogram = {length: 10**12 // (length + 50) ** 2 * 50 for length in range(1, 2049)}
    placements = plan_bins(histogram, 2048)
    num_bins = max(placement.first_bin + placement.bins for placement in placements)
    assert len(placements) < 100_000
    assert (
        num_bins
        <= 1.001 * sum(length * count for length, count in histogram.items()) / 2048
    )


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
def test_token_ids_match_full_text_encoding(request, name):
    rng = random.Random(0)
    tokenizer_json = request.getfixturevalue(name)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = TokenIds(tokenizer_json)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)]
    for batch in (pa.array(texts).slice(1000), pa.array(texts), pa.array([""])):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch.to_pylist()
        ]
        assert list(map(ids_of, encode(batch))) == expected


def test_documents_round_trip_through_packed_sequences(word_bpe):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(word_bpe)
    texts = [*corpus.EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *["copy"] * 100]
    texts += [corpus.random_text(rng, rng.randint(1, 40)) for _ in range(200)]
    docs = corpus.with_clashing_columns(
        documents(*enumerate(texts)), "ids", "piece", "pieces", "length"
    )
    with settings(corpus.FORCE_SHUFFLE_CONF):
        packed_df = pack(tokenize_and_chunk(docs, word_bpe, 64), 64)
        sequences = {
            record["sequence_id"]: ids_of(record["ids"])
            for record in collect_records(assemble_sequences(packed_df))
        }
        chunks = collect_records(packed_df.orderBy("doc_id", "piece"))

    reconstructed = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk["start"] == 64 * chunk["piece"] == len(reconstructed[chunk["doc_id"]])
        )
        reconstructed[chunk["doc_id"]] += sequences[chunk["sequence_id"]][
            chunk["offset"] :
        ][: chunk["length"]]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(reconstructed.values()) == expected
    assert max(map(len, sequences.values())) == 64
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, expected))
        > 0.99 * 64 * len(sequences)
    )


def test_packs_every_chunk_with_duplicate_or_null_ids():
    chunks_df = create_df(PIECES_SCHEMA, [*[(1, 0, 5)] * 3, *[(None, None, 3)] * 3])
    records = collect_records(
        pack(
            corpus.with_clashing_columns(chunks_df, "offset", "sequence_id", "bins"), 8
        )
    )
    assert sorted(corpus.count_rows_by(records, "sequence_id", "offset")) == [
        (seq_id, offset) for seq_id in range(3) for offset in (0, 5)
    ]
    corpus.assert_clashing_columns_survive(records)


def test_rejects_chunk_longer_than_sequence_length():
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(create_df(PIECES_SCHEMA, [(1, 0, 9)]), 8)


def test_empty_input_returns_no_rows(word_bpe):
    assert pack(tokenize_and_chunk(documents(), word_bpe)).count() == 0
