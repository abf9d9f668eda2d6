"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries and candidates are sparse vectors. Both are hash-partitioned into blocks of bounded size, and each pair of
query and candidate blocks is processed in one task. For each panel (a slice of the candidate block), the task builds
an inverted index, accumulates weighted postings term by term into dense score arrays, and selects the top k of each
array. Panel results are merged incrementally within the task, and Spark merges the results across tasks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from marketlake.llm.vectors import is_finite, deduplicate_embeddings
from marketlake.operators.relational import top_n_per_key

_HITS = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
# Each row is shuffled once per block of the other side, so blocks are as large as comfortably fits a task: ~50 MB.
_BLOCK_ENTRIES = 1 << 22
# Candidates per panel, sized so that their postings stay in the CPU cache while all queries are scored.
_PANEL_ROWS = 8192
# Limits the query batch size so that the score arrays fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17
# Postings of terms that occur in at least this fraction of the candidates are accumulated as one dense row.
_DENSITY_THRESHOLD = 0.125


class _Postings(NamedTuple):
    """A term's posting list: the indices of the rows that contain it, and its weight in each."""

    rows: np.ndarray
    weights: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return sparse vectors: ``vec_id`` and a ``terms`` map from dimension to ``floor(scale * x)``, omitting zeros.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, and ids are deduplicated.
    Zero and empty vectors are kept with an empty map.
    """
    entries = transform(
        "embedding",
        lambda x, term: struct(
            term.alias("term"), floor(x.cast("double") * scale).alias("weight")
        ),
    )
    terms = map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0))
    return (
        deduplicate_embeddings(embeddings)
        .filter(is_finite(col("embedding")))
        .select("vec_id", terms.alias("terms"))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_rows: int | None = None
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and integer ``score``.

    Both inputs are sparse vectors from :func:`quantize` and are scanned twice. Self-matches are excluded by id.
    Ties go to the smaller id, candidates that share no term score 0, and a query gets all candidates if there are
    fewer than ``k``. Scores are clamped to the int64 range. Empty input returns no rows.

    Unless ``block_rows`` is set, blocks are sized by term count, so denser vectors mean fewer rows per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def estimate_block_count(df: DataFrame, hits_per_row: int) -> float:
        num_rows, num_terms = df.agg(
            count("*"), zeroifnull(F.sum(size("terms")))
        ).first()
        return (
            num_rows / block_rows
            if block_rows
            else (num_terms + num_rows * (1 + hits_per_row)) / _BLOCK_ENTRIES
        )

    cores = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks, candidate_blocks = _block_grid_shape(
        estimate_block_count(queries, k), estimate_block_count(candidates, 0), 2 * cores
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        entries = map_keys("terms").alias("terms"), map_values("terms").alias("weights")
        df = df.select("vec_id", *entries, block_id.alias(block_col))
        df = df.withColumn(
            other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return df.groupBy("query_block", "candidate_block")

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, candidate_rows, k)

    query_groups = group_by_block_pair(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_groups = group_by_block_pair(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_hits = top_n_per_key(
        hits, ["query_id"], [desc("score"), "vec_id"], k, rank_as="rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _block_grid_shape(
    query_size: float, candidate_size: float, min_tasks: int
) -> tuple[int, int]:
    """Return the number of query and candidate blocks, given each side's size in full blocks.

    If full blocks would yield too few tasks, both sides use smaller blocks of equal size to minimize row replication.
    """
    balanced_blocks = (
        math.isqrt(int(min_tasks * query_size / candidate_size))
        if candidate_size
        else 0
    )
    query_blocks = max(math.ceil(query_size), min(balanced_blocks, min_tasks), 1)
    return query_blocks, max(
        math.ceil(candidate_size), math.ceil(min_tasks / query_blocks)
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates per query for one pair of blocks."""
    top_hits = _HITS.empty_table()
    for start in range(0, len(candidates) if len(queries) else 0, _PANEL_ROWS):
        hits = pa.concat_tables(
            [top_hits, _search_panel(queries, candidates.slice(start, _PANEL_ROWS), k)]
        )
        hits = hits.sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
        top_hits = hits.filter(_index_within_group(hits["query_id"].to_numpy()) < k)
    return top_hits.combine_chunks()


def _search_panel(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return a superset of each query's top ``k`` hits within one panel of candidates."""
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    score_type = _score_type(_largest_norm(queries) * _largest_norm(candidates))
    index = _build_inverted_index(candidates, score_type)
    dense_weights = {}
    for term, postings in index.items():
        if len(postings.rows) >= _DENSITY_THRESHOLD * len(candidate_ids):
            dense_weights[term] = np.zeros(len(candidate_ids), score_type)
            dense_weights[term][postings.rows] = postings.weights

    hits = []
    batch_size = max(_SCORES_PER_BATCH // len(candidate_ids), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        scores = np.zeros((len(batch), len(candidate_ids)), score_type)
        for term, query_postings in _build_inverted_index(batch, score_type).items():
            if term in dense_weights:
                scores[query_postings.rows] += np.outer(
                    query_postings.weights, dense_weights[term]
                )
            elif term in index:
                scores[np.ix_(query_postings.rows, index[term].rows)] += np.outer(
                    query_postings.weights, index[term].weights
                )
        if score_type is object:
            scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        # Select k + 1 hits, since one of them may be a self-match.
        rows, columns = _top_k_indices(scores, min(k + 1, len(candidate_ids)))
        hit_arrays = (
            batch["vec_id"].to_numpy()[rows],
            candidate_ids[columns],
            scores[rows, columns].astype(np.int64),
        )
        hits.append(
            pa.table(
                [values[hit_arrays[0] != hit_arrays[1]] for values in hit_arrays], _HITS
            )
        )
    return pa.concat_tables(hits).combine_chunks()


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse vectors into coordinate (COO) arrays of row indices, terms and weights."""
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    row_indices = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
    return row_indices, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def _build_inverted_index(table: pa.Table, weight_type: type) -> dict[int, _Postings]:
    row_indices, terms, weights = _entries(table)
    order = np.argsort(terms, kind="stable")
    unique_terms, offsets = np.unique(terms[order], return_index=True)
    splits = (
        np.split(values[order], offsets[1:])
        for values in (row_indices, weights.astype(weight_type))
    )
    return dict(zip(unique_terms.tolist(), map(_Postings, *splits)))


def _largest_norm(table: pa.Table) -> float:
    row_indices, _, weights = _entries(table)
    return math.sqrt(
        np.bincount(row_indices, weights.astype(float) ** 2).max(initial=1)
    )


def _score_type(bound: float) -> type:
    """Return the narrowest integer type that holds sums of magnitude up to ``bound`` without overflow."""
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` highest scores in each row. Ties go to the lower column index."""
    cutoffs = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.nonzero(scores >= cutoffs[:, None])
    order = np.lexsort((columns, scores[rows, columns] == cutoffs[rows], rows))
    selected = order[_index_within_group(rows) < k]
    return rows[selected], columns[selected]


def _index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
