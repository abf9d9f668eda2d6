"""Exact near-duplicate detection on embeddings, using a tiled similarity join in the principal component basis.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates their energy in the
leading dimensions. The remainder of a dot product is bounded by the product of the two suffix norms, so nearly all
pairs are pruned early. Tiles are range partitions on the first component, and distant tile pairs are skipped.

Identical vectors are deduplicated before comparison. Each task holds two tiles of bounded size and returns link
counts and a spanning forest rather than all pairs. There are no false negatives, so the cost remains quadratic
when the vectors have no dominant direction.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from marketlake.llm.forest import UnionFind
from marketlake.llm.frames import collection_literal
from marketlake.llm.splitters import (
    even_split_targets,
    find_splitters,
    position,
    run_number,
)
from marketlake.llm.vectors import is_finite, deduplicate_embeddings
from marketlake.operators.components import connected_components, with_root
from marketlake.operators.relational import attach
from marketlake.sources.scratch import materialize

MIN_COSINE = 0.95
# A vector is shuffled once per tile in range, so use the largest tiles that fit easily in a task: 32 MB of doubles.
_TILE_COMPONENTS = 1 << 22
# Tiles are compared in square panels of this many rows, sized to fit the CPU cache.
_PANEL_ROWS = 512
_LEADING_DIMENSIONS = 16
# Pruning bounds use single precision, and this tolerance exceeds their rounding error. Links use double precision.
_ROUNDING_TOLERANCE = 1e-3
# Scales the first component to the integer key used to range-partition vectors into tiles.
_KEY_SCALE = 2**40


def embedding_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    tile_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``. ``n_links`` counts a vector's
    direct neighbours. Each connected component is identified by its smallest id, and only that vector is kept.
    If ``tile_rows`` is not set, it is derived from the dimension: wider vectors mean fewer rows per tile.

    Vectors that are null, empty or zero, or contain a null or non-finite component, have no links. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and duplicate ids are counted once.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    vector = col("embedding")
    is_valid = is_finite(vector) & exists(vector, lambda component: component != 0)
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    vectors = materialize(
        deduplicate_embeddings(embeddings).withColumn("digest", when(is_valid, digest))
    )
    valid_vectors = vectors.filter(col("digest").isNotNull())

    axes = _principal_axes(valid_vectors)
    first_component = arrow_udf(
        lambda batch: pa.array(_unit_rows(batch, len(axes)) @ axes[:, 0]), "double"
    )
    deduped = valid_vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    deduped = materialize(
        deduped.withColumn(
            "position", position(first_component(vector) * _KEY_SCALE, col("node"))
        )
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, axes, min_cosine)

    tile_rows = tile_rows or _TILE_COMPONENTS // max(len(axes), _LEADING_DIMENSIONS)
    tile_pairs = _assign_tile_pairs(deduped, min_cosine, tile_rows).groupBy(
        "low_tile", "high_tile"
    )
    edges = materialize(
        tile_pairs.applyInArrow(compare_tile_pair, "node long, other long, links long")
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    deduped = deduped.select("digest", "node", "copies").join(degrees, "node", "left")
    deduped = with_root(deduped, connected_components(edges))

    n_links = coalesce(col("copies") - 1 + coalesce("links", lit(0)), lit(0))
    results = attach(vectors.select("vec_id", "digest"), deduped, ["digest"])
    results = results.select(
        "vec_id",
        n_links.alias("n_links"),
        coalesce("root", "vec_id").alias("component_id"),
    )
    return results.withColumn("kept", col("vec_id") == col("component_id"))


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the unit vectors' orthonormal principal axes as columns, by descending energy.

    Only the square second-moment matrix is collected to the driver.
    """
    n_dims = vectors.agg(F.max(size("embedding"))).first()[0] or 1

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = _unit_rows(batch["embedding"], n_dims)
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    cells = vectors.select("embedding").mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    cells = cells.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros(n_dims * n_dims)
    moments[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    return np.ascontiguousarray(
        np.linalg.eigh(moments.reshape(n_dims, n_dims))[1][:, ::-1]
    )


def _assign_tile_pairs(
    vectors: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Assign each vector to a tile and replicate it for every tile it must be compared with, including its own."""
    count = vectors.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(
        math.ceil(count / tile_rows),
        min(math.isqrt(4 * n_cores), count // _PANEL_ROWS),
        1,
    )
    splitters = find_splitters(
        vectors.withColumn("weight", lit(1)),
        even_split_targets(count, n_tiles, tolerance=0.1),
    )
    boundaries = [splitter.position for splitter in splitters]

    # The maximum distance between linked unit vectors also bounds the distance between their first components.
    max_distance = (math.sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE) * _KEY_SCALE
    keys = [key for key, _ in boundaries]
    last_tiles = [
        *(bisect_right(keys, key + max_distance) for key in keys),
        n_tiles - 1,
    ]
    tile_ranges = [
        [bisect_right(last_tiles, tile - 1), last]
        for tile, last in enumerate(last_tiles)
    ]

    tile_range = collection_literal(tile_ranges, "array<array<int>>")[col("tile")]
    tiled = vectors.select(
        "node",
        "copies",
        "embedding",
        run_number(col("position"), boundaries).alias("tile"),
    )
    replicated = tiled.withColumn(
        "met", explode(sequence(tile_range[0], tile_range[1]))
    )
    return replicated.withColumns(
        {"low_tile": least("tile", "met"), "high_tile": greatest("tile", "met")}
    )


def _scaled_rows(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Convert vectors to zero-padded rows of doubles, each scaled by a power of two.

    The scaling is exact and prevents overflow and underflow in the squared norms.
    """
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_rows(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = _scaled_rows(vectors, n_dims)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    tile_pair: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.Table:
    """Return each linked ``node`` in a tile pair with its local ``links`` count and component root (``other``)."""
    nodes, copies, tile, paired_tile = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile", "met")
    )
    vectors = _scaled_rows(tile_pair["embedding"].combine_chunks(), len(axes))
    sq_norms = np.square(vectors).sum(axis=1)
    stages = _build_pruning_stages(
        (vectors @ axes / np.sqrt(sq_norms)[:, None]).astype(np.float32)
    )
    lower = np.flatnonzero(tile <= paired_tile)
    upper = np.flatnonzero(tile >= paired_tile)
    is_self_join = tile[0] == paired_tile[0]

    degrees = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for row_start in range(0, len(lower), _PANEL_ROWS):
        for col_start in range(
            row_start if is_self_join else 0, len(upper), _PANEL_ROWS
        ):
            panel = (
                lower[row_start : row_start + _PANEL_ROWS],
                upper[col_start : col_start + _PANEL_ROWS],
            )
            left, right = _prune_candidates(stages, *panel, min_cosine)
            linked = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
                >= min_cosine
            )
            if is_self_join:
                linked &= left[:, None] < right
            degrees[left] += linked @ copies[right]
            degrees[right] += copies[left] @ linked
            left_indices, right_indices = np.nonzero(linked)
            union_find.link(left[left_indices], right[right_indices])
    matched = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": nodes[matched],
            "other": nodes[union_find.roots(matched)],
            "links": degrees[matched],
        }
    )


def _build_pruning_stages(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the dimensions into progressively wider blocks, each paired with the norms of the remaining suffix."""
    stages, start = [], 0
    while start < rotated.shape[1]:
        end = max(2 * start, _LEADING_DIMENSIONS)
        stages.append(
            (
                np.ascontiguousarray(rotated[:, start:end]),
                np.linalg.norm(rotated[:, end:], axis=1),
            )
        )
        start = end
    return stages


def _prune_candidates(
    stages: list, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the panel rows and columns that still contain a candidate pair after all pruning stages."""
    partial_dots = None
    for block, suffix_norms in stages:
        block_dots = block[left] @ block[right].T
        partial_dots = block_dots if partial_dots is None else partial_dots + block_dots
        upper_bound = np.outer(suffix_norms[left], suffix_norms[right])
        upper_bound += partial_dots
        is_candidate = upper_bound >= min_cosine - _ROUNDING_TOLERANCE
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left = left[rows]
        right = right[columns]
        partial_dots = partial_dots[np.ix_(rows, columns)]
        if not len(left):
            break
    return left, right
