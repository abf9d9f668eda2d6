"""Tests that the pruned, tiled similarity search finds the same links as a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from marketlake.llm.embedding_dedup import embedding_near_duplicates
from tests.llm import corpus
from tests.llm.corpus import EMBEDDINGS_SCHEMA
from tests.support import create_df, settings, collect_sorted_tuples

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = corpus.connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def with_copies_and_chains(dice):
    """Generate unrelated vectors, borderline pairs, a long chain, and clusters of exact, scaled and near duplicates."""
    base = dice.normal(size=(500, 70))
    near_threshold = base[:200] + dice.normal(size=(200, 70)) * 0.33
    chain = [
        math.cos(step / 4) * base[300] + math.sin(step / 4) * base[301]
        for step in range(12)
    ]
    clusters = [
        [base[400]] * 150,
        [base[400] * 3],
        base[401] + dice.normal(size=(400, 70)) * 0.2,
    ]
    return np.concatenate([base, near_threshold, chain, *clusters])


def on_a_sphere(dice):
    """Generate low-dimensional vectors, so that most tile pairs are far enough apart to be pruned."""
    return dice.normal(size=(600, 5))


@pytest.mark.parametrize(
    ("make", "tile_rows"),
    [
        (with_copies_and_chains, 16_384),
        (with_copies_and_chains, 200),
        (on_a_sphere, 40),
    ],
)
def test_links_and_components_match_brute_force(make, tile_rows):
    rng = np.random.default_rng(0)
    vectors = rng.permutation(make(rng)).astype(np.float32)
    with settings(corpus.FORCE_SHUFFLE_CONF):
        result_df = embedding_near_duplicates(
            create_df(EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
            tile_rows=tile_rows,
        )
        assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_dedup(vectors)


def test_applies_threshold_in_double_precision_at_any_scale():
    def make_vector(cosine, sign, scale):
        return [scale * cosine, scale * sign * math.sqrt(1 - cosine**2)]

    vectors = [
        [1e-300, 0.0],
        make_vector(0.95 + 1e-12, 1, 1e300),
        make_vector(0.95 - 1e-12, -1, 1.0),
    ]
    # These two vectors share 19 of their 20 ones, so their cosine similarity is exactly the threshold.
    vectors += [[0.0] * start + [1.0] * 20 for start in (2, 3)]
    result_df = embedding_near_duplicates(
        create_df("vec_id bigint, embedding array<double>", enumerate(vectors))
    )
    at_threshold = [(3, 1, 3, True), (4, 1, 3, False)]
    assert collect_sorted_tuples(result_df, *COLUMNS) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        *at_threshold,
    ]


def test_handles_edge_case_rows_and_clashing_columns():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 0.0])] * 2,
        (20, None),
        (21, [5.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = embedding_near_duplicates(
        corpus.with_clashing_columns(
            create_df(EMBEDDINGS_SCHEMA, rows), "digest", "node", "kept"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert collect_sorted_tuples(result_df, *COLUMNS) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]


def test_empty_input_returns_no_rows():
    assert embedding_near_duplicates(create_df(EMBEDDINGS_SCHEMA, [])).count() == 0
