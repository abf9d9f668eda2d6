"""Vectorized construction and search of batches of BK-trees over 64-bit fingerprints.

A node has at most one child per Hamming distance, and that child's entire subtree is at exactly that distance
from the node. By the triangle inequality, a query at distance d from the node can only match in the subtrees of
children whose distance is within the search radius of d.

A tree is a list of ``NODE_SCHEMA`` structs. The root comes first, and parent indices are relative to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NODE_SCHEMA = "struct<fingerprint:long,parent:int,distance:tinyint>"

# Exceeds any distance plus radius, so that an edge can be encoded as parent * _SPAN + distance.
_SPAN = 256
_VISITS_PER_BATCH = 1 << 16


def build_trees(fingerprint_lists: pa.ListArray) -> pa.ListArray:
    """Build one tree per list of distinct fingerprints. All trees are built together, level by level."""
    fingerprints = fingerprint_lists.flatten().to_numpy()
    lengths = fingerprint_lists.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    roots = np.repeat(offsets[:-1], lengths)
    parents = roots.copy()
    distances = np.zeros(len(fingerprints), np.int8)

    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    while len(pending):
        distances[pending] = _hamming(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        # The first node on each edge becomes the child, and the rest descend into its subtree.
        _, first_idx, edge_idx = np.unique(
            parents[pending] * _SPAN + distances[pending], True, True
        )
        children = pending[first_idx][edge_idx]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]

    fields = {
        "fingerprint": fingerprints,
        "parent": (parents - roots).astype(np.int32),
        "distance": distances,
    }
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def search_trees(
    trees: pa.ListArray, queries: pa.ListArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for fingerprints within ``radius`` of its queries.

    Yields matches in batches of bounded size, as indices into the flattened queries and the flattened trees.
    """
    fingerprints, parents, distances = (
        field.to_numpy() for field in trees.flatten().flatten()
    )
    lengths = trees.value_lengths().to_numpy()
    roots = np.cumsum(lengths) - lengths
    children = np.flatnonzero(distances)
    edges = (parents + np.repeat(roots, lengths))[children] * _SPAN + distances[
        children
    ]
    order = np.argsort(edges)
    children, edges = children[order], edges[order]

    query_fingerprints = queries.flatten().to_numpy()
    stack = [
        (
            np.arange(len(query_fingerprints)),
            np.repeat(roots, queries.value_lengths().to_numpy()),
        )
    ]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_PER_BATCH:
            stack.append((query_idx[_VISITS_PER_BATCH:], node_idx[_VISITS_PER_BATCH:]))
            query_idx = query_idx[:_VISITS_PER_BATCH]
            node_idx = node_idx[:_VISITS_PER_BATCH]
        distance = _hamming(query_fingerprints[query_idx], fingerprints[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        first_edge = np.searchsorted(
            edges, node_idx * _SPAN + distance - radius, "left"
        )
        counts = (
            np.searchsorted(edges, node_idx * _SPAN + distance + radius, "right")
            - first_edge
        )
        if total := counts.sum():
            edge_idx = np.arange(total) + np.repeat(
                first_edge - (np.cumsum(counts) - counts), counts
            )
            stack.append((np.repeat(query_idx, counts), children[edge_idx]))


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
