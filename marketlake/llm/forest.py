"""Union-find for reducing a task's edges to a spanning forest, avoiding quadratic output for duplicate clusters."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Vectorized disjoint-set structure over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root (the smallest element of its set), applying path compression."""
        parent = self._parent
        ancestors = parent[nodes]
        while not np.array_equal(next_ancestors := parent[ancestors], ancestors):
            parent[ancestors] = parent[next_ancestors]
            ancestors = parent[ancestors]
        parent[nodes] = ancestors
        return ancestors
