"""Bin packing on a length histogram: Martello-Toth reduction, then best-fit decreasing for the remaining items.

Items of equal length are interchangeable, as are bins with identical contents. Both steps therefore process them
in batches, so time and memory depend only on the capacity, not on the number of items.

See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of ``per_bin`` contiguous items of ``length`` at ``offset`` in ``bins`` bins from ``first_bin``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


class _OpenBins(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    room: int
    first_bin: int
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign all items to bins, given the item count for each length from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    placements, used_bins = [], 0
    for lengths, num_bins in reduce_by_dominance(counts):
        for index, length in enumerate(lengths):
            placements.append(
                Placement(length, used_bins, num_bins, 1, sum(lengths[:index]))
            )
        used_bins += num_bins
    return [*placements, *_best_fit_decreasing(counts, used_bins)]


def reduce_by_dominance(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Remove sets of up to three items that form bins in some optimal packing, updating ``counts`` in place.

    Yields each set's lengths and bin count. Removing items only eliminates competing sets, so a set stays dominant
    while its items are available, and a length with no dominant set may gain one in a later pass.
    """
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _dominant_set(counts, length)):
                required_counts = Counter(lengths)
                num_bins = min(
                    int(counts[item_length]) // copies
                    for item_length, copies in required_counts.items()
                )
                for item_length, copies in required_counts.items():
                    counts[item_length] -= num_bins * copies
                changed = True
                yield lengths, num_bins


def _dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a feasible set that dominates all others containing an item of ``length``, or ``None`` if not found."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1].copy()
    if length <= free_space:
        other_counts[length] -= 1
    # The dominance checks use at most three items, so three copies of each length are enough.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return length, largest
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding candidate that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    if (larger + smaller).max() <= largest:
        return length, largest
    if pair_idx[-1] >= 0 and smaller[-1] == smaller.max():
        return length, largest, int(smaller[-1])
    return None


def _best_fit_decreasing(counts: np.ndarray, used_bins: int) -> Iterator[Placement]:
    """Place each item, longest first, in the fullest bin that can hold it, opening a new bin if needed."""
    capacity, open_bins = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, first_bin, available_bins = open_bins.pop(index)
            else:
                free_space = capacity
                first_bin = used_bins
                available_bins = max(remaining // (capacity // length), 1)
                used_bins += available_bins
            # The selected bin remains the best fit for this length until it runs out of space.
            per_bin = min(free_space // length, remaining)
            num_bins = min(available_bins, remaining // per_bin)
            yield Placement(length, first_bin, num_bins, per_bin, capacity - free_space)
            remaining -= num_bins * per_bin
            insort(
                open_bins, _OpenBins(free_space - per_bin * length, first_bin, num_bins)
            )
            if num_bins < available_bins:
                insort(
                    open_bins,
                    _OpenBins(
                        free_space, first_bin + num_bins, available_bins - num_bins
                    ),
                )
