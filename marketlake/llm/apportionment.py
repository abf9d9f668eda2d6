"""Budget allocation across sources using exact arithmetic."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence
from fractions import Fraction


def water_filling_level(
    budget: Fraction, get_totals: Callable[[Fraction], tuple[int, Fraction]]
) -> Fraction:
    """Find the level at which the allocations ``min(level * weight, cap)`` sum to ``budget`` or are all capped.

    ``get_totals(level)`` returns the sum of the caps reached and the total weight of the uncapped entries.
    Any excess over a cap is redistributed among the uncapped entries until no cap is exceeded.
    """
    level = Fraction(0)
    while True:
        capped_total, uncapped_weight = get_totals(level)
        if not uncapped_weight or capped_total + level * uncapped_weight >= budget:
            return level
        level = (budget - capped_total) / uncapped_weight


def sainte_lague(
    votes: Sequence[Fraction], total_seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the entry with the highest quotient ``votes / (2 * seats + 1)`` that is below its cap.

    Ties go to the earlier entry. Increasing ``total_seats`` never reduces an entry's allocation. Running time is
    independent of ``total_seats``, since all quotients above a safe divisor are allocated in one step.
    """
    total_votes = sum(votes)
    seats_per_vote = (
        max(total_seats - len(votes), 0) / Fraction(total_votes) if total_votes else 0
    )
    seats = [
        min(math.floor(vote * seats_per_vote + Fraction(1, 2)), cap)
        for vote, cap in zip(votes, caps)
    ]

    def get_priority(index: int) -> tuple[Fraction, int]:
        return -Fraction(votes[index]) / (2 * seats[index] + 1), index

    heap = sorted(
        get_priority(index)
        for index, vote in enumerate(votes)
        if vote and seats[index] < caps[index]
    )
    for _ in range(total_seats - sum(seats)):
        if not heap:
            break
        _, winner = heapq.heappop(heap)
        seats[winner] += 1
        if seats[winner] < caps[winner]:
            heapq.heappush(heap, get_priority(winner))
    return seats
