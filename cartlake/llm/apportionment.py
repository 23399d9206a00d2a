"""Weighted proportional allocation with per-party limits."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def capped_shares(
    total: Fraction, weights: Sequence[Fraction], limits: Sequence[int]
) -> list[Fraction]:
    """Return exact shares, redistributing any excess over a limit by weight. Weight 0 gets 0."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    parties = (party for party, weight in enumerate(weights) if weight)
    for party in sorted(parties, key=lambda party: limits[party] / weights[party]):
        shares[party] = min(
            Fraction(limits[party]), total * weights[party] / remaining_weight
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(
    seats: int, weights: Sequence[Fraction], limits: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest quotient ``weight / (2 * allocated + 1)``.

    Ties go to the lowest index, and seats stay unallocated if no party is eligible. Runtime is
    independent of the seat count: rounding any exact shares gives an intermediate state of the
    sequential algorithm, so only the last few seats are allocated one at a time.
    """
    base_seats = Fraction(max(seats - len(weights), 0))
    allocated = [
        math.floor(s + Fraction(1, 2))
        for s in capped_shares(base_seats, weights, limits)
    ]
    heap: list[tuple[Fraction, int]] = []

    def push_if_eligible(party: int) -> None:
        if weights[party] and allocated[party] < limits[party]:
            heapq.heappush(heap, (-weights[party] / (2 * allocated[party] + 1), party))

    for party in range(len(weights)):
        push_if_eligible(party)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        push_if_eligible(party)
    return allocated
