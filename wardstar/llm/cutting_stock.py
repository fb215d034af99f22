"""Plan sequence packing from a length histogram by column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fits in one sequence. The linear program chooses how often
to use each pattern to pack every piece into the fewest sequences. The revised simplex method solves
it over the patterns found so far, and a knapsack over its dual prices generates better ones. The
cost depends only on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many size classes, one per row of the linear program.
SIZE_CLASSES = 512
# Stop once the relative optimality gap is within this tolerance, or the gap is half a sequence.
TOLERANCE = 2e-4
# Every basis is feasible, so hitting these limits may add padding but never drops a piece.
MAX_PRICING_ROUNDS = 400
PIVOTS_PER_PRICING = 64

_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A layout for `copies` sequences, each with `pieces[length]` pieces of each length."""

    pieces: dict[int, int]
    copies: int


def solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, one per row. `sizes` must ascend."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for space in range(sizes[0], capacity + 1):
        values = (
            prices[: num_fitting[space]]
            + best_values[space - sizes[: num_fitting[space]]]
        )
        best = values.argmax()
        if values[best] > 0:
            best_values[space] = values[best]
            best_patterns[space] = best_patterns[space - sizes[best]]
            best_patterns[space, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


class _Basis:
    """Simplex basis with one pattern and usage count per size, initially one sequence per piece.

    Updates are sparse and deliberately avoid matrix products: on a machine busy with Spark, BLAS
    thread contention can stall them for minutes.
    """

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand))
        self._inverse = np.eye(len(demand))
        self.uses = demand
        self.prices = np.ones(len(demand))

    def pivot(self, entering: np.ndarray) -> int:
        """Pivot `entering` into the basis and return the index of the leaving pattern."""
        items = np.flatnonzero(entering)
        direction = (self._inverse[:, items] * entering[items]).sum(axis=1)
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(self.uses[candidates] / direction[candidates])]
        row = self._inverse[leaving] / direction[leaving]
        step = self.uses[leaving] / direction[leaving]
        affected = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        self._inverse[affected] -= np.outer(direction[affected], row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices -= (direction.sum() - 1) * row
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            entering,
            row,
            step,
        )
        return leaving


def _initial_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    """Build a greedy largest-first basis, using each pattern until one of its sizes runs out."""
    basis = _Basis(demand)
    has_demand = np.ones(len(sizes), bool)
    while has_demand.any():
        pattern, space = np.zeros(len(sizes)), capacity
        while len(candidates := np.flatnonzero(has_demand & (sizes <= space))):
            pattern[candidates[-1]], space = divmod(space, sizes[candidates[-1]])
        has_demand[basis.pivot(pattern)] = False
    return basis


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for `demand`. Return patterns, one per row, and fractional usage."""
    # Perturb the demand to keep the simplex method from cycling on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _initial_basis(sizes, demand, capacity)
    lower_bound = (sizes * demand).sum() / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = solve_pricing_problem(sizes, basis.prices, capacity)
        pattern_idx, size_idx = np.nonzero(candidates)
        counts = candidates[pattern_idx, size_idx]
        values = np.bincount(pattern_idx, counts * basis.prices[size_idx])
        lower_bound = max(lower_bound, basis.uses.sum() / values.max())
        if basis.uses.sum() - lower_bound <= max(TOLERANCE * lower_bound, 0.5):
            break
        for _ in range(PIVOTS_PER_PRICING):
            if values.max() <= 1 + _EPSILON:
                break
            basis.pivot(candidates[values.argmax()])
            values = np.bincount(pattern_idx, counts * basis.prices[size_idx])
    return basis.patterns.astype(np.int64), basis.uses


def _rounded_patterns(demand: Mapping[int, int], capacity: int) -> Iterator[Pattern]:
    """Round the LP solution down, then up where pieces remain, and re-solve for residual demand."""
    sizes = np.array(sorted(demand), np.int64)
    remaining = np.array([demand[size] for size in sizes], np.int64)
    while len(sizes):
        patterns, uses = solve_relaxation(sizes, remaining, capacity)
        rounded_down = [(pattern, int(use)) for pattern, use in zip(patterns, uses)]
        by_fraction = np.argsort(-(uses % 1), kind="stable")
        round_up_idx = by_fraction[: max(1, np.count_nonzero(uses % 1 >= 0.5))]
        previous_total = remaining.sum()
        for pattern, max_copies in [
            *rounded_down,
            *((patterns[i], 1) for i in round_up_idx),
        ]:
            used = np.flatnonzero(pattern)
            if copies := min(max_copies, int((remaining[used] // pattern[used]).min())):
                remaining -= copies * pattern
                yield Pattern(
                    dict(zip(sizes[used].tolist(), pattern[used].tolist())), copies
                )
        if remaining.sum() == previous_total:
            # Every pattern exceeds the remaining demand for some size, so use a partial pattern.
            counts = np.minimum(patterns[uses.argmax()], remaining)
            for i in reversed(range(len(sizes))):
                counts[i] += min(
                    remaining[i] - counts[i], (capacity - counts @ sizes) // sizes[i]
                )
            remaining -= counts
            yield Pattern(
                dict(zip(sizes[counts > 0].tolist(), counts[counts > 0].tolist())), 1
            )
        sizes, remaining = sizes[remaining > 0], remaining[remaining > 0]


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, size_classes: int = SIZE_CLASSES
) -> list[Pattern]:
    """Return patterns packing exactly `histogram[length]` pieces per length, 1 to `capacity`."""
    class_width = -(-capacity // size_classes)
    class_lengths = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        if histogram[length]:
            class_lengths[
                min(-(-length // class_width), capacity // class_width)
            ].append(length)
    demand = {
        size: sum(histogram[length] for length in group)
        for size, group in class_lengths.items()
    }
    remaining, plan = Counter(histogram), []
    for class_counts, copies in _rounded_patterns(demand, capacity // class_width):
        # Map size classes back to actual lengths, starting a new pattern when a length runs out.
        while copies:
            pieces = {}
            for size, count in class_counts.items():
                for length in class_lengths[size]:
                    if assigned := min(count, remaining[length]):
                        pieces[length] = assigned
                        count -= assigned
            repeats = min(
                copies,
                *(remaining[length] // count for length, count in pieces.items()),
            )
            remaining.subtract(
                {length: repeats * count for length, count in pieces.items()}
            )
            plan.append(Pattern(pieces, repeats))
            copies -= repeats
    return plan
