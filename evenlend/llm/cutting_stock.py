"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory 1961).

A *pattern* lists the chunk lengths packed into one sequence. The linear program minimizes the number of sequences
needed for all chunks, and a knapsack over its dual prices finds improving patterns. There is one constraint per
distinct length, so the problem size is bounded by the sequence capacity regardless of corpus size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Stop once the sequence count is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4

# Convergence is slow near the optimum, so also stop after this many new patterns. The solution remains feasible.
MAX_NEW_PATTERNS = 1_000

_EPSILON = 1e-7


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int, gap: float = OPTIMALITY_GAP
) -> dict[Pattern, float]:
    """Return fractional usage counts per pattern that exactly meet the demand in the histogram."""
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths.tolist()], float)
    solver = _SimplexSolver(_greedy_basis(lengths, demand, capacity), demand)
    lower_bound = demand @ lengths / capacity
    while solver.n_pivots < MAX_NEW_PATTERNS:
        candidates = _generate_patterns(lengths, solver.prices, capacity)
        n_sequences = solver.uses.sum()
        lower_bound = max(lower_bound, n_sequences / (candidates @ solver.prices).max())
        if n_sequences <= lower_bound * (1 + gap + _EPSILON):
            break
        solver.improve(candidates)
    return {
        tuple(np.repeat(lengths, pattern.astype(int))[::-1].tolist()): uses
        for pattern, uses in zip(solver.patterns, solver.uses.tolist())
        if uses > _EPSILON
    }


def round_plan(
    plan: Mapping[Pattern, float], histogram: Mapping[int, int]
) -> dict[Pattern, int]:
    """Round counts down, then up by largest remainder while demand allows. Some chunks may remain unassigned."""
    remaining, rounded = Counter(histogram), Counter()

    def allocate(pattern: Pattern, n_requested: int) -> None:
        length_counts = Counter(pattern)
        n_allocated = min(
            n_requested,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
        rounded[pattern] += n_allocated
        remaining.subtract(
            {length: count * n_allocated for length, count in length_counts.items()}
        )

    for pattern, uses in plan.items():
        allocate(pattern, math.floor(uses + _EPSILON))
    for pattern in sorted(plan, key=lambda pattern: rounded[pattern] - plan[pattern]):
        allocate(pattern, 1)
    return dict(+rounded)


class _SimplexSolver:
    """Revised simplex solver. The basis has one pattern per length, each stored as a row of counts by length."""

    def __init__(self, patterns: np.ndarray, demand: np.ndarray) -> None:
        self.patterns = patterns
        self._inverse = np.linalg.inv(patterns.T)
        self.uses, self.prices = np.maximum(
            self._inverse @ demand, 0
        ), self._inverse.sum(axis=0)
        self.n_pivots = 0

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot candidates into the basis, best first, if their reduced cost is negative at the current prices."""
        for pattern in candidates[
            np.argsort(-(candidates @ self.prices), kind="stable")
        ]:
            if (gain := pattern @ self.prices - 1) > _EPSILON:
                self._pivot(pattern, gain)

    def _pivot(self, pattern: np.ndarray, gain: float) -> None:
        nonzero = np.flatnonzero(pattern)
        direction = self._inverse[:, nonzero] @ pattern[nonzero]
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            np.argmin(
                (self.uses[eligible_rows] + _EPSILON**2) / direction[eligible_rows]
            )
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]

        for row_idx in np.flatnonzero(np.abs(direction) > _EPSILON**2).tolist():
            self._inverse[row_idx] -= direction[row_idx] * pivot_row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self._inverse[leaving], self.uses[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        self.prices -= gain * pivot_row
        self.n_pivots += 1


def _greedy_basis(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build an initial basis by repeatedly filling a pattern around the longest remaining length.

    Each pattern is used until the demand for one of its lengths is exhausted.
    """
    remaining = demand.copy()
    is_active = np.ones(len(lengths), bool)
    patterns = np.zeros((len(lengths), len(lengths)))
    for pattern in patterns:
        lengths_desc = lengths[is_active][::-1].tolist()
        selected = [
            lengths_desc[0],
            *_solve_subset_sum(lengths_desc, capacity - lengths_desc[0]),
        ]
        np.add.at(pattern, np.searchsorted(lengths, selected), 1)
        nonzero = np.flatnonzero(pattern)
        limiting_idx = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
        remaining -= remaining[limiting_idx] / pattern[limiting_idx] * pattern
        is_active[limiting_idx] = False
    return patterns


def _solve_subset_sum(lengths_desc: list[int], capacity: int) -> list[int]:
    """Select lengths, with repetition, that maximize the sum within ``capacity``, preferring longer ones.

    Reachable sums are stored as bitsets.
    """
    bitsets, capacity_mask = [1], (2 << capacity) - 1
    for length in lengths_desc:
        reachable = bitsets[-1]
        for _ in range(capacity // length):
            reachable |= reachable << length & capacity_mask
        bitsets.append(reachable)
        if reachable >> capacity:
            break

    selected, total = [], bitsets[-1].bit_length() - 1
    for length, prev_reachable in reversed(list(zip(lengths_desc, bitsets[:-1]))):
        while not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _generate_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-priced pattern containing each length, using a single unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for size in range(lengths[0], capacity + 1):
        n_fitting = np.searchsorted(lengths, size, "right")
        totals = best_value[size - lengths[:n_fitting]] + prices[:n_fitting]
        if (best := totals.max()) > 0:
            best_value[size], choice[size] = (
                best,
                np.flatnonzero(totals >= best - _EPSILON**2)[-1],
            )

    patterns = np.eye(len(lengths))
    remaining_capacity = capacity - lengths
    while len(unfilled := np.flatnonzero(choice[remaining_capacity] >= 0)):
        length_idx = choice[remaining_capacity[unfilled]]
        patterns[unfilled, length_idx] += 1
        remaining_capacity[unfilled] -= lengths[length_idx]
    return patterns
