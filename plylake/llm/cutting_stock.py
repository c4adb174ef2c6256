"""Solve the cutting-stock problem over a size histogram by column generation (Gilmore and Gomory).

A pattern specifies how many items of each size share one bin. The linear program (LP) minimizes the
number of bins needed to cover the histogram, allowing fractional pattern counts. Its cost depends
on the number of sizes, not the number of items. In size-indexed arrays, index i is size i + 1.
"""

import math

import numpy as np

from plylake.llm.arrays import borders

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 20
_SMOOTHING = 0.9
_NEGLIGIBLE_BINS = 0.5
_MAX_CLASSES = 2048


def find_best_pattern(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern for a bin of capacity len(prices), solving the unbounded
    knapsack problem by dynamic programming over the capacity."""
    values = np.maximum(prices, 0)
    best_value = np.zeros(len(prices) + 1)
    last_size = np.zeros(len(prices) + 1, int)
    for capacity in range(1, len(prices) + 1):
        candidates = values[:capacity] + best_value[capacity - 1 :: -1]
        best_idx = candidates.argmax()
        best_value[capacity], last_size[capacity] = candidates[best_idx], best_idx + 1
    pattern = np.zeros(len(prices), np.int64)
    capacity = len(prices)
    while capacity:
        pattern[last_size[capacity] - 1] += 1
        capacity -= last_size[capacity]
    return pattern * (prices > 0)


def _build_greedy_pattern(available: np.ndarray) -> np.ndarray:
    pattern = np.zeros(len(available), np.int64)
    capacity = len(available)
    for size in np.flatnonzero(available)[::-1] + 1:
        pattern[size - 1] = min(available[size - 1], capacity // size)
        capacity -= pattern[size - 1] * size
    return pattern


def _pivot(basis_inv: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place, replacing column `leaving` with one along `direction`."""
    pivot_row = basis_inv[leaving] / direction[leaving]
    basis_inv -= np.outer(direction, pivot_row)
    basis_inv[leaving] = pivot_row


def _build_greedy_basis(
    demand: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial basis as (patterns, counts, inverse), with one pattern per demanded size.

    Each count exhausts the demand for its size. The inverse is built by pivoting because OpenBLAS's
    threaded solver can hang in a process that has forked, such as one that started Spark.
    """
    remaining = demand.astype(float)
    is_unmet = demand > 0
    active_idx = np.flatnonzero(demand)
    patterns = np.zeros((len(active_idx), len(demand)), np.int64)
    counts = np.zeros(len(active_idx))
    basis_inv = np.eye(len(active_idx))
    while is_unmet.any():
        pattern = _build_greedy_pattern(is_unmet * np.maximum(np.ceil(remaining), 1))
        used = np.flatnonzero(pattern)
        exhausted = used[(remaining[used] / pattern[used]).argmin()]
        row = np.searchsorted(active_idx, exhausted)
        patterns[row], counts[row] = pattern, remaining[exhausted] / pattern[exhausted]
        _pivot(basis_inv, basis_inv @ pattern[active_idx], row)
        remaining, is_unmet[exhausted] = (
            np.maximum(remaining - counts[row] * pattern, 0),
            False,
        )
    return patterns, counts, basis_inv


def solve_lp_relaxation(
    demand: np.ndarray, gap: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their fractional counts, using the revised simplex method.

    The knapsack subproblem prices all patterns by the dual values, and the best enters the basis.
    The duals oscillate, so pricing first tries smoothing them with the best duals so far (Wentges,
    1997). Iteration stops once the bin count is within `gap` of Farley's lower bound, or after 20
    pivots per size. Every basis covers the full demand.
    """
    active_idx = np.flatnonzero(demand)
    patterns, counts, basis_inv = _build_greedy_basis(demand)
    best_duals = (demand > 0) * np.arange(1, len(demand) + 1) / len(demand)
    duals = np.zeros(len(demand))
    for _ in range(_PIVOTS_PER_SIZE * len(active_idx)):
        duals[active_idx] = basis_inv.sum(axis=0)
        for weight in (_SMOOTHING, 0):
            prices = weight * best_duals + (1 - weight) * duals
            entering = find_best_pattern(prices)
            best_duals = max(
                best_duals, np.maximum(prices, 0) / (entering @ prices), key=demand.dot
            )
            if entering @ duals > 1 + _TOLERANCE:
                break
        if counts.sum() <= (1 + gap) * (demand @ best_duals) + _NEGLIGIBLE_BINS:
            break
        direction = basis_inv @ entering[active_idx]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        ratios = counts[candidates] / direction[candidates]
        tied = candidates[ratios <= ratios.min() + _TOLERANCE]
        leaving = tied[direction[tied].argmax()]
        step = counts[leaving] / direction[leaving]
        _pivot(basis_inv, direction, leaving)
        counts = np.maximum(counts - step * direction, 0)
        patterns[leaving], counts[leaving] = entering, step
    return patterns, counts


def solve_cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, count) pairs that cover `demand` exactly, in bins of capacity len(demand).

    The LP counts are rounded down, then rounded up in descending order of fractional part while
    enough items remain. Leftover items are packed greedily into additional bins, largest first.
    """
    remaining, plan = demand.astype(np.int64), []

    def add_to_plan(pattern: np.ndarray, max_count: float) -> None:
        used = pattern > 0
        if count := int(min(max_count, (remaining[used] // pattern[used]).min())):
            remaining[:] -= count * pattern
            plan.append((pattern, count))

    patterns, counts = solve_lp_relaxation(remaining)
    fractions, floor_counts = np.modf(counts + _TOLERANCE)
    for pattern, floor_count in zip(patterns, floor_counts, strict=True):
        add_to_plan(pattern, floor_count)
    for pattern in patterns[np.argsort(-fractions, kind="stable")]:
        add_to_plan(pattern, 1)
    while remaining.any():
        add_to_plan(_build_greedy_pattern(remaining), np.inf)
    return plan


def _select_wasteful_patterns(
    counts: np.ndarray, loads: np.ndarray, capacity: int, waste_percent: float
) -> np.ndarray:
    """Return a mask of the patterns to drop, emptiest first, to limit waste to `waste_percent`.

    `loads` is the total item size across each pattern's `counts` bins. Items from dropped patterns
    are assumed to be repacked contiguously, filling bins completely.
    """
    order = np.argsort(loads / counts, kind="stable")
    num_bins = (
        counts.sum() - borders(counts[order]) + -(-borders(loads[order]) // capacity)
    )
    can_stop = (num_bins * capacity * (1 - waste_percent / 100) <= loads.sum()) | (
        num_bins == num_bins[-1]
    )
    return np.isin(np.arange(len(counts)), order[: can_stop.argmax()])


def choose_num_size_classes(
    histogram: np.ndarray, num_classes: int, waste_percent: float
) -> int:
    """Double `num_classes` until rounding up to a size class costs at most half of `waste_percent`.

    Small items need fine-grained classes, but more than 2,048 would make the LP too slow.
    """
    sizes = np.arange(1, len(histogram) + 1)
    while 2 * num_classes <= _MAX_CLASSES:
        padding = -sizes % math.ceil(len(histogram) / num_classes)
        if 200 * (histogram @ padding) <= waste_percent * (histogram @ sizes):
            break
        num_classes *= 2
    return num_classes


class BinLayout:
    """Assign items to bins of capacity len(histogram), given only each item's rank by size.

    Sizes are bucketed into at most `num_classes` equal-width classes for `solve_cutting_stock`, and
    the plan's slots are ranked by size like the items. Some histograms have no efficient plan, for
    example when most items are just over half a bin. In that case, the items of the emptiest
    patterns become "loose": they are concatenated after the other bins and may span bin boundaries.
    Patterns are dropped this way until waste is at most `waste_percent` or no bin can be saved.
    """

    def __init__(self, histogram: np.ndarray, num_classes: int, waste_percent: float):
        self._room = len(histogram)
        self._items_below = borders(histogram)[:-1]
        self._total_below = borders(histogram * np.arange(1, self._room + 1))

        class_width = math.ceil(self._room / num_classes)
        demand = np.add.reduceat(
            histogram, class_width * np.arange(self._room // class_width)
        )
        plan = solve_cutting_stock(demand)
        patterns = np.array([pattern for pattern, _ in plan], np.int64).reshape(
            -1, len(demand)
        )
        counts = np.array([count for _, count in plan], np.int64)

        # A run consists of the slots for one size class across all bins of one pattern.
        size_class, pattern_idx = np.nonzero(patterns.T)
        self._first_rank = borders(
            patterns[pattern_idx, size_class] * counts[pattern_idx]
        )
        run_offsets = self._total_ahead(self._first_rank)
        loads = np.zeros(len(plan), np.int64)
        np.add.at(loads, pattern_idx, np.diff(run_offsets))

        is_dropped = _select_wasteful_patterns(counts, loads, self._room, waste_percent)
        first_bin = borders(counts * ~is_dropped)
        self._first_bin = first_bin[pattern_idx]
        self._bins = counts[pattern_idx]
        self._is_loose = is_dropped[pattern_idx]
        self._shift = (
            first_bin[-1] * self._room
            + borders(np.diff(run_offsets) * self._is_loose)
            - run_offsets
        )

    def _total_ahead(self, ranks: np.ndarray) -> np.ndarray:
        """Return the cumulative size of the items ranked before each of `ranks`."""
        size = np.searchsorted(self._items_below, ranks, side="right")
        return (
            self._total_below[size - 1] + (ranks - self._items_below[size - 1]) * size
        )

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        """Return the global start offset of each item's bin, or of the item itself if loose."""
        run_idx = np.searchsorted(self._first_rank, ranks, side="right") - 1
        bin_idx = (
            self._first_bin[run_idx]
            + (ranks - self._first_rank[run_idx]) % self._bins[run_idx]
        )
        loose_offsets = self._shift[run_idx] + self._total_ahead(ranks)
        return np.where(self._is_loose[run_idx], loose_offsets, bin_idx * self._room)
