"""Plan sequence packing from a histogram of item lengths.

Implements the linear grouping scheme for bin packing (Fernandez de la Vega and Lueker, 1981). Input size, running
time and output size are bounded by the sequence capacity, regardless of the number of items.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A group of items as [length, count] pairs, in descending order of length.
Group = deque[list[int]]

_STEPS_PER_SIZE = 200


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences. ``contents`` lists the (length, item count) pairs in each one."""

    count: int
    contents: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length * repeats for length, repeats in self.contents)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, large_share: float, n_groups: int
) -> list[PackingPattern]:
    """Return packing patterns that contain exactly the items in ``histogram``.

    Items longer than ``large_share * capacity`` are split into ``n_groups`` groups of equal cardinality and
    rounded up to their group's maximum length. A linear program decides how often to use each configuration of
    the rounded sizes, and its slots are filled with actual items. The rest are packed by best-fit decreasing.
    """
    large_items = {
        length: n
        for length, n in histogram.items()
        if large_share * capacity < length < capacity
    }
    groups = _split_into_equal_groups(large_items, n_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array([sum(count for _, count in group) for group in groups], float)
    patterns = [
        pattern
        for configuration, count in _solve_configuration_lp(sizes, demands, capacity)
        for pattern in _fill_configuration(configuration, count, groups)
    ]
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large_items}
    )
    for group in groups:
        remaining.update(dict(group))
    return pack_best_fit_decreasing(patterns, remaining, capacity)


def _split_into_equal_groups(
    histogram: Mapping[int, int], n_groups: int
) -> list[Group]:
    """Split items into equal-count groups, in ascending length order, merging those with the same rounded size."""
    items: Group = deque(
        [length, count] for length, count in sorted(histogram.items(), reverse=True)
    )
    cardinality = math.ceil(sum(histogram.values()) / n_groups)
    by_size: dict[int, Counter] = defaultdict(Counter)
    while items:
        group = _pop_longest(items, cardinality)
        by_size[group[0][0]].update(dict(group))
    return [deque(map(list, by_size[size].items())) for size in sorted(by_size)]


def _pop_longest(group: Group, count: int) -> Group:
    """Remove and return the ``count`` longest items of ``group``, or all of them if it has fewer."""
    popped: Group = deque()
    while count and group:
        length, available = group.popleft()
        if available > count:
            group.appendleft([length, available - count])
        popped.append([length, min(count, available)])
        count -= popped[-1][1]
    return popped


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961) and round the solution down.

    Stops when the dual bound shows that less than one sequence in 100,000 can still be saved. That takes a few
    iterations per size; the iteration limit only guards against cycling, and every iteration leaves a feasible plan.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb each demand by a different tiny amount, since equal demands would stall the simplex method on ties.
    solution = inverse @ (
        demands * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-5:
            break
        direction = inverse @ entering
        leaving_candidates = np.flatnonzero(direction > 1e-7)
        leaving = leaving_candidates[
            np.argmin(solution[leaving_candidates] / direction[leaving_candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= step * direction
        basis[leaving], inverse[leaving], solution[leaving] = entering, pivot_row, step

    for configuration, count in zip(basis, inverse @ demands):
        is_used = configuration > 0
        count = int(
            min(count + 1e-6, (demands[is_used] // configuration[is_used]).min())
        )
        if count > 0:
            demands = demands - count * configuration
            yield configuration, count


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item count per size that maximizes total price within ``capacity``. ``sizes`` must be ascending."""
    nondominated = _find_running_max_indices(dual_prices)
    lengths = np.zeros(1, np.int64)
    values = np.zeros(1)
    choices = np.zeros((1, 0), np.int64)
    best_value, best_choice = 0.0, choices[0]
    # Each pass adds one item and prunes dominated states, keeping only those worth more than all shorter ones.
    while len(lengths):
        if values[-1] > best_value:
            best_value, best_choice = values[-1], choices[-1]
        state_idx, item_idx = np.nonzero(
            lengths[:, None] + sizes[nondominated] <= capacity
        )
        item_idx = nondominated[item_idx]
        new_lengths = lengths[state_idx] + sizes[item_idx]
        new_values = values[state_idx] + dual_prices[item_idx]
        max_values = np.zeros(capacity + 1)
        np.maximum.at(max_values, new_lengths, new_values)
        best_idx = np.flatnonzero(new_values == max_values[new_lengths])
        best_idx_by_length = np.zeros(capacity + 1, np.int64)
        best_idx_by_length[new_lengths[best_idx]] = best_idx
        lengths = _find_running_max_indices(max_values)
        selected = best_idx_by_length[lengths]
        values = max_values[lengths]
        choices = np.column_stack([choices[state_idx[selected]], item_idx[selected]])
    return np.bincount(best_choice, minlength=len(sizes))


def _find_running_max_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of the positive values that exceed all preceding values."""
    return np.flatnonzero(
        values > np.maximum.accumulate(np.concatenate([[0], values[:-1]])) + 1e-9
    )


def _fill_configuration(
    configuration: np.ndarray, count: int, groups: list[Group]
) -> Iterator[PackingPattern]:
    """Fill ``count`` sequences of one configuration with actual items, removing those items from ``groups``."""
    slots = [
        _pop_longest(groups[group_idx], count)
        for group_idx in np.repeat(np.arange(len(groups)), configuration)
    ]
    while slots[0]:
        n_identical = min(slot[0][1] for slot in slots)
        yield PackingPattern(
            n_identical,
            tuple((_pop_longest(slot, n_identical)[0][0], 1) for slot in slots),
        )


def pack_best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each item, longest first, into the fullest sequence it fits in, opening a new sequence if needed."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    has_patterns = bytearray(capacity + 1)

    def add_pattern(pattern: PackingPattern) -> None:
        if pattern.count:
            free_space = capacity - pattern.used
            by_free_space[free_space].append(pattern)
            has_patterns[free_space] = True

    for pattern in [*patterns, PackingPattern(sum(histogram.values()), ())]:
        add_pattern(pattern)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = has_patterns.index(True, length)
            count, contents = by_free_space[free_space].pop()
            has_patterns[free_space] = bool(by_free_space[free_space])
            repeats = min(free_space // length, remaining)
            n_filled = min(count, remaining // repeats)
            add_pattern(PackingPattern(count - n_filled, contents))
            add_pattern(PackingPattern(n_filled, (*contents, (length, repeats))))
            remaining -= n_filled * repeats
    return [pattern for bucket in by_free_space[:capacity] for pattern in bucket]
