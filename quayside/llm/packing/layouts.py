"""Bin packing by linear grouping (de la Vega and Lueker, 1981) over a histogram of piece lengths.

Large pieces are split into equal-count groups and rounded up to each group's maximum length, which
leaves few distinct sizes. A linear programme chooses how often to use each configuration of those
sizes. Actual lengths then replace the rounded ones, and small pieces are placed by best fit.

Sequences with the same layout are processed together, so time and memory depend on the capacity
rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

_TOLERANCE = 1e-6
_PIVOTS_PER_SIZE = 20


@dataclass(frozen=True)
class Layout:
    """A group of sequences with the same (length, piece count) slots and remaining capacity."""

    sequences: int
    room: int
    slots: tuple[tuple[int, int], ...] = ()

    def filled(self, n_sequences: int, length: int, n_pieces: int = 1) -> Layout:
        return Layout(
            n_sequences,
            self.room - length * n_pieces,
            (*self.slots, (length, n_pieces)),
        )


def plan_layouts(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Layout]:
    """Plan layouts that place every piece exactly once. `counts` maps length to piece count."""
    large = {
        n: count
        for n, count in counts.items()
        if small_fraction * capacity < n < capacity
    }
    groups = _group_by_rounded_size(large, n_groups)
    layouts = []
    if groups:
        sizes = np.array(list(groups))
        members = list(groups.values())
        demand = np.array([group.total() for group in members])
        for configuration, n_sequences in _round_solution(
            *_solve_packing_lp(sizes, demand, capacity), demand
        ):
            parts = [Layout(n_sequences, capacity)]
            for group in np.repeat(np.arange(len(sizes)), configuration):
                parts = [
                    new
                    for part in parts
                    for new in _assign_group_pieces(part, members[group])
                ]
            layouts += parts
    unassigned = Counter({n: count for n, count in counts.items() if n not in large})
    for group in groups.values():
        unassigned.update(group)
    return _pack_best_fit(layouts, unassigned, capacity)


def _group_by_rounded_size(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, Counter]:
    """Split pieces, longest first, into equal-count groups keyed by their maximum length."""
    per_group = -(-sum(counts.values()) // n_groups)
    groups: dict[int, Counter] = {}
    n_free = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not n_free:
                group = groups.setdefault(length, Counter())
                n_free = per_group
            n_assigned = min(count, n_free)
            group[length] += n_assigned
            count = count - n_assigned
            n_free = n_free - n_assigned
    return groups


def _solve_packing_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations and fractional usage counts that meet demand in the fewest sequences.

    Uses the simplex method with column generation. Every iterate is feasible, so reaching the pivot
    limit only costs a little packing efficiency.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to prevent cycling among degenerate solutions.
    usage = inverse @ (
        demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    )
    candidates = np.zeros((1, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        if (values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            if (values := candidates @ dual_prices).max() <= 1 + _TOLERANCE:
                break
        entering = candidates[values.argmax()]
        direction = inverse[:, entering > 0] @ entering[entering > 0]
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[(usage[eligible] / direction[eligible]).argmin()]
        pivot_row = inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        affected = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[affected] -= np.outer(direction[affected], pivot_row)
        usage -= direction * step
        basis[leaving], inverse[leaving], usage[leaving] = entering, pivot_row, step
    return basis, np.maximum(usage, 0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(sizes):
        size = sizes[item]
        if prices[item] > values[size]:
            for _ in range(capacity // size):
                with_item = values[:-size] + prices[item]
                improved = with_item > values[size:]
                values[size:][improved], last_item[size:][improved] = (
                    with_item[improved],
                    item,
                )
    configurations = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_capacity] >= 0)):
        items = last_item[free_capacity[active]]
        configurations[active, items] += 1
        free_capacity[active] -= sizes[items]
    return configurations


def _round_solution(
    configurations: np.ndarray, usage: np.ndarray, demand: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Round usage counts down, then round up the largest remainders while pieces remain."""
    remaining = demand.copy()
    floored = usage.astype(np.int64)
    rounded_up = [
        (i, 1) for i in np.argsort(floored - usage) if usage[i] - floored[i] > 0.01
    ]
    for i, requested in [*enumerate(floored), *rounded_up]:
        mask = configurations[i] > 0
        if n_sequences := int(
            min(requested, (remaining[mask] // configurations[i, mask]).min())
        ):
            remaining -= n_sequences * configurations[i]
            yield configurations[i], n_sequences


def _assign_group_pieces(layout: Layout, group: Counter) -> Iterator[Layout]:
    """Move one piece from `group` into each of the layout's sequences, using its actual length."""
    remaining = layout.sequences
    while remaining:
        length = next(iter(group))
        n_assigned = min(remaining, group[length])
        yield layout.filled(n_assigned, length)
        remaining -= n_assigned
        group[length] -= n_assigned
        if not group[length]:
            del group[length]


def _pack_best_fit(
    layouts: list[Layout], unassigned: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack the unassigned pieces using best-fit decreasing, opening new sequences as needed."""
    sort_key = attrgetter("room")
    bins = sorted([*layouts, Layout(sum(unassigned.values()), capacity)], key=sort_key)
    for length, count in sorted(unassigned.items(), reverse=True):
        while count:
            layout = bins.pop(bisect_left(bins, length, key=sort_key))
            # A sequence remains the best fit for this length until no more such pieces fit.
            per_sequence = min(layout.room // length, count)
            n_used = min(layout.sequences, count // per_sequence)
            insort(bins, layout.filled(n_used, length, per_sequence), key=sort_key)
            if n_used < layout.sequences:
                insort(
                    bins,
                    replace(layout, sequences=layout.sequences - n_used),
                    key=sort_key,
                )
            count -= n_used * per_sequence
    return [layout for layout in bins if layout.slots]
