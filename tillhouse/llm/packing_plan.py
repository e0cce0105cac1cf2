"""Compute sequence packing patterns and their repeat counts from a histogram of piece lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Pattern:
    """A layout shared by `repeats` sequences. `copies` maps each length to its count per sequence."""

    copies: Mapping[int, int]
    repeats: int
    solved: bool


def plan_packing(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = 3,
    num_buckets: int = 256,
) -> list[Pattern]:
    """Return patterns that fit the window and together provide exactly one slot per piece.

    Lengths are rounded up into at most `num_buckets` buckets. Every combination of up to `max_depth`
    buckets that fills the window is a column in a least-squares problem targeting the histogram.
    The rounded solution is applied while pieces remain, and those patterns are marked `solved`.
    Leftover pieces are packed greedily, longest first, with no depth limit.
    """
    if not all(length and 0 < length <= window for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {window}")
    remaining_counts = np.zeros(window + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    num_buckets = min(num_buckets, window)
    bucket_edges = np.arange(num_buckets + 1) * window // num_buckets

    combinations = np.array(
        list(_iter_size_combinations(num_buckets, max_depth, num_buckets))
    )
    demand = np.add.reduceat(remaining_counts, bucket_edges[:-1] + 1)
    repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)

    patterns = []
    for index in np.flatnonzero(repeats):
        slots = [
            (bucket_edges[size - 1] + 1, bucket_edges[size])
            for size in combinations[index]
            if size
        ]
        remaining_repeats = int(repeats[index])
        while remaining_repeats and (
            pattern := _allocate_pattern(remaining_counts, slots, remaining_repeats)
        ):
            patterns.append(pattern)
            remaining_repeats -= pattern.repeats
    while num_remaining := int(remaining_counts.sum()):
        patterns.append(_allocate_pattern(remaining_counts, [], num_remaining))
    return patterns


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best match the `demand` for each bucket size.

    Each row of `combinations` lists sizes starting from 1, padded with 0. Uses the Lawson-Hanson
    active-set method, whose solution has no more nonzero entries than there are sizes, which keeps
    the rounding error small.
    """
    target = np.concatenate(([0.0], demand))
    tolerance = 1e-9 * max(target.max(), 1)
    active, weights = np.empty(0, int), np.empty(0)
    usage_matrix = np.empty((0, len(target)))
    for _ in range(10 * len(demand)):
        gain = (target - weights @ usage_matrix)[combinations].sum(axis=1)
        gain[active] = 0
        best = gain.argmax()
        if gain[best] <= tolerance:
            break
        usage_row = np.bincount(combinations[best], combinations[best] > 0, len(target))
        active = np.append(active, best)
        weights = np.append(weights, 0)
        usage_matrix = np.vstack([usage_matrix, usage_row])
        while (
            unconstrained := np.linalg.solve(
                usage_matrix @ usage_matrix.T, usage_matrix @ target
            )
        ).min() < 0:
            # Step towards the unconstrained solution until a weight reaches zero, then drop it.
            step_sizes = np.divide(
                weights,
                weights - unconstrained,
                np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            weights = weights + step_sizes.min() * (unconstrained - weights)
            keep_mask = np.arange(len(active)) != step_sizes.argmin()
            active = active[keep_mask]
            weights = weights[keep_mask]
            usage_matrix = usage_matrix[keep_mask]
        weights = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[active] = weights
    return repeats


def _iter_size_combinations(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of `depth` sizes from 0 to `max_size` that sum to `total`."""
    if not depth:
        yield ()
        return
    for first in range(min(total, max_size), -(-total // depth) - 1, -1):
        for rest in _iter_size_combinations(total - first, depth - 1, first):
            yield first, *rest


def _allocate_pattern(
    remaining_counts: np.ndarray, slots: Sequence[tuple[int, int]], max_repeats: int
) -> Pattern | None:
    """Allocate up to `max_repeats` identical sequences, or return None if a slot cannot be filled.

    Each slot is a range of lengths and gets the longest piece that fits in the slot plus any
    capacity left by earlier slots. Capacity remaining after the last slot is filled the same way.
    Allocated pieces are subtracted from `remaining_counts` in place.
    """
    available = remaining_counts.copy()
    copies = Counter()

    def find_longest_available(max_length: int) -> int:
        lengths = np.flatnonzero(available[: max_length + 1])
        return int(lengths[-1]) if len(lengths) else 0

    capacity = len(remaining_counts) - 1 - sum(high for _, high in slots)
    for low, high in slots:
        length = find_longest_available(capacity + high)
        if length < low:
            return None
        copies[length] += 1
        available[length] -= 1
        capacity += high - length
    while length := find_longest_available(capacity):
        count = int(min(available[length], capacity // length))
        copies[length] += count
        available[length] -= count
        capacity -= count * length

    repeats = min(
        max_repeats,
        *(int(remaining_counts[length]) // count for length, count in copies.items()),
    )
    remaining_counts -= repeats * (remaining_counts - available)
    return Pattern(dict(copies), repeats, solved=bool(slots))
