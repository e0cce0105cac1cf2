"""64-bit SimHash fingerprints and exact filters for Hamming distance search.

A filter is a list of probes. Each probe specifies the segments on which two fingerprints must
match, which serve as a sort or shuffle key, and limits on the number of differing bits elsewhere.
A pair of fingerprints passes at least one probe if and only if it is within the given distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, expand_group_indices

FINGERPRINT_BITS = 64
# The maximum number of hashes a 4-bit counter can count without overflow.
STACK_HEIGHT = 15

_ALL_BITS_MASK = (1 << FINGERPRINT_BITS) - 1
_BYTE_LOW_BIT_MASK = np.uint64(0x0101010101010101)
_NIBBLE_LOW_BIT_MASK = np.uint64(0x1111111111111111)
_UINT16_LOW_NIBBLE_MASK = np.uint64(0x000F000F000F000F)

# Approximate cost of sorting one fingerprint by key, measured in pair comparisons.
_PAIRS_PER_SORT = 8
# Larger buckets use breadth-first search, which skips pairs that are already connected.
_SMALL_BUCKET_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Probe:
    """Masks of segments that must match (`equal`) and (mask, max differing bits) `budgets`."""

    equal: tuple[int, ...]
    budgets: tuple[tuple[int, int], ...]

    def passing(self, xors: np.ndarray) -> np.ndarray:
        """Return the indices of XORs within every budget, narrowing the candidates per check."""
        indices = None
        for mask, max_bits in self.budgets:
            passed = np.flatnonzero(
                np.bitwise_count(xors & np.uint64(mask)) <= max_bits
            )
            indices = passed if indices is None else indices[passed]
            xors = xors[passed]
        return np.arange(len(xors)) if indices is None else indices


def pigeonhole(distance: int, segments: int) -> list[Probe]:
    """Build a pigeonhole filter: at most `distance` segments can differ, so the rest must match."""
    mask_combinations = combinations(_segment_masks(segments), segments - distance)
    return [
        Probe(equal_masks, ((_ALL_BITS_MASK, distance),))
        for equal_masks in mask_combinations
    ]


def pigeonring(distance: int, segments: int) -> list[Probe]:
    """Build a pigeonring filter.

    See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Search" (2018).

    With the segments arranged in a ring, there is a start from which every chain of n consecutive
    segments differs in at most n * distance / segments bits. These budgets allow few positions for
    the matching segments, and each combination of start and positions becomes a probe. A probe
    checks chains from shortest to longest; the longest, the whole ring, is the full Hamming check.
    """
    masks = _segment_masks(segments)
    budgets = [length * distance // segments for length in range(segments + 1)]
    probes = []
    for start in range(segments):
        ring = masks[start:] + masks[:start]
        chains = list(zip(accumulate(ring), budgets[1:]))
        for positions in combinations(range(segments), segments - distance):
            if all(
                pos - n_equal <= budgets[pos] for n_equal, pos in enumerate(positions)
            ):
                # Skip chains ending in a matching segment: they pass if the previous chain does.
                checks = tuple(
                    chain for end, chain in enumerate(chains) if end not in positions
                )
                probes.append(Probe(tuple(ring[pos] for pos in positions), checks))
    return probes


def select_cheapest_filter(
    build_filter: Callable[[int, int], list[Probe]], distance: int, n_fingerprints: int
) -> list[Probe]:
    """Return the filter with the lowest estimated cost for `n_fingerprints` fingerprints.

    All candidates find the same pairs. More segments mean more probes, but also longer keys with
    fewer random collisions.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS // 4 - 1} bits"
        )

    def estimate_cost(probes: list[Probe]) -> float:
        bucket_sizes = (
            n_fingerprints / 2 ** sum(probe.equal).bit_count() for probe in probes
        )
        return sum(_PAIRS_PER_SORT + size / 2 for size in bucket_sizes)

    best = build_filter(distance, distance + 1)
    for segments in range(distance + 2, 2 * distance + 1):
        candidate = build_filter(distance, segments)
        if estimate_cost(candidate) >= estimate_cost(best):
            break
        best = candidate
    return best


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each group of `hashes` delimited by `offsets`."""
    # Each byte of a sum counts one bit position, so blocks of 255 hashes count eight bits per pass.
    block_starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), 255)
    )
    block_counts = np.empty((len(block_starts), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _BYTE_LOW_BIT_MASK, block_starts
        )
        block_counts[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    prefix_sums = np.zeros((len(block_starts) + 1, FINGERPRINT_BITS), np.int64)
    np.cumsum(
        block_counts.reshape(-1, FINGERPRINT_BITS),
        axis=0,
        dtype=np.int64,
        out=prefix_sums[1:],
    )
    bit_counts = np.diff(prefix_sums[np.searchsorted(block_starts, offsets)], axis=0)
    is_majority = 2 * bit_counts > np.diff(offsets)[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<u8").ravel()


def stacked_majority(
    stacks: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute `majority_bits` for many small groups stored in columns of `STACK_HEIGHT` hashes.

    Each group spans the columns from its start to the next and holds `counts` hashes, zero-padded.
    """
    shifts = np.arange(4, dtype=np.uint64)
    buffer = np.empty_like(stacks)
    nibble_sums = np.empty((4, stacks.shape[1]), np.uint64)
    for shift, sums in zip(shifts, nibble_sums):
        shifted = np.right_shift(stacks, shift, out=buffer) if shift else stacks
        np.bitwise_and(shifted, _NIBBLE_LOW_BIT_MASK, out=buffer).sum(axis=0, out=sums)
    uint16_sums = (
        nibble_sums >> 4 * shifts[:, None, None] & _UINT16_LOW_NIBBLE_MASK
    ).reshape(16, -1)
    # Sum large groups in chunks to avoid overflowing the 16-bit counters.
    max_columns = 0xFFFF // STACK_HEIGHT
    split_points = np.arange(max_columns, stacks.shape[1], max_columns)
    chunk_starts = np.union1d(starts, split_points) if len(split_points) else starts
    bit_counts = (
        np.add.reduceat(uint16_sums, chunk_starts, axis=1).astype("<u8").view("<u2")
    )
    bit_counts = bit_counts.T.reshape(-1, FINGERPRINT_BITS)
    if len(split_points):
        bit_counts = np.add.reduceat(
            bit_counts, np.searchsorted(chunk_starts, starts), dtype=np.int64
        )
    is_majority = bit_counts > (counts // 2).astype(bit_counts.dtype)[:, None]
    return np.packbits(is_majority, bitorder="little").view("<u8")


def label_connected_components(
    fingerprints: np.ndarray, probes: Sequence[Probe]
) -> np.ndarray:
    """Return a component label per fingerprint, treating pairs that pass a probe as edges."""
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(distinct))
    for probe in probes:
        keys = distinct & np.uint64(sum(probe.equal))
        order = np.argsort(keys)
        bounds = np.concatenate(
            ([0], np.flatnonzero(np.diff(keys[order])) + 1, [len(keys)])
        )
        sizes = np.diff(bounds)
        for left, right in _small_bucket_pairs(distinct[order], bounds, probe):
            union_pairs(labels, order[left], order[right])
        for bucket in np.flatnonzero(sizes > _SMALL_BUCKET_SIZE):
            members = order[bounds[bucket] : bounds[bucket + 1]]
            if np.ptp(labels[members]):
                union_pairs(
                    labels,
                    members,
                    members[_find_component_roots(distinct[members], probe)],
                )
    return labels[inverse]


def _segment_masks(segments: int) -> list[int]:
    bounds = (FINGERPRINT_BITS * segment // segments for segment in range(segments + 1))
    return [(1 << high) - (1 << low) for low, high in pairwise(bounds)]


def _small_bucket_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, probe: Probe
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within each small bucket that pass `probe`, in order of index gap.

    Buckets are sorted by descending size so that each step compares two contiguous slices.
    """
    sizes = np.diff(bounds)
    small_buckets = np.flatnonzero((sizes > 1) & (sizes <= _SMALL_BUCKET_SIZE))
    small_buckets = small_buckets[np.argsort(-sizes[small_buckets])]
    sizes = sizes[small_buckets]
    buckets, local_indices = expand_group_indices(sizes)
    indices = bounds[small_buckets][buckets] + local_indices
    fingerprints = fingerprints[indices]
    gaps = np.arange(1, sizes.max(initial=0))
    for gap, end in enumerate(
        sizes_to_offsets(sizes)[np.searchsorted(-sizes, -gaps)].tolist(), start=1
    ):
        matches = probe.passing(fingerprints[: end - gap] ^ fingerprints[gap:end])
        if len(matches := matches[buckets[matches] == buckets[matches + gap]]):
            yield indices[matches], indices[matches + gap]


def _find_component_roots(fingerprints: np.ndarray, probe: Probe) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, using breadth-first search."""
    roots = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = max(_PAIR_BATCH_SIZE // len(unvisited), 1)
            xors = fingerprints[frontier[:batch_size], None] ^ fingerprints[unvisited]
            is_neighbor = np.zeros(len(unvisited), bool)
            is_neighbor[probe.passing(xors.ravel()) % len(unvisited)] = True
            roots[unvisited[is_neighbor]] = root
            frontier = np.concatenate((frontier[batch_size:], unvisited[is_neighbor]))
            unvisited = unvisited[~is_neighbor]
    return roots


def union_pairs(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the two sets of each pair in place (union-find), keeping the lower label."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        higher = np.maximum(left, right)
        np.minimum.at(labels, higher, np.minimum(left, right))
        while not np.array_equal(roots := labels[labels[higher]], labels[higher]):
            labels[higher] = roots
        labels[:] = labels.take(labels)
