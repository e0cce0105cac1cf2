"""Test whether two strings are within a given Levenshtein distance."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import chunk_by_size, sizes_to_offsets

_ANCHOR_LENGTH = 12
# At this length and above, near-duplicates are faster to verify individually than in a batch.
_LONG_STRING_LENGTH = 1500

# Bitset size for comparing pairs in parallel, and columns processed between early-exit checks.
_BLOCK_BYTES, _STRIP = 1 << 12, 64

# The top bit of each 64-bit word is reserved for the addition carry.
_WORD_BITS = 63
_NUM_CHAR_CLASSES = 64
# Sized so that a batch of characters and their counts fits in the CPU cache.
_COUNT_BATCH_SIZE = 1 << 16


def is_similar(one: str, other: str, min_similarity: float) -> bool:
    """Return whether 1 - distance / length of the longer string is at least `min_similarity`."""
    limit = _max_edit_distance(one, other, min_similarity)
    if abs(len(one) - len(other)) > limit:
        return False
    return _distance_upper_bound(one, other, limit) <= limit or _within(
        *_strip_common_affixes(one, other), limit
    )


def is_similar_batch(
    one: str, candidates: list[str], min_similarity: float
) -> np.ndarray:
    """Return a boolean mask of the `candidates` that match `one` according to `is_similar`."""
    indices = np.arange(len(candidates))
    return make_pair_matcher([*candidates, one], min_similarity)(
        indices, np.full_like(indices, len(candidates))
    )


def make_pair_matcher(
    strings: list[str], min_similarity: float
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a vectorized `is_similar` that takes pairs of indices into `strings`."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    # Append the same suffix to every string to fill its last strip without changing any distance.
    starts, code_points = sizes_to_offsets(lengths + _STRIP), _code_points(
        (" " * _STRIP).join([*strings, ""])
    )
    dense_ids = np.cumsum(np.bincount(code_points, minlength=1) > 0)
    char_ids = dense_ids.astype(np.min_scalar_type(dense_ids[-1]))[code_points]
    # Pad the buffer because a band extends past both ends of its string.
    margin = int(8 * _band_bytes(lengths.max(initial=0))) + 2 * _STRIP
    char_ids, starts = np.pad(char_ids, margin), starts + margin

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        longer, shorter = np.where(
            lengths[left] >= lengths[right], (left, right), (right, left)
        )
        limits = ((1 - min_similarity) * lengths[longer] + 1e-9).astype(np.int64)
        length_diffs = lengths[longer] - lengths[shorter]
        is_match = np.zeros(len(left), bool)
        for i in np.flatnonzero(
            (length_diffs <= limits) & (lengths[longer] >= _LONG_STRING_LENGTH)
        ):
            is_match[i] = _is_similar_by_upper_bound(
                strings[left[i]], strings[right[i]], min_similarity
            )
        pending = np.flatnonzero((length_diffs <= limits) & ~is_match)
        pending = pending[np.argsort(limits[pending])]
        pairs = np.stack(
            (starts[longer], starts[shorter], lengths[shorter], length_diffs, limits)
        )
        # A block's cost depends on its widest band, so bucket widths to within a factor of two.
        width_exponents = np.frexp(_band_bytes(limits[pending]))[1]
        for bucket in np.split(pending, np.flatnonzero(np.diff(width_exponents)) + 1):
            for block in chunk_by_size(_band_bytes(limits[bucket]), _BLOCK_BYTES):
                if len(indices := bucket[block]) > 1:
                    is_match[indices] = _within_distance_batch(
                        char_ids, *pairs[:, indices]
                    )
                else:
                    one = strings[left[indices[0]]]
                    other = strings[right[indices[0]]]
                    is_match[indices] = is_similar(one, other, min_similarity)
        return is_match

    return match_pairs


def character_classes(text: str) -> np.ndarray:
    """Map each character to an ASCII class byte, which is all that `may_be_similar` needs."""
    return (
        _code_points(text).astype(np.uint8) & _NUM_CHAR_CLASSES - 1 | _NUM_CHAR_CLASSES
    )


def passes_char_count_filter(
    classes: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Apply a cheaper prefilter that never rejects a pair accepted by `may_be_similar`.

    Counts the characters two strings share, ignoring order. `classes` holds the concatenated
    `character_classes` of the strings, delimited by `offsets`, and the two rows of `pairs` hold
    string indices.
    """
    lengths = np.diff(offsets)
    counts = np.empty(
        (len(lengths), _NUM_CHAR_CLASSES), np.min_scalar_type(lengths.max(initial=0))
    )
    for block in chunk_by_size(lengths + _NUM_CHAR_CLASSES, _COUNT_BATCH_SIZE):
        flat_counts = counts[block].ravel()
        row_offsets = np.repeat(
            np.arange(0, len(flat_counts), _NUM_CHAR_CLASSES), lengths[block]
        )
        class_ids = (
            classes[offsets[block.start] : offsets[block.stop]] - _NUM_CHAR_CLASSES
        )
        flat_counts[:] = np.bincount(
            row_offsets + class_ids, minlength=len(flat_counts)
        )
    left_counts, right_counts = counts.take(pairs, axis=0)
    overlap = np.einsum("ij->i", np.minimum(left_counts, right_counts))
    max_lengths = lengths[pairs].max(axis=0)
    return max_lengths - overlap <= (1 - min_similarity) * max_lengths + 1e-9


def may_be_similar(
    left: list[str], right: list[str], min_similarity: float
) -> np.ndarray:
    """Prefilter a batch of short string pairs, never rejecting a pair accepted by `is_similar`.

    Unedited characters form a common subsequence, so the longest common subsequence (LCS) gives an
    upper bound on similarity.
    """
    lengths = np.array([list(map(len, left)), list(map(len, right))])
    left_classes = _char_class_matrix(left, lengths[0], _NUM_CHAR_CLASSES)
    right_classes = _char_class_matrix(right, lengths[1], _NUM_CHAR_CLASSES + 1)
    word_mask = np.uint64((1 << _WORD_BITS) - 1)
    carries = np.zeros(right_classes.shape, np.uint64)
    lcs_lengths = np.zeros(len(left), np.int64)
    for start in range(0, len(left_classes), _WORD_BITS):
        word = left_classes[start : start + _WORD_BITS]
        match_masks = np.zeros(len(left) * (_NUM_CHAR_CLASSES + 2), np.uint64)
        bits = np.uint64(1) << np.arange(len(word), dtype=np.uint64)
        np.add.at(match_masks, word.ravel(), bits.repeat(len(left)))
        unmatched = np.full(len(left), word_mask)
        for matches, total in zip(match_masks.take(right_classes), carries):
            matches &= unmatched
            total += unmatched
            total += matches
            unmatched ^= matches
            unmatched |= total
            unmatched &= word_mask
        carries >>= _WORD_BITS
        lcs_lengths += _WORD_BITS - np.bitwise_count(unmatched)
    max_lengths = lengths.max(axis=0)
    return max_lengths - lcs_lengths <= (1 - min_similarity) * max_lengths + 1e-9


def _max_edit_distance(one: str, other: str, min_similarity: float) -> int:
    return int((1 - min_similarity) * max(len(one), len(other)) + 1e-9)


def _is_similar_by_upper_bound(one: str, other: str, min_similarity: float) -> bool:
    limit = _max_edit_distance(one, other, min_similarity)
    return _distance_upper_bound(one, other, limit) <= limit


def _band_bytes(limits: np.ndarray) -> np.ndarray:
    """Return the bytes needed for the diagonals within each limit, a carry and a strip counter."""
    return limits // 8 + 2


def _within_distance_batch(
    char_ids: np.ndarray,
    longer_starts: np.ndarray,
    shorter_starts: np.ndarray,
    columns: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Run the `_within` check on a batch of pairs using Hyyro's diagonal band algorithm.

    The shorter string has `columns` characters and the longer one `length_diffs` more. An alignment
    within the limit stays in a band of that many diagonals, and the bands of all pairs are packed
    into one bitset.
    """
    band_bytes = int(_band_bytes(limits).max())
    bits = np.arange(8 * band_bytes)
    upper_widths = (limits - length_diffs) // 2
    final_diagonals = upper_widths + length_diffs
    distances = length_diffs.copy()
    flags = (
        bits >= upper_widths[:, None],
        bits < upper_widths[:, None],
        bits == final_diagonals[:, None],
    )
    in_band = np.broadcast_to(bits < bits[-1], flags[0].shape)
    state = np.packbits(
        np.stack((*flags, in_band)) & in_band, axis=2, bitorder="little"
    )
    active, column_offset = np.arange(len(limits)), 0
    rows, strips = (
        sliding_window_view(char_ids, width)
        for width in (_STRIP + len(bits) - 1, _STRIP)
    )
    while len(active):
        windows = sliding_window_view(
            rows[(longer_starts - upper_widths)[active] + column_offset],
            len(bits),
            axis=1,
        )
        match_masks = np.equal(
            windows,
            strips[shorter_starts[active] + column_offset][:, :, None],
            order="C",
        )
        match_masks = (
            np.packbits(match_masks, bitorder="little")
            .view(f"V{band_bytes}")
            .reshape(-1, _STRIP)
        )
        vert_pos, vert_neg, final_mask, band_mask = map(_to_bitset, state)
        zero_counts = 0
        for column_masks in match_masks.T.copy():
            matches = _to_bitset(column_masks) | vert_neg
            diag_zero = (
                ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
            ) & band_mask
            horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
            diag_shifted = diag_zero >> 1 & band_mask
            vert_pos, vert_neg = (
                diag_zero & vert_pos | band_mask ^ (diag_shifted | horiz_pos),
                diag_shifted & horiz_pos,
            )
            zero_counts += diag_zero & final_mask
        packed = (
            bitset.to_bytes(len(active) * band_bytes, "little")
            for bitset in (vert_pos, vert_neg, zero_counts)
        )
        state[0], state[1], counts = np.frombuffer(b"".join(packed), np.uint8).reshape(
            3, -1, band_bytes
        )
        low, high = np.take_along_axis(
            counts, final_diagonals[active, None] // 8 + [0, 1], 1
        ).T.astype(int)
        distances[active] += _STRIP - ((high << 8 | low) >> final_diagonals[active] % 8)
        column_offset += _STRIP
        undecided = (distances[active] <= limits[active]) & (
            columns[active] > column_offset
        )
        active, state = active[undecided], state[:, undecided]
    return distances <= limits


def _to_bitset(packed: np.ndarray) -> int:
    return int.from_bytes(packed.tobytes(), "little")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _char_class_matrix(
    strings: list[str], lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    """Return a (position, string) matrix of character classes, with a disjoint range per string."""
    classes = np.full((len(strings), lengths.max()), pad_value, np.uint8)
    in_bounds = np.arange(lengths.max(), dtype=np.int32) < lengths[:, None].astype(
        np.int32
    )
    classes[in_bounds] = character_classes("".join(strings)) - _NUM_CHAR_CLASSES
    return np.ascontiguousarray(classes.T) + np.arange(len(strings)) * (
        _NUM_CHAR_CLASSES + 2
    )


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Remove the common prefix and suffix, which does not change the edit distance."""
    lengths = range(1, min(len(one), len(other)) + 1)
    prefix_len = bisect_left(lengths, True, key=lambda n: one[:n] != other[:n])
    suffix_len = bisect_left(
        lengths[: len(lengths) - prefix_len], True, key=lambda n: one[-n:] != other[-n:]
    )
    return (
        one[prefix_len : len(one) - suffix_len],
        other[prefix_len : len(other) - suffix_len],
    )


def _distance_upper_bound(one: str, other: str, limit: int) -> int:
    """Return the cost of an alignment anchored on common substrings, exiting early above `limit`.

    If the cost exceeds `limit`, any value above `limit` may be returned. The alignment may not be
    optimal, but it confirms near-duplicates in time that scales with their number of edits.
    """
    one, other = _strip_common_affixes(one, other)
    if min(len(one), len(other)) > _ANCHOR_LENGTH:
        for anchor_pos in (len(one) // 2, len(one) // 4, len(one) * 3 // 4):
            slack = abs(len(one) - len(other)) + 4 * _ANCHOR_LENGTH
            anchor = one[anchor_pos : anchor_pos + _ANCHOR_LENGTH]
            match_pos = other.find(
                anchor, max(anchor_pos - slack, 0), anchor_pos + slack + _ANCHOR_LENGTH
            )
            if match_pos >= 0:
                cost = _distance_upper_bound(one[:anchor_pos], other[:match_pos], limit)
                if cost > limit:
                    return cost
                return cost + _distance_upper_bound(
                    one[anchor_pos:], other[match_pos:], limit - cost
                )
    return max(len(one), len(other))


def _within(one: str, other: str, limit: int) -> bool:
    """Return whether the exact edit distance is at most `limit`, using Myers' algorithm.

    Each column of the distance matrix is stored as two bitsets of positive and negative deltas.
    """
    shorter, longer = sorted((one, other), key=len)
    match_masks: dict[str, int] = {}
    for i, char in enumerate(longer):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = full_mask, 0

    def final_diagonal_distance(column: int) -> int:
        prefix_mask = (1 << column + len(longer) - len(shorter)) - 1
        return (
            column
            + (vert_pos & prefix_mask).bit_count()
            - (vert_neg & prefix_mask).bit_count()
        )

    for column, char in enumerate(shorter):
        # Distances never decrease along a diagonal, so the final diagonal gives a lower bound.
        if column % 64 == 0 and final_diagonal_distance(column) > limit:
            return False
        matches = match_masks.get(char, 0) | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos, vert_neg = (
            horiz_neg | full_mask ^ (diag_zero | horiz_pos)
        ) & full_mask, diag_zero & horiz_pos & full_mask
    return final_diagonal_distance(len(shorter)) <= limit
