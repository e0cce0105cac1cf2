"""Vectorized helpers that process a batch of texts as one byte buffer, avoiding per-word loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Word separators: space and the control characters from tab to carriage return.
WHITE_SPACE = b" \t\n\v\f\r"


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    if pa.types.is_fixed_size_binary(values.type):
        data = np.frombuffer(values.buffers()[1] or b"", np.uint8)
        width = values.type.byte_width
        return (
            data[values.offset * width :][: len(values) * width],
            np.arange(len(values) + 1) * width,
        )
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each item's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return slices of consecutive items whose sizes sum to roughly `target_size`."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def distinct(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and the index of each input value among them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes below `len(values)`, one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def repeats(values: np.ndarray) -> np.ndarray:
    """Return the unordered indices of duplicate uint64 values, omitting one occurrence of each.

    Values are inserted into a hash table. The few that collide with a different value are rehashed.
    """
    hash_bits = len(values).bit_length() + 2
    index_dtype = np.min_scalar_type(len(values))
    hash_table = np.empty(1 << hash_bits, index_dtype)
    indices = np.arange(len(values), dtype=index_dtype)
    pending = None
    duplicates = [np.empty(0, np.int64)]
    while len(values) > 1:
        values = values * np.uint64(0x9E3779B97F4A7C15)
        slots = (values >> np.uint64(64 - hash_bits)).view(np.int64)
        local_indices = indices[: len(values)]
        hash_table[slots] = local_indices
        stored_indices = hash_table.take(slots)
        collisions = np.flatnonzero(stored_indices != local_indices)
        values, stored_values = values.take(collisions), values.take(
            stored_indices.take(collisions)
        )
        pending = collisions if pending is None else pending.take(collisions)
        is_duplicate = values == stored_values
        duplicates.append(pending.compress(is_duplicate))
        values = values.compress(~is_duplicate)
        pending = pending.compress(~is_duplicate)
    return np.concatenate(duplicates)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary array."""
    uniques, inverse = distinct(values)
    return np.fromiter(map(xxh3_64_intdigest, uniques), np.uint64, len(uniques))[
        inverse
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
