"""Deduplicate and cache text fragments so that each distinct word is encoded once.

Byte-level tokenizers pre-tokenize text with a regex and then encode each match independently. A
text can therefore be split wherever the pattern guarantees a match boundary, and since most
fragments repeat, only a few percent reach the tokenizer.

Token ids are packed into a binary value of little-endian unsigned 32-bit integers. Spark moves and
hashes it as a single block, and `numpy.frombuffer(ids, ID_TYPE)` reads it without copying.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    WHITE_SPACE,
    byte_lookup_table,
    to_binary_array,
    distinct,
    to_bytes_and_offsets,
)

ID_TYPE = np.dtype("<u4")

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_SPACE = byte_lookup_table(WHITE_SPACE)
# The UTF-8 leading bytes of all Unicode whitespace characters.
_MAY_START_SPACE = byte_lookup_table(WHITE_SPACE + b"\xc2\xe1\xe2\xe3")

# Together these limit each worker's fragment cache to about 100 MB.
_CACHE_SIZE = 680_000
_MAX_CACHED_LENGTH = 32


class FragmentEncoder:
    """Encodes batches of texts using a function that returns the packed ids of one fragment.

    Set `splittable` to false for tokenizers that do not use `SPLIT_PATTERN`; each text is then
    treated as a single fragment.
    """

    def __init__(self, encode_fn: Callable[[bytes], bytes], splittable: bool):
        self._encode = encode_fn
        self._cuttable = splittable
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(texts)
        split_offsets = (
            _find_safe_split_offsets(data, offsets)
            if self._cuttable
            else np.unique(offsets)
        )
        fragments, inverse = distinct(to_binary_array(data, split_offsets))
        ids, id_offsets = to_bytes_and_offsets(
            pa.array(self._ids_of(fragments), pa.large_binary()).take(inverse)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(split_offsets, offsets)])

    def _ids_of(self, fragments: np.ndarray) -> list[bytes]:
        cache = self._known
        encoded = list(map(cache.get, fragments))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        misses = fragments[miss_indices]
        # Common words are cached early, so evict the newest entries first (LIFO).
        while cache and len(cache) + len(misses) > _CACHE_SIZE:
            cache.popitem()
        for i, fragment in zip(miss_indices, misses):
            encoded[i] = ids = self._encode(fragment)
            if len(fragment) <= _MAX_CACHED_LENGTH:
                cache[fragment] = ids
        return encoded


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus further split points that leave the pattern's matches unchanged.

    A match always ends where a run of letters ends. A match always starts at the last whitespace
    before a visible character, and unless that is a plain space, it forms the entire match.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    space_offsets = np.flatnonzero((data <= ord(" ")) & ~is_split[1:])
    space_offsets = space_offsets[
        _IS_SPACE[data[space_offsets]] & ~_MAY_START_SPACE[data[1:][space_offsets]]
    ]
    is_split[space_offsets] = True
    is_split[space_offsets[data[space_offsets] != ord(" ")] + 1] = True
    is_letter = (data | 0x20) - ord("a") < 26
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_split)
