"""Byte-level BPE as a tree reduction over a monoid of encodings.

BPE repeatedly merges the adjacent pair whose bytes have the lowest rank. A token sequence is a
valid BPE encoding if and only if every adjacent pair is stable, i.e. unchanged when re-encoded in
isolation: the first merge across a boundary would also happen with only those two tokens present.
Two encodings can therefore be joined by re-encoding a window around their boundary, widening it
until the pairs at both edges are stable. This join is associative, with the empty encoding as its
identity.

Token ids match those of tiktoken for the same ranks and pattern, without special tokens.
All three operators are narrow transformations with no shuffle; only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
import struct
from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import to_bytes_and_offsets
from tillhouse.llm.fragments import ID_TYPE, SPLIT_PATTERN, FragmentEncoder
from tillhouse.llm.frames import Batch, sanitize_text, with_batch_columns

Tokens = tuple[bytes, ...]

_LEAF_BYTES = 6
_LEAF_IDS = 4096
_WINDOW_CACHE_SIZE = 1 << 17
_MAX_CACHED_LENGTH = 32


def encode_texts(
    docs_df: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an `ids` column with the packed token ids of `text`. Null or empty text yields no ids.

    `ranks_file` has one line per token: its base64-encoded bytes, a space and its rank.
    """
    get_codec = _broadcast_codec(docs_df, ranks_file, pattern)
    return with_batch_columns(
        docs_df,
        lambda texts: {"ids": get_codec().encode(texts)},
        "ids binary",
        sanitize_text(),
    )


def decode_ids(df: DataFrame, ranks_file: str) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from the packed `ids`.

    Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    get_codec = _broadcast_codec(df, ranks_file, SPLIT_PATTERN)
    return with_batch_columns(
        df,
        lambda ids: {"decoded": get_codec().decode(ids)},
        "decoded binary",
        col("ids"),
    )


def round_trip(
    docs_df: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply `encode_texts` and then `decode_ids` in a single pass through the Python workers."""
    get_codec = _broadcast_codec(docs_df, ranks_file, pattern)

    def encode_and_decode(texts: pa.Array) -> Batch:
        ids = get_codec().encode(texts)
        return {"ids": ids, "decoded": get_codec().decode(ids)}

    return with_batch_columns(
        docs_df, encode_and_decode, "ids binary, decoded binary", sanitize_text()
    )


class MergeTree:
    """Encodes byte strings by recursively splitting them and joining the encoded halves."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._rank = ranks.get
        self._remembered = lru_cache(_WINDOW_CACHE_SIZE)(self._merge)

    def encode(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._remembered(data)
        # Runs of a repeated byte merge in powers of two, so splitting at a power of two keeps
        # the boundary stable.
        mid = 1 << (len(data) // 3).bit_length() if len(data) > 32 else len(data) // 2
        return self.join(self.encode(data[:mid]), self.encode(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Return the encoding of the concatenated bytes of `left` and `right`."""
        num_left = num_right = 1
        while left and right:
            window = self._window(b"".join(left[-num_left:] + right[:num_right]))
            if num_left < len(left) and not self._stable(
                left[-num_left - 1], window[0]
            ):
                num_left *= 2
            elif num_right < len(right) and not self._stable(
                window[-1], right[num_right]
            ):
                num_right *= 2
            else:
                return left[:-num_left] + window + right[num_right:]
        return left + right

    def _stable(self, first: bytes, second: bytes) -> bool:
        return self._window(first + second) == (first, second)

    def _window(self, data: bytes) -> Tokens:
        return (
            self._remembered(data)
            if len(data) <= _MAX_CACHED_LENGTH
            else self._merge(data)
        )

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window directly, merging lowest rank first and leftmost on ties."""
        size, get_rank = len(data), self._rank
        # Linked list of tokens, indexed by start offset: each token's end (0 once merged into its
        # predecessor) and its predecessor's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size - 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, stop: int) -> None:
            if (rank := get_rank(data[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, stop = heapq.heappop(heap)
            boundary = ends[start]
            if 0 < boundary < stop and ends[boundary] == stop:
                ends[start], ends[boundary] = stop, 0
                if start:
                    push_candidate(prev_starts[start], stop)
                if stop < size:
                    prev_starts[stop] = start
                    push_candidate(start, ends[stop])
        return tuple(data[start:end] for start, end in enumerate(ends) if end)


class Codec:
    """Batch encoder and decoder for a single vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tree = MergeTree(ranks)
        self._matches = regex.compile(pattern).findall
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.encode = FragmentEncoder(self._encode_fragment, pattern == SPLIT_PATTERN)

    def decode(self, ids: pa.Array) -> list[bytes]:
        return [
            self._concatenate(np.frombuffer(row or b"", ID_TYPE))
            for row in ids.to_pylist()
        ]

    def _encode_fragment(self, fragment: bytes) -> bytes:
        tokens: list[bytes] = []
        for match in map(str.encode, self._matches(fragment.decode())):
            # A match found in the vocabulary is a single token, even if no merges produce it.
            tokens += (match,) if match in self._ranks else self._tree.encode(match)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) > _LEAF_IDS:
            mid = len(ids) // 2
            return self._concatenate(ids[:mid]) + self._concatenate(ids[mid:])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return to_bytes_and_offsets(tokens)[0].tobytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the content of a ranks file into a token-to-rank mapping."""
    lines = (line.split() for line in content.splitlines() if line)
    return {b64decode(token): int(rank) for token, rank in lines}


def _broadcast_codec(
    df: DataFrame, ranks_file: str, pattern: str
) -> Callable[[], Codec]:
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )
    return lambda: _get_worker_codec(ranks_broadcast.value, pattern)


@lru_cache(maxsize=1)
def _get_worker_codec(content: bytes, pattern: str) -> Codec:
    return Codec(parse_ranks(content), pattern)
