"""MinHash LSH candidate generation for edit-similarity checks.

A string's sketch holds one byte from each of 128 MinHashes. Another 16 MinHashes serve as shuffle
keys, one per "route" (LSH table). Within a task, sketches are compared if they also match on one of
16 two-byte bands. Each pair of strings therefore has 256 chances to collide, each with a
probability of roughly their Jaccard similarity cubed.

Edits cannot move a shingle far, so each MinHash covers only one of up to four segments of a string.
Similar strings still match segment by segment, whereas words shared by unrelated strings can occur
anywhere. Keys shared by many strings use longer and more numerous bands, which preserves recall
while keeping the number of false positives per string low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache, lru_cache, partial, reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.llm.arrays import (
    chunk_by_size,
    factorize,
    to_binary_array,
    splitmix64,
    sizes_to_offsets,
    expand_group_indices,
    to_bytes_and_offsets,
)
from tillhouse.llm.bundles import (
    bundle_schema,
    pack_bundles,
    find_skewed_shards,
    assign_bundle_tiles,
    coalesce_batches,
    integers,
    tile_to_shard,
    get_task_count,
    to_contiguous_array,
)
from tillhouse.llm.edits import (
    character_classes,
    may_be_similar,
    passes_char_count_filter,
)
from tillhouse.llm.frames import Batch, map_batches, map_groups
from tillhouse.llm.hamming import union_pairs
from tillhouse.scratch import materialized

_ROUTES = 16
_BANDS = 16
_SKETCH_BYTES = 128
_PARTS = 4
_KEY_COLUMNS = [f"key{route}" for route in range(_ROUTES)]

SKETCHES_SCHEMA = (
    "id bigint, length int, width int, sketch binary, short string, "
    + ", ".join(f"{key} int" for key in _KEY_COLUMNS)
)
# Columns shuffled for every route, in addition to that route's key.
_PAYLOAD_COLUMNS = ["id", "length", "width", "sketch", "short"]
# One column per shingle width, since sketches of different widths are never compared. The last
# column also holds all larger widths.
_WIDTH_COLUMNS = [f"width{width}" for width in range(2, 8)]
BUNDLES_SCHEMA = ", ".join(
    f"{name} struct<{bundle_schema([*_PAYLOAD_COLUMNS, *_KEY_COLUMNS])}>"
    for name in _WIDTH_COLUMNS
)

_PERMUTATIONS = (
    splitmix64(np.arange(_ROUTES + _SKETCH_BYTES, dtype=np.uint64)).astype(np.uint32)
    | 1
)

# Numbers of matching sketch bytes that unrelated strings in the same language rarely reach, for
# widths up to _SHORT_WIDTH, _SHORT_WIDTH + 1, and larger widths respectively.
_ABOVE_CHANCE_THRESHOLDS = (22, 20, 18)
# Pairs with at least this many matching bytes are linked without comparing their characters.
_NEAR_DUPLICATE_AGREEMENT = 64
# False positives are common up to this width, so the strings are shuffled too, to filter them out.
_SHORT_WIDTH = 4
# Two clusters connected by at least this many candidate pairs are treated as a real match.
_MANY_PAIRS_THRESHOLD = 8

# Hot-key thresholds: bands grow by one byte each time a key's row count reaches one of these.
_CROWDS = (1 << 10, 3 << 14)
# Band count multiplier per extra byte. Preserves recall for Jaccard similarity >= 1 / _EXTRA_BANDS.
_EXTRA_BANDS = 5

# Batch sizes for values, sketches and pairs, chosen to roughly fit in the CPU cache.
_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 1 << 11
_PAIR_BATCH_SIZE = 1 << 10
# Up to this many rows, 32 bits can hold both the row index and enough of the band hash.
_NARROW_ROWS = 1 << 14
# Routes share a shuffle only up to this many rows or this multiple of the total sketch bytes, so
# a large job never has all of its shuffle data on disk at once.
_SHUFFLE_ROWS, _SHUFFLE_SHARE = 500_000, 1.5


def compute_sketches(
    ids: np.ndarray, strings: list[str], min_similarity: float
) -> Iterator[Batch]:
    """Yield `SKETCHES_SCHEMA` rows for each string at every width that it or a longer match can use."""
    all_lengths = np.fromiter(map(len, strings), np.int32, len(strings))
    min_widths = _shingle_widths(all_lengths)
    max_widths = _shingle_widths(np.floor(all_lengths / min_similarity + 1e-9))
    for width in range(max_widths.max(initial=0) + 1):
        if not len(
            indices := np.flatnonzero((min_widths <= width) & (width <= max_widths))
        ):
            continue
        selected = [strings[i] for i in indices.tolist()]
        lengths = all_lengths[indices]
        keys, sketches = _compute_signatures(selected, width)
        short = character_classes("".join(selected) if width <= _SHORT_WIDTH else "")
        rows = _build_sketch_batch(
            ids[indices], lengths, np.full_like(lengths, width), sketches, short
        )
        yield {**rows, **dict(zip(_KEY_COLUMNS, keys.T.copy()))}


def build_sketch_bundles(
    ids: np.ndarray, strings: list[str], min_similarity: float
) -> Batch:
    """Pack the output of `compute_sketches` into one `BUNDLES_SCHEMA` row. Missing widths are null."""
    tables_by_width = {name: [] for name in _WIDTH_COLUMNS}
    for rows in compute_sketches(ids, strings, min_similarity):
        tables_by_width.get(
            f"width{rows['width'][0]}", tables_by_width[_WIDTH_COLUMNS[-1]]
        ).append(pa.table(rows))

    def pack_tables(tables: list[pa.Table]) -> pa.Array:
        rows = pa.concat_tables(tables)
        return pa.record_batch(
            pack_bundles(rows, np.array([0, len(rows)]))
        ).to_struct_array()

    return {
        name: pack_tables(tables) if tables else [None]
        for name, tables in tables_by_width.items()
    }


def bundle_size_aggregates() -> dict[str, Column]:
    """Return aggregates for the sketch count and byte size per width of a `BUNDLES_SCHEMA` table."""
    aggregates = {}
    for name in _WIDTH_COLUMNS:
        aggregates[f"{name}_count"] = expr(
            f"sum(length({name}.sketch)) div {_SKETCH_BYTES}"
        )
        aggregates[f"{name}_bytes"] = F.sum(
            sum(F.length(f"{name}.{field}") for field in _PAYLOAD_COLUMNS)
        )
    return aggregates


def find_clusters_by_width(
    bundles_df: DataFrame,
    sizes: Mapping[str, int | None],
    min_similarity: float,
    shard_points: int,
) -> DataFrame:
    """Run `find_overlapping_clusters` on each width of a materialized `BUNDLES_SCHEMA` table.

    `sizes` holds the results of `bundle_size_aggregates`. Each width is only a fraction of the
    sketches, so one scan can serve several routes within the disk space that a single route over
    all widths would need. Rare widths are searched together.
    """
    bytes_by_width = {name: sizes[f"{name}_bytes"] or 0 for name in _WIDTH_COLUMNS}
    shuffle_budget = max(
        _SHUFFLE_SHARE * sum(bytes_by_width.values()), _SHUFFLE_ROWS * _SKETCH_BYTES
    )
    sorted_columns = sorted(_WIDTH_COLUMNS, key=bytes_by_width.get)
    num_rare = max(
        (
            np.cumsum([bytes_by_width[name] for name in sorted_columns]) * _ROUTES
            <= shuffle_budget
        ).sum(),
        1,
    )
    cluster_dfs = []
    for names in [
        sorted_columns[:num_rare],
        *([name] for name in sorted_columns[num_rare:]),
    ]:
        width_dfs = (
            bundles_df.select(f"{name}.*").filter("id IS NOT NULL") for name in names
        )
        sketches_df = reduce(DataFrame.union, width_dfs)
        count = sum(sizes[f"{name}_count"] or 0 for name in names)
        routes_per_shuffle = int(
            shuffle_budget / max(sum(map(bytes_by_width.get, names)), 1)
        )
        cluster_dfs.append(
            find_overlapping_clusters(
                sketches_df, count, min_similarity, shard_points, routes_per_shuffle
            )
        )
    return reduce(DataFrame.union, cluster_dfs)


def find_overlapping_clusters(
    sketches_df: DataFrame,
    count: int,
    min_similarity: float,
    shard_points: int,
    routes_per_shuffle: int = 1,
) -> DataFrame:
    """Return (cluster, id) rows for clusters that may contain pairs with the given edit similarity.

    `sketches_df` is a materialized table of `count` rows from `compute_sketches`, which are much
    faster to read when bundled. Clusters may overlap or repeat, and are identified by their minimum
    id. `shard_points` controls the task size, and `routes_per_shuffle` is the number of routes
    whose shuffle data fits on disk at once.
    """
    num_shards = max(count // shard_points, 1)
    shard_capacity = 4 * shard_points
    num_shuffles = ceil(
        _ROUTES / max(_SHUFFLE_ROWS // max(count, 1), routes_per_shuffle)
    )
    spark = sketches_df.sparkSession
    step = ceil(_ROUTES / num_shuffles)
    # A second coalesce overrides the first, so never request more partitions than the caller did.
    num_read_tasks = min(
        get_task_count(spark, num_shards * step), sketches_df.rdd.getNumPartitions()
    )
    sketches_df = sketches_df.coalesce(max(num_read_tasks, 1))

    def get_shard_ids(route: int, rows: pa.Table) -> np.ndarray:
        return (
            integers(rows[_KEY_COLUMNS[route]], np.int32).astype(np.int64)
            % num_shards
            * _ROUTES
            + route
        )

    def iter_shard_ids(rows: pa.Table) -> Iterator[np.ndarray]:
        return (get_shard_ids(route, rows) for route in range(_ROUTES))

    keys_df = sketches_df.select(_KEY_COLUMNS)
    skewed_shards = (
        find_skewed_shards(keys_df, iter_shard_ids, shard_capacity)
        if count > shard_capacity
        else {}
    )

    def assign_tiles(
        routes: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Batch]:
        for bundles in coalesce_batches(batches):
            rows = _unpack_bundles(bundles)
            for route in routes:
                keyed_rows = rows.append_column(
                    "key", [integers(bundles[_KEY_COLUMNS[route]], np.int32)]
                )
                yield from assign_bundle_tiles(
                    keyed_rows, get_shard_ids(route, bundles), skewed_shards
                )

    def search_tile(tile: pa.Table) -> Batch:
        rows = _unpack_bundles(tile).append_column(
            "key", [integers(tile["key"], np.int32)]
        )
        route = np.full(len(rows), tile_to_shard(tile) % _ROUTES, np.int8)
        return _cluster_tile(min_similarity, rows.append_column("route", [route]))

    cluster_dfs = []
    schema = f"tile bigint, key binary, {bundle_schema(_PAYLOAD_COLUMNS)}"
    for first_route in range(0, _ROUTES, step):
        routes = range(_ROUTES)[first_route : first_route + step]
        skew_splits = [
            skewed_shards[shard] for shard in skewed_shards if shard % _ROUTES in routes
        ]
        num_tasks = get_task_count(spark, num_shards * len(routes), skew_splits)
        projected_df = sketches_df.select(
            *_PAYLOAD_COLUMNS, *_KEY_COLUMNS[first_route : first_route + step]
        )
        tiles_df = map_batches(
            projected_df, partial(assign_tiles, routes), schema
        ).repartition(num_tasks, "tile")
        clusters_df = map_groups(
            tiles_df, "tile", search_tile, "cluster bigint, id bigint"
        )
        cluster_dfs.append(materialized(clusters_df)[0])
    return reduce(DataFrame.union, cluster_dfs)


def make_overlap_scorer(
    strings: list[str], min_similarity: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that scores a string against others by sketch agreement above the threshold.

    Each pair is scored at both strings' widths and the higher margin is used, so scores are symmetric.
    """
    widths = _shingle_widths(np.fromiter(map(len, strings), np.int64, len(strings)))

    @cache
    def get_sketches_and_threshold(width: int) -> tuple[np.ndarray, int]:
        return _compute_signatures(strings, width)[1], int(
            _min_agreement(width, min_similarity)
        )

    def score_at_width(width: int, query: int, candidates: np.ndarray) -> np.ndarray:
        sketches, threshold = get_sketches_and_threshold(width)
        return (
            _agreement(sketches[query], sketches.take(candidates, axis=0)).astype(
                np.int16
            )
            - threshold
        )

    def score(query: int, candidates: np.ndarray) -> np.ndarray:
        query_width = int(widths[query])
        candidate_widths = widths[candidates]
        margins = score_at_width(query_width, query, candidates)
        for width in set(candidate_widths[candidate_widths != query_width].tolist()):
            mask = candidate_widths == width
            margins[mask] = np.maximum(
                margins[mask], score_at_width(width, query, candidates[mask])
            )
        return margins

    return score


@lru_cache(1 << 12)
def _shingle_width(length: int) -> int:
    """Return the shingle width for a string of the given length.

    Short strings need short shingles to tolerate edits, but long strings share those by chance.
    """
    return 2 + int(log(max(length / 8, 1), 2.5))


def _shingle_widths(lengths: np.ndarray) -> np.ndarray:
    unique_lengths, inverse = np.unique(lengths, return_inverse=True)
    return np.array(
        [_shingle_width(int(length)) for length in unique_lengths.tolist()], np.int64
    )[inverse]


def _build_sketch_batch(
    ids: np.ndarray,
    lengths: np.ndarray,
    widths: np.ndarray,
    sketch: np.ndarray,
    short: np.ndarray,
) -> Batch:
    """Build the payload columns from the concatenated bytes of the sketches and short strings."""
    return {
        "id": ids,
        "length": lengths,
        "width": widths,
        "sketch": to_binary_array(
            sketch.ravel(), np.arange(len(ids) + 1) * _SKETCH_BYTES
        ),
        "short": to_binary_array(
            short, sizes_to_offsets(lengths * (widths <= _SHORT_WIDTH))
        ).view(pa.string()),
    }


def _unpack_bundles(rows: pa.Table) -> pa.Table:
    """Unpack bundles into one row per sketch, without the key columns."""
    lengths, widths = (integers(rows[name], np.int32) for name in ("length", "width"))
    sketch, short = (
        to_bytes_and_offsets(to_contiguous_array(rows[name]))[0]
        for name in ("sketch", "short")
    )
    columns = _build_sketch_batch(
        integers(rows["id"], np.int64), lengths, widths, sketch, short
    )
    # Fixed-size binary values are much faster to reorder.
    buffers = [None, pa.py_buffer(sketch)]
    fixed_size_sketches = pa.Array.from_buffers(
        pa.binary(_SKETCH_BYTES), len(widths), buffers
    )
    return pa.table({**columns, "sketch": fixed_size_sketches})


def _compute_signatures(
    strings: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shuffle keys (one per route) and the sketch bytes, each with one row per string."""
    keys = np.empty((len(strings), _ROUTES), np.int32)
    sketches = np.empty((len(strings), _SKETCH_BYTES), np.uint8)
    for block in chunk_by_size(np.fromiter(map(len, strings), np.int64), _BATCH_SIZE):
        hashes = splitmix64(_compute_minhashes(strings[block], width).astype(np.uint64))
        keys[block], sketches[block] = hashes[:, :_ROUTES], hashes[:, _ROUTES:]
    return keys, sketches


def _compute_minhashes(strings: list[str], width: int) -> np.ndarray:
    """Return one row of MinHashes per string, with columns cycling through the string's segments.

    Strings are padded at both ends so that all characters have equal weight. Short strings use
    fewer segments, because a single edit would shift most of a segment's shingles into the next.
    """
    padded = ("\n" * (width - 1)).join(["", *strings, ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + width - 1
    )
    shingles = np.ones(offsets[-1], np.uint32)
    buffer = np.empty_like(shingles)
    for shift in range(width):
        shingles += code_points[shift : shift + len(shingles)]
        shingles *= np.uint32(0x9E3779B1)
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        shingles ^= np.right_shift(shingles, 15, out=buffer)
        shingles *= np.uint32(multiplier)
    shingles |= 1
    num_segments = min(2 ** (width - 2), _PARTS)
    segment_starts = (
        offsets[:-1, None]
        + np.diff(offsets)[:, None] * np.arange(num_segments) // num_segments
    ).ravel()
    minhashes = np.empty(
        (len(_PERMUTATIONS) // num_segments, len(segment_starts)), np.uint32
    )
    for permutation, row in zip(_PERMUTATIONS[::num_segments], minhashes):
        np.minimum.reduceat(
            np.multiply(shingles, permutation, out=buffer), segment_starts, out=row
        )
    # View each string's segments as a single value so that the transpose keeps them together.
    return minhashes.view(f"V{4 * num_segments}").T.copy().view(np.uint32)


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    popcounts = np.bitwise_count(
        np.packbits(left == right, bitorder="little").view(np.uint64)
    )
    return popcounts[::2] + popcounts[1::2]


def _min_agreement(widths: np.ndarray | int, min_similarity: float) -> np.ndarray:
    """Return a threshold three standard deviations below the agreement expected after random edits."""
    intact_fraction = min_similarity**widths
    jaccard = intact_fraction / (2 - intact_fraction)
    expected = _SKETCH_BYTES * jaccard
    lower_bound = expected - 3 * np.sqrt(expected * (1 - jaccard))
    above_chance = np.take(_ABOVE_CHANCE_THRESHOLDS, widths - _SHORT_WIDTH, mode="clip")
    return np.clip(lower_bound, above_chance, _NEAR_DUPLICATE_AGREEMENT).astype(
        np.uint8
    )


def _cluster_tile(min_similarity: float, tile: pa.Table) -> Batch:
    """Return the connected components of the tile's candidate pairs, excluding singletons."""
    route = tile["route"][0].as_py()
    lengths = tile["length"].to_numpy().astype(np.int64)
    keys = factorize(
        tile["key"].to_numpy().astype(np.int64) << 8 | tile["width"].to_numpy()
    )
    levels = np.searchsorted(_CROWDS, np.bincount(keys), side="right")[keys]
    sort_keys = (levels * len(tile) + keys) << 32 | lengths
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    lengths = lengths[order]
    levels = levels[order]
    ids = tile["id"].to_numpy()[order]
    widths = tile["width"].to_numpy()[order]
    sketches = to_bytes_and_offsets(to_contiguous_array(tile["sketch"]))[0].reshape(
        -1, _SKETCH_BYTES
    )
    thresholds = _min_agreement(np.arange(widths.max() + 1), min_similarity)[widths]
    max_lengths = np.minimum(lengths / min_similarity + 1e-9, lengths.max()).astype(
        np.int64
    )
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_lengths - lengths, side="right"
    ) - np.arange(len(tile))

    labels = np.arange(len(tile))
    pending_pairs = np.empty(0, np.int64)
    short = to_contiguous_array(tile["short"])
    short = short.take(order) if widths.min() <= _SHORT_WIDTH else short
    for block in _key_blocks(sort_keys >> 32, levels):
        block_sketches = sketches.take(order[block], axis=0)
        bands = _bands(route, levels[block.start])
        for left, right in _band_pairs(
            block_sketches, bands, window_sizes[block], labels[block]
        ):
            agreement = _pair_agreement(block_sketches, left, right)
            matches = np.flatnonzero(agreement >= thresholds[block].take(left))
            left = left[matches] + block.start
            right = right[matches] + block.start
            is_confident = (agreement[matches] >= _NEAR_DUPLICATE_AGREEMENT) | (
                widths[left] > _SHORT_WIDTH
            )
            union_pairs(labels, left[is_confident], right[is_confident])
            is_unlinked = labels[left] != labels[right]
            pending_pairs = np.concatenate(
                (pending_pairs, left[is_unlinked] * len(tile) + right[is_unlinked])
            )
            if len(pending_pairs) > _BATCH_SIZE:
                _union_plausible_pairs(labels, short, pending_pairs, min_similarity)
                pending_pairs = pending_pairs[:0]
    _union_plausible_pairs(labels, short, pending_pairs, min_similarity)

    clustered = np.flatnonzero(np.bincount(labels)[labels] > 1)
    ids, labels, min_ids = ids[clustered], labels[clustered], ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return {"cluster": min_ids[labels], "id": ids}


def _key_blocks(keys: np.ndarray, levels: np.ndarray) -> list[slice]:
    """Split sorted rows into search blocks, each holding one hot key or several regular keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    starts = starts[
        (levels[starts] > 0) | (np.diff(starts // _ROW_BATCH_SIZE, prepend=-1) > 0)
    ]
    return list(map(slice, starts, [*starts[1:], len(keys)]))


@cache
def _bands(route: int, level: int) -> np.ndarray:
    """Return the sketch byte indices of each LSH band.

    Every band spans at least two segments, so a single shared phrase cannot cause a match.
    """
    num_bands = _BANDS * _EXTRA_BANDS**level
    seeds = np.arange(3 * num_bands * _SKETCH_BYTES, dtype=np.uint64) * _ROUTES + route
    bands = np.argsort(splitmix64(seeds).reshape(-1, _SKETCH_BYTES))[:, : 2 + level]
    return bands[np.ptp(bands % _PARTS, axis=1) > 0][:num_bands]


def _pair_agreement(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    agreement = np.empty(len(left), np.uint8)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        agreement[batch] = _agreement(
            sketches.take(left[batch], 0), sketches.take(right[batch], 0)
        )
    return agreement


def _union_plausible_pairs(
    labels: np.ndarray,
    short: pa.Array,
    encoded_pairs: np.ndarray,
    min_similarity: float,
) -> None:
    """Union candidate pairs of short strings, skipping isolated pairs that are provably dissimilar."""
    if not len(encoded_pairs):
        return
    edges = np.stack(np.divmod(pc.unique(encoded_pairs).to_numpy(), len(labels)))
    edge_labels = labels.take(edges)
    cluster_pair_ids = factorize(
        edge_labels.min(axis=0) * len(labels) + edge_labels.max(axis=0)
    )
    union_pairs(
        labels,
        *edges[
            :, np.bincount(cluster_pair_ids)[cluster_pair_ids] >= _MANY_PAIRS_THRESHOLD
        ],
    )
    is_paired = np.bincount(edges.ravel(), minlength=len(labels)) > 0
    reindexed_edges = np.cumsum(is_paired).take(edges) - 1
    edges = edges[
        :,
        passes_char_count_filter(
            *to_bytes_and_offsets(short.filter(is_paired)),
            reindexed_edges,
            min_similarity,
        ),
    ]
    # Sort by length, since the longest string in a batch determines its cost.
    edges = edges[:, np.argsort(pc.binary_length(short).to_numpy()[edges[0]])]
    while (edges := edges[:, labels[edges[0]] != labels[edges[1]]]).size:
        batch, edges = edges[:, :_PAIR_BATCH_SIZE], edges[:, _PAIR_BATCH_SIZE:]
        left_strings, right_strings = (
            short.take(indices).to_numpy(False).tolist() for indices in batch
        )
        union_pairs(
            labels,
            *batch[:, may_be_similar(left_strings, right_strings, min_similarity)],
        )


def _band_pairs(
    sketches: np.ndarray,
    bands: np.ndarray,
    window_sizes: np.ndarray,
    labels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) row indices that match on a band, with `0 < right - left < window_sizes[left]`.

    Bands are sorted by hash for speed. A hash collision only adds an extra candidate pair.
    """
    dtype = np.dtype("<u4" if len(sketches) <= _NARROW_ROWS else "<u8")
    row_mask = dtype.type((1 << (len(sketches) - 1).bit_length()) - 1)
    multiplier = dtype.type(0x9E3779B97F4A7C15 >> 64 - 8 * dtype.itemsize)
    columns = (
        sketches.T if bands.size < _SKETCH_BYTES else _transpose_sketches(sketches)
    )
    bands_per_batch = 2 * _BATCH_SIZE // len(sketches) + 1
    for band_batch in np.split(
        bands, range(bands_per_batch, len(bands), bands_per_batch)
    ):
        band_keys = columns[band_batch[:, 0]].astype(dtype)
        for byte_indices in band_batch.T[1:]:
            band_keys <<= 8
            band_keys |= columns[byte_indices]
        band_keys *= multiplier
        band_keys &= ~row_mask
        band_keys |= np.arange(len(sketches), dtype=dtype)
        band_keys.sort()
        yield from _iter_candidate_pairs(band_keys, row_mask, window_sizes, labels)


def _transpose_sketches(sketches: np.ndarray) -> np.ndarray:
    """Transpose to one row per sketch byte, working in small blocks for CPU cache locality."""
    columns = np.empty(sketches.shape[::-1], np.uint8)
    for start in range(0, len(sketches), 256):
        columns[:, start : start + 256] = sketches[start : start + 256].T
    return columns


def _iter_candidate_pairs(
    band_keys: np.ndarray,
    row_mask: np.integer,
    window_sizes: np.ndarray,
    labels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs from sorted band keys, skipping most that the caller has already merged.

    Adjacent pairs are yielded first. They link most near-duplicates, whose remaining pairs then
    never need to be generated.
    """
    num_rows, band_keys = band_keys.shape[1], band_keys.ravel()
    same_bucket = band_keys[1:] ^ band_keys[:-1] <= row_mask
    same_bucket[num_rows - 1 :: num_rows] = False
    positions = np.flatnonzero(same_bucket)
    left, right = (
        (side.take(positions) & row_mask).astype(np.int64)
        for side in (band_keys, band_keys[1:])
    )
    in_window = np.flatnonzero(right - left < window_sizes.take(left))
    positions, left, right = (
        positions.take(in_window),
        left.take(in_window),
        right.take(in_window),
    )
    yield left, right

    # Every remaining pair lies within a chain of two or more adjacent pairs.
    if not len(chained := np.flatnonzero(np.diff(positions) == 1)):
        return
    chain_ids = np.cumsum(np.diff(chained, prepend=chained[0]) > 1)
    output_indices = np.arange(len(chained)) + 2 * chain_ids
    rows, sort_keys = np.empty((2, output_indices[-1] + 3), np.int64)
    for offset, members in enumerate(
        (left[chained], right[chained], right[chained + 1])
    ):
        rows[offset:][output_indices], sort_keys[offset:][output_indices] = (
            members,
            chain_ids,
        )
    sort_keys = sort_keys << 32 | labels.take(rows)
    order = np.argsort(sort_keys, kind="stable")
    cluster_ends = _find_run_ends(sort_keys.take(order))
    pair_counts = _find_run_ends(sort_keys >> 32) - cluster_ends
    for block in (
        chunk_by_size(pair_counts, _BATCH_SIZE)
        if pair_counts.sum() > _BATCH_SIZE
        else [slice(None)]
    ):
        group_indices, offset = expand_group_indices(pair_counts[block])
        src = order[block].take(group_indices)
        dst = order.take(cluster_ends[block].take(group_indices) + offset)
        left = rows.take(np.minimum(src, dst))
        right = rows.take(np.maximum(src, dst))
        in_window = np.flatnonzero(
            (right - left < window_sizes.take(left)) & (np.abs(src - dst) > 1)
        )
        yield left.take(in_window), right.take(in_window)


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, return the exclusive end index of its run of equal values."""
    bounds = np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )
    return np.repeat(bounds[1:], bounds[1:] - bounds[:-1])
