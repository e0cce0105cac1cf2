"""Pack many small rows into a few large ones to reduce shuffle overhead.

A search replicates each row across many routes, and for small rows Spark's per-row sorting and
conversion cost far outweighs the payload. Each task therefore packs its rows for a tile into
bundles: single rows in which every column holds its values as concatenated bytes.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from tillhouse.llm.arrays import (
    chunk_by_size,
    to_binary_array,
    distinct,
    splitmix64,
    sizes_to_offsets,
    expand_group_indices,
    to_bytes_and_offsets,
)
from tillhouse.llm.frames import Batch, map_batches

# Bytes a task buffers before assigning tiles, and the much smaller size of its output batches.
_GATHERED_BYTES, _SENT_BYTES = 16 << 20, 1 << 20
# Spark copies each row many times, which is cheap as long as the row fits in the CPU cache.
_BUNDLE_BYTES = 1 << 17

# Task startup costs about as much as searching one shard, so amortize it over several shards.
_SHARDS_PER_TASK = 16

# A tile id stores its two part indices in the low bits and its shard in the remaining bits.
_PART_BITS = 16


def bundle_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} binary" for name in column_names)


def pack_bundles(table: pa.Table, bounds: np.ndarray) -> Batch:
    """Pack rows between consecutive bounds into bundles. Values must be non-null ints or bytes."""
    bundles = {}
    for name in table.column_names:
        if pa.types.is_integer(table[name].type):
            values = table[name].to_numpy()
            bundles[name] = to_binary_array(
                values.view(np.uint8), bounds * values.itemsize
            )
        else:
            data, offsets = to_bytes_and_offsets(to_contiguous_array(table[name]))
            bundles[name] = to_binary_array(data, offsets[bounds])
    return bundles


def integers(column: pa.ChunkedArray, dtype: type[np.integer]) -> np.ndarray:
    """Return the values of an integer column, unpacking it if it is bundled."""
    if pa.types.is_integer(column.type):
        return column.to_numpy().astype(dtype, copy=False)
    return to_bytes_and_offsets(to_contiguous_array(column))[0].view(dtype)


def to_contiguous_array(column: pa.ChunkedArray) -> pa.Array:
    """Return a column as a single array, copying only if it has multiple chunks."""
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of bounded size that are large enough to fill bundles."""
    _freeze_worker_gc()
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def get_task_count(
    spark: SparkSession, num_shards: int, skewed_part_counts: Iterable[int] = ()
) -> int:
    """Return a task count for the shards, allowing for skewed shards and keeping all cores busy."""
    num_tiles = num_shards + sum(comb(num_parts, 2) for num_parts in skewed_part_counts)
    return max(
        ceil(num_tiles / _SHARDS_PER_TASK),
        min(num_tiles, spark.sparkContext.defaultParallelism),
    )


def find_skewed_shards(
    df: DataFrame, get_shards: Callable[[pa.Table], Iterable[np.ndarray]], capacity: int
) -> dict[int, int]:
    """Map each shard with more than `capacity` rows to the number of half-capacity parts it needs.

    `get_shards` returns the shard ids of a table's rows for each route. Only skewed shards are
    collected to the driver.
    """

    def count_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for table in coalesce_batches(batches):
            for shards in get_shards(table):
                uniques, inverse = distinct(pa.array(shards))
                yield {"shard": uniques, "size": np.bincount(inverse)}

    num_parts = least(F.ceil(2 * F.sum("size") / capacity), F.sum("size")).alias(
        "parts"
    )
    sizes_df = map_batches(df, count_shard_rows, "shard bigint, size bigint")
    return dict(sizes_df.groupBy("shard").agg(num_parts).filter("parts > 2").collect())


def assign_bundle_tiles(
    table: pa.Table, shards: np.ndarray, skewed_shards: Mapping[int, int]
) -> Iterator[Batch]:
    """Yield bundles with a `tile` key such that any two rows of the same shard share a tile.

    A shard maps to one tile unless it is in `skewed_shards` (see `find_skewed_shards`). Skewed
    shards are hash-partitioned by `id` into parts, and every pair of parts forms a tile, so rows
    are replicated and none are dropped.
    """
    uniques, inverse = distinct(pa.array(shards))
    num_parts = np.array(
        [skewed_shards.get(shard, 1) for shard in uniques.tolist()], np.int64
    )[inverse]
    part_keys = shards << _PART_BITS
    skewed_rows = np.flatnonzero(num_parts > 1)
    part_keys[skewed_rows] |= (
        splitmix64(table["id"].to_numpy()[skewed_rows].view(np.uint64)).view(np.int64)
        % num_parts[skewed_rows]
    )

    uniques, inverse = distinct(pa.array(part_keys))
    order = np.argsort(inverse.astype(np.min_scalar_type(len(uniques))), kind="stable")
    row_bytes = table.nbytes // max(len(table), 1) + 1
    size_splits = np.arange(0, len(table), _BUNDLE_BYTES // row_bytes + 1)
    starts = np.union1d(sizes_to_offsets(np.bincount(inverse)), size_splits)
    sizes = np.diff(starts)
    part_keys = part_keys[order[starts[:-1]]]
    num_parts = num_parts[order[starts[:-1]]]
    for chunk in chunk_by_size(sizes * row_bytes, _SENT_BYTES):
        chunk_rows = table.take(order[starts[chunk.start] : starts[chunk.stop]])
        bundles = pa.record_batch(
            pack_bundles(chunk_rows, sizes_to_offsets(sizes[chunk]))
        )
        shard, part = np.divmod(part_keys[chunk], 1 << _PART_BITS)
        for step in range(1, max(num_parts[chunk].max(), 2)):
            low, high = np.sort([part, (part + step) % num_parts[chunk]], axis=0)
            tiles = (shard << _PART_BITS | low) << _PART_BITS | high
            output = bundles.append_column("tile", pa.array(tiles))
            output = output if step == 1 else output.filter(num_parts[chunk] > step)
            yield dict(zip(output.column_names, output.columns))


def tile_to_shard(tile: pa.Table) -> int:
    """Return the source shard of a tile produced by `assign_bundle_tiles`."""
    return tile["tile"][0].as_py() >> 2 * _PART_BITS


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the full garbage collection that runs after each task.

    A search has many short tasks, and traversing the modules can take longer than the task itself.
    """
    gc.collect()
    gc.freeze()
