"""Distributed clustering of fingerprints by Hamming distance, with bounded task sizes.

Fingerprints are shuffled by the leading segments of each probe, and each task sorts its partition
by the remaining probe keys. Tasks return clusters rather than pairs, so the output for a large
group of near-duplicates is linear in its size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.bundles import (
    bundle_schema,
    find_skewed_shards,
    assign_bundle_tiles,
    coalesce_batches,
    integers,
    tile_to_shard,
    get_task_count,
)
from tillhouse.llm.frames import Batch, map_batches, map_groups
from tillhouse.llm.hamming import Probe, label_connected_components
from tillhouse.scratch import materialized

POINTS_PER_SHARD = 1 << 15

# A shard this many times the target size indicates data skew rather than random variation.
_SKEW_FACTOR = 4


def find_hamming_clusters(
    points_df: DataFrame,
    num_points: int,
    probes: Sequence[Probe],
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return (cluster, id, lowest_id) for clusters of points connected by pairs that pass a probe.

    `points_df` is a materialized table of `num_points` rows with a unique bigint `id` and a bigint
    `fingerprint`. Any two points that pass a probe share a cluster, but clusters may overlap.
    Points without a neighbour are omitted. `shard_points` affects only task size.
    """
    num_shards = max(num_points // shard_points, 1)
    capacity = _SKEW_FACTOR * shard_points
    masks, probes_by_route = zip(*_group_probes_by_route(probes, num_shards).items())
    points_df = points_df.coalesce(get_task_count(points_df.sparkSession, num_shards))

    def compute_shard_ids(table: pa.Table) -> Iterator[np.ndarray]:
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        for route, mask in enumerate(masks):
            yield splitmix64(fingerprints & np.uint64(mask)).view(
                np.int64
            ) % num_shards * len(masks) + route

    fingerprints_df = points_df.select("fingerprint")
    skewed_shards = (
        find_skewed_shards(fingerprints_df, compute_shard_ids, capacity)
        if num_points > capacity
        else {}
    )

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for table in map(pa.Table.combine_chunks, coalesce_batches(batches)):
            for shard_ids in compute_shard_ids(table):
                yield from assign_bundle_tiles(table, shard_ids, skewed_shards)

    def cluster_tile(tile: pa.Table) -> Batch:
        ids = integers(tile["id"], np.int64)
        fingerprints = integers(tile["fingerprint"], np.uint64)
        labels = label_connected_components(
            fingerprints, probes_by_route[tile_to_shard(tile) % len(masks)]
        )
        has_neighbour = np.bincount(labels)[labels] > 1
        ids = ids[has_neighbour]
        labels = labels[has_neighbour]
        # Derive the cluster id from its members, so a cluster found twice can be deduplicated.
        cluster_ids = np.zeros(len(fingerprints), np.uint64)
        min_ids = np.full(len(fingerprints), np.iinfo(np.int64).max)
        np.add.at(cluster_ids, labels, splitmix64(ids.view(np.uint64)))
        np.minimum.at(min_ids, labels, ids)
        return {
            "cluster": cluster_ids[labels].view(np.int64),
            "id": ids,
            "lowest_id": min_ids[labels],
        }

    payload_df = points_df.select("id", "fingerprint")
    tiles_df = map_batches(
        payload_df, route_to_tiles, f"tile bigint, {bundle_schema(payload_df.columns)}"
    )
    return map_groups(
        tiles_df, "tile", cluster_tile, "cluster bigint, id bigint, lowest_id bigint"
    )


def assign_tiles(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Add `tile` so that any two rows in a group share a tile of up to about `capacity` weight.

    A group within the capacity is a single tile. A larger one is hash-partitioned by `id` into
    parts of half the capacity, with no more parts than rows. Each pair of parts forms a tile, so
    rows are replicated across tiles and none is dropped.
    """
    required_parts = least(ceil(2 * F.sum(weight) / capacity), count("*")).alias(
        "parts"
    )
    skewed_groups_df, _ = materialized(
        df.groupBy(group_col).agg(required_parts).filter("parts > 2")
    )
    num_parts = coalesce("parts", lit(1))
    row_part = pmod(xxhash64("id"), num_parts)
    paired_part = (row_part + col("step")) % num_parts
    return (
        df.join(skewed_groups_df, group_col, "left")
        .withColumn("step", explode_outer(sequence(lit(1), col("parts") - 1)))
        .withColumn(
            "tile",
            xxhash64(
                group_col, least(row_part, paired_part), greatest(row_part, paired_part)
            ),
        )
        .drop("parts", "step")
    )


def _group_probes_by_route(
    probes: Sequence[Probe], num_shards: int
) -> dict[int, list[Probe]]:
    """Group probes by their first segment, adding segments while there are fewer keys than shards."""
    routes = defaultdict(list)
    for probe in probes:
        mask, *remaining_segments = probe.equal
        for segment in remaining_segments:
            if 2 ** mask.bit_count() < num_shards:
                mask |= segment
        routes[mask].append(probe)
    return routes
