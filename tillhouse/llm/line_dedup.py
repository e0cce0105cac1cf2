"""Corpus-wide exact and fuzzy line deduplication.

Lines are normalised, and two normal forms are linked if their edit similarity meets a threshold.
Only the first occurrence in each connected component is kept. Candidates come from two searches:
pigeonhole blocking finds all forms with close SimHashes, and MinHash sketches find short or heavily
edited forms, whose SimHashes are far apart.

Only hashes and short forms are stored until the last step. Exact duplicates are collapsed first,
within each batch and then by a shuffle, so a line with millions of copies is sketched and searched
for only once.
"""

from __future__ import annotations

import string
import unicodedata
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    chunk_by_size,
    factorize,
    splitmix64,
    sizes_to_offsets,
    repeats,
    expand_group_indices,
)
from tillhouse.llm.bundles import get_task_count
from tillhouse.llm.edits import make_pair_matcher
from tillhouse.llm.frames import (
    Batch,
    rows_to_batch,
    document_key,
    map_batches,
    sanitize_text,
    left_join_lookup,
)
from tillhouse.llm.hamming import (
    STACK_HEIGHT,
    select_cheapest_filter,
    pigeonhole,
    stacked_majority,
    union_pairs,
)
from tillhouse.llm.neighbours import (
    POINTS_PER_SHARD,
    find_hamming_clusters,
    assign_tiles,
)
from tillhouse.llm.overlap import (
    BUNDLES_SCHEMA,
    bundle_size_aggregates,
    find_clusters_by_width,
    make_overlap_scorer,
    build_sketch_bundles,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.scratch import drop_materialized, materialized
from tillhouse.session import changed_settings

_PUNCTUATION = string.punctuation.encode()
_NORMALISATION_TABLE = bytes.maketrans(b"123456789\t\v\f\r", b"0" * 9 + b" " * 4)

# Shingles are hashed in blocks that fit in the CPU cache and are mostly indexable with 16 bits.
_BLOCK_BYTES = 56_000
# Bytes of a 64-bit integer reserved for a shingle. The rest hold its line number within the block.
_LINE_NUMBER_OFFSET = 6

# Up to this many forms, comparing all pairs in a cluster is cheaper than recomputing sketches.
_SMALL_CLUSTER_SIZE = 16
# Number of candidate pairs to buffer before running the edit similarity check.
_PAIR_BATCH_SIZE = 1 << 12

# Each step's result is materialized, so its shuffle files can be deleted when it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Hash bundles are unique and never filtered by value, so dictionaries and statistics don't help.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Matching thresholds and task sizing for line deduplication.

    `min_similarity` alone decides whether two lines match. A match is guaranteed to be found if the
    lines' SimHashes, computed over shingles of `shingle_bytes` bytes (at most 6), differ by at most
    `max_distance` bits. Other matches are found with the probability documented in `overlap`.
    `shard_points` and `tile_bytes` control task size.
    """

    shingle_bytes: int = 6
    max_distance: int = 6
    min_similarity: float = 0.8
    shard_points: int = POINTS_PER_SHARD
    tile_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.shingle_bytes <= _LINE_NUMBER_OFFSET:
            raise ValueError(
                f"a shingle must have from 1 to {_LINE_NUMBER_OFFSET} bytes"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")


def drop_repeated_lines(
    docs_df: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from `text` and add their zero-based indices as `removed_lines`.

    Text is split on line feeds. The occurrence with the smallest `doc_id` and line number is kept
    verbatim. Lines with an empty normal form, such as blank lines and dashed separators, are always
    kept. Every row is returned: a text that loses all its lines becomes empty, and null text stays
    null. Rows with the same id and text are indistinguishable, so they are treated as one document
    and get the same result.
    """
    with changed_settings(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        removals_df = _find_lines_to_remove(docs_df, matching)
    removed_lines = col("removed_lines")
    # Wrapping the lines in an array binds them to a variable, so the text is split only once.
    remaining_lines = transform(
        array(split("text", "\n")),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_lines),
            lambda i: lines[i],
        ),
    )[0]
    return left_join_lookup(docs_df, document_key(), removals_df).withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
            "removed_lines": coalesce(removed_lines, array()),
        }
    )


def normal_forms(text: str) -> list[bytes]:
    """Normalise each line: NFKC, lowercase, digits as 0, single spaces, no ASCII punctuation."""
    normalised = unicodedata.normalize("NFKC", text).lower().encode()
    lines = normalised.translate(_NORMALISATION_TABLE, _PUNCTUATION).split(b"\n")
    return [
        b" ".join(line.split()) if b"  " in line else line.strip() for line in lines
    ]


def line_simhashes(forms: list[bytes], shingle_bytes: int) -> np.ndarray:
    """Compute each form's SimHash from one shingle per byte offset, zero-padded at the end.

    Shingles are deduplicated within a form. Otherwise the most frequent ones would give all long
    lines in a language similar hashes.
    """
    sizes = np.fromiter(map(len, forms), np.int64, len(forms))
    column_counts = (sizes + _LINE_NUMBER_OFFSET) // STACK_HEIGHT + 1
    fingerprints = np.empty(len(forms), np.uint64)
    for block in chunk_by_size(column_counts * STACK_HEIGHT, _BLOCK_BYTES):
        fingerprints[block] = _block_simhashes(
            forms[block], sizes[block], column_counts[block], shingle_bytes
        )
    return fingerprints


def _block_simhashes(
    forms: list[bytes], sizes: np.ndarray, column_counts: np.ndarray, shingle_bytes: int
) -> np.ndarray:
    """Compute the SimHashes of one block, padding each form to its entry in `column_counts`.

    Padding and duplicate shingles get the hash 0, so they don't affect the majority vote.
    """
    padded = map(
        bytes.ljust, forms, (column_counts * STACK_HEIGHT).tolist(), repeat(b"\0")
    )
    data, (form_idx, column_idx) = b"".join([*padded, bytes(7)]), expand_group_indices(
        column_counts
    )
    shingles = np.ndarray(
        (STACK_HEIGHT, len(form_idx)), "<u8", data, strides=(1, STACK_HEIGHT)
    ).copy()
    shingles &= np.uint64(256**shingle_bytes - 1)
    shingles <<= np.uint64(64 - 8 * _LINE_NUMBER_OFFSET)
    hashes = splitmix64(shingles)
    valid_counts = np.clip(
        sizes[form_idx] - column_idx * STACK_HEIGHT, 0, STACK_HEIGHT
    ).astype(np.uint8)
    padding_idx = np.flatnonzero(
        np.arange(STACK_HEIGHT, dtype=np.uint8)[:, None] >= valid_counts
    )
    # Pack each shingle with its one-based form index, so a single pass finds the duplicates.
    shingles |= (form_idx + 1).view(np.uint64)
    shingles.ravel()[padding_idx] = 0
    duplicate_idx = repeats(shingles.ravel())
    hashes.ravel()[np.concatenate((padding_idx, duplicate_idx))] = 0
    duplicate_counts = np.bincount(
        shingles.take(duplicate_idx).astype(np.uint16), minlength=len(forms) + 1
    )
    return stacked_majority(
        hashes, sizes_to_offsets(column_counts)[:-1], sizes - duplicate_counts[1:]
    )


def _find_lines_to_remove(docs_df: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return a materialized (doc, removed_lines) table of the documents with lines to remove."""
    texts_df = docs_df.select(
        document_key().alias("doc"), sanitize_text().alias("text")
    )
    aggregates = {
        "lines": F.sum(size("lines")),
        "forms": F.sum("forms"),
        **bundle_size_aggregates(),
    }
    hashed_df, stats = materialized(
        _hash_lines(texts_df, matching), _PLAIN_PARQUET_OPTIONS, **aggregates
    )
    # Spark would partition by file size, but the lines are only a small fraction of the files.
    num_tasks = get_task_count(
        docs_df.sparkSession, (stats["lines"] or 0) // matching.shard_points + 1
    )
    lines_df = hashed_df.select(inline("lines")).coalesce(num_tasks)
    forms_df = lines_df.filter("bytes IS NOT NULL")
    num_forms = stats["forms"] or 0

    probes = select_cheapest_filter(pigeonhole, matching.max_distance, num_forms)
    simhash_df = find_hamming_clusters(
        forms_df, num_forms, probes, matching.shard_points
    ).select("lowest_id", "id")
    minhash_df = find_clusters_by_width(
        hashed_df, stats, matching.min_similarity, matching.shard_points
    )
    clusters_df, _ = materialized(
        minhash_df.coalesce(num_tasks).union(simhash_df).distinct()
    )
    candidates_df, _ = materialized(
        _merge_clusters(clusters_df).join(forms_df.drop("fingerprint"), "id")
    )
    exact_duplicates_df, _ = materialized(
        lines_df.filter("bytes IS NULL").select("doc", "line")
    )
    drop_materialized(hashed_df)

    edges_df = _verify_candidates(texts_df, candidates_df, matching)
    components_df, _ = materialized(
        connected_components(edges_df, "id", "origin").toDF("id", "root")
    )
    members_df = candidates_df.join(
        components_df.union(components_df.selectExpr("root", "root").distinct()), "id"
    )
    position = struct("doc", "line")
    earliest_df = members_df.groupBy("root").agg(F.min(position).alias("earliest"))
    # Only the earliest form in each component keeps an occurrence. The rest are near-duplicates.
    near_duplicates_df = lookup_join(members_df, earliest_df, "root").filter(
        position != col("earliest")
    )
    removals_df, _ = materialized(
        exact_duplicates_df.union(near_duplicates_df.select("doc", "line"))
        .groupBy("doc")
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )
    return removals_df


def _hash_lines(texts_df: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return one row per batch with its `lines`, its count of `forms` and their sketch bundles.

    Each line has a `doc` key, a `line` number and a unique `id`. The first occurrence of a form
    also has its length in `bytes` and a `fingerprint`; both are null for later occurrences.
    """
    key_type = texts_df.schema["doc"].dataType.simpleString()
    lines_df = map_batches(
        texts_df, _iter_line_occurrences, f"doc {key_type}, line int, form binary"
    )
    position = struct("doc", "line")
    form = col("form")
    prev_position = col("before")
    # Duplicates found within a batch have a null form. Hash them by position to avoid skew.
    digest = when(form.isNull(), xxhash64(position)).otherwise(xxhash64(form))
    form_window = Window.partitionBy("digest", "form").orderBy("doc", "line")
    marked_df = (
        lines_df.withColumn("digest", digest)
        .withColumn("before", lag(position).over(form_window))
        .filter(~position.eqNullSafe(prev_position))
        .select("doc", "line", when(prev_position.isNull(), form).alias("form"))
        .withColumn("id", monotonically_increasing_id())
    )
    line_type = f"struct<doc: {key_type}, line: int, id: bigint, bytes: int, fingerprint: bigint>"
    schema = f"lines array<{line_type}>, forms int, {BUNDLES_SCHEMA}"
    return map_batches(marked_df, partial(_hash_line_batches, matching), schema)


def _verify_candidates(
    texts_df: DataFrame, candidates_df: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return enough (id, origin) edges to connect all matching forms within each cluster."""
    lines_to_fetch_df = (
        assign_tiles(candidates_df, "cluster", col("bytes"), matching.tile_bytes)
        .groupBy("doc")
        .agg(collect_list(struct("tile", "id", "line")).alias("wanted"))
    )
    forms_df = map_batches(
        lookup_join(texts_df, lines_to_fetch_df, "doc", how="inner").select(
            "text", "wanted"
        ),
        _fetch_candidate_lines,
        "tile bigint, id bigint, form string",
    )
    tiles_df = forms_df.groupBy("tile").agg(
        collect_set(struct("id", "form")).alias("forms")
    )
    return map_batches(
        tiles_df, partial(_link_matching_lines, matching), "id bigint, origin bigint"
    )


def _merge_clusters(clusters_df: DataFrame) -> DataFrame:
    """Merge each cluster into the lowest-numbered cluster containing its representative form.

    Each route finds a slightly different subset of a group of near-duplicates, and merging lets
    those subsets be verified once. A single pass is enough for that, and cannot chain the whole
    corpus into one cluster.
    """
    mapping_df = (
        clusters_df.groupBy("id").agg(F.min("cluster")).toDF("cluster", "lowest")
    )
    remapped_df = lookup_join(clusters_df, mapping_df, "cluster", how="inner")
    return remapped_df.selectExpr("lowest AS cluster", "id").distinct()


def _iter_line_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Yield the non-blank lines, with `form` set only on its first occurrence in each batch."""
    for batch in batches:
        row_by_key = {
            tuple(key.values()): row for row, key in enumerate(batch["doc"].to_pylist())
        }
        order = np.array([row_by_key[key] for key in sorted(row_by_key)], np.int64)
        texts = batch["text"].to_numpy(zero_copy_only=False)[order]
        doc_forms = pa.array(list(map(normal_forms, texts)), pa.list_(pa.binary()))
        (doc_idx, line_idx), forms = (
            expand_group_indices(doc_forms.value_lengths().to_numpy()),
            doc_forms.flatten(),
        )
        non_empty_idx = np.flatnonzero(pc.binary_length(forms).to_numpy())
        is_duplicate = np.ones(len(forms), bool)
        is_duplicate[np.unique(factorize(forms), return_index=True)[1]] = False
        yield {
            "doc": batch["doc"].take(order[doc_idx[non_empty_idx]]),
            "line": line_idx[non_empty_idx],
            "form": forms.take(
                pa.array(non_empty_idx, mask=is_duplicate[non_empty_idx])
            ),
        }


def _hash_line_batches(
    matching: LineMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Batch]:
    for batch in batches:
        is_first = batch["form"].is_valid().to_numpy(zero_copy_only=False)
        forms = batch["form"].to_numpy(zero_copy_only=False)[is_first].tolist()
        fingerprints = np.zeros(len(batch), np.int64)
        fingerprints[is_first] = line_simhashes(forms, matching.shingle_bytes).view(
            np.int64
        )
        lines = (
            batch.select(["doc", "line", "id"])
            .append_column("bytes", pc.binary_length(batch["form"]))
            .append_column("fingerprint", pa.array(fingerprints, mask=~is_first))
        )
        ids = batch["id"].to_numpy()[is_first]
        decoded_forms = list(map(bytes.decode, forms))
        yield {
            "lines": pa.ListArray.from_arrays([0, len(lines)], lines.to_struct_array()),
            "forms": [len(forms)],
            **build_sketch_bundles(ids, decoded_forms, matching.min_similarity),
        }


def _fetch_candidate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    for batch in batches:
        rows = []
        for text, candidates in zip(
            batch["text"].to_pylist(), batch["wanted"].to_pylist()
        ):
            lines = text.split("\n")
            rows += [
                (c["tile"], c["id"], *normal_forms(lines[c["line"]]))
                for c in candidates
            ]
        yield rows_to_batch(rows, "tile", "id", "form")


def _link_matching_lines(
    matching: LineMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Batch]:
    for batch in batches:
        ids, forms = (field.to_pylist() for field in batch["forms"].flatten().flatten())
        tile_offsets = sizes_to_offsets(batch["forms"].value_lengths().to_numpy())
        rows = [
            (ids[member], ids[root])
            for member, root in _matches(forms, matching, tile_offsets)
        ]
        yield rows_to_batch(rows, "id", "origin")


def _matches(
    forms: list[str], matching: LineMatchConfig, tile_offsets: np.ndarray | None = None
) -> Iterator[tuple[int, int]]:
    """Return (member, root) index pairs linking each matching form to the first in its component.

    `tile_offsets` splits `forms` into tiles. Tiles generate candidate pairs round-robin, one form
    at a time, so even small tiles are verified in bulk. Pairs already known to be in the same
    component are skipped.
    """
    match_pairs = make_pair_matcher(forms, matching.min_similarity)
    labels = np.arange(len(forms))
    left_indices, right_indices = [], []

    def iter_candidates(start: int, end: int) -> Iterator[tuple[int, list[int]]]:
        if end - start == 2:
            yield start, [start + 1]
            return
        filter_candidates = _make_candidate_filter(forms[start:end], matching)
        tile_labels = labels[start:end]
        for i in range(end - start - 1):
            if len(unlinked := np.flatnonzero(tile_labels[i:] != tile_labels[i])):
                yield start + i, (start + filter_candidates(i, i + unlinked)).tolist()
            else:
                return

    def verify_pending_pairs() -> None:
        pairs = np.array((left_indices, right_indices), np.int64)
        union_pairs(labels, *pairs[:, match_pairs(*pairs)])
        del left_indices[:], right_indices[:]

    tile_queue = deque(
        starmap(
            iter_candidates,
            pairwise((0, len(forms)) if tile_offsets is None else tile_offsets),
        )
    )
    while tile_queue:
        if item := next(tile := tile_queue.popleft(), None):
            form_idx, candidates = item
            left_indices += [form_idx] * len(candidates)
            right_indices += candidates
            tile_queue.append(tile)
        if len(left_indices) >= _PAIR_BATCH_SIZE or not tile_queue:
            verify_pending_pairs()
    members = np.flatnonzero(labels != np.arange(len(forms)))
    return zip(members.tolist(), labels[members].tolist())


def _make_candidate_filter(
    forms: list[str], matching: LineMatchConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a filter for a form's candidates: by length, then by SimHash or MinHash similarity.

    Small clusters are filtered by length only.
    """
    lengths = np.fromiter(map(len, forms), np.int64, len(forms))
    min_lengths = lengths * matching.min_similarity - 1e-6

    def filter_by_length(i: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            (lengths[candidates] >= min_lengths[i])
            & (lengths[i] >= min_lengths[candidates])
        ]

    if len(forms) <= _SMALL_CLUSTER_SIZE:
        return filter_by_length
    fingerprints = line_simhashes(
        [form.encode() for form in forms], matching.shingle_bytes
    )
    score_overlap = make_overlap_scorer(forms, matching.min_similarity)

    def filter_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_length(i, candidates)
        within_distance = (
            np.bitwise_count(fingerprints[i] ^ fingerprints[candidates])
            <= matching.max_distance
        )
        return candidates[within_distance | (score_overlap(i, candidates) >= 0)]

    return filter_candidates
