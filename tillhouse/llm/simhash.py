"""Near-duplicate document detection using SimHash and the pigeonring filter.

Fingerprints are deduplicated before the search, so a text with millions of copies is searched only
once. The filter is exact: it produces the same groups as an all-pairs comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.frames import (
    Batch,
    document_key,
    filter_by_keys,
    sanitize_text,
    with_batch_columns,
)
from tillhouse.llm.hamming import select_cheapest_filter, majority_bits, pigeonring
from tillhouse.llm.neighbours import POINTS_PER_SHARD, find_hamming_clusters
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.scratch import materialized

_SEED = 42


def with_simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a bigint `fingerprint` column holding the bitwise majority of the text's shingle hashes.

    A-Z is lowercased and the text is split on ASCII whitespace. Each run of `shingle_words` words is
    joined with spaces and hashed with XXH64 (seed 42); repeated shingles count every time. Text with
    fewer words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Batch:
        doc_hashes = [
            _hash_shingles(t, shingle_words)
            for t in texts.cast(pa.binary()).to_pylist()
        ]
        all_hashes = np.concatenate([np.empty(0, np.uint64), *doc_hashes])
        bits = majority_bits(
            all_hashes, sizes_to_offsets([len(hashes) for hashes in doc_hashes])
        )
        return {"fingerprint": bits.view(np.int64)}

    return with_batch_columns(
        docs, compute_fingerprints, "fingerprint bigint", sanitize_text()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row; other columns are dropped.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, so all
    empty texts are linked. `component_id` is the minimum id in the document's connected component,
    and is null only if every id in it is null. Duplicate rows produce duplicate results, and rows
    with the same id but different text are grouped independently.
    """
    return _with_component_key(docs, shingle_words, max_distance, shard_points).select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each group in `find_near_duplicate_groups`."""
    components_df = _with_component_key(docs, shingle_words, max_distance, shard_points)
    key_counts_df = components_df.groupBy("doc", expr("doc = first AS stays")).count()
    duplicate_keys_df, metrics = materialized(
        key_counts_df.filter("NOT stays OR count > 1"), repeated=bool_or("stays")
    )
    unique_df = filter_by_keys(
        docs, document_key(), duplicate_keys_df.select("doc"), present=False
    )
    if not metrics["repeated"]:
        return unique_df
    exact_duplicates_df = filter_by_keys(
        docs, document_key(), duplicate_keys_df.filter("stays").select("doc")
    )
    return unique_df.union(exact_duplicates_df.dropDuplicates(["doc_id", "text"]))


def _with_component_key(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_points: int
) -> DataFrame:
    """Return each row's key (`doc`), its `fingerprint`, and its component's minimum key (`first`)."""
    keyed_df = with_simhash(docs, shingle_words).select(
        document_key().alias("doc"), "fingerprint"
    )
    fingerprints_df, _ = materialized(keyed_df)
    distinct_df, metrics = materialized(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )

    points_df = distinct_df.selectExpr("fingerprint AS id", "fingerprint")
    probes = select_cheapest_filter(pigeonring, max_distance, metrics["rows"])
    clusters_df = find_hamming_clusters(
        points_df, metrics["rows"], probes, shard_points
    )
    roots_df = connected_components(clusters_df, "id", "lowest_id").toDF(
        "fingerprint", "root"
    )

    components_df, _ = materialized(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_keys_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return fingerprints_df.join(
        lookup_join(components_df.drop("first"), min_keys_df, "root", how="inner"),
        "fingerprint",
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
