"""Select documents that resemble a target corpus using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
bag-of-n-grams models are fitted, one on the target text and one on the raw corpus. A document's
weight is its likelihood ratio under the two models. Taking the top k documents by log weight plus
Gumbel noise gives a weighted sample without replacement.

Features are unigrams and bigrams, hashed into a fixed number of buckets. A token is a run of ASCII
punctuation or a run of other non-whitespace characters. Case is preserved.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.arrays import (
    WHITE_SPACE,
    to_binary_array,
    hash_values,
    splitmix64,
    to_bytes_and_offsets,
)
from tillhouse.llm.frames import (
    Batch,
    filter_by_keys,
    map_batches,
    sanitize_text,
    with_batch_columns,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import assign_keys
from tillhouse.scratch import materialized

_SPACE, _PUNCTUATION, _WORD = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte in WHITE_SPACE
        else _PUNCTUATION if chr(byte) in string.punctuation else _WORD
    )
    for byte in range(256)
)


def fit_log_ratios(
    raw_df: DataFrame,
    target_df: DataFrame,
    n_buckets: int = 1 << 18,
    smoothing: float = 5.0,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each n-gram bucket.

    Both inputs are scanned in full. Each task emits one count per bucket, and only the totals are
    collected to the driver. `smoothing` is added to both the observed target count and the count
    expected under the raw model, which limits the influence of rare buckets. If either input is
    empty, all log ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            bucket_ids, doc_indices = _ngram_buckets(batch["text"], n_buckets)
            cell_ids = batch["side"].to_numpy()[doc_indices] * n_buckets + bucket_ids
            counts += np.bincount(cell_ids, minlength=len(counts))
        nonzero_cells = np.flatnonzero(counts)
        yield {"cell": nonzero_cells, "count": counts[nonzero_cells]}

    tagged_dfs = [
        df.select(sanitize_text().alias("text"), lit(side).alias("side"))
        for side, df in enumerate((raw_df, target_df))
    ]
    partial_counts_df = map_batches(
        tagged_dfs[0].union(tagged_dfs[1]), count_ngrams, "cell int, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(2 * n_buckets)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    raw_counts, target_counts = counts.reshape(2, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def with_log_weight(
    docs: DataFrame, log_ratios: np.ndarray, max_ngrams: int = 256
) -> DataFrame:
    """Add `log_weight`, the sum of the log ratios of all n-grams in the text.

    For texts with more than `max_ngrams` n-grams, the sum is rescaled to that count so that length
    does not dominate the weight. Null or empty text gets negative infinity.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> Batch:
        bucket_ids, doc_indices = _ngram_buckets(texts, len(broadcast_ratios.value))
        n_ngrams = np.bincount(doc_indices, minlength=len(texts))
        sums = np.bincount(doc_indices, broadcast_ratios.value[bucket_ids], len(texts))
        return {
            "log_weight": np.where(
                n_ngrams, sums * max_ngrams / np.maximum(n_ngrams, max_ngrams), -np.inf
            )
        }

    return with_batch_columns(
        docs, compute_log_weights, "log_weight double", sanitize_text()
    )


def gumbel_top_k(
    weighted_df: DataFrame, k: int, seed: int = 0, weights_df: DataFrame | None = None
) -> DataFrame:
    """Add `sampling_key` (`log_weight` plus Gumbel noise) and `kept`, true for the top k keys.

    The noise is a hash of the id, weight and seed, so it is deterministic across task retries.
    Duplicate rows get equal keys, and all rows tied with the k-th are kept. Rows with a zero or
    null weight are never kept. The exact k-th key is found by a distributed sort of the keys alone,
    so `weighted_df` is never shuffled. If the caller has materialized the ids and weights, they can
    be passed as `weights_df` and the sort reads them from there.
    """
    random_bits = shiftrightunsigned(xxhash64("doc_id", "log_weight", lit(seed)), 12)
    key = col("log_weight") - log(-log((random_bits + 0.5) / float(1 << 52)))
    source_df = weighted_df if weights_df is None else weights_df
    keys_df, _ = materialized(source_df.filter(key > -np.inf).select(key.alias("key")))
    ranked_df = assign_keys(keys_df, "place", [desc("key")])
    (threshold,) = ranked_df.filter(col("place") <= k).agg(F.min("key")).first()
    is_kept = coalesce(key >= lit(threshold), lit(False))
    return weighted_df.withColumns({"sampling_key": key, "kept": is_kept})


def sample_expected_good_documents(
    weighted_df: DataFrame, labels: DataFrame, seed: int = 0
) -> DataFrame:
    """Run `gumbel_top_k` with k set by `estimate_good_document_count`."""
    weights_df, _ = materialized(weighted_df.select("doc_id", "log_weight"))
    return gumbel_top_k(
        weighted_df, estimate_good_document_count(weights_df, labels), seed, weights_df
    )


def with_log_weight_from_labels(
    docs: DataFrame, labels: DataFrame, max_target_ids: int = 50_000
) -> DataFrame:
    """Add `log_weight`, using documents with `quality` 1 as the target and all as the raw corpus.

    The target is a deterministic random sample of at most `max_target_ids` of the good ids. The cap
    keeps the ids small enough to broadcast, which avoids shuffling the text.
    """
    doc_ids = docs.select("doc_id").distinct()
    good_ids = (
        _deduplicate_labels(labels)
        .filter("quality = 1")
        .join(doc_ids, "doc_id")
        .select("doc_id")
    )
    sampled_ids = good_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_target_ids)
    target_df = filter_by_keys(docs, col("doc_id"), broadcast(sampled_ids))
    return with_log_weight(docs, fit_log_ratios(docs, target_df))


def estimate_good_document_count(weights_df: DataFrame, labels: DataFrame) -> int:
    """Estimate the number of good documents by post-stratifying the labels on `log_weight`.

    Assumes labelled documents are representative of those with similar weights. Documents are split
    into two strata at the midpoint of the mean good and mean bad weights, and each stratum's good
    rate is estimated from its own labels. This removes most of the sampling noise from which
    documents were labelled. If either class is missing there is a single stratum; with no labels,
    all documents count as good.
    """
    weights_df = weights_df.filter(col("log_weight") > -np.inf)
    labelled_df, means = materialized(
        lookup_join(
            weights_df.select("doc_id", "log_weight"),
            _deduplicate_labels(labels),
            "doc_id",
        ),
        good=expr("avg(if(quality = 1, log_weight, NULL))"),
        bad=expr("avg(if(quality = 0, log_weight, NULL))"),
    )
    midpoint = F.round((lit(means["good"]).cast("double") + lit(means["bad"])) / 2, 6)
    strata_df = labelled_df.groupBy(col("log_weight") > midpoint).agg(
        count("*"), avg("quality")
    )
    return round(
        sum(
            n_docs * (1 if good_rate is None else good_rate)
            for _, n_docs, good_rate in strata_df.collect()
        )
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return the lowest `quality` per `doc_id`, ignoring nulls and values other than 0 or 1."""
    valid_df = labels.filter("quality IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram in `texts`."""
    data, offsets = to_bytes_and_offsets(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] != _SPACE
    token_hashes = hash_values(to_binary_array(data, boundaries).filter(is_token))
    token_counts = np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), token_counts)
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    ngram_hashes = np.concatenate(
        (token_hashes, (splitmix64(token_hashes[:-1]) ^ token_hashes[1:])[is_same_doc])
    )
    ngram_hashes %= np.uint64(n_buckets)
    return ngram_hashes.view(np.int64), np.concatenate(
        (doc_indices, doc_indices[1:][is_same_doc])
    )
