"""Document quality rules with host-level filtering.

A site that mostly serves spam also serves spam that no rule catches. Failures are therefore
aggregated by host, and all documents from a host with a high failure rate are dropped. The rate is
unreliable for hosts with few documents, so it is shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_pop,
)

from tillhouse.llm.arrays import WHITE_SPACE, factorize, split_words
from tillhouse.llm.frames import (
    Batch,
    sanitize_text,
    with_batch_columns,
    left_join_lookup,
)
from tillhouse.scratch import materialized

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Cap on the prior's strength, in documents. If hosts differ only by sampling noise, the strength
# would otherwise be infinite and no amount of evidence could move a host's rate.
_MAX_PRIOR_DOCS = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Base rules drop a document; the others only count against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_chars: tuple[float, float] = (3, 12)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        n_words, (min_chars, max_chars) = col("n_words"), self.mean_word_chars
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_line_share * col("n_lines"))
            | ~col("word_chars").between(min_chars * n_words, max_chars * n_words)
        )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signal columns used by the rules. All are 0 for null or empty text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters #*$%&|<>, `n_lines` the non-blank lines, and `n_dup_lines` the non-blank lines that
    duplicate an earlier one. `n_repeat_words` counts the words covered by a trigram that occurs
    more than once in the text.
    """
    return with_batch_columns(
        docs,
        _compute_signals,
        ", ".join(f"{s} bigint" for s in SIGNAL_COLUMNS),
        sanitize_text(),
    )


def evaluate_hosts(
    signals: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `host_docs`, `host_failures`, smoothed `host_failure_rate` and `host_kept` per host.

    Counts are partially aggregated before the shuffle, so a very large host does not cause skew.
    """
    flagged_df = signals.select(host.alias("host"), rules.any_failed().alias("failed"))
    counts_df = (
        flagged_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("host_docs"), count_if("failed").alias("host_failures"))
    )
    n_docs = col("host_docs")
    n_failures = col("host_failures")
    observed_rate = n_failures / n_docs
    hosts_df, moments = materialized(
        counts_df,
        mean=avg(observed_rate),
        variance=var_pop(observed_rate),
        noise=avg(1 / n_docs),
    )
    alpha, beta = fit_beta_prior(moments["mean"], moments["variance"], moments["noise"])
    smoothed_rate = (n_failures + alpha) / (n_docs + alpha + beta)
    return hosts_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= rules.max_host_failure_rate,
        }
    )


def evaluate_documents(
    signals: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, the `evaluate_hosts` columns for the document's host, and `kept`.

    A document is kept if it passes the base rules and its host is kept. If the host is null, only
    the base rules apply. A rate equal to the threshold passes, and duplicate rows are each counted.
    `signals` is scanned twice, so the text is never materialized, and is not shuffled as long as
    the host table is small enough to broadcast.
    """
    joined_df = left_join_lookup(signals, host, evaluate_hosts(signals, host, rules))
    is_kept = ~rules.base_failed() & coalesce("host_kept", lit(True))
    return joined_df.withColumns({"base_failed": rules.base_failed(), "kept": is_kept})


def fit_beta_prior(
    mean: float | None, variance: float, noise: float
) -> tuple[float, float]:
    """Fit (alpha, beta) to the mean and variance of host failure rates by the method of moments.

    `noise`, the mean of 1 / document count, is the fraction of the maximum possible variance
    explained by sampling noise. Only the excess variance reflects real differences between hosts.
    """
    if mean is None:
        return 1.0, 1.0
    max_variance = mean * (1 - mean)
    overdispersion = (
        (variance / max_variance - noise) / (1 - noise)
        if max_variance and noise < 1
        else 0
    )
    strength = (
        min(max(1 / overdispersion - 1, 1.0), _MAX_PRIOR_DOCS)
        if overdispersion > 0
        else _MAX_PRIOR_DOCS
    )
    return mean * strength, (1 - mean) * strength


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercased host without a leading "www.", or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _compute_signals(texts: pa.Array) -> Batch:
    words, doc_indices = split_words(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    return {
        "n_words": np.bincount(doc_indices, minlength=len(texts)),
        "word_chars": [
            len(t.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)) for t in encoded
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": np.bincount(
            doc_indices[_repeated_trigram_mask(words, doc_indices)],
            minlength=len(texts),
        ),
        "n_lines": list(map(len, lines_per_doc)),
    }


def _repeated_trigram_mask(words: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Flag the words covered by a trigram that repeats in their document. Exact, not hash-based."""
    word_ids, n_words = factorize(words), len(words)
    doc_word_ids = factorize(doc_indices.astype(np.int64) * n_words + word_ids)
    trigram_ids = factorize(
        factorize(doc_word_ids[:-2] * n_words + doc_word_ids[1:-1]) * n_words
        + doc_word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(n_words, bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask
