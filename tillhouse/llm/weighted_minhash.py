"""Weighted MinHash document signatures using consistent weighted sampling.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). For each
sample, each term has deterministic draws r and c from Gamma(2, 1) and b from U(0, 1). A term of
weight w has the quantized level t = floor(ln(w) / r + b) and the score c / exp(r * (t - b + 1)).
The sample is the (term, level) pair with the minimum score. The probability that two texts share a
sample equals their generalised Jaccard similarity: the sum of the per-term minimum weights divided
by the sum of the per-term maximum weights.

The three draws are derived from independent exponentials e1, e2 and e3, as c = e1 + e2,
r = ln(c / e1) + e3 and b = e3 / r. They have the required distributions and are independent, since
the sum of two exponentials is independent of their ratio. A term of weight 1 then scores exactly
e1. Nearly all terms have that weight, and their minimum can be found by comparing hashes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from tillhouse.llm.arrays import hash_values, splitmix64, split_words
from tillhouse.llm.frames import Batch, sanitize_text, with_batch_columns

SAMPLE_TYPE = np.dtype("<u4")

# Number of terms sampled per block, which bounds memory usage for long texts.
_BLOCK_SIZE = 512


def with_signature(
    docs: DataFrame,
    num_samples: int = 64,
    shingle_size: int = 5,
    text: str = "text",
    into: str = "signature",
) -> DataFrame:
    """Add the weighted MinHash signature of `text` as a binary column with four bytes per sample.

    Terms are shingles of `shingle_size` words, weighted by term frequency. A shorter text is a
    single term, and null texts or texts with no words get an all-zero signature. Each signature
    depends only on its own text, so no shuffle is needed and signatures are comparable across
    runs.
    """
    sampler = WeightedMinHashSampler(num_samples)

    def compute_signatures(texts: pa.Array) -> Batch:
        term_counts = (
            np.unique(terms, return_counts=True)
            for terms in _iter_shingle_hashes(texts, shingle_size)
        )
        return {
            into: [sampler.sample(*doc_counts).tobytes() for doc_counts in term_counts]
        }

    return with_batch_columns(
        docs, compute_signatures, f"`{into}` binary", sanitize_text(text)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching samples in two signatures."""
    width = SAMPLE_TYPE.itemsize
    offsets = sequence(lit(1), length(left), lit(width))
    matches = F.filter(
        offsets, lambda i: substring(left, i, width) == substring(right, i, width)
    )
    return size(matches) * width / length(right)


class WeightedMinHashSampler:
    """Draws a fixed number of consistent samples from weighted sets of 64-bit term hashes."""

    def __init__(self, num_samples: int):
        # Multiplying by an odd number is a bijection mod 2**64, so a product identifies its term.
        self._multipliers = splitmix64(np.arange(num_samples, dtype=np.uint64))[
            :, None
        ] | np.uint64(1)

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature of distinct `terms` with positive, possibly fractional, `weights`."""
        if not len(terms):
            return np.zeros(len(self._multipliers), SAMPLE_TYPE)
        unit_mask = weights == 1
        candidates = (
            [self._best_unit_offer(terms[unit_mask])] if unit_mask.any() else []
        )
        terms, weights = terms[~unit_mask], weights[~unit_mask]
        candidates += [
            self._best_offer(
                terms[start : start + _BLOCK_SIZE], weights[start : start + _BLOCK_SIZE]
            )
            for start in range(0, len(terms), _BLOCK_SIZE)
        ]
        scores, sample_ids = map(np.array, zip(*candidates))
        return splitmix64(_select_row_minima(scores.T, sample_ids.T)[1]).astype(
            SAMPLE_TYPE
        )

    def _best_unit_offer(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blocks = (
            terms[start : start + _BLOCK_SIZE]
            for start in range(0, len(terms), _BLOCK_SIZE)
        )
        seeds = np.min(
            [(self._multipliers * block).min(axis=1) for block in blocks], axis=0
        )
        return _sample_exponential(seeds), seeds

    def _best_offer(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        seeds = self._multipliers * terms
        mixed_seeds = splitmix64(seeds)
        e1 = _sample_exponential(seeds)
        e2 = _sample_exponential(mixed_seeds)
        e3 = _sample_exponential(splitmix64(mixed_seeds))
        c = e1 + e2
        r = np.log(c / e1) + e3
        b = e3 / r
        level = np.floor(np.log(weights) / r + b)
        sample_ids = seeds + level.astype(np.int64).view(np.uint64)
        return _select_row_minima(c / np.exp(r * (level - b + 1)), sample_ids)


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    """Map seeds to Exp(1) draws that increase monotonically with the seed."""
    return -np.log1p(((seeds >> np.uint64(12)).view(np.int64) + 0.5) / -float(1 << 52))


def _select_row_minima(
    scores: np.ndarray, sample_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum score in each row and the corresponding sample id."""
    min_indices = np.arange(len(scores)), scores.argmin(axis=1)
    return scores[min_indices], sample_ids[min_indices]


def _iter_shingle_hashes(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield, for each text, the hashes of its shingles of `shingle_size` words."""
    words, text_indices = split_words(texts)
    word_hashes = hash_values(words)
    # ngram_hashes[n] holds the hash of the (n + 1)-gram starting at each position.
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) ^ word_hashes[offset:])
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        offset = max(min(shingle_size, end - start) - 1, 0)
        yield ngram_hashes[offset][start : end - offset]
