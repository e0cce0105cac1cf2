"""Extract the main text of web pages as their highest-scoring contiguous token sequence.

Follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). If p is the probability that a token with a given feature is content, each
word scores -ln(1 - p), which is positive, and each tag scores ln(p), which is negative. A single
linear scan finds the maximum-sum subarray.

Probabilities are estimated from labelled pages: those that mark their content with an `article` or
`main` element. Each page is counted a second time as if it were unmarked, which provides the
weights for pages without such an element.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillhouse.llm.frames import (
    Batch,
    rows_to_batch,
    map_batches,
    sanitize_text,
    with_batch_columns,
)
from tillhouse.llm.markup import Feature, tokenize

# Maps each feature to (content token count, total token count).
TokenCounts = Mapping[Feature, tuple[int, int]]

# Pseudo-count given to `_content_prior` when smoothing probabilities.
_PRIOR_TOKENS = 20


def count_tokens(pages_df: DataFrame) -> TokenCounts:
    """Count tokens by feature over labelled pages, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        counts = Counter()
        for batch in batches:
            for html in batch["html"].to_pylist():
                counts.update(_iter_labelled_tokens(html))
        rows = [
            (*variant, count * is_content, count)
            for (feature, is_content), count in counts.items()
            for variant in (feature, feature._replace(landmark="unmarked"))
        ]
        yield rows_to_batch(rows, *Feature._fields, "content", "seen")

    feature_schema = (
        "kind string, furniture boolean, landmark string, densest boolean, shape string"
    )
    partial_counts_df = map_batches(
        pages_df.select(sanitize_text("html").alias("html")),
        count_partition,
        f"{feature_schema}, content long, seen long",
    )
    totals = (
        partial_counts_df.groupBy(*Feature._fields).sum("content", "seen").collect()
    )
    return {
        Feature(*feature): (content_count, total_count)
        for *feature, content_count, total_count in totals
    }


def extract_text(pages_df: DataFrame, counts: TokenCounts) -> DataFrame:
    """Add `text`, the main text of each page's `html`, and `n_chars`, its length in code points.

    Character references are decoded, and whitespace within and between blocks collapses to one
    space. Scripts, styles and boilerplate (`furniture`) are dropped even inside the article. Null,
    empty and all-boilerplate pages yield empty text; ties go to the first span. Pages are processed
    independently, so there is no shuffle.
    """

    def extract_batch(batch: pa.Array) -> Batch:
        get_weight = cache(lambda feature: token_weight(feature, counts))
        texts = []
        for features, segments in map(tokenize, batch.to_pylist()):
            start, end = find_max_subarray(
                get_weight(feature)
                * (len(segment.split()) if feature.kind == "words" else 1)
                for feature, segment in zip(features, segments)
            )
            content_segments = (
                "" if feature.furniture and feature.kind == "words" else segment
                for feature, segment in zip(features[start:end], segments[start:end])
            )
            texts.append(" ".join("".join(content_segments).split()))
        return {"text": texts}

    extracted_df = with_batch_columns(
        pages_df, extract_batch, "text string", sanitize_text("html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def token_weight(feature: Feature, counts: TokenCounts) -> float:
    """Return the score of a single word or tag."""
    content_count, total_count = counts.get(feature, (0, 0))
    probability = (content_count + _PRIOR_TOKENS * _content_prior(feature)) / (
        total_count + _PRIOR_TOKENS
    )
    return (
        -math.log1p(-probability) if feature.kind == "words" else math.log(probability)
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, or an empty span if none is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_span = running_sum, (start, end)
    return best_span


def _content_prior(feature: Feature) -> float:
    """Return the prior content probability, which dominates for features rare in labelled pages."""
    is_likely_content = (
        feature.densest
        if feature.landmark == "unmarked"
        else feature.landmark == "inside"
    )
    if feature.kind == "tag":
        return 0.99 if is_likely_content else 0.05
    if feature.furniture:
        return 1e-6
    is_headline = feature.shape == "headline" and feature.landmark == "unmarked"
    return 0.99 if is_likely_content or is_headline else 0.01


def _iter_labelled_tokens(html: str) -> Iterator[tuple[Feature, bool]]:
    """Yield `(feature, is_content)` for each token of a labelled page.

    Boilerplate tags inside the article count as content, since the best span must cross them.
    """
    tokens = [
        f
        for f, segment in zip(*tokenize(html))
        if f.kind == "tag" or not segment.isspace()
    ]
    is_content = [f.landmark == "inside" and not f.furniture for f in tokens]
    word_indices = [
        i for i, f in enumerate(tokens) if is_content[i] and f.kind == "words"
    ]
    for i, feature in enumerate(tokens if word_indices else ()):
        yield feature, is_content[i] or (
            feature.kind == "tag" and word_indices[0] < i < word_indices[-1]
        )
