from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import row_multiset, get_executed_plan, values
from tillhouse.llm.weighted_minhash import (
    WeightedMinHashSampler,
    estimate_similarity,
    with_signature,
)

RNG = np.random.default_rng(0)
TERM_HASHES = RNG.integers(0, 2**64, 700, np.uint64)


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [4]),
        ([1, 1, 0], [0, 1, 1]),
        ([1, 1, 1, 1], [1, 2, 9, 0.25]),
        ([100, 1], [1, 100]),
        (RNG.integers(0, 4, 700), RNG.integers(0, 3, 700)),
        (RNG.exponential(1, 40), RNG.exponential(2, 40)),
    ],
)
def test_collision_rate_matches_weighted_jaccard_similarity(one, other):
    sampler, one, other = WeightedMinHashSampler(8000), np.array(one), np.array(other)
    left, right = (
        sampler.sample(TERM_HASHES[: len(w)][w > 0], w[w > 0]) for w in (one, other)
    )
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    std_error = np.sqrt(similarity * (1 - similarity) / 8000)
    assert (left == right).mean() == pytest.approx(similarity, abs=4 * std_error)


def test_unit_weight_fast_path_matches_gamma_sampling():
    sampler = WeightedMinHashSampler(500)
    near_unit_weights = np.full(len(TERM_HASHES), 1 + 1e-12)
    assert (
        sampler.sample(TERM_HASHES, np.ones(len(TERM_HASHES)))
        == sampler.sample(TERM_HASHES, near_unit_weights)
    ).all()


def test_estimated_similarity_matches_weighted_shingle_jaccard(spark):
    def count_shingles(text):
        words = text.split()
        return Counter(zip(*(words[n:] for n in range(5))))

    a = generate_text(300, 1)
    b = generate_text(300, 2)
    long_text = generate_text(20_000, 3)
    longer_text = generate_text(40_000, 3)
    pairs = [
        (a, a),
        (a, b),
        (a, f"{a} {b}"),
        (a, f"{a} " * 3),
        (long_text, longer_text),
    ]
    pairs_df = table(spark, pairs, "text string, other string")
    signatures_df = with_signature(
        with_signature(pairs_df, 1024), 1024, text="other", into="second"
    )
    scored_df = signatures_df.withColumn(
        "likeness", estimate_similarity(col("signature"), col("second"))
    )
    for left_text, right_text, estimate in values(
        scored_df, "text", "other", "likeness"
    ):
        x = count_shingles(left_text)
        y = count_shingles(right_text)
        assert estimate == pytest.approx((x & y).total() / (x | y).total(), abs=0.05)


def test_signature_depends_only_on_text(spark):
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_DOCS), "signature"
    )
    signatures_df = with_signature(docs_df)
    assert (
        signatures_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(signatures_df)
    )
    assert row_multiset(signatures_df) == row_multiset(
        with_signature(docs_df.repartition(8, "text"))
    )
    signature_by_text = dict(values(signatures_df, "text", "signature"))
    blank_texts = {text for text in signature_by_text if not (text or "").strip()}
    assert {signature_by_text[text] for text in blank_texts} == {bytes(256)}
    assert (
        len(set(signature_by_text.values()))
        == len(signature_by_text) - len(blank_texts) + 1
    )


def test_with_signature_handles_empty_input(spark):
    assert with_signature(create_documents_df(spark, [])).collect() == []
