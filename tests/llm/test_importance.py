import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    table,
)
from tests.support import row_multiset, values
from tillhouse.llm import importance

LABELS_SCHEMA = "doc_id bigint, quality int"
WEIGHTS_SCHEMA = "doc_id bigint, log_weight double"


def ngrams(text):
    tokens = re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\x20\x09-\x0D]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_log_weights_match_reference_without_feature_hashing(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (60, "good words, here. " * 30_000),
        (61, "BAD!! words"),
        (62, "good words"),
    ]
    raw_counts = Counter(ngram for _, text in rows for ngram in ngrams(text or ""))
    target_counts = Counter(ngrams("good words, there. " * 50))
    scale = target_counts.total() / raw_counts.total()

    def expected_log_weight(text):
        log_ratios = [
            math.log((target_counts[g] + 5) / (raw_counts[g] * scale + 5))
            for g in ngrams(text or "")
        ]
        return (
            sum(log_ratios) * min(1, 256 / len(log_ratios)) if log_ratios else -math.inf
        )

    docs_df = with_extra_columns(create_documents_df(spark, rows), "side", "log_weight")
    log_ratios = importance.fit_log_ratios(
        docs_df, create_documents_df(spark, [(0, "good words, there. " * 50)])
    )
    actual = values(
        importance.with_log_weight(docs_df, log_ratios), "text", "log_weight"
    )
    assert len(actual) == len(rows)
    assert [weight for _, weight in actual] == pytest.approx(
        [expected_log_weight(text) for text, _ in actual]
    )


def test_keeps_top_k_keys_regardless_of_partitioning(spark):
    weights_df = with_extra_columns(
        table(spark, [(n, n % 3) for n in range(300)], WEIGHTS_SCHEMA), "place", "kept"
    )
    sample_df = importance.gumbel_top_k(weights_df, 100)
    assert (
        values(sample_df.orderBy(desc("sampling_key")), "kept")
        == [True] * 100 + [False] * 200
    )
    assert row_multiset(sample_df) == row_multiset(
        importance.gumbel_top_k(weights_df.repartition(7), 100)
    )
    assert row_multiset(sample_df) != row_multiset(
        importance.gumbel_top_k(weights_df, 100, seed=1)
    )


def test_samples_rows_in_proportion_to_weight(spark):
    weights_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight"
    )
    sampled_ids = values(
        importance.gumbel_top_k(weights_df, 4000).filter("kept"), "doc_id"
    )
    assert sum(doc_id % 2 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.75, abs=0.025)


@pytest.mark.parametrize("k, expected", [(0, {}), (1, {1: 2}), (99, {1: 2, None: 1})])
def test_top_k_includes_ties_and_excludes_null_or_zero_weights(spark, k, expected):
    rows = [(1, 90), (1, 90), (None, 0), (3, None), (4, -math.inf)]
    sample_df = importance.gumbel_top_k(table(spark, rows, WEIGHTS_SCHEMA), k)
    assert row_multiset(sample_df.filter("kept"), "doc_id") == expected
    assert None not in values(sample_df, "kept")


def test_estimate_handles_null_duplicate_and_unmatched_labels(spark):
    weights_df = table(
        spark, [(n, 0) for n in (1, 2, 3, 4, 5, 6, 6, None)], WEIGHTS_SCHEMA
    )
    labels_df = table(
        spark,
        [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (None, 0), (99, 0)],
        LABELS_SCHEMA,
    )
    assert importance.estimate_good_document_count(weights_df, labels_df) == 4


def test_overrepresented_negative_labels_do_not_drop_good_documents(spark):
    weights_df = table(
        spark, [(n, 5 if n < 90 else -300) for n in range(100)], WEIGHTS_SCHEMA
    )
    labels_df = table(spark, [(n, int(n < 90)) for n in range(85, 95)], LABELS_SCHEMA)
    selected_df = importance.sample_expected_good_documents(
        weights_df, labels_df
    ).filter("kept")
    assert sorted(values(selected_df, "doc_id")) == list(range(90))


def test_empty_labels_give_uniform_weights_and_empty_input_gives_no_rows(spark):
    docs_df = create_documents_df(spark, [(1, "some"), (2, "other text")])
    labels_df = table(spark, [], LABELS_SCHEMA)
    sample_df = importance.sample_expected_good_documents(
        importance.with_log_weight_from_labels(docs_df, labels_df), labels_df
    )
    assert values(sample_df, "log_weight", "kept") == [(0, True), (0, True)]
    empty_df = importance.with_log_weight_from_labels(
        create_documents_df(spark, []), labels_df
    )
    assert (
        importance.sample_expected_good_documents(empty_df, labels_df).collect() == []
    )


def test_accuracy_on_held_out_labels(spark, test_data):
    docs_df = spark.read.parquet(str(test_data / "sf0.01/documents.parquet"))
    labels_df = spark.read.parquet(str(test_data / "sf0.01/labels.parquet"))
    train_df = labels_df.filter("hash(doc_id) >= 0")
    held_out_df = labels_df.filter("hash(doc_id) < 0")
    sample_df = importance.sample_expected_good_documents(
        importance.with_log_weight_from_labels(docs_df, train_df), train_df
    )
    confusion_matrix = row_multiset(
        sample_df.join(held_out_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] > 0.8 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )
