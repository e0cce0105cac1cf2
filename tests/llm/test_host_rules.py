import random
import re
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
from tests.support import row_multiset, values
from tillhouse.llm import host_rules

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
SPAM_TEXT = "buy it now " * 30


def reference_signals(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    num_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_dup_lines,
        len(repeated_positions),
        len(lines),
    )


def run_host_rules(spark, rows, *extra_columns):
    docs_df = with_extra_columns(table(spark, rows, SOURCE_DOCS_SCHEMA), *extra_columns)
    return host_rules.evaluate_documents(
        host_rules.with_signals(docs_df), col("source")
    )


def test_signals_match_reference(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab#é  \n\t", k=size)) for size in range(150)]
    repetition_texts = [
        "p q r",
        "p q r",
        "p q",
        "r p q r",
        generate_text(30_000, 1) * 2,
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(random_texts + repetition_texts, start=100)]
    signals_df = host_rules.with_signals(create_documents_df(spark, rows))
    assert row_multiset(signals_df, "doc_id", *host_rules.SIGNAL_COLUMNS) == Counter(
        (doc_id, *reference_signals(text or "")) for doc_id, text in rows
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_unique, num_repeated):
        words = [f"w{n}" for n in range(num_unique + num_repeated)]
        return " ".join(words + words[:num_repeated])

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(50, 25),
        make_text(49, 25),
        None,
    ]
    result_df = run_host_rules(
        spark, [(n, text, None) for n, text in enumerate(texts)]
    ).orderBy("doc_id")
    assert values(result_df, "base_failed") == [True, False, False, True, True]
    assert values(result_df, "kept") == [False, True, True, False, False]


def test_drops_clean_documents_from_spam_host_but_not_small_host(spark):
    hosts = {f"good{n}": (20, n % 4) for n in range(40)} | {
        "spam": (40, 36),
        "tiny": (3, 2),
    }
    rows = [
        (n, SPAM_TEXT if n < failures else generate_text(60, n), host)
        for host, (size, failures) in hosts.items()
        for n in range(size)
    ]
    rows.append((None, generate_text(60, 0), None))
    result_df = run_host_rules(spark, rows, "host", "kept", "host_docs", "failed")
    kept_counts = row_multiset(result_df.filter("kept"), "source")
    assert kept_counts == {None: 1} | {
        host: size - failures
        for host, (size, failures) in hosts.items()
        if host != "spam"
    }
    rates = dict(values(result_df, "source", "host_failure_rate"))
    assert (
        0 < rates["good0"] < rates["good3"] < rates["tiny"] < 0.5 < rates["spam"] < 0.9
    )
    assert rates[None] is None and set(values(result_df, "host", "failed")) == {
        ("extra", "extra")
    }


def test_non_base_rules_only_affect_host_failure_rate(spark):
    noisy_text = generate_text(60, 1).replace(" ", "$$ ")
    rows = [
        (n, noisy_text if n < failures else generate_text(60, n), host)
        for host, failures in (("a", 1), ("b", 19))
        for n in range(20)
    ]
    assert row_multiset(
        run_host_rules(spark, rows), "source", "base_failed", "kept"
    ) == {
        ("a", False, True): 20,
        ("b", False, False): 20,
    }


def test_fit_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = host_rules.fit_beta_prior(rates.mean(), rates.var(), (1 / sizes).mean())
    assert prior == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "moments", [(0, 0, 0.5), (1, 0, 0.5), (0.5, 0.25, 1), (0.5, 0.25, 0.1)]
)
def test_fit_beta_prior_preserves_mean_for_degenerate_moments(moments):
    alpha, beta = host_rules.fit_beta_prior(*moments)
    assert alpha / (alpha + beta) == moments[0]


def test_extract_domain(spark):
    urls_df = table(
        spark,
        [("https://WWW.Example.org:81/a",), ("not a url",), (None,)],
        "url string",
    )
    assert values(urls_df.select(host_rules.extract_domain(col("url")))) == [
        "example.org",
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert run_host_rules(spark, []).collect() == []
