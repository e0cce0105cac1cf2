"""Tests for HTML main-content extraction. The pages defined here are synthetic."""

import html
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, replace

from tests.llm.support import with_extra_columns, create_pages_df, generate_text
from tests.support import row_multiset, values
from tillhouse.llm.extraction import (
    find_max_subarray,
    count_tokens,
    extract_text,
    token_weight,
)
from tillhouse.llm.markup import tokenize

FIRST, SECOND, OTHER = (
    generate_text(num_words, num_words, num_words) for num_words in (60, 45, 30)
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"A title {FIRST} {SECOND} End."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/x?a>b">Some other page</a>' * 8 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    "interrupted": f"<article><header><h1>A title</h1></header><p>{FIRST}</p>"
    f'<div class="inline-ad">{OTHER}</div><script>say("<p>no</p>")</script><p>{SECOND}</p>'
    f"<div id=shareBar>{NAV_LINKS_HTML}</div><form><label>Your name</label><input></form><p>End.</article>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments">'
    + f"<article><p>{OTHER} {OTHER} {OTHER} {OTHER} {OTHER}</p></article>" * 3,
    "named boxes": f'<div class="cookie-notice">{OTHER}</div><div class=menu>{NAV_LINKS_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div>',
    "nameless boxes": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>We use cookies here</div>"
    f"<div class=x3>{ARTICLE_HTML}</div><div class=x4><div><p>{OTHER}</p></div></div><div>{NAV_LINKS_HTML}</div>",
    "wrapped": f'<body class="has-nav"><form><div class="page with-sidebar"><nav>{NAV_LINKS_HTML}</nav>'
    f"<div>{ARTICLE_HTML}</div><div hidden>{OTHER}</div></div></form></body>",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div><h1>A title</h1><div><p>{FIRST}<p>{SECOND}<p>End."
    f"</div></div><div>{NAV_LINKS_HTML}</div>",
    "paragraphs in boxes": f"<div>{NAV_LINKS_HTML}</div><div><h1>A title</h1><div>{FIRST}</div>"
    f"<div>{SECOND}</div><div>End.</div></div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td><td>Weather is fine</td></tr></table>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><p>{OTHER}</p></article></main>",
}


@pytest.fixture(scope="module")
def given_pages(spark, test_data):
    return spark.read.parquet(str(test_data / "sf0.01/pages.parquet"))


@pytest.fixture(scope="module")
def counts(given_pages):
    return count_tokens(given_pages.filter("hash(page_id) >= 0"))


def extract_labelled_article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)]
    assert sum(scores[start:end]) == max([0, *sums])


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -9, 2]) == (1, 2)


def test_words_score_positive_and_tags_negative(counts):
    assert len(counts) > 10
    assert all(
        (token_weight(feature, counts) > 0) == (feature.kind == "words")
        for feature in counts
    )


def test_extracts_held_out_pages_with_and_without_article_tag(given_pages, counts):
    held_out_df = given_pages.filter("hash(page_id) < 0").withColumn(
        "original", col("html")
    )
    unlabelled_df = held_out_df.withColumn(
        "html", replace("html", lit("article>"), lit("div>"))
    )
    extracted_df = extract_text(held_out_df.union(unlabelled_df), counts)
    for original, text in values(extracted_df, "original", "text"):
        assert text == extract_labelled_article(original)


@pytest.mark.parametrize("trained_on", ["other layouts", "these layouts", "nothing"])
def test_extracts_article_across_layouts(spark, counts, trained_on):
    pages_df = create_pages_df(
        spark, [(n, name, page) for name, page in LAYOUTS.items() for n in range(20)]
    )
    models = {
        "other layouts": counts,
        "these layouts": count_tokens(pages_df),
        "nothing": {},
    }
    extracted_df = extract_text(pages_df, models[trained_on])
    assert dict(values(extracted_df, "url", "text")) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_training_labels_determine_extraction_from_unlabelled_pages(spark):
    body = f"<div><p>{FIRST}</p><p>{SECOND}</p></div>"
    unlabelled_df = create_pages_df(
        spark, [(0, "", f"<div>{body}<div>A short note</div></div>")]
    )
    for labelled_html, expected_suffix in [
        (f"<article>{body}<div>A short note</div></article>", "A short note"),
        (f"<article>{body}</article><div>A short note</div>", SECOND),
    ]:
        model = count_tokens(
            create_pages_df(spark, [(n, "", labelled_html) for n in range(300)])
        )
        assert values(extract_text(unlabelled_df, model), "text")[0].endswith(
            expected_suffix
        )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(50_000, 1, 10)
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav><!-- never closed <p>x": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<ARTICLE>un<B>broken</B><br>line\n\t two</p></div>": "unbroken line two",
        "<main>&lt;b&gt; &amp;amp; &eacute;&#x1F642;&#0065;</main>": "<b> &amp; é🙂A",
        f"<p>&#{'9' * 5000}; <a href='never closed": "�",
        "<div>" * 5000 + "deep": "deep",
        "<article><p>" + long_text.replace("\n", "<p>"): long_text.replace("\n", " "),
    }
    pages_df = with_extra_columns(
        create_pages_df(spark, [(None, None, page) for page in expected] * 2),
        "text",
        "n_chars",
    )
    result_df = extract_text(pages_df, count_tokens(pages_df))
    assert result_df.columns == pages_df.columns
    assert row_multiset(result_df, "html", "text", "n_chars") == Counter(
        [(page, text, len(text)) for page, text in expected.items()] * 2
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ /> = \" ' <p> </p> <li> <b> <nav> <main> <!-- &a".split()
        )
    )
)
def test_tokenize_accepts_malformed_markup(parts):
    features, texts = tokenize("".join(parts))
    assert len(features) == len(texts)


def test_handles_empty_input(spark):
    assert (
        extract_text(
            create_pages_df(spark, []), count_tokens(create_pages_df(spark, []))
        ).collect()
        == []
    )
