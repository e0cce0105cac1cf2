from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    generate_text,
    table,
    unpacked,
)
from tests.support import get_executed_plan, values
from tillhouse.llm import bpe
from tillhouse.llm.fragments import SPLIT_PATTERN
from tillhouse.llm.tokens import make_document_encoder

TRICKY_TEXTS = st.lists(st.text("ab'stlE1. \n\t\x0b\x1c\x85  　é€漢🙂"), max_size=5)


@pytest.fixture(scope="module")
def ranks_file(vocabularies):
    return vocabularies / "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks(ranks_file):
    return bpe.parse_ranks(ranks_file.read_bytes())


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken_encoder(ranks, SPLIT_PATTERN)


def tiktoken_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_bpe_encode(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while True:
        pairs = [a + b for a, b in zip(parts, parts[1:])]
        if not (
            candidates := [
                (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
            ]
        ):
            return tuple(parts)
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]


SMALL_TOKENS = [
    bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
]
RANKS_STRATEGY = st.lists(st.sampled_from(SMALL_TOKENS), unique=True, min_size=10).map(
    lambda tokens: {token: rank for rank, token in enumerate(tokens)}
)
TWO_LETTER_BYTES = st.text("ab", max_size=40).map(str.encode)


@settings(deadline=None, max_examples=300, database=None)
@given(RANKS_STRATEGY, TWO_LETTER_BYTES, TWO_LETTER_BYTES, TWO_LETTER_BYTES)
def test_join_is_a_monoid_and_matches_reference_bpe(merge_ranks, first, second, third):
    tree = bpe.MergeTree(merge_ranks)
    a, b, c = map(tree.encode, (first, second, third))
    expected = reference_bpe_encode(first + second + third, merge_ranks)
    assert tree.join(tree.join(a, b), c) == tree.join(a, tree.join(b, c)) == expected
    assert tree.join((), a) == tree.join(a, ()) == a


def test_merge_at_join_boundary_can_cascade_to_last_token():
    tree = bpe.MergeTree({b"aa": 0})
    assert tree.join((b"a",), tree.encode(b"a" * 1000)) == (b"aa",) * 500 + (b"a",)


@settings(deadline=None, max_examples=500, database=None)
@given(TRICKY_TEXTS)
def test_fragment_encoding_matches_tiktoken(codec, expected_ids, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert list(map(unpacked, encoded.to_pylist())) == list(map(expected_ids, texts))


def test_exact_vocabulary_match_is_single_token_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"word": 256}
    (ids,) = bpe.Codec(ranks).encode(pa.array(["word\nwords"])).to_pylist()
    assert unpacked(ids) == tiktoken_encoder(ranks, SPLIT_PATTERN)("word\nwords")
    assert unpacked(ids) == [256, *b"\nwords"]


def test_custom_split_pattern_is_applied_to_whole_text(ranks):
    text = "no cuts, at all here\nnor there"
    pattern = r"[^\n]+|\n"
    (ids,) = bpe.Codec(ranks, pattern).encode(pa.array([text])).to_pylist()
    assert unpacked(ids) == tiktoken_encoder(ranks, pattern)(text)


def test_round_trip_preserves_edge_case_and_long_texts(spark, ranks_file, expected_ids):
    rows = [
        *EDGE_CASE_DOCS,
        (60, generate_text(60_000, 1)),
        (61, "abc" * 9000),
        (62, " " * 20_001 + "x"),
    ]
    docs_df = with_extra_columns(create_documents_df(spark, rows), "ids", "decoded")
    result_df = bpe.round_trip(docs_df, ranks_file)
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    actual = values(result_df, "doc_id", "text", "ids", "decoded")
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, ids, decoded in actual:
        assert (
            unpacked(ids) == expected_ids(text or "")
            and decoded == (text or "").encode()
        )


def test_encode_and_decode_handle_invalid_utf8_null_and_empty_input(spark, ranks_file):
    # The 0xFF byte is deliberate: it never appears in valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(invalid_utf8_df, ranks_file), ranks_file
    )
    assert values(decoded_df, "decoded") == ["a�b".encode()]
    null_ids_df = table(spark, [(None,)], "ids binary")
    assert values(bpe.decode_ids(null_ids_df, ranks_file), "decoded") == [b""]
    assert bpe.round_trip(create_documents_df(spark, []), ranks_file).collect() == []


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([(10**6).to_bytes(4, "little")]))


@pytest.fixture(scope="module")
def encode_documents(spark, tokenizer_file):
    return make_document_encoder(spark, tokenizer_file, 7)


@settings(deadline=None, max_examples=500, database=None)
@given(TRICKY_TEXTS)
def test_document_encoder_matches_whole_text_tokenization(
    encode_documents, plain_ids, texts
):
    encoded = encode_documents(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpacked, encoded)) == [[*plain_ids(text), 7] for text in texts]


def test_different_pre_tokenizer_is_applied_to_whole_text(spark, vocabularies):
    path = str(vocabularies / "word_bpe_49k.json")
    text = "It's MIXED  case, isn't it?"
    (ids,) = make_document_encoder(spark, path, 0)(pa.array([text])).to_pylist()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert unpacked(ids) == [*expected, 0]
