"""End-to-end tests for the jobs, covering output columns, digests and failure recovery."""

import hashlib
import zlib
from base64 import b32encode
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    create_documents_df,
    create_pages_df,
    table,
)
from tests.llm.test_bpe import tiktoken_encoder
from tests.llm.test_host_rules import reference_signals
from tests.llm.test_simhash import reference_simhash
from tests.support import row_multiset, failing_executors, values
from tillhouse.llm import bpe, jobs
from tillhouse.llm.fragments import SPLIT_PATTERN

CONFLICTING_COLUMNS = (
    "ids",
    "start",
    "length",
    "key",
    "kept",
    "n_words",
    "fingerprint",
    "payload",
    "quality",
)


@pytest.fixture(scope="module")
def folder(spark, test_data, tmp_path_factory):
    """Copy the smallest dataset, adding edge-case rows and extra columns, and return its path."""
    edge_case_dfs = {
        "documents": create_documents_df(spark, enumerate(EDGE_CASE_TEXTS, start=1000)),
        "pages": create_pages_df(
            spark, [(1000, None, None), (1001, "", ""), (1002, "x", "<p>é")]
        ),
        "labels": table(spark, [(None,), (1000,)], "doc_id bigint"),
    }
    output_dir = tmp_path_factory.mktemp("tables")
    for name, edge_case_df in edge_case_dfs.items():
        source_df = jobs.read_table(spark, test_data / "sf0.001", name)
        df = source_df.unionByName(edge_case_df, allowMissingColumns=True)
        df = df if name == "labels" else with_extra_columns(df, *CONFLICTING_COLUMNS)
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = values(jobs.read_table(spark, folder, "documents"), "doc_id", "text")
    return {doc_id: text or "" for doc_id, text in sorted(rows)}


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_bpe_round_trip_digests(spark, folder, texts, vocabularies):
    ranks = bpe.parse_ranks((vocabularies / "byte_bpe_multi_50k.tiktoken").read_bytes())
    encode = tiktoken_encoder(ranks, SPLIT_PATTERN)

    def compute_digests(text):
        return (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(encode(text)), text.encode())
        )

    assert sorted(values(jobs.bpe_round_trip(spark, folder))) == [
        (doc_id, len(encode(text)), *compute_digests(text))
        for doc_id, text in texts.items()
    ]


def test_packed_pieces_checksums_and_padding(spark, folder, texts, plain_ids):
    pieces = jobs.packed_pieces(spark, folder).collect()
    encoded = {doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()}
    assert sorted(piece[:5] for piece in pieces) == [
        (doc_id, start, len(piece_ids), zlib.crc32(pack_ids(piece_ids)), len(ids))
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 2048)
        for piece_ids in [ids[start : start + 2048]]
    ]
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(map(len, encoded.values())) > 0.98 * 2048 * len(sequence_ids)


def test_stored_tokens_offsets_and_checksums(spark, folder, texts, plain_ids):
    encoded = [[*plain_ids(text), 0] for text in texts.values()]
    offsets = accumulate(map(len, encoded), initial=0)
    assert sorted(values(jobs.stored_tokens(spark, folder))) == [
        (doc_id, offset, len(ids), zlib.crc32(pack_ids(ids)))
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]


def test_near_duplicates_returns_hex_fingerprints(spark, folder, texts):
    actual = sorted(values(jobs.near_duplicates(spark, folder)))
    assert [row[:2] for row in actual] == [
        (i, f"{reference_simhash(t):016x}") for i, t in texts.items()
    ]
    assert len({(texts[doc_id], group) for doc_id, _, group in actual}) == len(
        set(texts.values())
    )


def test_host_verdicts_signals_match_reference(spark, folder, texts):
    actual = sorted(row[:6] for row in values(jobs.host_verdicts(spark, folder)))
    assert actual == [
        (doc_id, *reference_signals(text)[:5]) for doc_id, text in texts.items()
    ]


def test_archived_pages_sizes_and_digests(spark, folder):
    source_pages = sorted(
        values(jobs.read_table(spark, folder, "pages"), "page_id", "html")
    )
    actual = sorted(values(jobs.archived_pages(spark, folder)))
    assert [row[:3] for row in actual] == [
        (page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        for page_id, page in source_pages
        for payload in [(page or "").encode()]
    ]
    assert Counter(row[3:5] for row in actual) == {
        ("response", None): 52,
        ("revisit", 1001): 1,
    }


def test_sampling_and_extraction_return_non_null_output_for_every_row(
    spark, folder, texts
):
    sample_df = jobs.importance_sample(spark, folder)
    assert sorted(values(sample_df.dropna(), "doc_id")) == list(texts)
    assert (
        jobs.main_texts(spark, folder).dropna(subset=["text", "n_chars"]).count() == 53
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.packed_pieces,
        jobs.stored_tokens,
        jobs.archived_pages,
        jobs.deduplicated_lines,
    ],
)
def test_results_are_unchanged_after_shuffle_data_loss(spark, folder, job):
    expected = row_multiset(job(spark, folder).drop("removed_lines"))
    with failing_executors(spark, every_seconds=1):
        assert row_multiset(job(spark, folder).drop("removed_lines")) == expected
