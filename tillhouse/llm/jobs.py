"""Jobs that run the operators with production settings on a folder of Parquet tables.

The folder contains the `documents`, `labels` and `pages` tables. Where an operator's output is
large, the job returns digests instead, which can be compared across runs or systems. Vocabularies
are read from the folder in the TOKENIZER_DIR environment variable unless `vocabularies` is given.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, sha2

from tillhouse.llm import (
    bpe,
    capture_index,
    extraction,
    host_rules,
    importance,
    line_dedup,
    packing,
    simhash,
    token_store,
    warc,
)
from tillhouse.llm.fragments import ID_TYPE
from tillhouse.scratch import materialized, new_folder

CONTEXT_WINDOW = 2048

_MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_TOKENIZER_FILE = "byte_bpe_50k.json"
_STORED_END_ID = 0
_PACKED_END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip(
        docs, _vocabulary_path(vocabularies, _MULTILINGUAL_RANKS_FILE)
    ).select(
        "doc_id",
        expr(f"length(ids) div {ID_TYPE.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences; return each chunk's position and checksum."""
    chunks_df = checksummed_pieces(read_table(spark, folder, "documents"), vocabularies)
    return packing.pack_pieces(chunks_df.drop("ids"), CONTEXT_WINDOW)


def checksummed_pieces(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Split documents into chunks that fit the context window, with token `ids` and a CRC-32."""
    chunks_df = packing.tokenize_and_chunk(
        docs,
        _vocabulary_path(vocabularies, _TOKENIZER_FILE),
        _PACKED_END_ID,
        CONTEXT_WINDOW,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and a `kept` flag marking the sampled documents.

    The target corpus is the documents marked as good in `labels`. The sample size is the estimated
    number of good documents.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    weighted_df = importance.with_log_weight_from_labels(
        docs.select("doc_id", "text"), labels
    )
    weights_df, _ = materialized(weighted_df.drop("text"))
    return importance.sample_expected_good_documents(weights_df, labels)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark up an article."""
    pages = read_table(spark, folder, "pages")
    extracted_df = extraction.extract_text(pages, extraction.count_tokens(pages))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and `kept` flag, using `source` as the host."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    signals, _ = materialized(host_rules.with_signals(docs).drop("text"))
    return host_rules.evaluate_documents(signals, col("source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "source",
        "host_failure_rate",
    )


def stored_tokens(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, length and checksum."""
    docs = read_table(spark, folder, "documents")
    store_path = new_folder(spark, "tokens")
    tokenizer_path = _vocabulary_path(vocabularies, _TOKENIZER_FILE)
    token_store.write_token_store(docs, store_path, tokenizer_path, _STORED_END_ID)
    stored_df = token_store.read_token_store(spark, store_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write and index a WARC archive of the pages, then look up each URL and read its records."""
    pages = read_table(spark, folder, "pages")
    archive_path = new_folder(spark, "archive")
    capture_index.write_index(
        warc.write_archive(pages, archive_path, datetime.now(UTC)), archive_path
    )
    records_df = warc.read_records(
        capture_index.find_urls(pages, archive_path), archive_path
    )
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    return records_df.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines with a near duplicate in an earlier document; return the text and line numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def _vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
