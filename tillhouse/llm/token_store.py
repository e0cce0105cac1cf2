"""ORC storage for token ids, sorted by document id.

ORC run-length encodes the integers and splits each file into stripes that Spark reads in parallel.
Each stripe has a row index with min/max `doc_id` statistics and a Bloom filter per row group, so
lookups of specific documents can skip almost all data using metadata alone.

A store is a folder containing two ORC tables:

- `tokens` has one row per document: `doc_id`, `shard` (its file), `shard_offset` (its token offset
  in that file), `n_tokens`, and `ids` as an integer array.
- `shards` has one row per file: `shard`, `shard_start` (its global token offset), `n_docs`,
  `n_tokens`, `first_doc_id` and `last_doc_id`. It is written last and marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tillhouse.llm.arrays import to_binary_array, sizes_to_offsets, to_bytes_and_offsets
from tillhouse.llm.fragments import ID_TYPE
from tillhouse.llm.frames import Batch, document_key, map_batches, sanitize_text
from tillhouse.llm.tokens import make_document_encoder

_LOCATION_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint"
_TOKENS_SCHEMA = f"{_LOCATION_SCHEMA}, ids array<int>"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
    bloom_filter_fpp: float = 0.01,
) -> None:
    """Tokenize each document, append `end_id`, and write a new token store.

    Rows are sorted before tokenization because text is smaller than its token ids. Null or empty
    text is stored as just `end_id`. Rows with duplicate ids are all stored, ordered by a hash of
    their text, and null ids sort last. Other columns are dropped. If the store already exists, the
    write fails and leaves it unchanged.
    """
    spark = docs.sparkSession
    encode = make_document_encoder(spark, tokenizer_file, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = to_bytes_and_offsets(encode(batch["text"]))
            offsets //= ID_TYPE.itemsize
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId()),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view("<i4")
                ),
            }
            tokens_written += offsets[-1]

    sorted_df = (
        docs.select(document_key().alias("key"), "text")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key.doc_id", sanitize_text().alias("text"))
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_filter_fpp,
        # By default, the writer checks the stripe size too infrequently for rows this large.
        "orc.rows.between.memory.checks": 1000,
    }
    map_batches(sorted_df, tokenize_batches, _TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(f"{folder}/tokens")

    shards_df = (
        _tokens(spark, folder)
        .groupBy("shard")
        .agg(
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("shard_start", shard_start).write.orc(f"{folder}/shards")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a store as `doc_id`, `start` (global token offset), `n_tokens` and binary-packed `ids`.

    If `doc_ids` is given, only those documents are read. The predicate is pushed down to the ORC
    reader, which skips data using file, stripe and row group statistics and the Bloom filters.
    """

    def pack_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for batch in batches:
            token_counts = batch["ids"].value_lengths().to_numpy()
            ids = batch["ids"].flatten().to_numpy().astype(ID_TYPE).view(np.uint8)
            columns = dict(zip(batch.column_names, batch.columns))
            yield columns | {
                "ids": to_binary_array(
                    ids, sizes_to_offsets(token_counts) * ID_TYPE.itemsize
                )
            }

    tokens_df = _tokens(spark, folder)
    if doc_ids is not None:
        tokens_df = tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    shards_df = spark.read.schema("shard int, shard_start bigint").orc(
        f"{folder}/shards"
    )
    return (
        map_batches(tokens_df, pack_token_ids, f"{_LOCATION_SCHEMA}, ids binary")
        .join(broadcast(shards_df), "shard")
        .selectExpr("doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids")
    )


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
