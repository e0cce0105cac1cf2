"""Pack documents into training sequences using non-negative least squares.

Implements the method from Krell et al., "Efficient Sequence Packing without Cross-contamination"
(2021). A document is split only if it is longer than the context window. The plan is built from the
histogram of piece lengths, so its size depends on the window rather than the corpus. Spark then
ranks the pieces of each length and joins each rank to its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    expand_group_indices,
    to_bytes_and_offsets,
)
from tillhouse.llm.fragments import ID_TYPE
from tillhouse.llm.frames import Batch, rows_to_batch, map_batches, sanitize_text
from tillhouse.llm.packing_plan import Pattern, plan_packing
from tillhouse.llm.tokens import make_document_encoder
from tillhouse.scratch import materialized

# Salted partitions are hashed to tasks, which is only balanced if each task gets many of them.
_PARTS_PER_TASK = 32


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full windows plus a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    the binary-packed `ids`; other columns are dropped. Null or empty text produces a single piece
    containing only `end_id`. Duplicate rows are tokenized separately.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for batch in batches:
            ids, offsets = to_bytes_and_offsets(encode(batch["text"]))
            token_counts = np.diff(offsets) // ID_TYPE.itemsize
            doc_indices, piece_indices = expand_group_indices(
                -(-token_counts // window)
            )
            lengths = np.minimum(
                window, token_counts[doc_indices] - piece_indices * window
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_indices * window,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(
                    ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }

    return map_batches(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text")),
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, window: int, max_depth: int = 3, num_buckets: int = 256
) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` (contiguous from 0 within a sequence).

    `pieces_df` must have `doc_id`, `start` and a `length` from 1 to `window`; any other length
    raises a ValueError. See `plan_packing` for `max_depth` and `num_buckets`. Pieces of equal length
    are interchangeable. Slot assignment depends on a hash of `doc_id` and `start` and on the number
    of shuffle partitions, so the result is deterministic for the same settings.
    """
    spark = pieces_df.sparkSession
    materialized_df, _ = materialized(
        pieces_df.select(col("length").cast("bigint"), struct("*").alias("piece"))
    )
    histogram = dict(
        materialized_df.groupBy("length").count().limit(window + 1).collect()
    )
    slots_df = _build_slot_table(
        spark, plan_packing(histogram, window, max_depth, num_buckets)
    )

    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = lit(
        compute_partitions_per_length(histogram, window, num_tasks * _PARTS_PER_TASK)
    )
    salt = pmod(xxhash64("piece.doc_id", "piece.start"), salt_counts[col("length")])
    salted_df = materialized_df.withColumn("salt", salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets_df, _ = materialized(
        salted_df.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )

    rank_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked_df = (
        salted_df.withColumn("place", row_number().over(rank_window) - 1)
        .join(rank_offsets_df, ["length", "salt"])
        .join(broadcast(slots_df), "length")
        .withColumn("slot", expr("earlier + place - first_rank"))
        .filter("slot >= 0 AND slot < repeats * copies")
    )
    assigned_piece = (
        col("piece")
        .withField("sequence_id", expr("first_sequence + slot div copies"))
        .withField("offset", expr("first_offset + slot % copies * length"))
    )
    return ranked_df.select(assigned_piece.alias("piece")).select("piece.*")


def compute_partitions_per_length(
    histogram: Mapping[int, int], window: int, target_partitions: int
) -> np.ndarray:
    """Return the number of salted partitions used to rank the pieces of each length from 0 to `window`.

    Lengths can be skewed: one may account for most tokens (as the full window does) or most pieces.
    Each partition is sized to hold at most `1 / target_partitions` of either, which requires at
    most `2 * target_partitions + window` partitions.
    """
    piece_counts = np.array(
        [histogram.get(length, 0) for length in range(window + 1)], float
    )
    token_counts = piece_counts * np.arange(window + 1)
    weights = np.maximum(
        piece_counts / max(piece_counts.sum(), 1),
        token_counts / max(token_counts.sum(), 1),
    )
    return np.maximum(np.ceil(weights * target_partitions), 1).astype(np.int64)


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its padded `ids` and the `doc_ids` and `lengths` of its pieces.

    Trainers build the attention mask from `lengths`. Each group contains at most `window` pieces.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table mapping rank ranges to sequence positions, one row per pattern and length.

    A plan has at most a few patterns per length, so the table is small enough to broadcast.
    """
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    pattern.repeats,
                    copies,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += pattern.repeats * copies
            offset += length * copies
        next_sequence_id += pattern.repeats
    columns = (
        "length",
        "first_rank",
        "repeats",
        "copies",
        "first_sequence",
        "first_offset",
    )
    schema = pa.schema((name, pa.int64()) for name in columns)
    return spark.createDataFrame(pa.table(rows_to_batch(rows, *columns), schema))
