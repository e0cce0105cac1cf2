"""Helpers for running Arrow batch functions on executors and adding columns without collisions."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.scratch import new_folder
from tillhouse.sources.files import write_bytes

# A columnar batch of results: maps each column name to a list, NumPy array or Arrow array.
Batch = Mapping[str, Any]

# Cap the Arrow batch size, since batch functions need a small multiple of it as working memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parent.parent
_SHIP_LOCK = Lock()
_shipped_app_ids: set[str] = set()


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Return a composite key that identifies and orders documents despite null or duplicate ids."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Batch]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each partition's Arrow batches, producing rows that match `schema`."""
    _prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(result, arrow_schema) for result in function(batches))

    return rows.mapInArrow(map_partition, spark_schema)


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], Batch], schema: str
) -> DataFrame:
    """Group by `key` and apply `function` to each group. The caller must bound the group size."""
    _prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(function(group), arrow_schema)])

    return rows.groupBy(key).applyInArrow(map_group, spark_schema)


def with_batch_columns(
    rows: DataFrame, function: Callable[..., Batch], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `function` to batches of `inputs`."""
    _prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(function(*columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or the optimiser inlines it into filters and runs it twice.
    batch_udf = arrow_udf(compute, spark_schema).asNondeterministic()
    temp_col = _unused_column_name(rows)
    return _flatten_struct(
        rows.withColumn(temp_col, batch_udf(*inputs)), temp_col, spark_schema.names
    )


def left_join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df` where its first column equals `key`, adding its remaining columns.

    Spark broadcasts a materialized lookup table if it is under the size threshold. Otherwise it
    uses a shuffle join and splits skewed keys.
    """
    key_col, *value_cols = lookup_df.columns
    temp_col = _unused_column_name(rows)
    struct_df = lookup_df.select(struct(*lookup_df.columns).alias(temp_col))
    return _flatten_struct(
        rows.join(struct_df, key == col(temp_col)[key_col], "left"),
        temp_col,
        value_cols,
    )


def filter_by_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame, present: bool = True
) -> DataFrame:
    """Semi join on `key` against the single-column `keys_df`; anti join if `present` is false."""
    temp_col = _unused_column_name(rows)
    return rows.join(
        keys_df.toDF(temp_col),
        key == col(temp_col),
        "left_semi" if present else "left_anti",
    )


def rows_to_batch(rows: list[tuple], *names: str) -> Batch:
    """Convert row tuples, with values in the order of `names`, to a columnar batch."""
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def _to_record_batch(batch: Batch, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(batch[f.name], f.type) for f in arrow_schema], schema=arrow_schema
    )


def _unused_column_name(rows: DataFrame) -> str:
    return "_" * (1 + max(map(len, rows.columns)))


def _flatten_struct(rows: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    return rows.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if it is not configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _SHIP_LOCK:
        # If the package is not a directory, it came from an archive the executors already have.
        if sc.applicationId not in _shipped_app_ids and _PACKAGE_DIR.is_dir():
            path = f"{new_folder(spark, _PACKAGE_DIR.name)}.zip"
            write_bytes(spark, path, _zip_package())
            sc.addPyFile(path)
            _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
