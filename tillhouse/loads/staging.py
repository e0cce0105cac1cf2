"""Ingest source deliveries into the staging tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tillhouse.loads.step import LoadResult, last_key, quarantine, run_step
from tillhouse.operators.conform import check_insert, split
from tillhouse.operators.ranking import assign_keys
from tillhouse.schema import FEEDS, STG_SALES
from tillhouse.sources.extracts import READERS, get_extract_schema, from_rows
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse

# Source system of each feed, used as the prefix of its default batch id.
SOURCE_SYSTEMS = {
    "sales": "POS",
    "products": "ERP",
    "customers": "CRM",
    "stores": "CORP",
    "employees": "STAFF",
}


def stage_files(
    warehouse: Warehouse,
    feed: str,
    path: str,
    file_format: str,
    as_of: date | datetime,
    *,
    delivery: str | None = None,
    batch_id: str | None = None,
    columns: Sequence[str] | None = None,
    **options: str,
) -> LoadResult:
    """Load the CSV, JSON or Parquet files at `path` into the staging table for `feed`.

    Values are stored unchanged. Each row gets a new staging id, the load time and a batch id, and
    is marked as pending. Records that fail to parse or exceed a length limit go to
    `rejected_extracts` with their raw text. Each `delivery` (default: `path`) is staged only once.
    """
    schema = get_extract_schema(FEEDS[feed], columns)
    read_fn = partial(READERS[file_format], warehouse.spark, path, schema, **options)
    return _load_to_staging(warehouse, feed, read_fn, delivery or path, as_of, batch_id)


def stage_rows(
    warehouse: Warehouse,
    feed: str,
    df: DataFrame,
    delivery: str,
    as_of: date | datetime,
    batch_id: str | None = None,
) -> LoadResult:
    """Stage a DataFrame as `stage_files` does. It may omit any of the staging table's columns."""
    return _load_to_staging(
        warehouse, feed, partial(from_rows, df), delivery, as_of, batch_id
    )


def _load_to_staging(
    warehouse: Warehouse,
    feed: str,
    read_fn: Callable[[], DataFrame],
    delivery: str,
    as_of: date | datetime,
    batch_id: str | None,
) -> LoadResult:
    table = FEEDS[feed]
    batch_id = batch_id or f"{SOURCE_SYSTEMS[feed]}_{as_of:%Y%m%d}"
    # Master data is last-write-wins, so ids must follow the source order across files. Sales lines
    # are far more numerous and never deduplicated, so they are numbered in place to avoid a shuffle.
    order_by = () if table is STG_SALES else ("source_row", "source_file", "position")

    def stage_delivery(transaction: Transaction) -> LoadResult:
        if not transaction.claim(f"{table.name}/{delivery}"):
            return LoadResult()
        transaction.declare(table.name, table.sql_types)
        batch_df = read_fn().withColumn("batch_id", lit(batch_id))
        validated_df = (
            check_insert(batch_df, table.without(table.key), as_of)
            .withColumn("reasons", expr("if(malformed, 'record:malformed', reasons)"))
            .withColumn("raw_text", expr("if(reasons IS NULL, NULL, raw_text)"))
            .withColumn("fits", expr("reasons IS NULL"))
            .withColumn("position", monotonically_increasing_id())
        )
        max_key = last_key(transaction, table)
        # Store the few rejected records separately so they can be read without rescanning the delivery.
        keyed_df = assign_keys(
            validated_df, table.key, order_by, start=max_key + 1, apart="fits"
        )
        accepted_df, rejected_df = split(keyed_df)
        staged = transaction.append(
            table.name, accepted_df.filter("fits").select(table.columns)
        )
        quarantine_df = rejected_df.filter("NOT fits").select(
            lit(feed).alias("feed"), "source_file", "source_row", "raw_text", "reasons"
        )
        quarantined = quarantine(transaction, "extracts", quarantine_df, batch_id)
        transaction.entry(table.name).last_key = (
            max_key + staged.count + quarantined.count
        )
        return LoadResult.of(staged, quarantined)

    return run_step(warehouse, f"stage_{feed}", stage_delivery, batch_id)
