"""Streaming upsert of the latest attributes per SKU from an out-of-order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.loads.dimensions import PRODUCT_REQUIRED_CHECKS
from tillhouse.loads.step import LoadResult, hash_bucket_expr, upsert
from tillhouse.operators.conform import split_by_rules
from tillhouse.operators.latest import latest_per_key
from tillhouse.schema import PRODUCT, STG_PRODUCTS
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Arrivals, start_stream

LATEST_PRODUCTS = "latest_products"

_PRODUCT_COLUMNS = ["sku", "product_id", "name", "category", "sale_price", "status"]


def stream_product_upserts(
    warehouse: Warehouse, arrivals: Arrivals, buckets: int = 16
) -> StreamingQuery:
    """Maintain one row per SKU in `latest_products`, seeded from the current product versions.

    The entire row with the latest `changed_at` is kept, with ties broken by the highest staging
    id, so a late-arriving change never overwrites a newer one. SKUs are hash-partitioned into
    `buckets`, fixed on the first run, and each micro-batch rewrites only the affected buckets.
    """
    with warehouse.transaction() as transaction:
        if LATEST_PRODUCTS not in transaction.entries:
            current_df = warehouse.star(transaction).current(
                PRODUCT, *_PRODUCT_COLUMNS, "valid_from"
            )
            initial_df = latest_per_key(current_df, ["sku"], [PRODUCT.key]).selectExpr(
                *_PRODUCT_COLUMNS,
                "CAST(valid_from AS timestamp_ntz) AS changed_at",
                "bigint(NULL) AS staging_id",
            )
            bucket_expr = hash_bucket_expr(buckets, "sku")
            transaction.declare(
                LATEST_PRODUCTS, dict(initial_df.dtypes), slice_by=bucket_expr
            )
            transaction.replace(LATEST_PRODUCTS, initial_df)

    pending_df = arrivals.read(warehouse.spark, STG_PRODUCTS).filter(
        "processed = false"
    )
    changes = split_by_rules(pending_df, PRODUCT_REQUIRED_CHECKS).accepted.selectExpr(
        *_PRODUCT_COLUMNS, "updated_at AS changed_at", "staging_id"
    )
    return start_stream(
        warehouse, "stream_product_upserts", arrivals, changes, _upsert_latest_products
    )


def _upsert_latest_products(transaction: Transaction, changes: DataFrame) -> LoadResult:
    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return latest_per_key(
            existing_df.union(incoming_df), ["sku"], ["changed_at", "staging_id"]
        )

    return upsert(transaction, LATEST_PRODUCTS, changes, merge_latest)
