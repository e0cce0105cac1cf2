"""Streaming job that maintains alerts for products below safety stock in each store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import day_attribute
from tillhouse.loads.step import LoadResult, hash_bucket_expr, upsert
from tillhouse.operators.latest import latest_per_key
from tillhouse.reports.inventory import PRODUCT_STORE_KEYS
from tillhouse.schema import FACT_INVENTORY
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Arrivals, start_stream

STOCK_ALERTS = "stock_alerts"


def stream_stock_alerts(
    warehouse: Warehouse, arrivals: Arrivals, buckets: int = 16
) -> StreamingQuery:
    """Maintain `stock_alerts`: the products whose latest count in a store is below safety stock.

    A newer count at or above safety stock clears the alert; a late-arriving older count is ignored.
    Spark's state store holds one count per product and store, using the session's number of shuffle
    partitions. That number and the table's `buckets` count are fixed when the job first starts.
    """
    spark = warehouse.spark
    order_cols = ["date_key", "inventory_key"]
    inventory = warehouse.star().calendar.restrict(arrivals.read(spark, FACT_INVENTORY))
    inventory = inventory.select(
        *PRODUCT_STORE_KEYS, *order_cols, "closing_stock", "safety_stock"
    )
    latest_stock = latest_per_key(inventory, PRODUCT_STORE_KEYS, order_cols).select(
        *PRODUCT_STORE_KEYS,
        day_attribute("date").alias("counted_on"),
        "closing_stock",
        "safety_stock",
        expr("bigint(safety_stock) - closing_stock AS shortfall"),
    )
    with warehouse.transaction() as transaction:
        bucket_expr = hash_bucket_expr(buckets, *PRODUCT_STORE_KEYS)
        transaction.declare(
            STOCK_ALERTS, dict(latest_stock.dtypes), slice_by=bucket_expr
        )
    return start_stream(
        warehouse,
        "stream_stock_alerts",
        arrivals,
        latest_stock,
        _upsert_stock_alerts,
        "update",
    )


def _upsert_stock_alerts(transaction: Transaction, shelves: DataFrame) -> LoadResult:
    def merge_alerts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, PRODUCT_STORE_KEYS, "left_anti").unionByName(
            updates.filter("shortfall > 0")
        )

    return upsert(transaction, STOCK_ALERTS, shelves, merge_alerts)
