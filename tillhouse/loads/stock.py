"""Daily stock snapshot: one row per SKU, store and day, including days without a stock count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, date_add, datediff, explode, expr, lead, lit

from tillhouse.functions.dates import date_key
from tillhouse.loads.step import LoadResult, refresh_table
from tillhouse.operators.latest import latest_per_key
from tillhouse.schema import FACT_INVENTORY, PRODUCT, STORE
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Warehouse

STOCK_SNAPSHOT = "stock_snapshot"

_STOCK_KEYS = ("sku", "store_id")
_MOVEMENT_COLUMNS = ("receipts", "units_sold", "shrinkage")
_FORWARD_FILL_COLUMNS = ("closing_stock", "inventory_value")


def refresh_stock_snapshot(warehouse: Warehouse) -> LoadResult:
    """Rebuild `stock_snapshot` from `daily_stock`, partitioned by month."""
    return refresh_table(warehouse, STOCK_SNAPSHOT, daily_stock, monthly=True)


def daily_stock(star: Star) -> DataFrame:
    """Return daily stock for each SKU and store, from its first stock count to its last.

    The latest count per day is kept, across product and store versions. Days without a count have
    null movements, and their opening and closing stock are forward-filled from the closing stock of
    the previous count, dated by `counted_on`. Counts for unknown products or stores, or outside the
    calendar, are excluded.

    Counts are deduplicated first, so each window partition has at most one row per calendar day.
    """
    counts_df = (
        star.dated(FACT_INVENTORY.name, "date")
        .withColumnRenamed("date", "counted_on")
        .join(star.versions(STORE, "store_id"), STORE.key)
        .join(star.versions(PRODUCT, "sku"), PRODUCT.key)
        .select(
            *_STOCK_KEYS,
            "counted_on",
            FACT_INVENTORY.key,
            "opening_stock",
            *_MOVEMENT_COLUMNS,
            *_FORWARD_FILL_COLUMNS,
        )
    )
    deduplicated_df = latest_per_key(
        counts_df, [*_STOCK_KEYS, "counted_on"], [FACT_INVENTORY.key]
    )
    next_count_date = lead("counted_on").over(
        Window.partitionBy(*_STOCK_KEYS).orderBy("counted_on")
    )
    return (
        deduplicated_df.withColumn(
            "days", coalesce(datediff(next_count_date, "counted_on"), lit(1))
        )
        .withColumn("age", explode(expr("sequence(0, days - 1)")))
        .withColumn("date", date_add("counted_on", "age"))
        .select(
            *_STOCK_KEYS,
            "date",
            "counted_on",
            expr("if(age = 0, opening_stock, closing_stock) AS opening_stock"),
            *(
                expr(f"if(age = 0, {name}, NULL) AS {name}")
                for name in _MOVEMENT_COLUMNS
            ),
            *_FORWARD_FILL_COLUMNS,
            date_key("date").alias("date_key"),
        )
    )
