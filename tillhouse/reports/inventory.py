"""Inventory reports: stock levels, turnover, reordering and stockouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    datediff,
    desc,
    expr,
    lead,
    row_number,
    struct,
)

from tillhouse.functions.calendar import (
    filter_calendar_attributes,
    day_attribute,
    with_day_attributes,
)
from tillhouse.functions.numbers import cast_money, percent, ratio
from tillhouse.operators.latest import latest_per_key
from tillhouse.schema import PRODUCT, STORE
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

PRODUCT_STORE_KEYS = ["product_key", "store_key"]


def get_latest_daily_counts(star: Star, *columns: str) -> DataFrame:
    """Return the latest stock count per product, store and calendar day, with its `date`.

    A later count on the same day supersedes earlier ones. Deduplicating also limits any window
    partitioned by product and store to one row per calendar day.
    """
    counts = star.dated("fact_inventory").select(
        *PRODUCT_STORE_KEYS, "date_key", "inventory_key", *columns
    )
    latest_counts = latest_per_key(
        counts, [*PRODUCT_STORE_KEYS, "date_key"], ["inventory_key"]
    )
    return with_day_attributes(latest_counts, "date")


def inventory_turnover(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the `n` current products with the highest inventory turnover.

    Average stock and turnover are truncated to integers; see `inventory_kpis` for fractional values.
    """
    star = open_star(spark, source)
    group_cols = ["sku", "name", "category"]
    sums = [
        F.sum(name).alias(name) for name in ("units_sold", "closing_stock", "shrinkage")
    ]
    return (
        star.table("fact_inventory")
        .groupBy("product_key")
        .agg(*sums, expr("count(closing_stock) AS counts"))
        .join(star.current(PRODUCT, *group_cols), "product_key")
        .groupBy(*group_cols)
        .agg(*sums, expr("sum(counts) AS counts"))
        .withColumn("avg_stock", expr("closing_stock div counts"))
        .selectExpr(
            *group_cols,
            "units_sold",
            "avg_stock",
            "if(avg_stock > 0, units_sold div avg_stock, 0) AS turnover",
            "shrinkage",
        )
        .orderBy(desc("turnover"), *group_cols)
        .limit(n)
    )


def current_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock, inventory value and product count per current store on the latest count date.

    The date is chain-wide, so stores that did not report on it are omitted.
    """
    star = open_star(spark, source)
    group_cols = ["store_code", "store_name", "city"]
    # Collect the date as a literal so the second scan can prune other months and most row groups.
    latest_date = with_day_attributes(
        star.dated("fact_inventory").agg(expr("max(date_key) AS date_key")), "date"
    ).first()["date"]
    return (
        star.dated("fact_inventory", first=latest_date, last=latest_date)
        .join(star.current(STORE, *group_cols), "store_key")
        .groupBy(*group_cols)
        .agg(
            expr("sum(closing_stock) AS stock"),
            cast_money("sum(inventory_value)").alias("inventory_value"),
            expr("count(DISTINCT product_key) AS products"),
        )
        .orderBy(desc("stock"), *group_cols)
    )


def inventory_kpis(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("store_key", "year", "month"),
) -> DataFrame:
    """Compute turnover, days of inventory and shrinkage percent by fact keys and calendar attributes.

    Stock is semi-additive: it cannot be summed across days. Each product-store pair contributes its
    first opening, last closing and mean closing stock within the group, and those are summed. Days
    of inventory assumes 30 days of sales, which suits a monthly grain.
    """
    counts = open_star(spark, source).dated(
        "fact_inventory", *filter_calendar_attributes(by)
    )
    additive_aggs = [F.sum(name).alias(name) for name in ("units_sold", "shrinkage")]
    per_product_store = counts.groupBy(*dict.fromkeys([*by, *PRODUCT_STORE_KEYS])).agg(
        expr("min_by(opening_stock, struct(date_key, inventory_key)) AS opening_stock"),
        expr("max_by(closing_stock, struct(date_key, inventory_key)) AS closing_stock"),
        expr(
            "CAST(sum(closing_stock) AS decimal(38,19)) / count(closing_stock) AS mean"
        ),
        *additive_aggs,
    )
    # Sum the means as decimals so the result is independent of row order. When repeating decimals
    # cancel out, treat the residual rounding error as zero so it is never used as a divisor.
    mean_stock = "if(abs(sum(mean)) > count(1) * 1E-19BD, double(sum(mean)), 0D)"
    return (
        per_product_store.groupBy(*by)
        .agg(
            expr("sum(opening_stock) AS opening_stock"),
            expr("sum(closing_stock) AS closing_stock"),
            expr(f"{mean_stock} AS mean_stock"),
            *additive_aggs,
        )
        .withColumns(
            {
                "turnover": ratio("units_sold", "mean_stock"),
                "days_of_inventory": ratio("closing_stock * 30D", "units_sold"),
                "shrinkage_pct": percent("shrinkage", "opening_stock"),
            }
        )
    )


def _to_natural_keys(star: Star, df: DataFrame) -> DataFrame:
    """Replace the product and store surrogate keys with SKU and store id, dropping unmatched rows."""
    return (
        df.join(star.versions(PRODUCT, "sku"), "product_key")
        .join(star.versions(STORE, "store_id"), "store_key")
        .drop(*PRODUCT_STORE_KEYS)
    )


def reorder_list(spark: SparkSession, source: Source) -> DataFrame:
    """List the SKUs at or below minimum stock at their latest count per store, with order quantities.

    Counts are combined across all versions of a SKU and store. The order quantity replenishes stock
    to its maximum. Days of inventory is based on the 30 days of sales up to the count.
    """
    star = open_star(spark, source)
    natural_keys = ["sku", "store_id"]
    stock_cols = ["closing_stock", "min_stock", "max_stock", "units_sold"]
    counts = star.dated("fact_inventory").select(
        *PRODUCT_STORE_KEYS, "date_key", "inventory_key", *stock_cols
    )
    daily_counts = latest_per_key(
        _to_natural_keys(star, counts), [*natural_keys, "date_key"], ["inventory_key"]
    )
    sku_store_window = Window.partitionBy(*natural_keys)
    recent_sales = expr(
        "sum(if(datediff(counted_on, date) < 30, coalesce(units_sold, 0), 0))"
    )
    shortfall = (
        "if(max_stock IS NULL, NULL, greatest(bigint(max_stock) - closing_stock, 0))"
    )
    return (
        with_day_attributes(daily_counts, "date")
        .withColumn("counted_on", F.max("date").over(sku_store_window))
        .withColumn("sold_30d", recent_sales.over(sku_store_window))
        .filter("date = counted_on AND closing_stock <= min_stock")
        .select(
            *natural_keys,
            "counted_on",
            "closing_stock",
            "min_stock",
            expr(f"{shortfall} AS order_quantity"),
            "sold_30d",
            ratio("closing_stock * 30D", "sold_30d").alias("days_of_inventory"),
        )
    )


def idle_stock(spark: SparkSession, source: Source, days: int = 90) -> DataFrame:
    """List the SKUs in stock at their latest count per store but unsold for `days` days before it.

    This shows the capital tied up in non-moving inventory. Sales come from both the sales and
    inventory facts, across all dimension versions, and exclude refunds. If a SKU never sold in the
    store, `last_sold_on` is null and `idle_days` starts at its first count, so new stock is not idle.
    """
    star = open_star(spark, source)
    count_struct = struct("date", "inventory_key", "closing_stock", "inventory_value")
    counts = (
        star.dated("fact_inventory", "date")
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(
            F.max(count_struct).alias("latest"),
            F.min("date").alias("first_counted_on"),
            expr("max(if(units_sold > 0, date, NULL)) AS last_sold_on"),
        )
    )
    last_sales = (
        star.dated("fact_sales")
        .filter("quantity > 0")
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(F.max("date_key").alias("date_key"))
        .select(*PRODUCT_STORE_KEYS, day_attribute("date").alias("last_sold_on"))
    )
    idle_days = (
        "datediff(latest.date, coalesce(last_sold_on, first_counted_on)) AS idle_days"
    )
    latest_count_cols = (
        "latest.date AS counted_on",
        "latest.closing_stock",
        "latest.inventory_value",
    )
    return (
        _to_natural_keys(star, counts.unionByName(last_sales, allowMissingColumns=True))
        .groupBy("sku", "store_id")
        .agg(
            F.max("latest").alias("latest"),
            F.min("first_counted_on").alias("first_counted_on"),
            F.max("last_sold_on").alias("last_sold_on"),
        )
        .selectExpr("sku", "store_id", *latest_count_cols, "last_sold_on", idle_days)
        .filter(f"closing_stock > 0 AND idle_days >= {days}")
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each period of consecutive out-of-stock days per product and store.

    A day without a count also ends a period; `restocked` is true only if a count ended it.
    """
    date_window = Window.partitionBy(*PRODUCT_STORE_KEYS).orderBy("date")
    counted_next_day = datediff(lead("date").over(date_window), "date").eqNullSafe(1)
    return (
        get_latest_daily_counts(open_star(spark, source), "closing_stock")
        .withColumn("counted_next_day", counted_next_day)
        .filter("closing_stock <= 0")
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("spell", date_sub("date", row_number().over(date_window)))
        .groupBy(*PRODUCT_STORE_KEYS, "spell")
        .agg(
            expr("min(date) AS first_day"),
            expr("max(date) AS last_day"),
            expr("int(count(1)) AS days"),
            expr("bool_and(counted_next_day) AS restocked"),
        )
        .drop("spell")
    )
