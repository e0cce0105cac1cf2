"""Consistency checks for stock counts and reconciliation against point-of-sale (POS) data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, expr, lag, when

from tillhouse.functions.calendar import with_day_attributes
from tillhouse.functions.numbers import QUANTITY_SUM_TYPE
from tillhouse.operators.lookup import hide_partitioning
from tillhouse.operators.measures import summarize
from tillhouse.reports.inventory import PRODUCT_STORE_KEYS, get_latest_daily_counts
from tillhouse.scratch import materialize_lookups
from tillhouse.sources.warehouse import Source, open_star

_INFLOW_COLUMNS = ("receipts", "returns", "adjustments")
_OUTFLOW_COLUMNS = ("issues", "units_sold", "shrinkage")


def audit_stock_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Find stock counts that do not balance or do not carry over from the previous day.

    `balance_gap` is closing stock minus the stock implied by opening stock and movements.
    `carry_gap` is opening stock minus the previous day's closing stock, if that day was counted.
    """
    counts_df = get_latest_daily_counts(
        open_star(spark, source),
        "opening_stock",
        "closing_stock",
        *_INFLOW_COLUMNS,
        *_OUTFLOW_COLUMNS,
    )
    inflow, outflow = (
        " + ".join(f"coalesce(bigint({column}), 0)" for column in columns)
        for columns in (_INFLOW_COLUMNS, _OUTFLOW_COLUMNS)
    )
    date_window = Window.partitionBy(*PRODUCT_STORE_KEYS).orderBy("date")
    is_consecutive_day = datediff("date", lag("date").over(date_window)) == 1
    carry_gap = col("opening_stock").cast("bigint") - lag("closing_stock").over(
        date_window
    )
    return (
        counts_df.withColumn(
            "balance_gap",
            expr(f"closing_stock - (opening_stock + {inflow} - ({outflow}))"),
        )
        .select(
            "inventory_key",
            *PRODUCT_STORE_KEYS,
            "date",
            "balance_gap",
            when(is_consecutive_day, carry_gap).alias("carry_gap"),
        )
        .filter("balance_gap != 0 OR carry_gap != 0")
    )


def reconcile_sales_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile units sold in stock counts against POS sales, per store and month.

    Only products and days with a stock count are compared. Few product-store pairs are counted,
    so sales for all other pairs are filtered out before aggregation.
    """
    star = open_star(spark, source)
    join_keys = [*PRODUCT_STORE_KEYS, "date_key"]
    (counted_pairs_df,) = materialize_lookups(
        star.dated("fact_inventory").select(PRODUCT_STORE_KEYS).distinct()
    )
    lines_df = star.dated("fact_sales").join(
        counted_pairs_df, PRODUCT_STORE_KEYS, "left_semi"
    )
    daily_sales_df = summarize(
        hide_partitioning(lines_df, *PRODUCT_STORE_KEYS), join_keys, "units"
    )
    comparison_df = (
        get_latest_daily_counts(star, "units_sold")
        .join(daily_sales_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(units_sold, 0) AS counted",
            "coalesce(units, 0) AS sold",
        )
    )
    return (
        with_day_attributes(comparison_df, "year", "month")
        .groupBy("store_key", "year", "month")
        .agg(
            expr("count(1) AS product_days"),
            expr("sum(counted) AS stock_units"),
            expr(f"CAST(sum(sold) AS {QUANTITY_SUM_TYPE}) AS till_units"),
            expr(
                f"CAST(sum(counted) - sum(sold) AS {QUANTITY_SUM_TYPE}) AS difference"
            ),
            expr("count_if(counted != sold) AS mismatches"),
        )
    )
