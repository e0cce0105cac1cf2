"""The daily sales and monthly KPI views, registered for use from Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, lit

from tillhouse.functions.calendar import with_day_attributes
from tillhouse.functions.numbers import MONEY_SUM_TYPE, QUANTITY_SUM_TYPE
from tillhouse.operators.measures import (
    preaggregate,
    split_hot_keys,
    summarize,
    summarize_sorted,
    summarize_partitioned,
)
from tillhouse.schema import PRODUCT, STORE
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, register_view

_STORE_GROUP_KEYS = ["shop_hash", "shop_rank"]


def join_current_dimensions(
    star: Star,
    date_cols: Sequence[str],
    product_cols: Sequence[str],
    store_cols: Sequence[str],
) -> DataFrame:
    """Inner-join sales to the calendar and current stores and products, adding the given columns."""
    return (
        star.dated("fact_sales", *date_cols)
        .join(star.current(STORE, *store_cols), "store_key")
        .join(star.current(PRODUCT, *product_cols), "product_key")
    )


def daily_sales_view(
    spark: SparkSession, source: Source, name: str = "daily_sales_view"
) -> DataFrame:
    """Return daily sales by category, brand and store, registered as the temp view `name`."""
    return register_view(spark, source, name, _build_daily_sales_view)


def kpi_view(spark: SparkSession, source: Source, name: str = "kpi_view") -> DataFrame:
    """Return the main KPIs by month, region and category, registered as the temp view `name`."""
    return register_view(spark, source, name, _build_monthly_kpis_view)


def register_views(spark: SparkSession, source: Source) -> None:
    """Register both views for `spark.sql`. Warehouse-backed views reflect this session's loads."""
    daily_sales_view(spark, source)
    kpi_view(spark, source)


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Return monthly units, sales and margin totals from each view as currently registered."""
    sum_types = {
        "units": QUANTITY_SUM_TYPE,
        "sales": MONEY_SUM_TYPE,
        "margin": MONEY_SUM_TYPE,
    }
    view_dfs = (
        spark.table(name).select(
            lit(name).alias("view_name"), "year", "month", *sum_types
        )
        for name in ("daily_sales_view", "kpi_view")
    )
    totals = (
        F.sum(name).cast(sum_type).alias(name) for name, sum_type in sum_types.items()
    )
    return (
        reduce(DataFrame.union, view_dfs)
        .groupBy("view_name", "year", "month")
        .agg(*totals)
    )


def _with_store_group_keys(
    stores_df: DataFrame, store_cols: Sequence[str]
) -> DataFrame:
    """Add `_STORE_GROUP_KEYS`, a numeric key that is unique per combination of `store_cols`.

    The key consists of a hash of those columns and a dense rank that resolves hash collisions.
    """
    rank = dense_rank().over(Window.partitionBy("shop_hash").orderBy(*store_cols))
    return stores_df.withColumn("shop_hash", F.hash(*store_cols)).withColumn(
        "shop_rank", rank
    )


def _build_daily_sales_view(star: Star) -> DataFrame:
    """Aggregate daily sales by category, brand and store.

    Groups have few rows, so the rows are kept narrow and aggregated in a single shuffle. Stores
    with the same region, city and name share a group key, and those columns are joined back after
    aggregation. Only hot keys (store-days too large for one task) are distributed by ticket first.
    """
    date_cols = ["year", "month", "day", "date"]
    product_cols = ["category", "brand"]
    store_cols = ["region", "city", "store_name"]
    measures = ("tickets", "units", "sales", "discounts", "taxes", "margin", "avg_line")
    stores_df = _with_store_group_keys(
        star.current(STORE, "is_current", *store_cols), store_cols
    )
    sales_df = join_current_dimensions(
        star.replacing(dim_store=stores_df), [], product_cols, _STORE_GROUP_KEYS
    )

    store_days_df = preaggregate(
        star.dated("fact_sales"), "date_key", "store_key"
    ).join(stores_df, "store_key")
    regular_df, hot_df = split_hot_keys(
        sales_df, summarize(store_days_df, ["date_key", *_STORE_GROUP_KEYS], "lines")
    )
    group_cols = ["date_key", *_STORE_GROUP_KEYS, *product_cols]
    totals_df = summarize_sorted(regular_df, group_cols, *measures).union(
        summarize(hot_df, group_cols, *measures)
    )

    daily_df = totals_df.join(
        stores_df.select(*_STORE_GROUP_KEYS, *store_cols).distinct(), _STORE_GROUP_KEYS
    )
    return with_day_attributes(daily_df, *date_cols).select(
        *date_cols, *product_cols, *store_cols, *measures
    )


def _build_monthly_kpis_view(star: Star) -> DataFrame:
    date_cols = ["year", "month", "quarter"]
    group_cols = [*date_cols, "region", "category"]
    sales_df = join_current_dimensions(star, date_cols, ["category"], ["region"])
    base_measures = ("sales", "units", "tickets", "customers")
    measures = (*base_measures, "avg_ticket", "avg_price", "margin_pct", "margin")
    return summarize_partitioned(
        sales_df, star.table("fact_sales").count(), group_cols, *measures
    )
