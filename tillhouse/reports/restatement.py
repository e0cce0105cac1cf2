"""Sales restated to the current product, customer and store versions.

Reports that filter on current dimension rows drop every sale recorded under an earlier version.
Restating remaps those sales to the current surrogate key, so a name or price change loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.numbers import cast_money
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup_join, restate_keys, get_superseded_keys
from tillhouse.operators.measures import preaggregate
from tillhouse.schema import CUSTOMER, PRODUCT, STORE
from tillhouse.scratch import materialize_lookups
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

_RESTATED_DIMENSIONS = (PRODUCT, CUSTOMER, STORE)


def _restate_lines(star: Star, sales_df: DataFrame) -> DataFrame:
    key_mappings = materialize_lookups(
        *(
            get_superseded_keys(star.table(d.table.name), d.member, d.key)
            for d in _RESTATED_DIMENSIONS
        )
    )
    for dimension, mapping_df in zip(_RESTATED_DIMENSIONS, key_mappings):
        sales_df = restate_keys(sales_df, mapping_df, dimension.key)
    return sales_df


def with_restated_sales(star: Star) -> Star:
    """Return the star schema with `fact_sales` restated, for use as the source of any report."""
    return star.replacing(fact_sales=_restate_lines(star, star.table("fact_sales")))


def restate_to_current(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale with its current product, customer and store keys and a `restated` flag."""
    star = open_star(spark, source)
    keys = [dimension.key for dimension in _RESTATED_DIMENSIONS]
    sales_df = star.table("fact_sales").selectExpr(
        "sales_key",
        "date_key",
        *keys,
        "total",
        *(f"{key} AS booked_{key}" for key in keys),
    )
    keys_unchanged = " AND ".join(f"{key} <=> booked_{key}" for key in keys)
    return _restate_lines(star, sales_df).selectExpr(
        "sales_key", "date_key", *keys, "total", f"NOT ({keys_unchanged}) AS restated"
    )


def category_sales_restated(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by category as sold, restated to current categories, and for current versions.

    The first two measures have the same grand total. The third matches `category_sales`.
    """
    star = open_star(spark, source)
    current_df = latest_per_key(
        star.current(PRODUCT, "sku", "category"), ["sku"], ["product_key"]
    )
    sales_df = preaggregate(star.table("fact_sales"), "product_key").join(
        star.versions(PRODUCT, "sku", "category", "is_current"), "product_key"
    )
    return (
        lookup_join(
            sales_df, current_df.selectExpr("sku", "category AS category_today"), "sku"
        )
        .selectExpr(
            "total",
            "is_current",
            "stack(2, true, category, false, coalesce(category_today, category))"
            " AS (as_sold, filed_under)",
        )
        .groupBy(col("filed_under").alias("category"))
        .agg(
            cast_money("sum(if(as_sold, total, 0))").alias("sales_as_sold"),
            cast_money("sum(if(as_sold, 0, total))").alias("sales_restated"),
            cast_money("sum(if(as_sold AND is_current, total, 0))").alias(
                "sales_current_only"
            ),
        )
    )
