"""Impact of price changes on demand, based on the product dimension's history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, unix_date, when

from tillhouse.functions.calendar import day_attribute
from tillhouse.functions.dates import as_date
from tillhouse.functions.numbers import QUANTITY_SUM_TYPE, percent, ratio
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.measures import preaggregate, summarize
from tillhouse.schema import PRODUCT
from tillhouse.scratch import materialized
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star


def price_change_impact(
    spark: SparkSession,
    source: Source,
    as_of: date | datetime,
    since: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Compare units sold in the `days` days before and after each change in a SKU's sale price.

    The day of the change belongs to the after period. Sales are assumed to be loaded from `since`
    (default: the first sale date) through the day before `as_of`. `days_before` and `days_after`
    count the days of each period within that range. `units_change_pct` and `elasticity` (percent
    change in units per percent change in price) are null unless both periods are fully covered.
    Results are not adjusted for seasonality or other changes during those periods.
    """
    star = open_star(spark, source)
    changes, _ = materialized(_find_price_changes(star))
    repriced_products = star.versions(PRODUCT, "sku").join(changes, "sku", "left_semi")
    product_day_sales = preaggregate(
        star.dated("fact_sales"), "product_key", "date_key"
    )
    repriced_sales = product_day_sales.join(
        repriced_products, "product_key"
    ).withColumn("day", _epoch_day())
    daily_units = summarize(repriced_sales, ["sku", "day"], "units")

    first_sale = star.dated("fact_sales").agg(F.min("date_key").alias("date_key"))
    start_day = (
        unix_date(lit(since)) if since else first_sale.select(_epoch_day()).scalar()
    )
    is_loaded = (col("day") >= start_day) & (
        col("day") < unix_date(lit(as_date(as_of)))
    )
    period_filters = {
        "before": "loaded AND distance < 0",
        "after": "loaded AND distance >= 0",
    }
    units_exprs = (
        f"CAST(coalesce(sum(if({condition}, units, NULL)), 0) AS {QUANTITY_SUM_TYPE}) AS units_{name}"
        for name, condition in period_filters.items()
    )
    coverage_exprs = (
        f"int(count_if({condition})) AS days_{name}"
        for name, condition in period_filters.items()
    )
    is_fully_covered = expr(f"days_before = {days} AND days_after = {days}")
    units_change = percent("units_after - units_before", "units_before")
    # Explode each change into its days to allow an equi-join. A range join would compare every
    # price change of a SKU with every day on which it sold.
    return (
        changes.withColumn("distance", expr(f"explode(sequence({-days}, {days - 1}))"))
        .withColumn("day", expr("unix_date(changed_on) + distance"))
        .withColumn("loaded", is_loaded)
        .join(daily_units, ["sku", "day"], "left")
        .groupBy(*changes.columns)
        .agg(*map(expr, (*units_exprs, *coverage_exprs)))
        .withColumns(
            {
                "price_change_pct": percent("new_price - old_price", "old_price"),
                "units_change_pct": when(is_fully_covered, units_change),
            }
        )
        .withColumn("elasticity", ratio("units_change_pct", "price_change_pct"))
    )


def _epoch_day() -> Column:
    return unix_date(day_attribute("date"))


def _find_price_changes(star: Star) -> DataFrame:
    """Return each SKU's price changes, using the version with the highest product key per day.

    Versions with a null price or an empty validity range are ignored.
    """
    priced_versions = (
        star.table("dim_product")
        .filter("sale_price IS NOT NULL AND coalesce(valid_to >= valid_from, true)")
        .selectExpr(
            "sku", "valid_from AS changed_on", "product_key", "sale_price AS new_price"
        )
    )
    old_price = lag("new_price").over(Window.partitionBy("sku").orderBy("changed_on"))
    return (
        latest_per_key(priced_versions, ["sku", "changed_on"], ["product_key"])
        .select("sku", "changed_on", old_price.alias("old_price"), "new_price")
        .filter("old_price != new_price")
    )
