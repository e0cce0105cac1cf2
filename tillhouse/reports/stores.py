"""Sales reports by region, store and team, including trends over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    unix_date,
)

from tillhouse.functions.calendar import with_day_attributes
from tillhouse.functions.numbers import cast_money, percent, ratio
from tillhouse.operators.hierarchy import roll_up
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.measures import (
    preaggregate,
    summarize,
    summarize_by_dimension,
    summarize_top,
)
from tillhouse.schema import EMPLOYEE, STORE
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star


def region_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return selling-store count, tickets, sales and margin by region for current stores."""
    star = open_star(spark, source)
    measures = ("stores", "tickets", "units", "sales", "margin", "avg_line")
    regions_df = summarize_by_dimension(
        star.table("fact_sales"), star.current(STORE, "region"), *measures
    )
    return regions_df.orderBy(desc("sales"), "region")


def top_stores(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the `n` current stores with the highest sales."""
    star = open_star(spark, source)
    stores_df = star.current(
        STORE, "store_code", "store_name", "city", "region", "store_type"
    )
    measures = ("tickets", "units", "sales", "margin", "avg_line")
    return summarize_top(star.table("fact_sales"), stores_df, "sales", n, *measures)


def _aggregate_daily_sales(star: Star, group_col: str) -> DataFrame:
    """Aggregate sales by day and store attribute.

    A window partitioned by that attribute has at most one row per calendar day.
    """
    daily_df = preaggregate(star.dated("fact_sales"), "store_key", "date_key").join(
        star.versions(STORE, group_col), "store_key"
    )
    daily_df = summarize(daily_df, [group_col, "date_key"], "sales")
    return with_day_attributes(daily_df, "date", "year").withColumn(
        "day_number", unix_date("date")
    )


def _sum_sales_between(window: WindowSpec, start: int, end: int) -> Column:
    return F.sum("sales").over(window.rangeBetween(start, end))


def rolling_store_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales per store with rolling 7- and 28-day sums, YTD and a 52-week lag."""
    store_window = Window.partitionBy("store_id").orderBy("day_number")
    ytd_window = Window.partitionBy("store_id", "year").orderBy("day_number")
    return _aggregate_daily_sales(open_star(spark, source), "store_id").select(
        "store_id",
        "date",
        "sales",
        cast_money(_sum_sales_between(store_window, -6, 0)).alias("sales_7d"),
        cast_money(_sum_sales_between(store_window, -27, 0)).alias("sales_28d"),
        cast_money(F.sum("sales").over(ytd_window)).alias("sales_ytd"),
        cast_money(_sum_sales_between(store_window, -364, -364)).alias(
            "sales_year_ago"
        ),
    )


def holiday_uplift(spark: SparkSession, source: Source, weeks: int = 4) -> DataFrame:
    """Compare each region's holiday sales with its same-weekday mean over the prior `weeks`."""
    star = open_star(spark, source)
    weekday_window = Window.partitionBy("region", pmod("day_number", 7)).orderBy(
        "day_number"
    )
    prior_sales = cast_money(
        coalesce(_sum_sales_between(weekday_window, -7 * weeks, -7), lit(0))
    )
    return (
        _aggregate_daily_sales(star, "region")
        .select(
            "region",
            "date",
            star.calendar.holiday_name(),
            "sales",
            prior_sales.alias("earlier"),
        )
        .filter("holiday_name IS NOT NULL")
        .withColumns(
            {
                "baseline": ratio("earlier", lit(weeks)),
                "uplift_pct": percent(f"sales * {weeks} - earlier", "earlier"),
            }
        )
        .drop("earlier")
    )


def _aggregate_by_store_period(star: Star, *period_cols: str) -> DataFrame:
    """Aggregate sales by store version and period, adding the `store_id` the versions share."""
    sales_df = preaggregate(
        star.dated("fact_sales", *period_cols), "store_key", *period_cols
    )
    return sales_df.join(star.versions(STORE, "store_id"), "store_key")


def same_store_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly year-over-year growth for the stores with sales in both periods.

    Store openings and closures distort the chain's total sales. The like-for-like comparison
    isolates the underlying trend.
    """
    star = open_star(spark, source)
    month_cols = ["year", "month"]
    monthly_df = summarize(
        _aggregate_by_store_period(star, *month_cols),
        ["store_id", *month_cols],
        "sales",
    )
    yoy_window = Window.partitionBy("store_id", "month").orderBy("year")
    return (
        monthly_df.withColumn("year_ago", _sum_sales_between(yoy_window, -1, -1))
        .groupBy(*month_cols)
        .agg(
            expr("count(1) AS stores"),
            cast_money("sum(sales)").alias("sales"),
            expr("count(year_ago) AS same_stores"),
            cast_money("sum(if(year_ago IS NULL, NULL, sales))").alias(
                "same_store_sales"
            ),
            cast_money("sum(year_ago)").alias("sales_year_ago"),
        )
        .withColumn(
            "growth_pct", percent("same_store_sales - sales_year_ago", "sales_year_ago")
        )
        .orderBy(*month_cols)
    )


def store_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's yearly sales per trading day, per square metre and per employee.

    These ratios make large and small stores comparable. The store feed includes neither area nor
    headcount, so each is taken from the latest store version in which it is not null.
    """
    star = open_star(spark, source)
    daily_df = _aggregate_by_store_period(star, "year", "date")
    trading_days = count_distinct("date")
    yearly_df = summarize(
        daily_df, ["store_id", "year"], "sales", "margin", trading_days=trading_days
    )
    for size_col in ("sales_area", "headcount"):
        non_null_df = star.versions(STORE, "store_id", size_col).filter(
            f"{size_col} IS NOT NULL"
        )
        latest_df = latest_per_key(non_null_df, ["store_id"], [STORE.key]).drop(
            STORE.key
        )
        yearly_df = yearly_df.join(latest_df, "store_id", "left")
    return yearly_df.withColumns(
        {
            "sales_per_day": ratio("sales", "trading_days"),
            "sales_per_square_metre": ratio("sales", "sales_area"),
            "sales_per_head": ratio("sales", "headcount"),
        }
    )


def team_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current employee's own sales and a roll-up over direct and indirect reports.

    `top_id` is the root of the employee's supervisor hierarchy and `depth` is the distance to it.
    Both are null if the supervisor chain has a cycle; each employee is still counted once.
    """
    star = open_star(spark, source)
    sales_df = preaggregate(star.table("fact_sales"), "employee_key")
    employees_df = (
        star.versions(EMPLOYEE, "employee_id", "supervisor_id", "is_current")
        .join(sales_df, "employee_key", "left")
        .groupBy(col("employee_id").alias("node"))
        .agg(
            expr("max_by(supervisor_id, if(is_current, employee_key, NULL)) AS parent"),
            cast_money("coalesce(sum(total), 0)").alias("amount"),
            expr("bool_or(is_current) AS employed"),
        )
        .filter("employed")
    )
    return roll_up(employees_df).select(
        col("node").alias("employee_id"),
        col("top").alias("top_id"),
        col("depth").cast("int"),
        col("size").alias("team_size"),
        col("amount").alias("own_sales"),
        cast_money("total").alias("team_sales"),
    )
