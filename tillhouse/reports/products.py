"""Product reports: category sales, best sellers, BCG matrix, ABC analysis and cost-based margins."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    grouping,
    lit,
    row_number,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import as_date, subtract_months
from tillhouse.functions.numbers import (
    MONEY_SUM_TYPE,
    exact_sum,
    percent,
    percent_at_least,
    rounded_percent,
)
from tillhouse.operators.measures import (
    measure_aggregate,
    preaggregate,
    summarize,
    summarize_by_dimension,
    summarize_top,
)
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schema import MONEY, PRODUCT, STORE
from tillhouse.scratch import materialized
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

# Quadrant labels of the BCG growth-share matrix.
STAR = "ESTRELLA"
CASH_COW = "VACA"
QUESTION_MARK = "INTERROGANTE"
DOG = "PERRO"


def category_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return products sold, sales and margin by category and subcategory for current products."""
    star = open_star(spark, source)
    group_cols = ["category", "subcategory"]
    measures = ("products", "units", "sales", "margin", "margin_pct", "avg_line")
    category_totals = summarize_by_dimension(
        star.table("fact_sales"), star.current(PRODUCT, *group_cols), *measures
    )
    return category_totals.orderBy(desc("sales"), *group_cols)


def top_products(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the top `n` current products by units sold, with the number of stores that sold each."""
    star = open_star(spark, source)
    products = star.current(PRODUCT, "sku", "name", "category", "brand")
    measures = ("units", "sales", "margin", "stores")
    return summarize_top(star.table("fact_sales"), products, "units", n, *measures)


def top_products_by_name(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top `n` products by units sold, combining SKUs that share a name and category."""
    star = open_star(spark, source)
    products = star.current(PRODUCT, "name", "category")
    product_totals = summarize_by_dimension(
        star.table("fact_sales"), products, "units", "sales", "margin"
    )
    return product_totals.orderBy(desc("units"), "name", "category").limit(n)


def top_products_per_region(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the top `n` SKUs by units sold per region and quarter, across all dimension versions."""
    star = open_star(spark, source)
    group_cols = ["region", "year", "quarter"]
    lines = star.dated("fact_sales", "year", "quarter").join(
        star.versions(STORE, "region"), "store_key"
    )
    product_sales = preaggregate(lines, *group_cols, "product_key").join(
        star.versions(PRODUCT, "sku"), "product_key"
    )
    totals = product_sales.groupingSets(
        [[*group_cols, "sku"], group_cols], *group_cols, "sku"
    ).agg(
        measure_aggregate(product_sales, "units"),
        measure_aggregate(product_sales, "sales"),
        grouping("sku").alias("is_total"),
    )
    # Rank each group's total row first so it passes the filter along with the top SKUs. Spark
    # applies the rank limit before the shuffle, so no task receives all of a group's SKUs.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("is_total"), desc("units"), "sku"
    )
    return (
        totals.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n + 1)
        .withColumn("market_units", first("units").over(rank_window))
        .filter("is_total = 0")
        .select(
            *group_cols,
            expr("rank - 1 AS place"),
            "sku",
            "units",
            "sales",
            percent("units", "market_units").alias("share_pct"),
        )
    )


def bcg_matrix(
    spark: SparkSession,
    source: Source,
    as_of: date | datetime,
    min_share: float = 10,
    min_growth: float = 10,
) -> DataFrame:
    """Classify each current product as a star, cash cow, question mark or dog.

    Share is based on all-time sales. Growth compares sales since the start of the month three
    months before `as_of` with the preceding three months.

    Known issue: this established report places both cutoffs in the year of `as_of`. From January
    to June, one or both fall in the future and nearly every product is classified as a dog.
    `bcg_matrix_rolling` does not have this problem.
    """
    as_of_date = as_date(as_of)
    recent_start, previous_start = (
        as_of_date.year * 10000 + subtract_months(as_of_date, months_ago).month * 100
        for months_ago in (3, 6)
    )
    period_filters = (
        f"date_key >= {recent_start}",
        f"date_key >= {previous_start} AND date_key < {recent_start}",
    )
    return _classify_growth_share(
        open_star(spark, source), *period_filters, min_share, min_growth
    )


def bcg_matrix_rolling(
    spark: SparkSession,
    source: Source,
    as_of: date | datetime,
    min_share: float = 10,
    min_growth: float = 10,
) -> DataFrame:
    """Compute `bcg_matrix` from the last three full months and the prior three, across year ends."""

    def build_three_month_filter(months_ago: int) -> str:
        first_month = subtract_months(as_date(as_of), months_ago)
        last_month = subtract_months(as_date(as_of), months_ago - 2)
        return f"date_key >= {first_month:%Y%m}01 AND date_key <= {last_month:%Y%m}31"

    period_filters = build_three_month_filter(3), build_three_month_filter(6)
    return _classify_growth_share(
        open_star(spark, source), *period_filters, min_share, min_growth
    )


def _classify_growth_share(
    star: Star,
    recent_filter: str,
    previous_filter: str,
    min_share: float,
    min_growth: float,
) -> DataFrame:
    """Assign quadrants from unrounded share and growth; both are reported to two decimals."""
    product_sales = (
        star.table("fact_sales")
        .groupBy("product_key")
        .agg(
            exact_sum("total", MONEY).alias("sales"),
            exact_sum(f"if({recent_filter}, total, 0)", MONEY).alias("recent"),
            exact_sum(f"if({previous_filter}, total, 0)", MONEY).alias("previous"),
        )
        .join(star.current(PRODUCT, "sku", "name", "category"), "product_key")
    )
    # Compute the grand total during materialization to avoid a second scan of the fact table.
    product_sales, totals = materialized(product_sales, sales=F.sum("sales"))
    total_sales = lit(totals["sales"])
    sales_change = "recent - previous"
    display_type = DecimalType(10, 2)
    is_high_share = percent_at_least("sales", total_sales, min_share)
    is_high_growth = percent_at_least(sales_change, "previous", min_growth)
    growth_pct = when(
        col("previous") > 0, rounded_percent(sales_change, "previous", display_type)
    ).otherwise(0)
    quadrant = (
        when(is_high_share & is_high_growth, STAR)
        .when(is_high_share & ~is_high_growth, CASH_COW)
        .when(~is_high_share & is_high_growth, QUESTION_MARK)
        .otherwise(DOG)
    )
    return product_sales.select(
        "product_key",
        "sku",
        "name",
        "category",
        "sales",
        rounded_percent("sales", total_sales, display_type).alias("share_pct"),
        growth_pct.cast(display_type).alias("growth_pct"),
        quadrant.alias("quadrant"),
    ).orderBy(desc("sales"), "product_key")


def product_abc(
    spark: SparkSession, source: Source, a_share: float = 80, b_share: float = 95
) -> DataFrame:
    """Rank all SKUs with positive sales and classify them as A, B or C by cumulative share.

    A SKU is class A if higher-ranked SKUs account for less than `a_share` percent of sales, class B
    if they account for less than `b_share`, and class C otherwise.
    """
    star = open_star(spark, source)
    product_sales = preaggregate(star.table("fact_sales"), "product_key").join(
        star.versions(PRODUCT, "sku"), "product_key"
    )
    sku_sales = summarize(product_sales, ["sku"], "sales").filter("sales > 0")
    preceding_sales = "running_total - sales"
    return with_running_totals(sku_sales, [desc("sales"), "sku"], "sales").select(
        "sku",
        "place",
        "sales",
        percent("running_total", "grand_total").alias("cumulative_pct"),
        when(~percent_at_least(preceding_sales, "grand_total", a_share), "A")
        .when(~percent_at_least(preceding_sales, "grand_total", b_share), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def margin_at_product_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare booked margin with the margin after discounts and each product's cost price.

    The sales load books a flat percentage of the price as margin. This report shows the discrepancy
    by month and category, for lines whose product version has a cost price. `true_margin` is null
    on overflow.
    """
    star = open_star(spark, source)
    true_margin = (
        "round((unit_price - cost_price) * quantity - coalesce(discount, 0), 2)"
    )
    return (
        star.dated("fact_sales", "year", "month")
        .join(star.versions(PRODUCT, "category", "cost_price"), "product_key")
        .withColumn("true_margin", expr(true_margin))
        .groupBy("year", "month", "category")
        .agg(
            expr("count(1) AS lines"),
            expr("count(cost_price) AS costed_lines"),
            exact_sum("if(cost_price IS NULL, NULL, margin)", MONEY).alias(
                "booked_margin"
            ),
            try_sum("true_margin").try_cast(MONEY_SUM_TYPE).alias("true_margin"),
            expr("count_if(true_margin < 0) AS loss_lines"),
        )
    )
