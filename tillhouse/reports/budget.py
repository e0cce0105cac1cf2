"""Budget versus actuals reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tillhouse.functions.calendar import with_day_attributes
from tillhouse.functions.numbers import cast_money, percent
from tillhouse.operators.measures import (
    combine_aggregates,
    preaggregate,
    summarize,
    summarize_multi_pass,
)
from tillhouse.schema import PRODUCT, STORE
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

# Budget levels, coarsest first. A store-month may be budgeted at several levels at once.
PLAN_LEVELS = ("store", "category", "product")
_PLAN_LEVEL_EXPR = (
    "CASE WHEN product_key IS NOT NULL THEN 'product'"
    " WHEN category_key IS NOT NULL THEN 'category' ELSE 'store' END"
)


def sales_vs_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy sales versus budget report by month and region for current stores.

    It joins budget lines to individual sales lines on store and date, which in practice is the
    first of the month, and counts each side once per match. This join fan-out inflates the
    totals, so use them only for comparison with earlier reports; see `budget_attainment`.
    """
    star = open_star(spark, source)
    group_by = ["year", "month", "region"]
    joined_df = _sum_with_join_fanout(star, "date_key", "store_key").join(
        star.current(STORE, "region"), "store_key"
    )
    return _with_month_name(star, _compute_variances(joined_df, group_by)).orderBy(
        *group_by
    )


def monthly_budget_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the chain-wide variant of `sales_vs_budget`, which joins on date only."""
    joined_df = _sum_with_join_fanout(open_star(spark, source), "date_key")
    return _compute_variances(joined_df, ["year", "month"]).drop("variance")


def _sum_with_join_fanout(star: Star, *join_keys: str) -> DataFrame:
    """Compute the totals of a many-to-many join of sales and budget lines without expanding it.

    Each sales line would appear once per matching budget line and vice versa, so each side's sum
    is multiplied by the other side's row count.
    """
    sales_df = summarize(star.dated("fact_sales"), join_keys, "lines", "sales")
    budget_df = (
        star.dated("fact_budget")
        .groupBy(*join_keys)
        .agg(expr("count(1) AS plan_lines"), expr("sum(budget_sales) AS budget"))
    )
    joined_df = sales_df.join(budget_df, list(join_keys), "left").selectExpr(
        *join_keys,
        "sales * coalesce(plan_lines, 1) AS sales",
        "budget * lines AS budget",
    )
    return with_day_attributes(joined_df, "year", "month")


def _compute_variances(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*group_by)
        .agg(
            cast_money("sum(sales)").alias("sales"),
            cast_money("sum(budget)").alias("budget"),
        )
        .withColumn("variance", cast_money("sales - budget"))
        .withColumn("variance_pct", percent("variance", "budget"))
    )


def _with_month_name(star: Star, monthly_df: DataFrame) -> DataFrame:
    return monthly_df.select(
        "year", "month", star.calendar.month_name(), *monthly_df.columns[2:]
    )


def _aggregate_coarsest_plan(
    budget_df: DataFrame, group_by: Sequence[str], *amounts: str
) -> DataFrame:
    """Sum the budget and other `amounts` at the coarsest level present in each group.

    All levels cover the same sales, so summing across levels would double count.
    """

    def sum_at_coarsest_level(amount: str) -> Column:
        conditions = (f"{_PLAN_LEVEL_EXPR} = '{level}'" for level in PLAN_LEVELS)
        cases = (
            f"WHEN bool_or({cond}) THEN sum(if({cond}, {amount}, NULL))"
            for cond in conditions
        )
        return cast_money(f"CASE {' '.join(cases)} END")

    extra_aggs = (sum_at_coarsest_level(amount).alias(amount) for amount in amounts)
    return budget_df.groupBy(*group_by).agg(
        sum_at_coarsest_level("budget_sales").alias("budget"), *extra_aggs
    )


def budget_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with budget by month and region for current stores, without double counting.

    Store-months that have only sales or only a budget are included.
    """
    star = open_star(spark, source)
    store_month = ["store_key", "year", "month"]
    sales_df = summarize(
        star.dated("fact_sales", "year", "month"), store_month, "sales"
    )
    budget_df = _aggregate_coarsest_plan(
        star.dated("fact_budget", "year", "month"), store_month
    )
    combined_df = sales_df.unionByName(budget_df, allowMissingColumns=True).join(
        star.current(STORE, "region"), "store_key"
    )
    regions_df = _compute_variances(combined_df, ["year", "month", "region"])
    return _with_month_name(star, regions_df).withColumn(
        "attainment_pct", percent("sales", "budget")
    )


def store_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, budget and stock by store and month, across all versions of each store.

    Each fact table is aggregated to store-month grain separately to avoid join fan-out.
    """
    star = open_star(spark, source)
    group_by = ["store_id", "year", "month"]
    stores_df = star.versions(STORE, "store_id")

    def read_fact(table_name: str) -> DataFrame:
        return star.dated(table_name, "year", "month").join(stores_df, "store_key")

    shrinkage = expr("sum(shrinkage) AS shrinkage")
    stock_df = (
        read_fact("fact_inventory")
        .groupBy(*group_by, "product_key")
        .agg(
            shrinkage,
            expr("max_by(closing_stock, struct(date_key, inventory_key)) AS stock"),
        )
        .groupBy(*group_by)
        .agg(shrinkage, expr("sum(stock) AS closing_stock"))
    )
    aggregate_dfs = (
        summarize_multi_pass(
            read_fact("fact_sales"), group_by, "sales", "margin", "tickets"
        ),
        _aggregate_coarsest_plan(read_fact("fact_budget"), group_by),
        stock_df,
    )
    return combine_aggregates(aggregate_dfs, group_by).select(
        *group_by,
        "sales",
        "margin",
        "tickets",
        "budget",
        percent("sales", "budget").alias("attainment_pct"),
        "shrinkage",
        "closing_stock",
    )


def _actual_if_month_closed(measure: str, as_of: date | datetime) -> Column:
    """Return `measure` (0 without sales) for months that ended before `as_of`, otherwise null."""
    is_closed = expr(f"year * 100 + month < {as_of.year * 100 + as_of.month}")
    return when(is_closed, expr(f"coalesce({measure}, 0)")).alias(measure)


def operating_result(
    spark: SparkSession, source: Source, as_of: date | datetime
) -> DataFrame:
    """Return the actual and budgeted operating result for every budgeted store-month.

    `result` is the actual margin minus budgeted expenses, and `budget_result` is the budgeted
    margin minus the same expenses. A month that is closed by `as_of` and had no sales has a
    margin of 0; a month that is not yet closed has a null margin and result.
    """
    star = open_star(spark, source)
    group_by = ["store_id", "year", "month"]
    stores_df = star.versions(STORE, "store_id")
    sales_df = preaggregate(
        star.dated("fact_sales", "year", "month"), "store_key", "year", "month"
    )
    budget_df = star.dated("fact_budget", "year", "month").join(stores_df, "store_key")
    return (
        _aggregate_coarsest_plan(
            budget_df, group_by, "budget_margin", "operating_expenses"
        )
        .join(
            summarize(sales_df.join(stores_df, "store_key"), group_by, "margin"),
            group_by,
            "left",
        )
        .withColumn("margin", _actual_if_month_closed("margin", as_of))
        .select(
            *group_by,
            "margin",
            "budget_margin",
            "operating_expenses",
            cast_money("margin - operating_expenses").alias("result"),
            cast_money("budget_margin - operating_expenses").alias("budget_result"),
        )
    )


def product_plan_attainment(
    spark: SparkSession, source: Source, as_of: date | datetime
) -> DataFrame:
    """Compare units and sales with the budget for every budgeted SKU, store and month.

    A budget references the dimension versions that were current when it was created, so it is
    joined to sales on the business keys, SKU and store id. Months that are not closed by `as_of`
    have null actuals.
    """
    star = open_star(spark, source)
    group_by = ["sku", "store_id", "year", "month"]
    products_df = star.versions(PRODUCT, "sku")
    stores_df = star.versions(STORE, "store_id")
    budget_df = star.dated("fact_budget", "year", "month").join(
        products_df, "product_key"
    )
    budgeted_products_df = products_df.join(budget_df.select("sku").distinct(), "sku")
    lines_df = star.dated("fact_sales", "year", "month")
    sales_df = (
        preaggregate(lines_df, "product_key", "store_key", "year", "month")
        .join(budgeted_products_df, "product_key")
        .join(stores_df, "store_key")
    )
    units = _actual_if_month_closed("units", as_of)
    sales = _actual_if_month_closed("sales", as_of)
    return (
        budget_df.join(stores_df, "store_key")
        .groupBy(*group_by)
        .agg(
            expr("sum(budget_quantity) AS budget_units"),
            expr("sum(budget_sales) AS budget"),
        )
        .join(summarize(sales_df, group_by, "units", "sales"), group_by, "left")
        .select(*group_by, units, "budget_units", sales, "budget")
        .withColumns(
            {
                "units_pct": percent("units", "budget_units"),
                "sales_pct": percent("sales", "budget"),
            }
        )
    )


def plan_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return budget totals, line counts and store counts by month and budget level."""
    return (
        open_star(spark, source)
        .table("fact_budget")
        .groupBy("date_key", expr(f"{_PLAN_LEVEL_EXPR} AS plan_level"))
        .agg(
            expr("count(1) AS lines"),
            expr("count(DISTINCT store_key) AS stores"),
            cast_money("sum(budget_sales)").alias("budget_sales"),
            cast_money("sum(budget_margin)").alias("budget_margin"),
        )
    )
