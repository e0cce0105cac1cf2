"""Sales reports by day, weekday, month, quarter and year."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lag, when
from pyspark.sql.types import DecimalType

from tillhouse.functions.calendar import day_attribute, with_day_attributes
from tillhouse.functions.dates import as_datetime, subtract_months
from tillhouse.functions.numbers import cast_money, percent, ratio, rounded_percent
from tillhouse.operators.measures import (
    combine_aggregates,
    preaggregated_tickets_expr,
    summarize,
    summarize_multi_pass,
)
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets, units, sales, discounts, margin and average line value per month."""
    star = open_star(spark, source)
    measures = ("tickets", "units", "sales", "discounts", "margin", "avg_line")
    return (
        summarize_multi_pass(
            star.dated("fact_sales", "year", "month"), ["year", "month"], *measures
        )
        .select("year", "month", star.calendar.month_name(), *measures)
        .orderBy("year", "month")
    )


def monthly_sales_brief(spark: SparkSession, source: Source) -> DataFrame:
    """Return `monthly_sales` without units and discounts, so their source columns are not read."""
    return monthly_sales(spark, source).drop("units", "discounts")


def quarterly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets, units, sales, margin and margin percent per quarter."""
    star = open_star(spark, source)
    measures = ("tickets", "units", "sales", "margin", "margin_pct")
    return (
        summarize_multi_pass(
            star.dated("fact_sales", "year", "quarter"), ["year", "quarter"], *measures
        )
        .select("year", "quarter", star.calendar.quarter_name(), *measures)
        .orderBy("year", "quarter")
    )


def daily_kpis(
    spark: SparkSession, source: Source, as_of: date | datetime
) -> DataFrame:
    """Return daily tickets, customers, sales and basket measures from one month before `as_of`.

    A day is included if it starts at or after that cutoff, so the cutoff day is included only when
    `as_of` is midnight. There is no upper bound, so future-dated lines are included.
    """
    star = open_star(spark, source)
    as_of_ts = as_datetime(as_of)
    start_date = subtract_months(as_of_ts.date(), 1) + timedelta(
        days=as_of_ts.time() > time()
    )
    measures = (
        "tickets",
        "customers",
        "units",
        "sales",
        "avg_ticket",
        "units_per_ticket",
        "margin_pct",
    )
    daily_totals = summarize_multi_pass(
        star.dated("fact_sales", first=start_date), ["date_key"], *measures
    )
    return (
        with_day_attributes(daily_totals, "date", "weekday")
        .select("date", star.calendar.weekday_name(), *measures)
        .orderBy("date")
    )


def weekday_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and share of tickets per weekday, starting with Sunday.

    The denominator is all distinct tickets, including those outside the calendar, and a reused
    ticket id counts once on each weekday it appears. The shares therefore may not sum to 100.
    """
    star = open_star(spark, source)
    return _summarize_by_weekday(star).select(
        "weekday",
        star.calendar.weekday_name(),
        "tickets",
        "sales",
        ratio("sales", "lines").alias("avg_line"),
        ratio("sales", "tickets").alias("avg_ticket"),
        percent("tickets", "all_tickets").alias("ticket_pct"),
    )


def weekday_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return a subset of the `weekday_kpis` columns, with ticket share rounded to two decimals."""
    star = open_star(spark, source)
    return _summarize_by_weekday(star).select(
        star.calendar.weekday_name(),
        "tickets",
        "sales",
        ratio("sales", "lines").alias("avg_line"),
        rounded_percent("tickets", "all_tickets", DecimalType(10, 2)).alias(
            "ticket_pct"
        ),
    )


def _summarize_by_weekday(star: Star) -> DataFrame:
    """Aggregate by weekday, using a bitmask to get weekday and total ticket counts in one shuffle."""
    weekday = when(star.calendar.contains(), day_attribute("weekday"))
    lines = star.table("fact_sales").withColumn("weekday", weekday)
    map_entries = ", ".join(
        f"{day}, coalesce(sum(bit_get(days, {day}) * n), 0)" for day in range(1, 8)
    )
    preaggregated_counts = lines.selectExpr(
        "shiftleft(1, weekday)", f"{preaggregated_tickets_expr(lines)} AS n"
    )
    ticket_counts = (
        lines.filter("ticket_id IS NOT NULL")
        .groupBy("ticket_id")
        .agg(expr("bit_or(shiftleft(1, weekday)) AS days"))
        .selectExpr("days", "1L AS n")
        .union(preaggregated_counts.filter("n > 0"))
        .selectExpr("sum(n) AS all_tickets", f"map({map_entries}) AS per_day")
        .selectExpr("all_tickets", "explode(per_day) AS (weekday, tickets)")
    )
    weekday_sales = summarize(
        star.dated("fact_sales", "weekday"), ["weekday"], "sales", "lines"
    )
    return (
        combine_aggregates([weekday_sales, ticket_counts], ["weekday"])
        .filter("lines > 0")
        .orderBy("weekday")
    )


def month_over_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month to the previous month with sales, latest month first within each year."""
    lines = open_star(spark, source).dated("fact_sales", "year", "month")
    monthly_totals = summarize_multi_pass(
        lines, ["year", "month"], "sales", "tickets", "margin"
    )
    return _compare_to_previous_period(monthly_totals, "year", "month").orderBy(
        "year", desc("month")
    )


def year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each year, including partial years, to the previous year with sales, latest first."""
    lines = open_star(spark, source).dated("fact_sales", "year")
    yearly_totals = summarize_multi_pass(
        lines, ["year"], "sales", "tickets", "margin", "customers"
    )
    return (
        _compare_to_previous_period(yearly_totals, "year")
        .drop("prev_sales")
        .orderBy(desc("year"))
    )


def _compare_to_previous_period(
    period_totals: DataFrame, *order_cols: str
) -> DataFrame:
    """Add the change in sales. The unpartitioned window is safe, as there is one row per period."""
    return (
        period_totals.withColumn(
            "prev_sales", lag("sales").over(Window.orderBy(*order_cols))
        )
        .withColumn("sales_change", cast_money("sales - prev_sales"))
        .withColumn("change_pct", percent("sales_change", "prev_sales"))
    )


def trading_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return every calendar day with its attributes, lines and sales, including days with no sales."""
    star = open_star(spark, source)
    daily_totals = summarize(star.dated("fact_sales"), ["date_key"], "lines", "sales")
    return (
        star.calendar.days(spark)
        .join(daily_totals, "date_key", "left")
        .withColumns(
            {
                "lines": expr("coalesce(lines, 0)"),
                "sales": cast_money("coalesce(sales, 0)"),
            }
        )
        .orderBy("date_key")
    )
