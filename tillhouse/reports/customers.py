"""Customer reports: segments, top customers, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, lit

from tillhouse.functions.calendar import day_attribute
from tillhouse.functions.dates import as_date, subtract_months
from tillhouse.functions.numbers import percent
from tillhouse.operators.measures import (
    preaggregate,
    summarize,
    summarize_by_dimension,
    summarize_top,
)
from tillhouse.operators.ranking import assign_keys
from tillhouse.schema import CUSTOMER
from tillhouse.scratch import materialized
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

# Maps each score column to the expression it ranks by; higher values are better.
_RFM_SCORE_INPUTS = {
    "recency_score": "-recency_days",
    "frequency_score": "tickets",
    "spend_score": "sales",
}


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyers, tickets, sales and value per buyer for each segment of current customers."""
    star = open_star(spark, source)
    lines_df = star.table("fact_sales")
    customers_df = star.current(CUSTOMER, "segment")
    measures = ("customers", "tickets", "sales", "avg_line", "value_per_customer")
    return summarize_by_dimension(lines_df, customers_df, *measures).orderBy(
        desc("sales"), "segment"
    )


def top_customers(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the top `n` current customers by sales, with their first and last purchase dates."""
    star = open_star(spark, source)
    customers_df = star.current(CUSTOMER, "customer_id", "full_name", "segment", "city")
    measures = ("tickets", "units", "sales", "avg_line")
    date_aggs = {"first_purchase": F.min("date"), "last_purchase": F.max("date")}
    lines_df = star.dated("fact_sales", "date")
    return summarize_top(lines_df, customers_df, "sales", n, *measures, **date_aggs)


def _get_sales_before(
    star: Star, as_of: date | datetime, *attributes: str
) -> DataFrame:
    return star.dated(
        "fact_sales", *attributes, last=as_date(as_of) - timedelta(days=1)
    )


def build_purchase_profiles(star: Star, as_of: date | datetime) -> DataFrame:
    """Return each buyer's recency in days, tickets and sales before the `as_of` date."""
    lines_df = _get_sales_before(star, as_of).join(
        star.versions(CUSTOMER, "customer_id"), "customer_key"
    )
    buyers_df = summarize(
        lines_df, ["customer_id"], "tickets", "sales", date_key=F.max("date_key")
    )
    recency = datediff(lit(as_date(as_of)), day_attribute("date"))
    return buyers_df.select(
        "customer_id", recency.alias("recency_days"), "tickets", "sales"
    )


def customer_rfm(
    spark: SparkSession, source: Source, as_of: date | datetime, grades: int = 5
) -> DataFrame:
    """Score every buyer from 1 to `grades` on recency, frequency and monetary value (RFM).

    A score is 1 + floor(grades * w / n), where w of the n buyers rank strictly lower, so ties get
    equal scores. Equivalently, a buyer gains a point for each quantile cutoff they exceed, where
    the cutoffs are the values at positions ceil(n / grades), ceil(2n / grades), and so on. Only
    the cutoffs are collected from a distributed sort, so scoring needs no join.
    """
    profiles_df, metrics = materialized(
        build_purchase_profiles(open_star(spark, source), as_of)
    )
    num_buyers = metrics["rows"]
    values_df = profiles_df.selectExpr(
        "customer_id",
        f"posexplode(array({', '.join(_RFM_SCORE_INPUTS.values())})) AS (score, value)",
    )
    cutoff_ranks = [
        (grade * num_buyers + grades - 1) // grades for grade in range(1, grades)
    ]
    positions_by_score = {
        name: [index * num_buyers + rank for rank in cutoff_ranks]
        for index, name in enumerate(_RFM_SCORE_INPUTS)
    }
    ranked_df = assign_keys(values_df, "position", ["score", "value", "customer_id"])
    is_cutoff = col("position").isin(
        [pos for positions in positions_by_score.values() for pos in positions]
    )
    cutoffs = dict(ranked_df.filter(is_cutoff).select("position", "value").collect())

    def compute_score(name: str) -> Column:
        conditions = (
            expr(_RFM_SCORE_INPUTS[name]) > lit(cutoffs.get(pos))
            for pos in positions_by_score[name]
        )
        return sum((condition.cast("int") for condition in conditions), lit(1))

    return profiles_df.withColumns(
        {name: compute_score(name) for name in _RFM_SCORE_INPUTS}
    )


def cohort_retention(
    spark: SparkSession, source: Source, as_of: date | datetime
) -> DataFrame:
    """Group customers into cohorts by first purchase month and compute monthly retention."""
    star = open_star(spark, source)
    monthly_df = preaggregate(
        _get_sales_before(star, as_of, "year", "month"), "customer_key", "year", "month"
    )
    monthly_df = monthly_df.join(star.versions(CUSTOMER, "customer_id"), "customer_key")
    # In both windows, each partition has at most one row per calendar month.
    activity_df = (
        preaggregate(monthly_df, "customer_id", "year", "month")
        .withColumn("active_month", expr("make_date(year, month, 1)"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
        .withColumn(
            "months_since",
            expr("(year - year(cohort_month)) * 12 + month - month(cohort_month)"),
        )
    )
    group_by = ["cohort_month", "months_since"]
    return (
        summarize(activity_df, group_by, "sales", active_customers=count("customer_id"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(group_by[0])),
        )
        .select(
            *group_by,
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            "sales",
        )
    )


def segment_migration(
    spark: SparkSession, source: Source, as_of: date | datetime, months: int = 12
) -> DataFrame:
    """Count customer transitions between segments over the `months` months up to `as_of`.

    A customer's segment on a date comes from the valid version with the highest surrogate key.
    `change` is "joined" or "left" if they had a valid version on only one of the two dates, and
    "moved" or "stayed" otherwise.
    """

    def get_segment_as_of(day: date) -> Column:
        is_valid = (
            f"valid_from <= DATE '{day}' AND coalesce(valid_to >= DATE '{day}', true)"
        )
        return expr(f"max_by(struct(segment), if({is_valid}, customer_key, NULL))")

    change_expr = """CASE WHEN before IS NULL THEN 'joined' WHEN after IS NULL THEN 'left'
        WHEN before = after THEN 'stayed' ELSE 'moved' END AS change"""
    end_date = as_date(as_of)
    return (
        open_star(spark, source)
        .table("dim_customer")
        .groupBy("customer_id")
        .agg(
            get_segment_as_of(subtract_months(end_date, months)).alias("before"),
            get_segment_as_of(end_date).alias("after"),
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .selectExpr(
            change_expr, "before.segment AS from_segment", "after.segment AS to_segment"
        )
        .groupBy("change", "from_segment", "to_segment")
        .agg(expr("count(1) AS customers"))
    )
