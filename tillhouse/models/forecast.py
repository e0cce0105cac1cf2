"""Daily sales forecasts for every store, as a basis for budgets.

Daily sales are modelled as a per-store level times a weekday factor times a month factor. A single
store's data is too noisy to estimate seasonal factors from, so they are pooled across all stores.
The level is an exponentially weighted mean of the store's seasonally adjusted daily sales. Days
without sales count as zero, so the level of a closed store decays towards zero.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    try_divide,
)

from tillhouse.functions.calendar import with_day_attributes
from tillhouse.functions.numbers import cast_money
from tillhouse.operators.measures import preaggregate, summarize
from tillhouse.schema import STORE
from tillhouse.scratch import materialized
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

# Maps each seasonality to (SQL expression for a date's 1-based season index, number of seasons).
_SEASONALITIES = {"weekday": ("dayofweek(date)", 7), "month": ("month(date)", 12)}

# Smoothing prior, in average store-days. Shrinks the factors of sparsely observed seasons towards 1.
_PRIOR_DAYS = 10


def forecast_store_sales(
    spark: SparkSession,
    source: Source,
    learn_from: date,
    learn_to: date,
    horizon_days: int = 28,
    half_life_days: int = 60,
) -> DataFrame:
    """Forecast the `horizon_days` after `learn_to` for each store with sales in the training period.

    `actual` holds the day's observed sales, or 0 if there are none. It does not affect the forecast.
    """
    star = open_star(spark, source)
    history_df, _ = materialized(
        _fill_missing_days(_aggregate_daily_sales(star, learn_from, learn_to), learn_to)
    )
    seasonal_factor = _compute_seasonal_factor(history_df)
    weight = F.pow(0.5, datediff(lit(learn_to), "date") / half_life_days)
    level = try_divide(
        _deterministic_sum(weight * col("sales")),
        _deterministic_sum(weight * seasonal_factor),
    )
    levels_df = history_df.groupBy("store_id").agg(level.alias("level"))
    start_date = learn_to + timedelta(days=1)
    end_date = learn_to + timedelta(days=horizon_days)
    return (
        levels_df.withColumn("date", explode(sequence(lit(start_date), lit(end_date))))
        .join(
            _aggregate_daily_sales(star, start_date, end_date),
            ["store_id", "date"],
            "left",
        )
        .select(
            "store_id",
            "date",
            cast_money("coalesce(sales, 0)").alias("actual"),
            greatest(col("level") * seasonal_factor, lit(0.0)).alias("forecast"),
        )
    )


def _aggregate_daily_sales(star: Star, start_date: date, end_date: date) -> DataFrame:
    daily_df = preaggregate(
        star.dated("fact_sales", first=start_date, last=end_date),
        "store_key",
        "date_key",
    )
    daily_df = with_day_attributes(
        daily_df.join(star.versions(STORE, "store_id"), "store_key"), "date"
    )
    return summarize(daily_df, ["store_id", "date"], "sales")


def _fill_missing_days(daily_df: DataFrame, end_date: date) -> DataFrame:
    """Add a zero-sales row for each missing day from a store's first sale through `end_date`."""
    next_sale_date = lead("date").over(Window.partitionBy("store_id").orderBy("date"))
    return (
        daily_df.withColumn(
            "quiet_until", coalesce(date_sub(next_sale_date, 1), lit(end_date))
        )
        .selectExpr(
            "store_id",
            "sales",
            "posexplode(sequence(date, quiet_until)) AS (quiet, day)",
        )
        .selectExpr("store_id", "day AS date", "if(quiet = 0, sales, 0) AS sales")
    )


def _compute_seasonal_factor(history_df: DataFrame) -> Column:
    """Return the product of a date's weekday and month factors. Collects at most 7 x 12 totals."""
    season_columns = [
        expr(f"{index_expr} AS {name}")
        for name, (index_expr, _) in _SEASONALITIES.items()
    ]
    totals = (
        history_df.groupBy(*season_columns)
        .agg(expr("count(1) AS days"), expr("sum(greatest(sales, 0)) AS sales"))
        .collect()
    )
    total_sales = sum(row.sales for row in totals)
    total_days = sum(row.days for row in totals)
    factor = lit(1.0)
    if not total_sales:
        return factor
    for name, (index_expr, num_seasons) in _SEASONALITIES.items():
        factors = []
        for season in range(1, num_seasons + 1):
            sales = sum(row.sales for row in totals if row[name] == season)
            days = sum(row.days for row in totals if row[name] == season)
            equivalent_days = float(sales / total_sales * total_days)
            factors.append((equivalent_days + _PRIOR_DAYS) / (days + _PRIOR_DAYS))
        factor *= element_at(lit(factors), expr(index_expr))
    return factor


def _deterministic_sum(column: Column) -> Column:
    """Sum as decimals, because the last digits of a floating-point sum depend on row order."""
    return F.sum(column.cast("decimal(38,12)")).cast("double")
