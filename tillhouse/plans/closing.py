"""Period-close jobs for the reports and models that depend on a date or persist a result."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import as_date
from tillhouse.loads.summaries import refresh_monthly_sketches
from tillhouse.models import clusters, forecast, segments
from tillhouse.plans import PERIOD_CLOSE_AS_OF
from tillhouse.reports import (
    budget,
    customers,
    estimates,
    pack,
    periods,
    prices,
    products,
)
from tillhouse.scratch import new_folder
from tillhouse.sources.warehouse import Warehouse

# The first day of the loaded history, and the as-of date for the Christmas season analysis.
HISTORY_START_DATE = date(2023, 1, 1)
SEASON_AS_OF = date(2025, 2, 15)


def daily_kpis(
    spark: SparkSession, folder: str, as_of: datetime = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Return daily KPIs for the last closed month."""
    return periods.daily_kpis(spark, folder, as_of)


def bcg_matrix(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Return the legacy BCG growth-share classification, comparing summer with spring."""
    return products.bcg_matrix(spark, folder, as_of)


def bcg_matrix_rolling(
    spark: SparkSession, folder: str, as_of: date = SEASON_AS_OF
) -> DataFrame:
    """Return the BCG classification for the Christmas season, which crosses a year boundary."""
    return products.bcg_matrix_rolling(spark, folder, as_of)


def operating_result(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Return margin minus expenses per budgeted store-month, with actuals for closed months."""
    return budget.operating_result(spark, folder, as_of)


def product_plan_attainment(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Compare each budgeted SKU's units and sales with its budget for closed months."""
    return budget.product_plan_attainment(spark, folder, as_of)


def price_change_impact(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Measure the demand impact of each price change with four weeks of data before and after."""
    return prices.price_change_impact(spark, folder, as_of, HISTORY_START_DATE)


def customer_rfm(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for every buyer."""
    return customers.customer_rfm(spark, folder, as_of)


def cohort_retention(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    return customers.cohort_retention(spark, folder, as_of)


def segment_migration(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Count customer transitions between segments in the year up to the period close."""
    return customers.segment_migration(spark, folder, as_of)


def cluster_customers(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Group buyers into four behavioural clusters."""
    return clusters.cluster_customers(spark, folder, as_of)


def predict_customer_segment(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Predict a segment for every current customer with at least one purchase."""
    return segments.predict_customer_segment(spark, folder, as_of)


def forecast_store_sales(
    spark: SparkSession, folder: str, as_of: date = PERIOD_CLOSE_AS_OF
) -> DataFrame:
    """Backtest the forecast on the four weeks before `as_of`, training on all earlier history."""
    train_end_date = as_date(as_of) - timedelta(weeks=4, days=1)
    return forecast.forecast_store_sales(
        spark, folder, HISTORY_START_DATE, train_end_date
    )


def approx_distinct_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Persist monthly sketches and estimate distinct tickets and customers from them alone."""
    sketches_df = refresh_monthly_sketches(
        Warehouse.over(spark, folder, ["fact_sales"])
    ).rows
    return estimates.estimate_distinct_counts(sketches_df)


def publish_report_pack(
    spark: SparkSession,
    folder: str,
    as_of: datetime = PERIOD_CLOSE_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the seventeen standard reports and return control totals read from the outputs."""
    published_reports = pack.publish_reports(
        spark, folder, as_of, output or new_folder(spark, "reports")
    )
    return pack.compute_control_totals(published_reports)
