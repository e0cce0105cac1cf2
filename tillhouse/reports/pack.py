"""The pack of seventeen standard reports, published together for dashboards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.functions.numbers import cast_money
from tillhouse.operators.measures import preaggregate_tickets, preaggregate
from tillhouse.parallel import run_concurrently
from tillhouse.reports import (
    budget,
    customers,
    inventory,
    kpis,
    periods,
    products,
    stores,
)
from tillhouse.scratch import passing_tables, materialize_lookups
from tillhouse.sources.files import replace_directory
from tillhouse.sources.warehouse import Source, open_star

Report = Callable[[SparkSession, Source], DataFrame]

# Reports that can run on sales pre-aggregated to ticket or store-day grain.
_TICKET_GRAIN_REPORTS = (
    "customer_segments",
    "top_customers",
    "year_over_year",
    "executive_summary",
)
_STORE_DAY_GRAIN_REPORTS = (
    "monthly_sales",
    "quarterly_sales",
    "region_sales",
    "top_stores",
    "weekday_kpis",
    "month_over_month",
    "sales_vs_budget",
)


def get_standard_reports(as_of: date | datetime) -> dict[str, Report]:
    """Return the standard report functions, keyed by name."""
    return {
        "monthly_sales": periods.monthly_sales,
        "quarterly_sales": periods.quarterly_sales,
        "category_sales": products.category_sales,
        "top_products": products.top_products,
        "region_sales": stores.region_sales,
        "top_stores": stores.top_stores,
        "customer_segments": customers.customer_segments,
        "top_customers": customers.top_customers,
        "daily_kpis": partial(periods.daily_kpis, as_of=as_of),
        "weekday_kpis": periods.weekday_kpis,
        "month_over_month": periods.month_over_month,
        "year_over_year": periods.year_over_year,
        "inventory_turnover": inventory.inventory_turnover,
        "current_stock": inventory.current_stock,
        "sales_vs_budget": budget.sales_vs_budget,
        "bcg_matrix": partial(products.bcg_matrix, as_of=as_of),
        "executive_summary": kpis.executive_summary,
    }


def publish_reports(
    spark: SparkSession, source: Source, as_of: date | datetime, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the standard reports from one snapshot of `source` to `output_dir` and read them back.

    Each report is a plain Parquet directory named after it. All are written to a staging directory
    and swapped in once the last completes, so a failure before then leaves the published reports
    intact. The replaced reports are backed up under `_previous`.

    Run separately, most reports would each shuffle every ticket id. Here tickets are counted once,
    and those reports read sales pre-aggregated to ticket or store-day grain.
    """
    star = open_star(spark, source)
    reports = get_standard_reports(as_of)
    lines, schemas = star.table("fact_sales"), {}
    run_id = f"{datetime.now():%Y%m%d-%H%M%S-%f}"

    def stage_report(name: str, sales: DataFrame) -> None:
        report = reports[name](spark, star.replacing(fact_sales=sales))
        report.write.parquet(f"{output_dir}/_next/{run_id}/{name}")
        schemas[name] = report.schema

    def stage_reports(
        names: Iterable[str], sales: DataFrame, *extra_tasks: Callable[[], None]
    ) -> None:
        run_concurrently(
            spark, *extra_tasks, *(partial(stage_report, name, sales) for name in names)
        )

    def stage_store_day_reports(tickets: DataFrame) -> None:
        (store_days,) = materialize_lookups(
            preaggregate(tickets, "date_key", "store_key", "ticket_id")
        )
        stage_reports(_STORE_DAY_GRAIN_REPORTS, store_days)

    def stage_preaggregated_reports() -> None:
        tickets = preaggregate_tickets(
            lines.drop("tax"), "date_key", "store_key", "customer_key"
        )
        stage_reports(
            _TICKET_GRAIN_REPORTS, tickets, partial(stage_store_day_reports, tickets)
        )

    with passing_tables(spark):
        stage_reports(
            sorted(
                reports.keys() - {*_TICKET_GRAIN_REPORTS, *_STORE_DAY_GRAIN_REPORTS}
            ),
            lines,
            stage_preaggregated_reports,
        )
    for name in reports:
        staging_path = f"{output_dir}/_next/{run_id}/{name}"
        backup_path = f"{output_dir}/_previous/{run_id}/{name}"
        replace_directory(spark, staging_path, f"{output_dir}/{name}", backup_path)
    return {
        name: spark.read.schema(schemas[name]).parquet(f"{output_dir}/{name}")
        for name in reports
    }


def compute_control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published report's row count and, if it has a sales column, its total sales."""

    def compute_report_totals(name: str) -> DataFrame:
        report = published[name]
        return report.agg(
            lit(name).alias("report"),
            expr("count(1) AS row_count"),
            cast_money("sum(sales)" if "sales" in report.columns else "NULL").alias(
                "sales_total"
            ),
        )

    return reduce(DataFrame.union, map(compute_report_totals, sorted(published)))
