"""KPI reports: chain-wide totals, KPIs at a configurable grain, and subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import DecimalType

from tillhouse.functions.calendar import filter_calendar_attributes
from tillhouse.functions.numbers import format_decimal, rounded_percent, rounded_ratio
from tillhouse.operators.measures import summarize_multi_pass
from tillhouse.operators.subtotals import compute_subtotals
from tillhouse.reports.views import join_current_dimensions
from tillhouse.sources.warehouse import Source, open_star


def executive_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return seven formatted KPIs over all sales as (metric, value) rows."""
    lines = open_star(spark, source).table("fact_sales")
    totals = summarize_multi_pass(
        lines, [], "sales", "margin", "tickets", "units", "customers", "lines"
    )
    display_type = DecimalType(33, 2)
    margin_pct = format_decimal(rounded_percent("margin", "sales", display_type), 2)
    # Management dashboards depend on these exact labels.
    metrics = {
        "Ventas Totales": format_decimal("sales", 2),
        "Margen Total": format_decimal("margin", 2),
        "Tickets Únicos": format_decimal("tickets", 0),
        "Productos Vendidos": format_decimal("units", 0),
        "Clientes Únicos": format_decimal("customers", 0),
        "Ticket Promedio": format_decimal(
            rounded_ratio("sales", "lines", display_type), 2
        ),
        "Margen Porcentaje": concat(margin_pct, lit("%")),
    }
    wide_df = totals.select(*(value.alias(label) for label, value in metrics.items()))
    return wide_df.unpivot([], list(metrics), "metric", "value")


def _summarize_at_grain(
    spark: SparkSession, source: Source, by: Sequence[str], *measures: str
) -> DataFrame:
    lines = open_star(spark, source).dated(
        "fact_sales", *filter_calendar_attributes(by)
    )
    return summarize_multi_pass(lines, by, *measures)


def sales_kpis(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("store_key", "year", "month"),
) -> DataFrame:
    """Compute sales, average ticket, units per ticket and margin percent.

    `by` accepts any fact columns and calendar attributes, and may be empty.
    """
    measures = ("sales", "tickets", "avg_ticket", "units_per_ticket", "margin_pct")
    return _summarize_at_grain(spark, source, by, *measures)


def customer_kpis(
    spark: SparkSession, source: Source, by: Sequence[str] = ("year", "quarter")
) -> DataFrame:
    """Compute distinct customers, value per customer and purchase frequency.

    `by` works as in `sales_kpis`. Anonymous lines count toward sales and tickets but not customers.
    """
    return _summarize_at_grain(
        spark, source, by, "customers", "value_per_customer", "purchase_frequency"
    )


def sales_hierarchy_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales of current products and stores with all subtotals by year, region and category.

    A null grouping column marks a subtotal. Ticket and customer counts are exact at every level.
    """
    lines = join_current_dimensions(
        open_star(spark, source), ["year"], ["category"], ["region"]
    )
    measures = ("tickets", "customers", "units", "sales", "margin")
    return compute_subtotals(lines, ["year", "region", "category"], *measures)
