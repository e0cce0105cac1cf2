"""Denormalized sales mart: one wide row per sales line, for dashboards and OLAP tools."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tillhouse.functions.calendar import day_attribute
from tillhouse.operators.lookup import nullable_lookup_join
from tillhouse.schema import CUSTOMER, EMPLOYEE, FACT_SALES, PRODUCT, STORE
from tillhouse.sources.files import replace_directory
from tillhouse.sources.star import add_computed_columns
from tillhouse.sources.warehouse import Source, open_star

SALES_MART = "sales_mart"

_DATE_COLUMNS = ("date", "year", "month", "weekday")
_LINE_COLUMNS = (
    "ticket_id",
    "quantity",
    "discount",
    "tax",
    "total",
    "margin",
    "margin_pct",
)


def sales_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sales line to its date, product, customer, store and employee attributes.

    No rows are dropped or duplicated, so totals match the fact table. Attributes come from the
    dimension version the line references, and are null if the key is null, unmatched or outside
    the calendar.
    """
    star = open_star(spark, source)
    products = star.versions(PRODUCT, "sku", "name", "category", "subcategory", "brand")
    lookups = (
        products.withColumnRenamed("name", "product_name"),
        star.versions(CUSTOMER, "customer_id", "segment"),
        star.versions(STORE, "store_code", "store_name", "city", "region"),
        star.versions(EMPLOYEE, "employee_id", "department"),
    )
    lines = add_computed_columns(star.table(FACT_SALES.name), FACT_SALES)
    for dim_df in lookups:
        lines = nullable_lookup_join(lines, dim_df, dim_df.columns[0], FACT_SALES.key)

    date_attributes = {name: day_attribute(name) for name in _DATE_COLUMNS}
    date_attributes["is_holiday"] = star.calendar.holiday_name().isNotNull()
    return lines.select(
        FACT_SALES.key,
        "date_key",
        *(
            when(star.calendar.contains(), value).alias(name)
            for name, value in date_attributes.items()
        ),
        *(name for dim_df in lookups for name in dim_df.columns[1:]),
        *_LINE_COLUMNS,
    )


def export_mart(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Write `sales_mart` as plain Parquet to `<output_dir>/sales_mart` and read it back.

    The output is partitioned by `year_month=<yyyymm>`; lines without a calendar date go to
    partition 0. Data is written to a staging directory and swapped in once complete, so a failed
    export leaves the existing one intact. The replaced export is backed up under `_previous`.
    """
    run_subdir = f"{datetime.now():%Y%m%d-%H%M%S-%f}/{SALES_MART}"
    staging_path = f"{output_dir}/_next/{run_subdir}"
    target_path = f"{output_dir}/{SALES_MART}"
    year_month = expr("coalesce(year * 100 + month, 0)")
    lines = sales_mart(spark, source).withColumn("year_month", year_month)
    # Rebalance so that a small month is written as one file and a large one is split across tasks.
    lines.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(
        staging_path
    )
    replace_directory(
        spark, staging_path, target_path, f"{output_dir}/_previous/{run_subdir}"
    )
    return spark.read.schema(lines.schema).parquet(target_path)
