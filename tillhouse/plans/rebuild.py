"""Full table rebuilds from an export, each in a new warehouse in the shared scratch folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.keys import table_row_counts
from tillhouse.loads import dimensions, facts, initial, stock, summaries
from tillhouse.plans import CATCH_UP_AS_OF
from tillhouse.reports.budget import plan_overview
from tillhouse.reports.mart import export_mart
from tillhouse.schema import (
    DIMENSIONS,
    ETL_LOG_EVENTS,
    FACT_BUDGET,
    FACT_SALES,
    STG_PRODUCTS,
    STG_STORES,
)
from tillhouse.scratch import new_folder
from tillhouse.sources.star import read_table
from tillhouse.sources.warehouse import Warehouse

# The effective start date of seeded products and stores.
SEEDS_VALID_FROM = date(2024, 1, 1)

_STATE_COLUMNS = ["status", "valid_from", "valid_to", "is_current", "version"]


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.create(spark, new_folder(spark, "warehouse"))


def bootstrap_warehouse(
    spark: SparkSession,
    folder: str,
    as_of: datetime = CATCH_UP_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Create a warehouse from the export's dimensions and sales, and return table row counts."""
    tables = [*(dimension.table for dimension in DIMENSIONS), FACT_SALES]
    history_dfs = {table.name: read_table(spark, folder, table) for table in tables}
    warehouse = initial.bootstrap(
        spark, root or new_folder(spark, "warehouse"), as_of, history_dfs
    )
    return table_row_counts(spark, warehouse)


def seed_products(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Seed a new product dimension from the entire product staging table."""
    staged_df = read_table(spark, folder, STG_PRODUCTS)
    result = initial.seed_products(
        _create_warehouse(spark), staged_df, SEEDS_VALID_FROM, as_of
    )
    return result.rows.select(
        "sku",
        "product_key",
        "product_id",
        "name",
        "description",
        "category",
        "subcategory",
        "brand",
        "sale_price",
        "cost_price",
        "margin_pct",
        *_STATE_COLUMNS,
    )


def seed_stores(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Seed a new store dimension from the entire store staging table."""
    staged_df = read_table(spark, folder, STG_STORES)
    result = initial.seed_stores(
        _create_warehouse(spark), staged_df, SEEDS_VALID_FROM, as_of
    )
    return result.rows.select(
        "store_code",
        "store_key",
        "store_id",
        "store_name",
        "store_type",
        "city",
        "province",
        "region",
        "country",
        *_STATE_COLUMNS,
    )


def backfill_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the full SCD Type 2 history from the staged product feed."""
    return dimensions.backfill_product_history(
        Warehouse.over(spark, folder, ["stg_products"])
    ).rows


def load_budget(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Validate and load the export's budget lines, and return their totals by month and level."""
    warehouse = Warehouse.over(spark, folder, ["dim_store"])
    facts.replace_budget(warehouse, read_table(spark, folder, FACT_BUDGET), as_of)
    return plan_overview(spark, warehouse)


def refresh_daily_grain_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the sales aggregate at day, product and store grain, and return its rows."""
    result = summaries.refresh_daily_sales(
        Warehouse.over(spark, folder, ["fact_sales"])
    )
    return result.rows.drop("year_month")


def build_stock_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return daily stock by SKU and store, forward-filling days with no stock count."""
    warehouse = Warehouse.over(
        spark, folder, ["fact_inventory", "dim_product", "dim_store"]
    )
    return stock.refresh_stock_snapshot(warehouse).rows.drop("date_key", "year_month")


def export_sales_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export denormalised sales lines for external tools, and read the files back."""
    return export_mart(spark, folder, output or new_folder(spark, "mart")).drop(
        "year_month"
    )


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Import the export's start and end events into a run log with one row per run."""
    events_df = read_table(spark, folder, ETL_LOG_EVENTS)
    return initial.import_run_log(_create_warehouse(spark), events_df).rows
