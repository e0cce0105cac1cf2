"""Key uniqueness checks, referential integrity checks and table row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tillhouse.operators.integrity import (
    find_orphan_keys,
    find_duplicate_ids,
    find_duplicate_keys,
)
from tillhouse.schema import DIMENSIONS, FACTS
from tillhouse.sources.warehouse import Source, open_star

# Operator-facing display names for the tables in the row count report.
COUNTED_TABLES = {
    "dim_date": "DimTime",
    "dim_product": "DimProducto",
    "dim_customer": "DimCliente",
    "dim_store": "DimTienda",
    "dim_employee": "DimEmpleado",
    "fact_sales": "FactVentasDiarias",
}


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return keys that violate a uniqueness constraint, with the row count for each.

    Checks the natural keys of current dimension rows, the sales key, ticket lines and daily
    stock counts. Composite keys are concatenated with "|".
    """
    star = open_star(spark, source)
    sales_df = star.table("fact_sales")
    inventory_df = star.table("fact_inventory")
    duplicates_by_check = {
        **{
            column: find_duplicate_keys(star.current(dimension, column), [column])
            for dimension in DIMENSIONS
            for column in dict.fromkeys((dimension.member, dimension.source_id))
        },
        "sales_key": find_duplicate_ids(sales_df, "sales_key"),
        "ticket_line": find_duplicate_keys(sales_df, ["ticket_id", "ticket_line"]),
        "stock_day": find_duplicate_keys(
            inventory_df, ["date_key", "product_key", "store_key"]
        ),
    }
    findings = (
        duplicates_df.select(
            lit(check_name).alias("check_name"),
            concat_ws("|", *duplicates_df.columns[:-1]).alias("key_value"),
            "row_count",
        )
        for check_name, duplicates_df in duplicates_by_check.items()
    )
    return reduce(DataFrame.union, findings)


def check_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign keys with no matching dimension version or calendar day, with row counts.

    Fact rows with such keys are silently dropped from every report that joins that dimension.
    Each check reads only the relevant key column of the fact table.
    """
    star = open_star(spark, source)
    dimensions_by_key = {
        dimension.key: star.versions(dimension) for dimension in DIMENSIONS
    }
    dimensions_by_key["date_key"] = star.calendar.days(spark)
    findings = (
        find_orphan_keys(star.table(fact.name), dimension_df, [key]).selectExpr(
            f"'{fact.name}' AS fact_table",
            f"'{key}' AS key_column",
            f"bigint({key}) AS key_value",
            "row_count",
        )
        for fact in FACTS
        for key, dimension_df in dimensions_by_key.items()
        if key in fact.columns
    )
    return reduce(DataFrame.union, findings)


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return row counts for the calendar, the four dimensions and the sales fact table."""
    star = open_star(spark, source)
    row_counts = (
        star.table(name).selectExpr(f"'{label}' AS table_name", "count(1) AS row_count")
        for name, label in COUNTED_TABLES.items()
    )
    return reduce(DataFrame.union, row_counts)
