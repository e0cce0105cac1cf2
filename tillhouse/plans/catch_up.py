"""Incremental loads of an export's pending staging rows, run against a copy.

Each load runs in its own warehouse in the shared scratch folder, initialised from the export's
files, and returns the data it wrote there.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillhouse.loads import dimensions, full, sales, summaries
from tillhouse.loads.step import quarantine
from tillhouse.operators.conform import invalid_column_names, conform
from tillhouse.operators.history import Type2Rules
from tillhouse.operators.ranking import assign_keys
from tillhouse.plans import CATCH_UP_AS_OF
from tillhouse.reports import views
from tillhouse.schema import CUSTOMER, DIM_PRODUCT, DIMENSIONS, PRODUCT
from tillhouse.scratch import materialized
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, Warehouse, open_star

_DIMENSION_TABLES = [dimension.table.name for dimension in DIMENSIONS]
_KEY_COLUMNS = ["date_key", *(dimension.key for dimension in DIMENSIONS)]
_VALIDITY_COLUMNS = ["valid_from", "valid_to", "is_current", "version"]

_SALES_LOAD_TABLES = [*_DIMENSION_TABLES, "stg_sales", "fact_sales"]
FULL_LOAD_TABLES = [*_SALES_LOAD_TABLES, "stg_products", "stg_customers", "stg_stores"]


def run_full_etl(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Merge the feeds into their dimensions, load the sales, and return each step's counts."""
    return full.run_full_etl(Warehouse.over(spark, folder, FULL_LOAD_TABLES), as_of)


def serve_live_views(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Register the two business views once and return monthly totals before and after the load.

    New sales lines count toward their own month. Lines that reference dimension versions expired
    by the load are excluded afterwards.
    """
    warehouse = Warehouse.over(spark, folder, FULL_LOAD_TABLES)
    views.register_views(spark, warehouse)

    def snapshot_totals(phase: str) -> DataFrame:
        totals_df, _ = materialized(views.compute_view_totals(spark))
        return totals_df.select(lit(phase).alias("phase"), "*")

    before_df = snapshot_totals("before")
    full.run_full_etl(warehouse, as_of)
    return before_df.union(snapshot_totals("after"))


def _merge_feed(
    spark: SparkSession, folder: str, feed: dimensions.FeedConfig, as_of: datetime
) -> DataFrame:
    tables = [feed.dimension.table.name, feed.dimension.staging.name]
    return dimensions.load_dimension(
        Warehouse.over(spark, folder, tables), feed, as_of
    ).rows


def load_products(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Merge the product feed and return all versions, marked as kept, closed or inserted."""
    return _merge_feed(spark, folder, dimensions.PRODUCT_FEED, as_of).select(
        "outcome",
        "origin_id",
        "product_key",
        "product_id",
        "sku",
        "name",
        "description",
        "category",
        "subcategory",
        "brand",
        "cost_price",
        "sale_price",
        "margin_pct",
        "supplier",
        "status",
        *_VALIDITY_COLUMNS,
    )


def load_customers(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Merge the customer feed and return all versions, marked as kept, closed or inserted."""
    return _merge_feed(spark, folder, dimensions.CUSTOMER_FEED, as_of).select(
        "outcome",
        "origin_id",
        "customer_key",
        "customer_id",
        "document_number",
        "document_type",
        "full_name",
        "email",
        "phone",
        "birth_date",
        "gender",
        "segment",
        "city",
        "registered_on",
        *_VALIDITY_COLUMNS,
    )


def load_stores(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Merge the store feed and return all versions, marked as kept, closed or inserted."""
    return _merge_feed(spark, folder, dimensions.STORE_FEED, as_of).select(
        "outcome",
        "origin_id",
        "store_key",
        "store_id",
        "store_code",
        "store_name",
        "store_type",
        "city",
        "province",
        "region",
        "country",
        "status",
        *_VALIDITY_COLUMNS,
    )


def scd2_merge_null_safe(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Return the customer versions closed or inserted by a null-safe SCD Type 2 merge.

    This merge also tracks phone and city, detects changes to and from null, and increments
    version numbers.
    """
    tracked_columns = ("full_name", "email", "phone", "city", "segment")
    null_safe_rules = Type2Rules(
        CUSTOMER.key, CUSTOMER.member, tracked_columns, null_safe=True
    )
    return (
        _merge_feed(
            spark,
            folder,
            replace(dimensions.CUSTOMER_FEED, merge=null_safe_rules),
            as_of,
        )
        .filter("outcome != 'kept'")
        .select(
            "outcome", "origin_id", "customer_id", *tracked_columns, *_VALIDITY_COLUMNS
        )
    )


def scd1_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending prices as SCD Type 1 corrections to every version of their SKU."""
    warehouse = Warehouse.over(spark, folder, ["dim_product", "stg_products"])
    corrections_df = warehouse.star().pending("stg_products")
    result = dimensions.load_dimension_scd1(
        warehouse, PRODUCT, corrections_df, ["sale_price"], dimensions.SOURCE_TIME_ORDER
    )
    columns = [
        "product_key",
        "sku",
        "sale_price",
        "margin_pct",
        *_VALIDITY_COLUMNS,
        "overwritten",
    ]
    return result.rows.select(columns)


def scd3_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Update current customers' segments in place, retaining the previous value (SCD Type 3)."""
    warehouse = Warehouse.over(spark, folder, ["dim_customer", "stg_customers"])
    changes_df = warehouse.star().pending("stg_customers")
    columns = ["customer_key", "customer_id", "segment", "previous_segment", "shifted"]
    return dimensions.load_dimension_scd3(
        warehouse, CUSTOMER, changes_df, "segment"
    ).rows.select(columns)


def conform_products(
    spark: SparkSession, source: Source, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Validate every staged product against the dimension schema and list its invalid columns."""
    staged_df = open_star(spark, source).table("stg_products")
    accepted_df, rejected_df = conform(
        staged_df.withColumn("valid_from", expr("date(updated_at)")),
        DIM_PRODUCT.without(DIM_PRODUCT.key),
        as_of,
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "staging_id",
        expr("reasons IS NULL AS accepted"),
        invalid_column_names().alias("bad_columns"),
        "sku",
        "status",
        "weight",
        "valid_from",
        "is_current",
        "version",
        "created_at",
    )


def validate_sales(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Quarantine invalid pending sales lines and return them with all rejection reasons."""
    warehouse = Warehouse.over(spark, folder, ["stg_sales"])
    rejected_df = sales.validate_sales_lines(
        warehouse.star().pending("stg_sales")
    ).rejected
    with warehouse.transaction() as transaction:
        result = quarantine(
            transaction, "stg_sales", rejected_df, sales.make_sales_batch_id(as_of)
        )
    return result.rows.select(
        "staging_id",
        "reasons",
        "sold_at",
        "ticket_id",
        "store_id",
        "quantity",
        "unit_price",
        "total",
        "batch_id",
    )


def _get_valid_pending_sales(star: Star) -> DataFrame:
    return sales.filter_valid_sales(star.pending("stg_sales"))


def resolve_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the date key and current dimension keys for each valid pending sales line."""
    star = open_star(spark, source)
    return sales.with_dimension_keys(_get_valid_pending_sales(star), star).select(
        "staging_id", *_KEY_COLUMNS
    )


def resolve_keys_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Look up dimension keys as of the sale date for each staged line with a sale timestamp."""
    star = open_star(spark, source)
    lines_df = star.table("stg_sales").filter("sold_at IS NOT NULL")
    keyed_df = sales.with_dimension_keys(
        lines_df, star, sales.SalesPolicy(by_sale_date=True)
    )
    return keyed_df.select("staging_id", *_KEY_COLUMNS)


def derive_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost, margin and margin percentage for each valid pending sales line."""
    return sales.with_cost_and_margin(
        _get_valid_pending_sales(open_star(spark, source))
    ).select(
        "staging_id",
        "quantity",
        "unit_price",
        "total",
        "total_cost",
        "margin",
        "margin_pct",
    )


def assign_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive keys to all pending lines in sale order, after the highest sales key."""
    star = open_star(spark, source)
    max_key = star.table("fact_sales").agg(F.max("sales_key")).first()[0] or 0
    order_by = ["sold_at", "staging_id"]
    lines_df = star.pending("stg_sales").select(order_by)
    return assign_keys(lines_df, "sales_key", order_by, start=max_key + 1).drop(
        "sold_at"
    )


def load_sales(
    spark: SparkSession,
    folder: str,
    as_of: datetime = CATCH_UP_AS_OF,
    policy: sales.SalesPolicy = sales.SalesPolicy(),
) -> DataFrame:
    """Load pending sales lines against the existing dimensions and return the new fact rows."""
    warehouse = Warehouse.over(spark, folder, _SALES_LOAD_TABLES)
    return sales.load_sales(warehouse, as_of, policy=policy).rows.select(
        "staging_id",
        "sales_key",
        *_KEY_COLUMNS,
        "ticket_id",
        "ticket_line",
        "quantity",
        "unit_price",
        "discount",
        "tax",
        "total",
        "total_cost",
        "margin",
        "margin_pct",
        "batch_id",
        "source_system",
    )


def load_sales_by_sale_date(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Run `load_sales` with the dimension versions valid on each sale date, not current ones."""
    return load_sales(spark, folder, as_of, sales.SalesPolicy(by_sale_date=True))


def merge_monthly_summary(
    spark: SparkSession, folder: str, as_of: datetime = CATCH_UP_AS_OF
) -> DataFrame:
    """Aggregate loaded sales by store and month, then upsert pending sales into the summary.

    `outcome` indicates whether the merge kept, updated or inserted each row.
    """
    warehouse = Warehouse.over(spark, folder, ["fact_sales", "stg_sales", "dim_store"])
    batch_id = sales.make_sales_batch_id(as_of)
    summaries.refresh_monthly_summary(warehouse)
    sales.merge_pending_into_summary(warehouse, batch_id)
    outcome = (
        when(col("created_by") == batch_id, "inserted")
        .when(col("changed_by") == batch_id, "updated")
        .otherwise("kept")
    )
    merged_df = warehouse.table(summaries.MONTHLY_SUMMARY)
    return merged_df.withColumn("outcome", outcome).drop("created_by", "changed_by")
