"""Warehouse table definitions: columns, types and constraints.

Schemas are never inferred from files. Every reader takes its schema from here, and
`operators.conform` enforces the constraints that Parquet itself does not: required columns,
string lengths and defaults.

A `*_id` column comes from a source system. A `*_key` column is a surrogate key that identifies
one version of a dimension member. `date_key` is a date encoded as the integer yyyymmdd.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
PRICE = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)

# Sentinel default for audit columns, resolved to the timestamp of the run that inserts the row.
RUN_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `default` fills a missing column but never replaces a null."""

    name: str
    type: DataType
    required: bool = False
    default: object = None
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key.

    `monthly` tables are partitioned by the month of `date_key`. `computed` maps the names of
    derived columns to their SQL expressions; these are evaluated on read and never stored.
    """

    name: str
    fields: tuple[Field, ...]
    monthly: bool = False
    computed: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def sql_types(self) -> dict[str, str]:
        return {column.name: column.type.simpleString() for column in self.fields}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    def without(self, *names: str) -> Table:
        """Return a copy without the given columns, such as those the warehouse populates."""
        remaining_fields = tuple(
            column for column in self.fields if column.name not in names
        )
        return replace(self, fields=remaining_fields)


def text(name: str, max_length: int | None = None, **constraints) -> Field:
    """Define a string column of at most `max_length` code points."""
    return Field(name, StringType(), max_length=max_length, **constraints)


_AUDIT_FIELDS = (
    Field("created_at", TIMESTAMP, default=RUN_TIME),
    Field("updated_at", TIMESTAMP, default=RUN_TIME),
)

# valid_to is inclusive, and null while the version is open.
_SCD2_FIELDS = (
    Field("valid_from", DATE, required=True),
    Field("valid_to", DATE),
    Field("is_current", BOOLEAN, default=True),
    Field("version", INT, default=1),
    *_AUDIT_FIELDS,
)

# Only rows whose `processed` is false are pending. source_row is the source system's row number.
_INGESTION_FIELDS = (
    Field("loaded_at", TIMESTAMP, default=RUN_TIME),
    Field("processed", BOOLEAN, default=False),
    text("batch_id", 50),
    Field("source_row", BIGINT),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("date", DATE, required=True),
        Field("day", INT, required=True),
        Field("month", INT, required=True),
        Field("year", INT, required=True),
        Field("quarter", INT, required=True),
        Field("half", INT, required=True),
        Field("weekday", INT, required=True),
        text("weekday_name", 15, required=True),
        text("month_name", 15, required=True),
        text("quarter_name", 20, required=True),
        Field("is_weekend", BOOLEAN, required=True),
        Field("is_holiday", BOOLEAN, default=False),
        text("holiday_name", 50),
        Field("is_month_end", BOOLEAN, required=True),
        Field("is_year_end", BOOLEAN, required=True),
        Field("iso_week", INT, required=True),
        Field("fiscal_year", INT),
        Field("fiscal_month", INT),
        *_AUDIT_FIELDS,
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", BIGINT, required=True),
        Field("product_id", BIGINT, required=True),
        text("sku", 50, required=True),
        text("name", 200, required=True),
        text("description", 500),
        text("category", 100, required=True),
        text("subcategory", 100),
        text("brand", 100),
        text("model", 50),
        text("size", 20),
        text("color", 50),
        Field("weight", DecimalType(10, 2)),
        text("dimensions", 50),
        Field("cost_price", PRICE),
        Field("sale_price", PRICE),
        Field("margin_pct", PERCENT),
        text("supplier", 200),
        text("status", 20, default="Activo"),
        *_SCD2_FIELDS,
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", BIGINT, required=True),
        Field("customer_id", BIGINT, required=True),
        text("document_number", 20),
        text("document_type", 20),
        text("full_name", 200, required=True),
        text("first_name", 50),
        text("middle_name", 50),
        text("first_surname", 50),
        text("second_surname", 50),
        text("email", 255),
        text("phone", 20),
        Field("birth_date", DATE),
        Field("age", INT),
        text("gender", 1),
        text("marital_status", 20),
        text("education", 50),
        text("occupation", 100),
        text("segment", 50),
        text("city", 100),
        Field("registered_on", DATE),
        *_SCD2_FIELDS,
    ),
)

DIM_STORE = Table(
    "dim_store",
    (
        Field("store_key", BIGINT, required=True),
        Field("store_id", BIGINT, required=True),
        text("store_code", 20, required=True),
        text("store_name", 200, required=True),
        text("store_type", 50),
        text("format", 50),
        text("address", 300),
        text("city", 100, required=True),
        text("province", 100, required=True),
        text("region", 100, required=True),
        text("postal_code", 20),
        text("country", 50, default="Ecuador"),
        Field("latitude", DecimalType(10, 8)),
        Field("longitude", DecimalType(11, 8)),
        text("phone", 20),
        text("email", 255),
        text("manager", 200),
        Field("sales_area", DecimalType(10, 2)),
        Field("headcount", INT),
        Field("opened_on", DATE),
        Field("closed_on", DATE),
        text("status", 20, default="Activa"),
        *_SCD2_FIELDS,
    ),
)

DIM_EMPLOYEE = Table(
    "dim_employee",
    (
        Field("employee_key", BIGINT, required=True),
        Field("employee_id", BIGINT, required=True),
        text("employee_number", 20, required=True),
        text("full_name", 200, required=True),
        text("job_title", 100),
        text("department", 100),
        Field("store_id", BIGINT),
        Field("supervisor_id", BIGINT),
        Field("hired_on", DATE),
        Field("left_on", DATE),
        text("status", 20, default="Activo"),
        *_SCD2_FIELDS,
    ),
)

# One row per ticket line. staging_id references the originating staging row, if any.
FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_key", BIGINT, required=True),
        Field("date_key", INT, required=True),
        Field("product_key", BIGINT, required=True),
        Field("customer_key", BIGINT),
        Field("store_key", BIGINT, required=True),
        Field("employee_key", BIGINT),
        text("ticket_id", 50),
        Field("ticket_line", INT),
        Field("quantity", QUANTITY, required=True),
        Field("unit_price", MONEY, required=True),
        Field("discount", MONEY, default=0),
        Field("tax", MONEY, default=0),
        Field("total", MONEY, required=True),
        Field("total_cost", MONEY),
        Field("margin", MONEY),
        Field("processed_at", TIMESTAMP, default=RUN_TIME),
        text("batch_id", 50),
        text("source_system", 50, default="POS"),
        Field("staging_id", BIGINT),
    ),
    monthly=True,
    computed={"margin_pct": "if(total > 0, double(margin) * 100 / double(total), 0D)"},
)

# One row per stock count of a product in a store on a day. Stock is not additive across days.
FACT_INVENTORY = Table(
    "fact_inventory",
    (
        Field("inventory_key", BIGINT, required=True),
        Field("date_key", INT, required=True),
        Field("product_key", BIGINT, required=True),
        Field("store_key", BIGINT, required=True),
        Field("opening_stock", INT, required=True),
        Field("receipts", INT, default=0),
        Field("issues", INT, default=0),
        Field("units_sold", INT, default=0),
        Field("returns", INT, default=0),
        Field("adjustments", INT, default=0),
        Field("shrinkage", INT, default=0),
        Field("closing_stock", INT, required=True),
        Field("safety_stock", INT),
        Field("max_stock", INT),
        Field("min_stock", INT),
        Field("inventory_value", MONEY),
        Field("processed_at", TIMESTAMP, default=RUN_TIME),
        text("batch_id", 50),
    ),
    monthly=True,
)

# One row per budget line for a store and month. A null product or category means all of them.
FACT_BUDGET = Table(
    "fact_budget",
    (
        Field("budget_key", BIGINT, required=True),
        Field("date_key", INT, required=True),
        Field("product_key", BIGINT),
        Field("category_key", BIGINT),
        Field("store_key", BIGINT, required=True),
        Field("budget_sales", MONEY, required=True),
        Field("budget_quantity", QUANTITY),
        Field("budget_margin", MONEY),
        Field("operating_expenses", MONEY),
        *_AUDIT_FIELDS,
        text("owner", 100),
    ),
    monthly=True,
)

STG_SALES = Table(
    "stg_sales",
    (
        Field("staging_id", BIGINT, required=True),
        Field("sold_at", TIMESTAMP),
        text("sold_time"),
        text("ticket_id", 50),
        Field("ticket_line", INT),
        Field("product_id", BIGINT),
        text("sku", 50),
        Field("quantity", QUANTITY),
        Field("unit_price", MONEY),
        Field("discount", MONEY),
        Field("tax", MONEY),
        Field("total", MONEY),
        Field("customer_id", BIGINT),
        Field("store_id", BIGINT),
        Field("employee_id", BIGINT),
        Field("cashier_id", BIGINT),
        text("source_system", 50),
        text("errors"),
        *_INGESTION_FIELDS,
    ),
)

STG_PRODUCTS = Table(
    "stg_products",
    (
        Field("staging_id", BIGINT, required=True),
        Field("product_id", BIGINT),
        text("sku", 50),
        text("name", 200),
        text("description", 500),
        text("category", 100),
        text("subcategory", 100),
        text("brand", 100),
        text("model", 50),
        text("size", 20),
        text("color", 50),
        Field("cost_price", PRICE),
        Field("sale_price", PRICE),
        text("supplier", 200),
        text("status", 20),
        Field("updated_at", TIMESTAMP),
        *_INGESTION_FIELDS,
    ),
)

STG_CUSTOMERS = Table(
    "stg_customers",
    (
        Field("staging_id", BIGINT, required=True),
        Field("customer_id", BIGINT),
        text("document_number", 20),
        text("document_type", 20),
        text("full_name", 200),
        text("email", 255),
        text("phone", 20),
        Field("birth_date", DATE),
        text("gender", 1),
        text("address", 300),
        text("city", 100),
        text("province", 100),
        Field("registered_on", DATE),
        text("segment", 50),
        *_INGESTION_FIELDS,
    ),
)

STG_STORES = Table(
    "stg_stores",
    (
        Field("staging_id", BIGINT, required=True),
        Field("store_id", BIGINT),
        text("store_code", 20),
        text("store_name", 200),
        text("store_type", 50),
        text("address", 300),
        text("city", 100),
        text("province", 100),
        text("region", 100),
        text("postal_code", 20),
        text("phone", 20),
        text("manager", 200),
        Field("opened_on", DATE),
        text("status", 20),
        *_INGESTION_FIELDS,
    ),
)

STG_EMPLOYEES = Table(
    "stg_employees",
    (
        Field("staging_id", BIGINT, required=True),
        Field("employee_id", BIGINT),
        text("employee_number", 20),
        text("full_name", 200),
        text("job_title", 100),
        text("department", 100),
        Field("store_id", BIGINT),
        Field("supervisor_id", BIGINT),
        Field("hired_on", DATE),
        Field("left_on", DATE),
        text("status", 20),
        *_INGESTION_FIELDS,
    ),
)

# Schema of employee records that are merged directly, bypassing the staging table.
STAFF_RECORDS = Table(
    "staff_records",
    (
        Field("staging_id", BIGINT, required=True),
        *(column for column in DIM_EMPLOYEE.fields[1:] if column not in _SCD2_FIELDS),
    ),
)

_RUN_COUNT_FIELDS = (
    Field("rows_processed", BIGINT),
    Field("rows_inserted", BIGINT),
    Field("rows_updated", BIGINT),
)
_RUN_ORIGIN_FIELDS = (
    text("batch_id", 50),
    text("user_name", 100),
    text("host_name", 100),
)

ETL_RUN_LOG = Table(
    "etl_run_log",
    (
        Field("log_id", BIGINT, required=True),
        text("process_name", 100, required=True),
        text("status", 20, required=True),
        text("error_message"),
        Field("started_at", TIMESTAMP, required=True),
        Field("ended_at", TIMESTAMP),
        Field("duration_seconds", BIGINT),
        *_RUN_COUNT_FIELDS,
        *_RUN_ORIGIN_FIELDS,
    ),
)

# The start and end events from which the run log is built.
ETL_LOG_EVENTS = Table(
    "etl_log_events",
    (
        Field("event_id", BIGINT, required=True),
        Field("log_id", BIGINT),
        text("process_name", 100),
        text("status", 20, required=True),
        text("error_message"),
        Field("logged_at", TIMESTAMP, required=True),
        *_RUN_COUNT_FIELDS,
        *_RUN_ORIGIN_FIELDS,
    ),
)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension and the columns that identify its members.

    `member` is the business key, which all versions of a member share and feeds are matched on.
    `source_id` is the ID column on POS sales lines. `mandatory` dimensions are required on every
    sale.
    """

    name: str
    table: Table
    member: str
    source_id: str
    staging: Table
    mandatory: bool

    @property
    def key(self) -> str:
        return self.table.key


PRODUCT = Dimension(
    "product", DIM_PRODUCT, "sku", "product_id", STG_PRODUCTS, mandatory=True
)
CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    "customer_id",
    "customer_id",
    STG_CUSTOMERS,
    mandatory=False,
)
STORE = Dimension(
    "store", DIM_STORE, "store_code", "store_id", STG_STORES, mandatory=True
)
EMPLOYEE = Dimension(
    "employee",
    DIM_EMPLOYEE,
    "employee_id",
    "employee_id",
    STG_EMPLOYEES,
    mandatory=False,
)

DIMENSIONS = (PRODUCT, CUSTOMER, STORE, EMPLOYEE)
FACTS = (FACT_SALES, FACT_INVENTORY, FACT_BUDGET)
FEEDS = {
    "sales": STG_SALES,
    "products": STG_PRODUCTS,
    "customers": STG_CUSTOMERS,
    "stores": STG_STORES,
    "employees": STG_EMPLOYEES,
}

# Tables that are created on first ingestion. Until then they read as empty.
OPTIONAL_TABLES = {STG_EMPLOYEES.name: STG_EMPLOYEES}

# The thirteen tables present in every warehouse, keyed by name.
TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        *(dimension.table for dimension in DIMENSIONS),
        *FACTS,
        *(feed for feed in FEEDS.values() if feed.name not in OPTIONAL_TABLES),
        ETL_RUN_LOG,
    )
}
