"""Test helpers for building small tables, comparing results and injecting failures."""

from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from threading import Event, Thread
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from tillhouse import Warehouse
from tillhouse.schema import DIM_DATE, ETL_LOG_EVENTS, ETL_RUN_LOG, TABLES, Field
from tillhouse.session import changed_settings

NOW = datetime(2025, 12, 1)

EXPORTED_TABLES = [
    *(table for table in TABLES.values() if table not in (DIM_DATE, ETL_RUN_LOG)),
    ETL_LOG_EVENTS,
]

_VERSION_DEFAULTS = {"valid_from": "2024-01-01", "is_current": True, "version": 1}
_PRODUCT_DEFAULTS = {"product_id": 1, "sku": "A", "name": "Apple", "category": "Fruit"}
_CUSTOMER_DEFAULTS = {"customer_id": 1, "full_name": "Customer"}
_STORE_DEFAULTS = {"store_id": 1, "store_code": "S", "store_name": "Shop"}
_LOCATION_DEFAULTS = {"city": "Town", "province": "Shire", "region": "North"}
_FACT_KEY_DEFAULTS = {"date_key": 20240110, "product_key": 1, "store_key": 1}
_SALES_LINE_DEFAULTS = {
    "ticket_id": "T",
    "ticket_line": 1,
    "quantity": 1,
    "unit_price": 10,
    "total": 10,
}

# Default column values per table, used unless a test overrides them.
_TABLE_DEFAULTS = {
    "dim_product": _PRODUCT_DEFAULTS | _VERSION_DEFAULTS,
    "dim_customer": _CUSTOMER_DEFAULTS | _VERSION_DEFAULTS,
    "dim_store": _STORE_DEFAULTS | _LOCATION_DEFAULTS | _VERSION_DEFAULTS,
    "dim_employee": {"employee_id": 1, "employee_number": "E", "full_name": "Seller"}
    | _VERSION_DEFAULTS,
    "fact_sales": _FACT_KEY_DEFAULTS | _SALES_LINE_DEFAULTS,
    "fact_inventory": _FACT_KEY_DEFAULTS | {"opening_stock": 0, "closing_stock": 0},
    "fact_budget": {"date_key": 20240101, "store_key": 1, "budget_sales": 1000},
    "stg_sales": _SALES_LINE_DEFAULTS
    | {"sold_at": "2024-01-10", "store_id": 1, "processed": False},
    "stg_products": _PRODUCT_DEFAULTS
    | {"updated_at": "2024-03-10", "processed": False},
    "stg_customers": _CUSTOMER_DEFAULTS | {"processed": False},
    "stg_stores": _STORE_DEFAULTS | _LOCATION_DEFAULTS | {"processed": False},
    "etl_log_events": {"log_id": 1},
}

_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def _coerce_value(value, column: Field):
    parse = _PARSERS.get(type(column.type))
    return parse(str(value)) if parse and value is not None else value


class TableFactory:
    """Build DataFrames from dicts that specify only the columns relevant to a test.

    The primary key auto-increments from 1. Decimals, dates and timestamps may be given as strings.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __call__(self, name: str, *given: dict) -> DataFrame:
        table = TABLES.get(name, ETL_LOG_EVENTS)
        records = []
        for row_number, row in enumerate(given, start=1):
            assert set(row) <= set(table.columns)
            row = {table.key: row_number} | _TABLE_DEFAULTS[name] | row
            records.append(
                {c.name: _coerce_value(row.get(c.name), c) for c in table.fields}
            )
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        return self._spark.createDataFrame(arrow_table, table.schema)

    def star(self, **tables: list[dict]) -> dict[str, DataFrame]:
        return {name: self(name, *rows) for name, rows in tables.items()}

    def store(self, warehouse: Warehouse, **tables: list[dict]) -> None:
        with warehouse.transaction() as transaction:
            for name, df in self.star(**tables).items():
                transaction.append(name, df)

    def plain(self, **columns: list) -> DataFrame:
        return self._spark.createDataFrame(pa.table(columns))


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) in row order as tuples, or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    return [row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return the result of `values` as a Counter for order-insensitive comparison."""
    return Counter(values(df, *columns))


_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_duckdb_sql(
    query: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its schema and rows."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    result = connection.sql(query)
    types = [
        _SPARK_TYPES.get(name, name)
        for name in (str(dtype).lower() for dtype in result.types)
    ]
    return list(zip(result.columns, types)), result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    with changed_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each completed stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        status_store.lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    return [stage for stage in stages if stage.status().toString() == "COMPLETE"]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when it loses an executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def failing_executors(spark: SparkSession, every_seconds: float = 0.5):
    """Periodically simulate executor loss in a background thread while the context is active."""
    stop_event = Event()

    def inject_failures() -> None:
        while not stop_event.wait(every_seconds):
            simulate_executor_loss(spark)

    failure_thread = Thread(target=inject_failures)
    failure_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        failure_thread.join()


class CommitFailure(RuntimeError):
    pass


class FailingWarehouse(Warehouse):
    """Warehouse that fails any commit that modifies `table`, after the data files are written."""

    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table

    def commit(self, transaction) -> None:
        before = transaction.base["tables"]
        after = transaction.manifest()["tables"]
        if before.get(self._table) != after.get(self._table):
            raise CommitFailure(f"cannot commit {self._table}")
        super().commit(transaction)
