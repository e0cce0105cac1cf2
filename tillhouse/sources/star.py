"""Read-only access to a snapshot of the star schema, independent of how its tables are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.calendar import Calendar
from tillhouse.schema import (
    DIM_DATE,
    ETL_LOG_EVENTS,
    ETL_RUN_LOG,
    OPTIONAL_TABLES,
    TABLES,
    Dimension,
    Table,
)
from tillhouse.sources.files import JsonDocumentStore
from tillhouse.sources.journal import aggregate_run_events
from tillhouse.sources.tables import to_ddl, create_empty_df


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `folder`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the warehouse tables found in `folder`."""
    file_names = JsonDocumentStore(spark, str(folder)).matching("*.parquet")
    return [name for name in TABLES if f"{name}.parquet" in file_names]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from `folder` using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table.name))


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_empty_df(spark, to_ddl(table.sql_types))


def add_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's computed columns, which are derived at read time."""
    computed = {name: expr(expression) for name, expression in table.computed.items()}
    return df.withColumns(computed) if computed else df


class Star:
    """The star schema tables and calendar used by reports, audits and models."""

    def __init__(
        self, table_reader: Callable[[str], DataFrame], calendar: Calendar = Calendar()
    ):
        self._read = cache(table_reader)
        self.calendar = calendar

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, calendar: Calendar = Calendar()
    ) -> Star:
        """Create a `Star` from tables stored as `<folder>/<table>.parquet`.

        The date dimension is generated from the calendar, and the run log is aggregated from
        `etl_log_events`.
        """

        def read(name: str) -> DataFrame:
            if name == DIM_DATE.name:
                return calendar.days(spark)
            if name == ETL_RUN_LOG.name:
                return aggregate_run_events(read_table(spark, folder, ETL_LOG_EVENTS))
            if table := OPTIONAL_TABLES.get(name):
                exists = JsonDocumentStore(spark, table_path(folder, name)).exists()
                return (
                    read_table(spark, folder, table)
                    if exists
                    else create_empty_table(spark, table)
                )
            return add_computed_columns(
                read_table(spark, folder, TABLES[name]), TABLES[name]
            )

        return cls(read, calendar)

    @classmethod
    def from_frames(
        cls, frames: Mapping[str, DataFrame], calendar: Calendar = Calendar()
    ) -> Star:
        """Create a `Star` from DataFrames keyed by table name. Unused tables can be omitted."""

        def read(name: str) -> DataFrame:
            if frames and name in OPTIONAL_TABLES and name not in frames:
                return create_empty_table(
                    next(iter(frames.values())).sparkSession, OPTIONAL_TABLES[name]
                )
            return frames[name]

        return cls(read, calendar)

    def replacing(self, **overrides: DataFrame) -> Star:
        """Return a copy with some tables overridden, e.g. by filtered or restated sales."""
        return Star(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.calendar,
        )

    def table(self, name: str) -> DataFrame:
        return self._read(name)

    def dated(
        self,
        name: str,
        *attributes: str,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Return the fact rows within the calendar's range, with the given date `attributes`."""
        return self.calendar.restrict(
            self.table(name), *attributes, first=first, last=last
        )

    def versions(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the surrogate key and `columns` for all versions in a dimension."""
        return self.table(dimension.table.name).select(dimension.key, *columns)

    def current(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the surrogate key and `columns` for the current versions in a dimension."""
        return (
            self.table(dimension.table.name)
            .filter("is_current")
            .select(dimension.key, *columns)
        )

    def pending(self, name: str) -> DataFrame:
        """Return the unprocessed rows of a staging table."""
        return self.table(name).filter("processed = false")
