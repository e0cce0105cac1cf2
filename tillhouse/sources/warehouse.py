"""Persistent warehouse storage: the thirteen declared tables, the calendar and the ETL run log."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from os import PathLike
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.calendar import Calendar
from tillhouse.schema import ETL_RUN_LOG, FEEDS, OPTIONAL_TABLES, TABLES
from tillhouse.scratch import new_folder
from tillhouse.sources.journal import RunEventLog, aggregate_run_events
from tillhouse.sources.star import (
    Star,
    create_empty_table,
    table_path,
    add_computed_columns,
)
from tillhouse.sources.tables import Snapshot, TableSet, Transaction

ViewBuilder = Callable[[Star], DataFrame]

# Views to refresh on commit, per session: view name -> (warehouse root, view builder).
_live_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, ViewBuilder]]] = (
    WeakKeyDictionary()
)


class Warehouse(TableSet):
    """The warehouse stored under `root`. Loads write to it and `star()` reads a snapshot of it."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.journal = RunEventLog(spark, f"{self.root}/etl_log_events")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Create any missing tables under `root`, leaving existing data unchanged."""
        warehouse = cls(spark, root)
        with warehouse.transaction() as transaction:
            _declare_tables(transaction)
        return warehouse

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Iterable[str],
        root: str | None = None,
    ) -> Warehouse:
        """Create a warehouse as a shallow clone of `tables` in `folder`, without copying data.

        The source files are attached once and never modified. All writes go to `root`, which
        defaults to a new directory in the cluster's shared scratch space.
        """
        warehouse = cls(spark, root or new_folder(spark, "warehouse"))
        with warehouse.transaction() as transaction:
            _declare_tables(transaction)
            for name in tables:
                transaction.attach(name, table_path(folder, name))
        return warehouse

    def star(self, snapshot: Snapshot | None = None) -> Star:
        """Return the star schema at `snapshot` (default: latest), isolated from later commits."""
        snapshot = snapshot or self.snapshot()
        return Star(partial(self._read, snapshot), _load_calendar(snapshot))

    def table(self, name: str) -> DataFrame:
        return self._read(self.snapshot(), name)

    def register_tables(self) -> None:
        """Register every table as a temporary view of the same name. See `register_view`."""
        for name in self.snapshot().entries.keys() | OPTIONAL_TABLES.keys():
            register_view(self.spark, self, name, partial(Star.table, name=name))

    def commit(self, transaction: Transaction) -> None:
        super().commit(transaction)
        star = self.star(transaction)
        for name, (root, build_view) in list(_live_views.get(self.spark, {}).items()):
            if root == self.root:
                build_view(star).createOrReplaceTempView(name)

    def _read(self, snapshot: Snapshot, name: str) -> DataFrame:
        table = (TABLES | OPTIONAL_TABLES).get(name)
        if table is None:
            return snapshot.read(name)
        if name in OPTIONAL_TABLES and name not in snapshot.entries:
            return create_empty_table(self.spark, table)
        if table is ETL_RUN_LOG:
            return snapshot.read(name).unionByName(
                aggregate_run_events(self.journal.events())
            )
        if table in FEEDS.values():
            return _read_staging_table(snapshot, name)
        return add_computed_columns(snapshot.read(name), table)


def _declare_tables(transaction: Transaction) -> None:
    for table in TABLES.values():
        transaction.declare(table.name, table.sql_types, monthly=table.monthly)


def _load_calendar(snapshot: Snapshot) -> Calendar:
    config = snapshot.properties.get("calendar")
    if config is None:
        return Calendar()
    return Calendar(**config | {"holidays": tuple(map(tuple, config["holidays"]))})


def _read_staging_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a staging table, marking pending rows from consumed writes as processed.

    The flag is derived at read time because staging files are never rewritten.
    """
    unconsumed_df = snapshot.unconsumed(name)
    if name not in snapshot.consumed:
        return unconsumed_df
    consumed_df = snapshot.read(name, through=snapshot.consumed[name])
    processed_df = consumed_df.withColumn(
        "processed", expr("if(processed IS NULL, NULL, true)")
    )
    return processed_df.unionByName(unconsumed_df)


Source = str | PathLike | Warehouse | Star | Mapping[str, DataFrame]


def open_star(spark: SparkSession, source: Source) -> Star:
    """Return a `Star` for a warehouse, warehouse root, table directory or DataFrame mapping."""
    if warehouse := _resolve_warehouse(spark, source):
        return warehouse.star()
    if isinstance(source, Star):
        return source
    if isinstance(source, Mapping):
        return Star.from_frames(source)
    return Star.from_folder(spark, source)


def register_view(
    spark: SparkSession, source: Source, name: str, build_view: ViewBuilder
) -> DataFrame:
    """Apply `build_view` to `source`, register the result as a temporary view and return it.

    A view over a warehouse is refreshed whenever a load in this session commits to that warehouse.
    """
    view_df = build_view(open_star(spark, source))
    view_df.createOrReplaceTempView(name)
    session_views = _live_views.setdefault(spark, {})
    session_views.pop(name, None)
    if warehouse := _resolve_warehouse(spark, source):
        session_views[name] = warehouse.root, build_view
    return view_df


def _resolve_warehouse(spark: SparkSession, source: Source) -> Warehouse | None:
    if isinstance(source, str | PathLike) and TableSet(spark, source).exists():
        return Warehouse(spark, source)
    return source if isinstance(source, Warehouse) else None
