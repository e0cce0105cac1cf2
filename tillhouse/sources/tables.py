"""Transactional, retry-safe Parquet tables for a single writer at a time.

Data files are immutable. Each write gets the table's next sequence number and new directories:

    <root>/<table>/from-<first write>/[year_month=<yyyymm>/ or slice=<n>/]write=<number>/
    <root>/_manifests/<version>.json

A write is committed once a manifest records its number as the table's last write. As a result, a
load updates all its tables atomically, a failed load leaves only orphan directories that readers
ignore, and the manifest does not grow with the number of writes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from functools import reduce
from threading import RLock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    spark_partition_id,
)

from tillhouse.functions.dates import YEAR_MONTH, as_datetime
from tillhouse.scratch import observe_metrics
from tillhouse.session import changed_settings
from tillhouse.sources.files import JsonDocumentStore

# Appends are skewed toward one month, so salt each month across this many tasks. Full overwrites
# span enough months to parallelize without salting.
_WRITE_TASKS_PER_MONTH = 16

# Every slice needs a directory and a file regardless of size, so parallelize small writes too.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# By default, Spark's file listing launches one task per directory, up to 10,000 tasks.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# One lock per root serializes transactions within an application.
_write_locks: dict[str, RLock] = defaultdict(RLock)


class ConcurrentWriteError(RuntimeError):
    """Another application committed first. This job committed nothing and is safe to retry."""


@dataclass
class TableEntry:
    """Table metadata stored in the manifest.

    `columns` maps column names to SQL types. The table consists of the writes from `first_write`
    to `last_write`, excluding `abandoned` writes from failed jobs, plus the `attached` external
    paths, which also have write numbers. `last_key` is the highest surrogate key, if known.

    `slice_by` is a SQL expression that returns a non-null bigint partition key for each row.
    Tables that set it do not support appends. Their partitions (slices) are overwritten in full,
    and `slices` maps each one to its latest write number.
    """

    columns: dict[str, str]
    monthly: bool = False
    slice_by: str | None = None
    first_write: int = 0
    last_write: int = 0
    abandoned: list[int] = field(default_factory=list)
    attached: dict[str, int] = field(default_factory=dict)
    slices: dict[str, int] = field(default_factory=dict)
    last_key: int | None = None

    @property
    def filled(self) -> bool:
        return bool(self.first_write or self.attached)


@dataclass(frozen=True)
class WriteResult:
    """The rows of a single write, read back from storage, and the metrics observed during it."""

    rows: DataFrame
    metrics: dict[str, Any]

    @property
    def count(self) -> int:
        return self.metrics["rows"]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL string for `spark.read.schema`."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def rebalance_by_month(rows: DataFrame, num_salts: int = 1) -> DataFrame:
    """Repartition by month and salt so late-arriving rows do not produce a small file per task.

    The rebalance hint splits any partition that is still too large, such as the current month.
    """
    salt = spark_partition_id() % num_salts
    salted_df = rows.withColumns({"year_month": expr(YEAR_MONTH), "_lane": salt})
    return salted_df.hint("rebalance", "year_month", "_lane").drop("_lane")


class Snapshot:
    """A view of the tables under a root at a single manifest version.

    `applied` maps each idempotency key to its latest claimed sequence number. `consumed` maps each
    table to its high-water mark, the last write number consumed by a load.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self.applied: dict[str, int] = manifest.get("applied", {})
        self.consumed: dict[str, int] = manifest.get("consumed", {})
        self.entries = {
            name: TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def entry(self, name: str) -> TableEntry:
        if name not in self.entries:
            raise KeyError(
                f"no table {name!r} in {self.root}; there are {sorted(self.entries)}"
            )
        return self.entries[name]

    def read(self, name: str, after: int = 0, through: int | None = None) -> DataFrame:
        """Read a table, optionally limited to a range of write numbers.

        Filtering a monthly table on `year_month` enables partition pruning.
        """
        entry = self.entry(name)
        if entry.slice_by:
            return self.read_slices(name, entry.slices)
        return self.read_numbered(name, after, through).drop("write")

    def read_numbered(
        self, name: str, after: int = 0, through: int | None = None
    ) -> DataFrame:
        """Read an unsliced table with a `write` column holding each row's write number."""
        entry = self.entry(name)
        through = entry.last_write if through is None else through
        reader = self.spark.read.schema(to_ddl(entry.columns))
        dfs = [
            reader.parquet(path).withColumn("write", lit(write_number))
            for path, write_number in entry.attached.items()
            if after < write_number <= through
        ]
        if entry.monthly:
            dfs = [df.withColumn("year_month", expr(YEAR_MONTH)) for df in dfs]
        if entry.first_write or not dfs:
            write_col = col("write")
            is_visible = write_col.between(after + 1, through) & ~write_col.isin(
                entry.abandoned
            )
            stored_df = self._scan(
                name, entry.columns, self._paths_after(name, after), numbered=True
            )
            dfs.append(stored_df.filter(is_visible))
        return reduce(DataFrame.unionByName, dfs)

    def read_slices(self, name: str, slices: Iterable[int | str]) -> DataFrame:
        """Read the given slices of a table without listing or scanning other directories."""
        entry = self.entry(name)
        existing_keys = (key for key in map(str, slices) if key in entry.slices)
        paths = [f"slice={key}/write={entry.slices[key]}" for key in existing_keys]
        return self._scan(name, entry.columns, paths)

    def has_unconsumed(self, name: str) -> bool:
        return self.consumed.get(name, 0) != self.entry(name).last_write

    def unconsumed(self, name: str) -> DataFrame:
        """Return the rows no load has consumed yet, without scanning earlier writes."""
        return self.read(name, after=self.consumed.get(name, 0))

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}/from-{self.entry(name).first_write}"

    def _paths_after(self, name: str, after: int) -> list[str]:
        entry = self.entry(name)
        if not entry.first_write:
            return []
        if after < entry.first_write or entry.monthly:
            return [""]
        write_dirs = JsonDocumentStore(self.spark, self._folder(name)).matching(
            "write=*"
        )
        return [path for path in write_dirs if int(path.removeprefix("write=")) > after]

    def _scan(
        self,
        name: str,
        columns: Mapping[str, str],
        paths: Sequence[str],
        numbered: bool = False,
    ) -> DataFrame:
        entry = self.entry(name)
        base_path = self._folder(name)
        output_cols = (
            {**columns, "year_month": "int"} if entry.monthly else dict(columns)
        )
        if numbered:
            output_cols["write"] = "int"
        if not paths:
            return create_empty_df(self.spark, to_ddl(output_cols))
        partition_cols = (
            {"slice": "bigint", "write": "int"} if entry.slice_by else {"write": "int"}
        )
        reader = self.spark.read.schema(to_ddl(output_cols | partition_cols)).option(
            "basePath", base_path
        )
        num_tasks = self.spark.conf.get("spark.sql.shuffle.partitions")
        with changed_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: num_tasks} if entry.slice_by else {}
        ):
            stored_df = reader.parquet(*(f"{base_path}/{path}" for path in paths))
        return stored_df.drop(*(partition_cols.keys() - output_cols.keys()))


class Transaction(Snapshot):
    """A mutable snapshot. It reads its own writes, which other readers see only after commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest: dict[str, Any],
        log_id: int | None = None,
    ):
        super().__init__(spark, root, manifest)
        self.log_id = log_id
        self.run_time: datetime | None = None
        self.base = deepcopy(self.manifest())

    def declare(
        self,
        name: str,
        columns: Mapping[str, str],
        monthly: bool = False,
        slice_by: str | None = None,
    ) -> None:
        """Create an empty table if it does not already exist."""
        if name not in self.entries:
            self.entries[name] = TableEntry(dict(columns), monthly, slice_by)

    def add_column(self, name: str, column: str, sql_type: str) -> None:
        """Add a column to the table's schema. Existing rows read as null in the new column."""
        self.entry(name).columns.setdefault(column, sql_type)

    def set_property(self, name: str, value: Any) -> None:
        self.properties[name] = value

    def claim(self, name: str, sequence: int = 0) -> bool:
        """Claim idempotency key `name`; return False if already claimed at `sequence` or later.

        Work guarded by a claim is applied exactly once, regardless of retries.
        """
        if self.applied.get(name, -1) >= sequence:
            return False
        self.applied[name] = sequence
        return True

    def attach(self, name: str, path: str) -> None:
        """Add external Parquet files to a table without copying or modifying them. Idempotent."""
        entry = self.entry(name)
        if self.claim(f"attach/{path}"):
            entry.attached[path], entry.last_key = self._next_number(name), None

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows to a table without rewriting existing files."""
        self.declare(name, dict(rows.dtypes))
        if self.entry(name).slice_by:
            raise ValueError(f"the slices of {name!r} can only be replaced")
        return self._write(name, rows, metrics, _WRITE_TASKS_PER_MONTH)

    def replace(
        self, name: str, rows: DataFrame, *, gathered: bool = False, **metrics: Column
    ) -> WriteResult:
        """Overwrite a table with `rows`, which may be derived from the table itself.

        Set `gathered` to skip the shuffle when `rows` is already partitioned by month.
        """
        self.declare(name, dict(rows.dtypes))
        self.clear(name)
        return self._write(name, rows, metrics, gathered=gathered)

    def clear(self, name: str) -> None:
        """Truncate a table. Its data files are retained for readers of earlier snapshots."""
        entry = self.entry(name)
        entry.first_write, entry.last_key = 0, None
        entry.abandoned, entry.attached, entry.slices = [], {}, {}
        self.consumed.pop(name, None)

    def replace_slices(
        self, name: str, rows: DataFrame, also: Iterable[int] = ()
    ) -> WriteResult:
        """Overwrite the slices present in `rows` and clear any other slices listed in `also`."""
        for key in also:
            self.entry(name).slices.pop(str(key), None)
        return self._write(name, rows, {})

    def consume(
        self, name: str, as_of: date | datetime | None = None
    ) -> DataFrame | None:
        """Return a table's unconsumed rows and advance its high-water mark.

        Returns None if there are no new writes. The consumption time is recorded as `as_of`,
        which defaults to the commit time.
        """
        if not self.has_unconsumed(name):
            return None
        if as_of:
            self.run_time = as_datetime(as_of).replace(tzinfo=None)
        unconsumed_df = self.unconsumed(name)
        self.consumed[name] = self.entry(name).last_write
        return unconsumed_df

    def manifest(self) -> dict[str, Any]:
        return {
            "properties": self.properties,
            "applied": self.applied,
            "consumed": self.consumed,
            "tables": {name: asdict(entry) for name, entry in self.entries.items()},
        }

    def _attempts(self, name: str) -> JsonDocumentStore:
        return JsonDocumentStore(self.spark, f"{self.root}/{name}/_attempts")

    def _next_number(self, name: str) -> int:
        """Allocate the next write number, skipping any where a failed job may have left files."""
        entry = self.entry(name)
        entry.last_write += 1
        while self._attempts(name).has(str(entry.last_write)):
            entry.abandoned.append(entry.last_write)
            entry.last_write += 1
        return entry.last_write

    def _write(
        self,
        name: str,
        rows: DataFrame,
        metrics: dict[str, Column],
        num_salts: int = 1,
        gathered: bool = False,
    ) -> WriteResult:
        """Write `rows`. Columns outside the table schema are stored but only show in the result."""
        entry = self.entry(name)
        columns = dict(rows.dtypes)
        for column, sql_type in entry.columns.items():
            if columns.get(column, sql_type) != sql_type:
                raise TypeError(f"{name}.{column} is {sql_type}, not {columns[column]}")
        write_number = self._next_number(name)
        self._attempts(name).publish(str(write_number), {"log_id": self.log_id})
        entry.first_write = entry.first_write or write_number

        partition_cols, sort_cols = ["write"], []
        if entry.monthly:
            if gathered:
                rows = rows.withColumn("year_month", expr(YEAR_MONTH))
            else:
                rows = rebalance_by_month(rows, num_salts)
            partition_cols = ["year_month", "write"]
            sort_cols = [
                *partition_cols,
                *(key for key in ("date_key", "store_key") if key in columns),
            ]
        elif entry.slice_by:
            rows = rows.withColumn("slice", expr(entry.slice_by)).hint(
                "rebalance", "slice"
            )
            partition_cols = ["slice", "write"]
            metrics = metrics | {"slices": collect_set("slice")}
        rows, observation = observe_metrics(rows, **metrics)
        rows = rows.withColumn("write", lit(write_number))
        writer = (rows.sortWithinPartitions(*sort_cols) if sort_cols else rows).write
        with changed_settings(
            rows.sparkSession, _SMALL_PARTITION_CONF if entry.slice_by else {}
        ):
            writer.mode("append").partitionBy(*partition_cols).parquet(
                self._folder(name)
            )

        observed = observation.get
        if not observed["rows"]:
            entry.first_write = (
                0 if entry.first_write == write_number else entry.first_write
            )
            return WriteResult(self._scan(name, columns, []), observed)
        entry.last_key = None
        entry.slices |= {str(key): write_number for key in observed.get("slices", ())}
        prefixes = [f"slice={key}/" for key in observed.get("slices", ())]
        prefixes = prefixes or ["year_month=*/" if entry.monthly else ""]
        return WriteResult(
            self._scan(name, columns, [f"{p}write={write_number}" for p in prefixes]),
            observed,
        )


class TableSet:
    """A set of tables that share a root directory and a manifest log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = JsonDocumentStore(spark, f"{self.root}/_manifests")
        self._last_seen = 0

    def exists(self) -> bool:
        return self._manifests.exists()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self.root, self._latest())

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.snapshot().read(name)

    def consumption(self) -> DataFrame:
        """Return each table's high-water mark history, with the time and run that set each mark."""
        schema = (
            "version int, committed_at timestamp_ntz, run_time timestamp_ntz, log_id bigint,"
            " consumed map<string,int>"
        )
        return (
            self.spark.read.json(self._manifests.path, schema)
            .select("*", explode("consumed").alias("table_name", "through_delivery"))
            .groupBy("table_name", "through_delivery")
            .agg(
                min_by(coalesce("run_time", "committed_at"), "version").alias(
                    "consumed_at"
                ),
                min_by("log_id", "version").alias("log_id"),
            )
        )

    @contextmanager
    def transaction(self, log_id: int | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or aborts if the block raises."""
        with _write_locks[self.root]:
            transaction = Transaction(self.spark, self.root, self._latest(), log_id)
            yield transaction
            if transaction.manifest() != transaction.base:
                self.commit(transaction)

    def commit(self, transaction: Transaction) -> None:
        version = transaction.version + 1
        now = datetime.now().isoformat()
        commit_info = {
            "version": version,
            "committed_at": now,
            "log_id": transaction.log_id,
        }
        if transaction.run_time:
            commit_info["run_time"] = transaction.run_time.isoformat()
        try:
            self._manifests.publish(
                f"{version:010d}", commit_info | transaction.manifest()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has changed {self.root} meanwhile"
            ) from error

    def _latest(self) -> dict[str, Any]:
        """Return the latest manifest.

        Streams add a manifest per micro-batch, so the directory is listed only once and newer
        versions are found by probing.
        """
        version = self._last_seen or int(self._manifests.last_name() or 0)
        while self._manifests.has(f"{version + 1:010d}"):
            version += 1
        self._last_seen = version
        return self._manifests.read(f"{version:010d}") if version else {}
