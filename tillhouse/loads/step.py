"""Shared load utilities: logged transactions, row counts, upserts and quarantining."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from tillhouse.schema import Table
from tillhouse.scratch import materialized, passing_tables
from tillhouse.sources.star import Star
from tillhouse.sources.tables import Snapshot, Transaction, WriteResult
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadResult:
    """Row counts and output of a load.

    `pending` counts the input rows and `rejected` those that failed validation. `inserted` and
    `updated` count new and changed facts or dimension versions. `rows` reads back the written data,
    and is None if there was nothing to load. `log_id` identifies the run in the run log.
    """

    pending: int = 0
    rejected: int = 0
    inserted: int = 0
    updated: int = 0
    rows: DataFrame | None = field(default=None, compare=False, repr=False)
    log_id: int | None = field(default=None, compare=False, repr=False)

    @classmethod
    def of(
        cls, written: WriteResult, quarantined: WriteResult | None = None
    ) -> LoadResult:
        """Build the result of a load that inserted every row it did not reject."""
        rejected_count = quarantined.count if quarantined else 0
        return cls(
            written.count + rejected_count,
            rejected_count,
            inserted=written.count,
            rows=written.rows,
        )


def run_step(
    warehouse: Warehouse,
    name: str,
    step_fn: Callable[[Transaction], LoadResult],
    batch_id: str | None = None,
) -> LoadResult:
    """Run `step_fn` in one transaction and log it under `name`. Failures are logged and re-raised."""
    with warehouse.journal.run(name, batch_id) as run:
        with passing_tables(warehouse.spark), warehouse.transaction(
            run["log_id"]
        ) as transaction:
            result = step_fn(transaction)
        run.update(
            rows_processed=result.pending,
            rows_inserted=result.inserted,
            rows_updated=result.updated,
        )
    return replace(result, log_id=run["log_id"])


def refresh_table(
    warehouse: Warehouse,
    name: str,
    compute_fn: Callable[[Star], DataFrame],
    monthly: bool = False,
    slice_by: str | None = None,
    gathered: bool = False,
) -> LoadResult:
    """Overwrite a table with the result of applying `compute_fn` to the star schema.

    On failure, readers still see the previous contents. Set `gathered` if `compute_fn` already
    places each month in a few Spark partitions, so that a `monthly` table can skip its shuffle.
    """

    def overwrite_table(transaction: Transaction) -> LoadResult:
        df = compute_fn(warehouse.star(transaction))
        transaction.declare(name, dict(df.dtypes), monthly, slice_by)
        return LoadResult.of(transaction.replace(name, df, gathered=gathered))

    return run_step(warehouse, f"refresh_{name}", overwrite_table)


def upsert(
    transaction: Transaction,
    name: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> LoadResult:
    """Overwrite the affected slices (partitions) with `merge_fn(existing_df, changes_df)`.

    This is copy-on-write: no other slice is read, and reading the table remains a plain scan. The
    result counts the changes, and its rows are those of the rewritten slices.
    """
    affected_slices = collect_set(expr(transaction.entry(name).slice_by))
    changes_df, metrics = materialized(changes_df, slices=affected_slices)
    merged_df = merge_fn(transaction.read_slices(name, metrics["slices"]), changes_df)
    write_result = transaction.replace_slices(name, merged_df, also=metrics["slices"])
    return LoadResult(
        pending=metrics["rows"], updated=metrics["rows"], rows=write_result.rows
    )


def hash_bucket_expr(num_buckets: int, *keys: str) -> str:
    """Return a SQL expression that hashes `keys` into `num_buckets` buckets."""
    return f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"


def quarantine(
    transaction: Transaction,
    source: str,
    rejected_df: DataFrame,
    batch_id: str | None,
    replace: bool = False,
    **metrics: Column,
) -> WriteResult:
    """Write rejected rows with all their columns to `rejected_<source>`, tagged with the batch id."""
    tagged_df = rejected_df.withColumn("rejected_by", lit(batch_id).cast("string"))
    write_fn = transaction.replace if replace else transaction.append
    return write_fn(f"rejected_{source}", tagged_df, **metrics)


def last_key(snapshot: Snapshot, table: Table) -> int:
    """Return the table's surrogate key high-water mark, after which new keys start.

    Loads record it on commit, so the table is only scanned if rows were written outside a load.
    """
    entry = snapshot.entry(table.name)
    if entry.last_key is None:
        df = snapshot.read(table.name)
        max_key = df.agg(F.max(table.key)).first()[0] if entry.filled else None
        entry.last_key = max(max_key or 0, 0)
    return entry.last_key
