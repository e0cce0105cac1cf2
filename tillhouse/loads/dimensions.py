"""Incremental loads of the product, customer, store and employee dimensions from their feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from tillhouse.functions.dates import as_date, timestamp_ntz_literal
from tillhouse.functions.numbers import rounded_percent
from tillhouse.loads.step import (
    LoadResult,
    last_key,
    quarantine,
    refresh_table,
    run_step,
)
from tillhouse.operators.conform import (
    Rules,
    required,
    split_by_rules,
    align_to_schema,
    with_defaults,
)
from tillhouse.operators.history import (
    ARRIVAL_ORDER,
    Type2Rules,
    Versioning,
    overwrite_versions,
    rebuild_history,
    scd2_merge,
    shift_column,
)
from tillhouse.parallel import run_concurrently, started
from tillhouse.schema import (
    CUSTOMER,
    EMPLOYEE,
    PERCENT,
    PRODUCT,
    STAFF_RECORDS,
    STORE,
    Dimension,
)
from tillhouse.scratch import passing_tables
from tillhouse.sources.star import Star
from tillhouse.sources.tables import Snapshot, Transaction, WriteResult
from tillhouse.sources.warehouse import Warehouse

SOURCE_TIME_ORDER = ("updated_at", "staging_id")

# Quarantine reason for a late-arriving change dated before the version it would replace.
OUTDATED_REASON = "older_than_current"


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for merging a feed into a dimension.

    `prepare` adds derived columns before validation, and rows that fail `checks` are rejected. A
    change's effective date comes from its `changed_at` column, or the run date if the feed has none.
    """

    dimension: Dimension
    checks: Rules
    merge: Type2Rules
    changed_at: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class _MergePlan:
    """The rows a merge will write. `staged` is true if the `pending` records came from staging."""

    versions: DataFrame
    refused: DataFrame
    pending: int
    last_key: int
    staged: bool


def _with_margin_pct(products: DataFrame) -> DataFrame:
    margin_pct = rounded_percent(
        "sale_price - coalesce(cost_price, 0)", "sale_price", PERCENT
    )
    return products.withColumn("margin_pct", margin_pct)


PRODUCT_REQUIRED_CHECKS = required(
    "product_id", "sku", "name", "category", "updated_at"
)

PRODUCT_FEED = FeedConfig(
    PRODUCT,
    checks=PRODUCT_REQUIRED_CHECKS
    | {
        "margin_pct:out_of_range": "margin_pct IS NOT NULL OR coalesce(sale_price, 0) = 0"
    },
    merge=Type2Rules(
        PRODUCT.key,
        PRODUCT.member,
        tracked=("name", "sale_price", "category", "status"),
        order_by=SOURCE_TIME_ORDER,
        versioning=Versioning.BUMP_CLOSED,
    ),
    changed_at="updated_at",
    prepare=_with_margin_pct,
)

CUSTOMER_FEED = FeedConfig(
    CUSTOMER,
    checks=required("customer_id", "full_name"),
    merge=Type2Rules(
        CUSTOMER.key,
        CUSTOMER.member,
        tracked=("full_name", "email", "segment"),
        versioning=Versioning.CONSTANT,
    ),
)

STORE_FEED = FeedConfig(
    STORE,
    checks=required(
        "store_id", "store_code", "store_name", "city", "province", "region"
    ),
    merge=Type2Rules(
        STORE.key,
        STORE.member,
        tracked=("store_name", "status"),
        versioning=Versioning.CONSTANT,
    ),
)

EMPLOYEE_FEED = FeedConfig(
    EMPLOYEE,
    checks=required("staging_id", "employee_id", "employee_number", "full_name"),
    merge=Type2Rules(
        EMPLOYEE.key,
        EMPLOYEE.member,
        tracked=("full_name", "job_title", "department", "store_id", "status"),
        versioning=Versioning.AFTER_CURRENT,
    ),
)


def load_products(
    warehouse: Warehouse, as_of: date | datetime, batch_id: str | None = None
) -> LoadResult:
    """Merge pending products by SKU, tracking name, price, category and status as SCD Type 2."""
    return load_dimension(warehouse, PRODUCT_FEED, as_of, batch_id)


def load_customers(
    warehouse: Warehouse, as_of: date | datetime, batch_id: str | None = None
) -> LoadResult:
    """Merge pending customers by id, tracking name, email and segment as SCD Type 2."""
    return load_dimension(warehouse, CUSTOMER_FEED, as_of, batch_id)


def load_stores(
    warehouse: Warehouse, as_of: date | datetime, batch_id: str | None = None
) -> LoadResult:
    """Merge pending stores by code, tracking name and status as SCD Type 2."""
    return load_dimension(warehouse, STORE_FEED, as_of, batch_id)


def load_staged_employees(
    warehouse: Warehouse, as_of: date | datetime, batch_id: str | None = None
) -> LoadResult:
    """Merge pending employees by id, tracking name, job, department, store and status as SCD Type 2."""
    return load_dimension(warehouse, EMPLOYEE_FEED, as_of, batch_id)


def load_employees(
    warehouse: Warehouse,
    records: DataFrame,
    as_of: date | datetime,
    batch_id: str | None = None,
) -> LoadResult:
    """Merge employee records that bypass staging, using the rules of `load_staged_employees`.

    `records` must have the dimension's attribute columns and a unique `staging_id`. The record with
    the highest `staging_id` is used for each employee.
    """
    records = align_to_schema(records, STAFF_RECORDS, as_of)
    return load_dimension(warehouse, EMPLOYEE_FEED, as_of, batch_id, records)


def load_dimension(
    warehouse: Warehouse,
    feed: FeedConfig,
    as_of: date | datetime,
    batch_id: str | None = None,
    records: DataFrame | None = None,
) -> LoadResult:
    """Merge a feed into its dimension as SCD Type 2 and rewrite the full dimension table.

    If `records` is omitted, pending rows are read from the dimension's staging table and marked as
    processed. Invalid rows and changes older than the current version are both quarantined, but
    only invalid rows count as rejected. The result's rows include each version's merge outcome.
    """
    return _merge(
        warehouse, feed, partial(_plan_merge, feed, as_of, records), as_of, batch_id
    )


def load_dimensions(
    warehouse: Warehouse,
    feeds: Sequence[FeedConfig],
    as_of: date | datetime,
    batch_id: str | None = None,
) -> list[LoadResult]:
    """Load each feed's pending rows in order, as in `load_dimension`, stopping at the first failure.

    Planning a merge is read-only, so all feeds are planned concurrently. A planning error fails that
    feed's step. A plan is recomputed if its input tables have changed by the time its step runs.
    """
    spark = warehouse.spark
    initial_snapshot = warehouse.snapshot()

    def resolve_plan(
        feed: FeedConfig, future: Future, snapshot: Snapshot
    ) -> _MergePlan | None:
        if _get_input_state(feed, snapshot) == _get_input_state(feed, initial_snapshot):
            return future.result()
        return _plan_merge(feed, as_of, None, snapshot)

    planning_tasks = (
        partial(_plan_merge, feed, as_of, None, initial_snapshot) for feed in feeds
    )
    with passing_tables(spark), started(spark, *planning_tasks) as futures:
        return [
            _merge(
                warehouse, feed, partial(resolve_plan, feed, future), as_of, batch_id
            )
            for feed, future in zip(feeds, futures)
        ]


def _get_input_state(feed: FeedConfig, snapshot: Snapshot) -> tuple:
    """Return a value for detecting changes to a feed's pending rows or dimension across snapshots."""
    staging_name = feed.dimension.staging.name
    table_name = feed.dimension.table.name
    entries = (
        replace(snapshot.entry(name), last_key=None)
        for name in (staging_name, table_name)
    )
    return snapshot.consumed.get(staging_name), *entries


def _plan_merge(
    feed: FeedConfig,
    as_of: date | datetime,
    records: DataFrame | None,
    snapshot: Snapshot,
) -> _MergePlan | None:
    table = feed.dimension.table
    staging = feed.dimension.staging
    from_staging = records is None
    if from_staging:
        if staging.name not in snapshot.entries or not snapshot.has_unconsumed(
            staging.name
        ):
            return None
        records = snapshot.unconsumed(staging.name).filter("processed = false")
    get_max_key = partial(last_key, snapshot, table)
    max_key, pending_count = run_concurrently(
        snapshot.spark, get_max_key, records.count
    )
    accepted, rejected = split_by_rules(
        feed.prepare(records) if feed.prepare else records, feed.checks
    )
    effective_date = col(feed.changed_at) if feed.changed_at else as_date(as_of)
    changes = with_defaults(accepted, table, as_of)
    merged = scd2_merge(
        snapshot.read(table.name), changes, feed.merge, effective_date, max_key
    )
    outdated = merged.outdated.withColumn("reasons", lit(OUTDATED_REASON))
    quarantine_df = rejected.unionByName(outdated, allowMissingColumns=True)
    return _MergePlan(
        merged.versions,
        quarantine_df.select(*records.columns, "reasons"),
        pending_count,
        max_key,
        from_staging,
    )


def _merge(
    warehouse: Warehouse,
    feed: FeedConfig,
    get_plan: Callable[[Snapshot], _MergePlan | None],
    as_of: date | datetime,
    batch_id: str | None,
) -> LoadResult:
    batch_id = batch_id or f"ETL_{as_of:%Y%m%d}"

    def load(transaction: Transaction) -> LoadResult:
        plan = get_plan(transaction)
        return (
            _write_merge(transaction, feed, plan, as_of, batch_id)
            if plan
            else LoadResult()
        )

    return run_step(warehouse, f"load_{feed.dimension.name}s", load, batch_id)


def _write_merge(
    transaction: Transaction,
    feed: FeedConfig,
    plan: _MergePlan,
    as_of: date | datetime,
    batch_id: str,
) -> LoadResult:
    table = feed.dimension.table
    staging = feed.dimension.staging
    if plan.staged:
        transaction.consume(staging.name, as_of)

    def write_versions() -> WriteResult:
        is_new = expr("outcome = 'inserted'")
        updated_at = when(is_new, timestamp_ntz_literal(as_of)).otherwise(
            col("updated_at")
        )
        return transaction.replace(
            table.name,
            plan.versions.withColumn("updated_at", updated_at),
            inserted=count_if(is_new),
            closed=expr("count_if(outcome = 'closed')"),
        )

    def write_quarantine() -> WriteResult:
        invalid_count = expr(f"count_if(reasons != '{OUTDATED_REASON}')")
        return quarantine(
            transaction, staging.name, plan.refused, batch_id, invalid=invalid_count
        )

    written, quarantined = run_concurrently(
        transaction.spark, write_versions, write_quarantine
    )
    inserted = written.metrics["inserted"]
    closed = written.metrics["closed"]
    transaction.entry(table.name).last_key = plan.last_key + inserted
    return LoadResult(
        plan.pending, quarantined.metrics["invalid"], inserted, closed, written.rows
    )


def load_dimension_scd1(
    warehouse: Warehouse,
    dimension: Dimension,
    corrections: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> LoadResult:
    """Overwrite `columns` on every version of the corrected members, adding no history (SCD Type 1)."""

    def load(transaction: Transaction) -> LoadResult:
        versions = transaction.read(dimension.table.name)
        corrected = overwrite_versions(
            versions, corrections, dimension.member, columns, order_by
        )
        return _write_in_place_update(transaction, dimension, corrected, "overwritten")

    return run_step(warehouse, f"correct_{dimension.name}s", load)


def load_dimension_scd3(
    warehouse: Warehouse,
    dimension: Dimension,
    changes: DataFrame,
    column: str,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> LoadResult:
    """Update `column` on current versions, keeping the old value in `previous_<column>` (SCD Type 3).

    `previous_<column>` is added to the dimension's schema on first use.
    """

    def load(transaction: Transaction) -> LoadResult:
        versions = transaction.read(dimension.table.name)
        updated = shift_column(versions, changes, dimension.member, column, order_by)
        sql_type = dimension.table.sql_types[column]
        transaction.add_column(dimension.table.name, f"previous_{column}", sql_type)
        return _write_in_place_update(transaction, dimension, updated, "shifted")

    return run_step(warehouse, f"shift_{dimension.name}_{column}", load)


def _write_in_place_update(
    transaction: Transaction,
    dimension: Dimension,
    versions: DataFrame,
    change_flag_column: str,
) -> LoadResult:
    written = transaction.replace(
        dimension.table.name, versions, updated=count_if(change_flag_column)
    )
    return LoadResult(
        pending=written.count, updated=written.metrics["updated"], rows=written.rows
    )


def backfill_product_history(warehouse: Warehouse) -> LoadResult:
    """Rebuild all product versions from the full staging history into the `product_history` table.

    The daily load keeps only the latest pending change per SKU; this recovers the intermediate ones.
    """
    attributes = ["sku", "product_id", "name", "category", "sale_price", "status"]
    rules = PRODUCT_FEED.merge

    def build_history(star: Star) -> DataFrame:
        valid_df = split_by_rules(
            star.table(PRODUCT.staging.name), PRODUCT_REQUIRED_CHECKS
        ).accepted
        changes = valid_df.select(*attributes, *rules.order_by)
        versions = rebuild_history(changes, rules.member, rules.tracked, rules.order_by)
        return versions.drop(*rules.order_by)

    return refresh_table(warehouse, "product_history", build_history)
