"""Loads for inventory and budget facts, which arrive with their surrogate keys already resolved."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.loads.step import LoadResult, quarantine, run_step
from tillhouse.operators.conform import (
    build_insert_rules,
    split_by_rules,
    align_to_schema,
)
from tillhouse.schema import FACT_BUDGET, FACT_INVENTORY, STORE
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse


def append_inventory(
    warehouse: Warehouse, stock_counts: DataFrame, batch_id: str, as_of: date | datetime
) -> LoadResult:
    """Append a batch of stock counts. The load is idempotent: repeating a `batch_id` adds no rows.

    Counts are stored as received, and late-arriving rows go to their own month's partition. Rows
    are rejected only for a missing required value or a value of the wrong type.
    """
    rules = build_insert_rules(stock_counts, FACT_INVENTORY, text_lengths=False)

    def load(transaction: Transaction) -> LoadResult:
        if not transaction.claim(f"{FACT_INVENTORY.name}/{batch_id}"):
            return LoadResult()
        accepted, rejected = split_by_rules(stock_counts, rules)
        written = transaction.append(
            FACT_INVENTORY.name, align_to_schema(accepted, FACT_INVENTORY, as_of)
        )
        quarantine_df = align_to_schema(rejected, FACT_INVENTORY, as_of, "reasons")
        quarantined = quarantine(
            transaction, FACT_INVENTORY.name, quarantine_df, batch_id
        )
        return LoadResult.of(written, quarantined)

    return run_step(warehouse, "append_inventory", load, batch_id)


def replace_budget(
    warehouse: Warehouse,
    budget_lines: DataFrame,
    as_of: date | datetime,
    batch_id: str | None = None,
) -> LoadResult:
    """Overwrite the budget with `budget_lines`.

    Each line must be dated the first of a month in the calendar and reference an existing store
    version. The quarantine table is also overwritten, so it holds only the current budget's rejects.
    """
    rules = {
        **build_insert_rules(budget_lines, FACT_BUDGET, text_lengths=False),
        "date_key:not_a_month_start": "in_calendar AND date_key % 100 = 1",
        "store_key:unknown": "known_store",
    }

    def load(transaction: Transaction) -> LoadResult:
        star = warehouse.star(transaction)
        stores = star.versions(STORE).withColumn("known_store", lit(True))
        flagged_lines = budget_lines.withColumn("in_calendar", star.calendar.contains())
        accepted, rejected = split_by_rules(
            flagged_lines.join(stores, "store_key", "left"), rules
        )
        written = transaction.replace(
            FACT_BUDGET.name, align_to_schema(accepted, FACT_BUDGET, as_of)
        )
        quarantine_df = align_to_schema(rejected, FACT_BUDGET, as_of, "reasons")
        quarantined = quarantine(
            transaction, FACT_BUDGET.name, quarantine_df, batch_id, replace=True
        )
        return LoadResult.of(written, quarantined)

    return run_step(warehouse, "replace_budget", load, batch_id)
