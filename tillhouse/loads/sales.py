"""Load staged POS lines into the sales fact: validate, look up keys, derive cost and margin."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.functions.dates import as_datetime, date_key
from tillhouse.loads.step import LoadResult, last_key, quarantine, run_step
from tillhouse.loads.summaries import add_to_summaries, apply_provisional_summary
from tillhouse.operators.conform import (
    ValidationResult,
    split_by_rules,
    align_to_schema,
)
from tillhouse.operators.lookup import get_current_keys, lookup_join
from tillhouse.operators.ranking import assign_keys
from tillhouse.operators.timeline import Timeline
from tillhouse.parallel import run_concurrently
from tillhouse.schema import DIMENSIONS, FACT_SALES, MONEY, STG_SALES, STORE, Dimension
from tillhouse.sources.star import Star, add_computed_columns
from tillhouse.sources.tables import Transaction, WriteResult
from tillhouse.sources.warehouse import Warehouse

# Validation rules for sales lines, keyed by rejection reason.
SALE_RULES = {
    "no_sale_time": "sold_at IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_price": "unit_price > 0",
    "no_total": "total IS NOT NULL",
}

# Fraction of a line's list value that is recorded as cost.
COST_RATIO = Decimal("0.7")

# Fallback surrogate key for sales with an unknown product or store.
UNKNOWN_KEY = 1

# Staging columns that are not used to build fact rows.
_STAGING_ONLY_COLUMNS = (
    "sold_time",
    "sku",
    "cashier_id",
    "errors",
    "loaded_at",
    "processed",
    "batch_id",
)


@dataclass(frozen=True)
class SalesPolicy:
    """Configuration for a sales load.

    With `by_sale_date`, lookups use the dimension versions valid on the sale date instead of the
    current ones, which matters for late-arriving lines.
    """

    cost_ratio: Decimal = COST_RATIO
    unknown_key: int = UNKNOWN_KEY
    by_sale_date: bool = False


def validate_sales_lines(sales_df: DataFrame) -> ValidationResult:
    """Split sales lines into accepted and rejected. Unknown ids and implausible dates are allowed."""
    return split_by_rules(sales_df, SALE_RULES)


def filter_valid_sales(sales_df: DataFrame) -> DataFrame:
    """Return the sales lines that pass validation."""
    return validate_sales_lines(sales_df).accepted


def with_dimension_keys(
    sales_df: DataFrame,
    star: Star,
    policy: SalesPolicy = SalesPolicy(),
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Add `date_key` and the surrogate keys of `dimensions` without duplicating sales lines.

    If several versions match, the highest key is used. If none match, product and store fall back
    to the policy's unknown key, while customer and employee stay null.
    """
    sales_df = sales_df.withColumn("date_key", date_key("sold_at"))
    lookups = [(star.table(d.table.name), d.source_id, d.key) for d in dimensions]
    if policy.by_sale_date:
        builders = (partial(Timeline.of, *args) for args in lookups)
        for timeline in run_concurrently(sales_df.sparkSession, *builders):
            sales_df = timeline.look_up(sales_df, "date(sold_at)")
    else:
        for dim_df, source_id, key in lookups:
            sales_df = lookup_join(
                sales_df, get_current_keys(dim_df, source_id, key), source_id
            )
    required_keys = [dimension.key for dimension in dimensions if dimension.mandatory]
    return sales_df.withColumns(
        {key: coalesce(key, lit(policy.unknown_key)) for key in required_keys}
    )


def with_cost_and_margin(
    sales_df: DataFrame, cost_ratio: Decimal = COST_RATIO
) -> DataFrame:
    """Split price times quantity into `total_cost` and `margin`, and add `margin_pct`.

    Each is rounded once to cents and is null on overflow. The charged total is never recomputed,
    and the discount is ignored.
    """
    # Narrow the precision, or the next multiplication would exceed 38 digits and Spark would round early.
    list_value = expr("try_cast(unit_price * quantity AS decimal(28,6))")
    ratio = Decimal(str(cost_ratio))
    shares = {"total_cost": ratio, "margin": 1 - ratio}
    amounts = {
        name: (list_value * lit(share)).try_cast(MONEY)
        for name, share in shares.items()
    }
    return add_computed_columns(sales_df.withColumns(amounts), FACT_SALES)


def make_sales_batch_id(as_of: date | datetime) -> str:
    """Return the default batch id for a sales load."""
    return f"ETL_{as_datetime(as_of):%Y%m%d_%H%M%S}"


def append_sales(
    transaction: Transaction,
    star: Star,
    sales_df: DataFrame,
    as_of: date | datetime,
    batch_id: str,
    policy: SalesPolicy = SalesPolicy(),
    from_staging: bool = False,
) -> LoadResult:
    """Append the valid rows of `sales_df` to the sales fact and quarantine the rest.

    Duplicate and late-arriving lines are all loaded, each into its own month's partition. Surrogate
    keys continue from the fact's last key without gaps, in staging id order.
    """
    accepted_df, rejected_df = validate_sales_lines(sales_df)

    def append_facts() -> WriteResult:
        max_key = last_key(transaction, FACT_SALES)
        keyed_df = assign_keys(
            accepted_df.drop(*_STAGING_ONLY_COLUMNS),
            FACT_SALES.key,
            [STG_SALES.key],
            max_key + 1,
        )
        facts_df = with_cost_and_margin(
            with_dimension_keys(keyed_df, star, policy), policy.cost_ratio
        )
        facts_df = align_to_schema(
            facts_df.withColumn("batch_id", lit(batch_id)), FACT_SALES, as_of
        )
        write_result = transaction.append(FACT_SALES.name, facts_df)
        transaction.entry(FACT_SALES.name).last_key = max_key + write_result.count
        return write_result

    loaded, quarantined = run_concurrently(
        transaction.spark,
        append_facts,
        lambda: quarantine(transaction, STG_SALES.name, rejected_df, batch_id),
    )
    add_to_summaries(transaction, star, loaded.rows, batch_id, from_staging)
    return replace(
        LoadResult.of(loaded, quarantined),
        rows=add_computed_columns(loaded.rows, FACT_SALES),
    )


def load_sales(
    warehouse: Warehouse,
    as_of: date | datetime,
    batch_id: str | None = None,
    policy: SalesPolicy = SalesPolicy(),
) -> LoadResult:
    """Load the pending sales lines and mark them all as processed, whether valid or not.

    The load is incremental: only new deliveries are read, so its cost depends on their size alone.
    """
    batch_id = batch_id or make_sales_batch_id(as_of)

    def load_pending(transaction: Transaction) -> LoadResult:
        staged_df = transaction.consume(STG_SALES.name, as_of)
        if staged_df is None:
            return LoadResult()
        pending_df = staged_df.filter("processed = false")
        star = warehouse.star(transaction)
        return append_sales(
            transaction, star, pending_df, as_of, batch_id, policy, from_staging=True
        )

    return run_step(warehouse, "load_sales", load_pending, batch_id)


def merge_pending_into_summary(
    warehouse: Warehouse, batch_id: str, policy: SalesPolicy = SalesPolicy()
) -> LoadResult:
    """Merge pending sales lines into `monthly_summary` before they are loaded.

    Idempotent: each line is counted once, even after a rerun or after the line has been loaded.
    """

    def merge_pending(transaction: Transaction) -> LoadResult:
        pending_df = filter_valid_sales(
            transaction.unconsumed(STG_SALES.name).filter("processed = false")
        )
        facts_df = with_dimension_keys(
            pending_df, warehouse.star(transaction), policy, [STORE]
        )
        return apply_provisional_summary(transaction, facts_df, batch_id)

    return run_step(warehouse, "merge_pending_into_summary", merge_pending, batch_id)
