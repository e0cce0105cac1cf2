"""Materialized summary tables that serve common queries without scanning the sales fact.

The two monthly tables are maintained incrementally. Once they are built, every sales load updates
them from its new facts in the same transaction, so they stay consistent with the fact table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr, lit, when

from tillhouse.functions.dates import YEAR_MONTH
from tillhouse.functions.numbers import MONEY_SUM_TYPE, QUANTITY_SUM_TYPE
from tillhouse.loads.step import LoadResult, refresh_table, run_step, upsert
from tillhouse.operators.measures import (
    repartition_by_month,
    preaggregate_within_groups,
    split_hot_keys,
    summarize,
)
from tillhouse.reports.estimates import merge_sketches, monthly_sketches
from tillhouse.scratch import materialize_lookups
from tillhouse.session import changed_settings
from tillhouse.sources.star import Star
from tillhouse.sources.tables import Transaction, rebalance_by_month
from tillhouse.sources.warehouse import Warehouse

DAILY_SALES = "daily_sales"
MONTHLY_SUMMARY = "monthly_summary"
MONTHLY_SKETCHES = "monthly_sketches"

# Provisional totals of the pending sales lines already included in the monthly summary.
_PROVISIONAL_TABLE = "monthly_summary_advance"

_STORE_MONTH_KEYS = ["year_month", "store_key"]
_ADDITIVE_MEASURES = {
    "lines": "bigint",
    "units": QUANTITY_SUM_TYPE,
    "sales": MONEY_SUM_TYPE,
}

# Use sort-based aggregation on input sorted by group, to avoid a hash table of all groups.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def refresh_daily_sales(warehouse: Warehouse) -> LoadResult:
    """Rebuild `daily_sales`: all sales at the grain of day, product and store.

    This grain has nearly as many rows as the fact, so lines are shuffled only once, to the task
    that both aggregates them and writes their month. Only hot keys (store-days too large for one
    task) are distributed by ticket first.
    """

    def build_summary(star: Star) -> DataFrame:
        grain = ["date_key", "product_key", "store_key"]
        measures = (
            "lines",
            "tickets",
            "units",
            "sales",
            "discounts",
            "taxes",
            "margin",
        )
        sales_df = star.table("fact_sales")
        (store_day_counts_df,) = materialize_lookups(
            summarize(sales_df, ["date_key", "store_key"], "lines")
        )
        regular_df, skewed_df = split_hot_keys(sales_df, store_day_counts_df)
        partitioned_df = repartition_by_month(regular_df, store_day_counts_df, grain)
        group_keys = ["task", *grain]
        regular_agg_df = summarize(
            preaggregate_within_groups(partitioned_df, group_keys),
            group_keys,
            *measures,
        ).drop("task")
        skewed_agg_df = rebalance_by_month(summarize(skewed_df, grain, *measures)).drop(
            "year_month"
        )
        return regular_agg_df.union(skewed_agg_df)

    with changed_settings(warehouse.spark, _SORT_AGGREGATE_CONF):
        return refresh_table(
            warehouse, DAILY_SALES, build_summary, monthly=True, gathered=True
        )


def refresh_monthly_sketches(warehouse: Warehouse) -> LoadResult:
    """Rebuild `monthly_sketches`, which `estimate_distinct_counts` uses for any set of months."""

    def build_sketches(star: Star) -> DataFrame:
        return monthly_sketches(warehouse.spark, star)

    return refresh_table(warehouse, MONTHLY_SKETCHES, build_sketches)


def refresh_monthly_summary(warehouse: Warehouse) -> LoadResult:
    """Rebuild `monthly_summary`: line count, units and sales per store and month.

    `created_by` and `changed_by` hold the ids of the batches that inserted and last updated a row,
    and are null after a rebuild.
    """

    def rebuild_summary(transaction: Transaction) -> LoadResult:
        totals_df = _aggregate_by_store_month(transaction.read("fact_sales"))
        summary_df = totals_df.selectExpr(
            "*", "string(NULL) AS created_by", "string(NULL) AS changed_by"
        )
        transaction.declare(
            MONTHLY_SUMMARY, dict(summary_df.dtypes), slice_by="bigint(year_month)"
        )
        _reverse_provisional_summary(transaction)
        return LoadResult.of(transaction.replace(MONTHLY_SUMMARY, summary_df))

    return run_step(warehouse, f"refresh_{MONTHLY_SUMMARY}", rebuild_summary)


def add_to_summaries(
    transaction: Transaction,
    star: Star,
    facts_df: DataFrame,
    batch_id: str,
    from_staging: bool,
) -> None:
    """Merge a load's new facts into whichever monthly summary tables exist.

    A load `from_staging` consumes every pending line, so its facts replace any provisional totals.
    """
    if MONTHLY_SUMMARY in transaction.entries:
        reversals = _reverse_provisional_summary(transaction) if from_staging else []
        _upsert_monthly_summary(
            transaction, [_aggregate_by_store_month(facts_df), *reversals], batch_id
        )
    if MONTHLY_SKETCHES in transaction.entries:
        new_df = monthly_sketches(
            transaction.spark, star.replacing(fact_sales=facts_df)
        )
        existing_df = transaction.read(MONTHLY_SKETCHES)
        transaction.replace(
            MONTHLY_SKETCHES, merge_sketches(existing_df.unionByName(new_df))
        )


def apply_provisional_summary(
    transaction: Transaction, pending_df: DataFrame, batch_id: str
) -> LoadResult:
    """Add provisional totals to `monthly_summary`. `pending_df` must hold all pending lines.

    The provisional totals are stored, and only the delta from the previous ones is applied. No line
    is double-counted, however often this runs and whether or not a load has run in between.
    """
    reversals = _reverse_provisional_summary(transaction)
    provisional_df = transaction.replace(
        _PROVISIONAL_TABLE, _aggregate_by_store_month(pending_df)
    ).rows
    return _upsert_monthly_summary(transaction, [provisional_df, *reversals], batch_id)


def _reverse_provisional_summary(transaction: Transaction) -> list[DataFrame]:
    """Clear the provisional totals, if any, and return them negated."""
    if _PROVISIONAL_TABLE not in transaction.entries:
        return []
    provisional_df = transaction.read(_PROVISIONAL_TABLE)
    transaction.clear(_PROVISIONAL_TABLE)
    return [
        provisional_df.withColumns({name: -col(name) for name in _ADDITIVE_MEASURES})
    ]


def _aggregate_by_store_month(facts_df: DataFrame) -> DataFrame:
    return summarize(
        facts_df.withColumn("year_month", expr(YEAR_MONTH)),
        _STORE_MONTH_KEYS,
        *_ADDITIVE_MEASURES,
    )


def _upsert_monthly_summary(
    transaction: Transaction, deltas: list[DataFrame], batch_id: str
) -> LoadResult:
    sum_exprs = [
        F.sum(name).cast(sum_type).alias(name)
        for name, sum_type in _ADDITIVE_MEASURES.items()
    ]

    def merge_totals(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("old", lit(True)).unionByName(
            changes_df.withColumn("old", lit(False)), allowMissingColumns=True
        )
        created_by = when(bool_or("old"), F.max("created_by")).otherwise(batch_id)
        changed_by = when(bool_and("old"), F.max("changed_by")).otherwise(batch_id)
        lineage = created_by.alias("created_by"), changed_by.alias("changed_by")
        return (
            combined_df.groupBy(*_STORE_MONTH_KEYS)
            .agg(*sum_exprs, *lineage)
            .filter("lines != 0")
        )

    net_delta_df = (
        reduce(DataFrame.union, deltas).groupBy(*_STORE_MONTH_KEYS).agg(*sum_exprs)
    )
    changes_df = net_delta_df.filter(
        " OR ".join(f"{name} != 0" for name in _ADDITIVE_MEASURES)
    )
    return upsert(transaction, MONTHLY_SUMMARY, changes_df, merge_totals)
