"""Lineage of staged sales lines: which run consumed each and whether it reached the fact table."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, lag, sequence

from tillhouse.audits.staging import LINE_DEDUP_KEYS
from tillhouse.functions.dates import date_key, collect_date_keys, filter_by_date_keys
from tillhouse.functions.numbers import exact_sum, cast_money
from tillhouse.loads.sales import SALE_RULES, filter_valid_sales
from tillhouse.operators.conform import rejection_reasons
from tillhouse.operators.measures import combine_aggregates
from tillhouse.operators.ranking import assign_keys
from tillhouse.schema import FACT_SALES, MONEY, STG_SALES
from tillhouse.scratch import materialize_lookups
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import Source, Warehouse, open_star


def sales_trail(spark: SparkSession, source: str | PathLike | Warehouse) -> DataFrame:
    """Trace each staged sales line to the run that consumed it and the resulting fact row.

    `outcome` is "pending" until a run consumes the line, then "loaded" or "rejected". Lines staged
    as already processed ("earlier") or with a null flag ("unflagged") are never consumed.

    A load commits its consumed deliveries atomically with its facts, so lineage needs no extra
    rows and later runs cannot alter it. Only lines staged as pending are shuffled.
    """
    warehouse = source if isinstance(source, Warehouse) else Warehouse(spark, source)
    snapshot = warehouse.snapshot()
    staged_df = snapshot.read_numbered(STG_SALES.name).selectExpr(
        "staging_id", "processed", "loaded_at AS arrived_at", "write AS delivery"
    )
    # Streamed facts have their own staging ids, so the join key must include the run label.
    facts_df = snapshot.read(FACT_SALES.name).selectExpr(
        "staging_id", "batch_id AS run_label", "sales_key"
    )
    lineage_df = (
        staged_df.filter("processed = false")
        .join(_get_delivery_runs(warehouse, snapshot), "delivery", "left")
        .join(facts_df, ["staging_id", "run_label"], "left")
    )
    skipped_df = staged_df.filter("processed OR processed IS NULL")
    outcome_expr = """CASE WHEN processed THEN 'earlier' WHEN processed IS NULL THEN 'unflagged'
        WHEN consumed_at IS NULL THEN 'pending' WHEN sales_key IS NULL THEN 'rejected'
        ELSE 'loaded' END"""
    return lineage_df.unionByName(skipped_df, allowMissingColumns=True).selectExpr(
        "staging_id",
        f"{outcome_expr} AS outcome",
        "arrived_at",
        "consumed_at",
        "run_label",
        "log_id",
        "run_status",
        "run_inserted",
        "sales_key",
    )


def _get_delivery_runs(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    """Return each sales delivery consumed as of `snapshot`, joined to its run log entry."""
    consumed_df = warehouse.consumption().filter(
        (col("table_name") == STG_SALES.name)
        & (col("through_delivery") <= snapshot.consumed.get(STG_SALES.name, 0))
    )
    load_window = Window.partitionBy("table_name").orderBy("through_delivery")
    run_log_df = warehouse.table("etl_run_log").selectExpr(
        "log_id",
        "batch_id AS run_label",
        "status AS run_status",
        "rows_inserted AS run_inserted",
    )
    (runs_df,) = materialize_lookups(
        consumed_df.withColumn(
            "first", lag("through_delivery", default=0).over(load_window) + 1
        )
        .withColumn("delivery", explode(sequence("first", "through_delivery")))
        .select("delivery", "consumed_at", "log_id")
        .join(run_log_df, "log_id", "left")
    )
    return runs_df


def reconcile_loaded_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Count processed sales lines per batch as invalid, found in the fact table or missing from it.

    Lines are matched by value with null-safe equality, so this also covers history loaded
    elsewhere. Each fact row matches at most one line; among duplicates, the earliest match first.
    """
    star = open_star(spark, source)
    processed_df = star.table(STG_SALES.name).filter("processed")
    lines_df = (
        filter_valid_sales(processed_df)
        .withColumn("date_key", date_key("sold_at"))
        .select("staging_id", "batch_id", *LINE_DEDUP_KEYS)
    )
    facts_df = filter_by_date_keys(
        star.table(FACT_SALES.name), collect_date_keys(lines_df)
    ).select(LINE_DEDUP_KEYS)
    batch_totals_df = (
        processed_df.withColumn("valid", rejection_reasons(SALE_RULES).isNull())
        .groupBy("batch_id")
        .agg(
            expr("count(1) AS staged"),
            expr("count_if(NOT valid) AS invalid"),
            exact_sum("if(valid, total, 0)", MONEY).alias("valid_sales"),
        )
    )
    missing = _find_unmatched_lines(lines_df, facts_df).groupBy("batch_id")
    missing = missing.agg(
        expr("count(1) AS lost"), exact_sum("total", MONEY).alias("lost_sales")
    )
    return combine_aggregates([batch_totals_df, missing], ["batch_id"]).select(
        "batch_id",
        "staged",
        "invalid",
        expr("staged - invalid - coalesce(lost, 0) AS found"),
        expr("coalesce(lost, 0) AS missing"),
        cast_money("valid_sales - coalesce(lost_sales, 0)").alias("found_sales"),
        cast_money("coalesce(lost_sales, 0)").alias("missing_sales"),
    )


def _find_unmatched_lines(lines_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the batch and total of lines left after matching facts one-to-one, earliest first.

    Comparing counts resolves all but the partially matched duplicate groups. Those are ranked with
    a range-partitioned sort, since a window would send all duplicates of a line to one task.
    """
    (shortfall_df,) = materialize_lookups(
        lines_df.unionByName(facts_df, allowMissingColumns=True)
        .groupBy(*LINE_DEDUP_KEYS)
        .agg(
            expr("min(staging_id) AS first_id"),
            expr("count(staging_id) AS copies"),
            expr("count_if(staging_id IS NULL) AS facts"),
        )
        .filter("copies > facts")
    )
    affected_df = lines_df.join(
        shortfall_df,
        [lines_df[key].eqNullSafe(shortfall_df[key]) for key in LINE_DEDUP_KEYS],
    )
    (affected_df,) = materialize_lookups(
        affected_df.select(
            "staging_id", "first_id", "facts", "batch_id", lines_df.total
        )
    )
    ranked_df = assign_keys(
        affected_df.filter("facts > 0"), "place", ["first_id", "staging_id"]
    )
    offsets_df = ranked_df.filter("staging_id = first_id").selectExpr(
        "first_id", "place AS first_place"
    )
    unmatched_df = ranked_df.join(offsets_df, "first_id").filter(
        "place - first_place >= facts"
    )
    output_cols = ["batch_id", "total"]
    return (
        affected_df.filter("facts = 0")
        .select(output_cols)
        .union(unmatched_df.select(output_cols))
    )
