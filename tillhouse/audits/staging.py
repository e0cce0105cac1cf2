"""Staging backlog metrics and pre-load data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import date_key, collect_date_keys, filter_by_date_keys
from tillhouse.loads.sales import filter_valid_sales
from tillhouse.operators.measures import summarize
from tillhouse.schema import DIMENSIONS, FEEDS
from tillhouse.scratch import materialize_lookups
from tillhouse.sources.warehouse import Source, open_star

# Two sales lines are duplicates if they match on all of these columns.
LINE_DEDUP_KEYS = [
    "ticket_id",
    "ticket_line",
    "date_key",
    "quantity",
    "unit_price",
    "total",
]


def staging_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count pending and processed rows per feed and batch, with the oldest pending arrival time.

    `unflagged` rows have a null `processed` flag; no load will ever pick them up.
    """
    star = open_star(spark, source)
    feed_dfs = (
        star.table(table.name).selectExpr(
            f"'{feed}' AS feed", "batch_id", "processed", "loaded_at"
        )
        for feed, table in FEEDS.items()
    )
    return (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "batch_id")
        .agg(
            expr("count(1) AS staged"),
            expr("count_if(NOT processed) AS pending"),
            expr("count_if(processed) AS done"),
            expr("count_if(processed IS NULL) AS unflagged"),
            expr("min(if(NOT processed, loaded_at, NULL)) AS oldest_pending"),
        )
    )


def audit_key_fallbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Find source ids in valid pending sales with no current dimension row, and total their sales.

    `reason` is "no_id" for a null id, "staged" if a pending feed row has the id (loading the
    dimension first may resolve it), "retired" if only expired versions have it, else "unknown".
    """
    star = open_star(spark, source)
    join_keys = ["dimension", "source_id"]
    id_cols = [
        col(dimension.source_id).alias(dimension.name) for dimension in DIMENSIONS
    ]
    lines_df = (
        filter_valid_sales(star.pending("stg_sales"))
        .select("total", *id_cols)
        .unpivot("total", None, *join_keys)
    )

    id_dfs = []
    for dimension in DIMENSIONS:
        key_exprs = (
            f"'{dimension.name}' AS dimension",
            f"{dimension.source_id} AS source_id",
        )
        versions_df = star.table(dimension.table.name)
        id_dfs.append(
            versions_df.selectExpr(*key_exprs, "is_current", "false AS staged")
        )
        pending_df = star.pending(dimension.staging.name)
        id_dfs.append(
            pending_df.selectExpr(*key_exprs, "false AS is_current", "true AS staged")
        )
    known_ids_df = (
        reduce(DataFrame.union, id_dfs)
        .groupBy(*join_keys)
        .agg(expr("bool_or(is_current) AS resolved"), expr("bool_or(staged) AS staged"))
    )
    reason_expr = """CASE WHEN source_id IS NULL THEN 'no_id' WHEN staged THEN 'staged'
        WHEN NOT staged THEN 'retired' ELSE 'unknown' END"""
    return (
        summarize(lines_df, join_keys, "lines", "sales")
        .join(known_ids_df, join_keys, "left")
        .filter("NOT coalesce(resolved, false)")
        .selectExpr(*join_keys, f"{reason_expr} AS reason", "lines", "sales")
    )


def audit_resent_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending sales lines that duplicate a loaded fact row or an earlier pending line.

    The sales load does not deduplicate, so use this audit to catch tickets that were sent twice.
    The fact scan is limited to dates with pending lines. Few pending tickets arrive late enough to
    fall on an already loaded date, and only the fact rows of those tickets are shuffled.
    """
    star = open_star(spark, source)
    lines_df = (
        filter_valid_sales(star.pending("stg_sales"))
        .filter("ticket_id IS NOT NULL AND ticket_line IS NOT NULL")
        .withColumn("date_key", date_key("sold_at"))
        .select("staging_id", *LINE_DEDUP_KEYS)
    )
    ticket_keys = ["date_key", "ticket_id"]
    facts_df = filter_by_date_keys(
        star.table("fact_sales"), collect_date_keys(lines_df)
    ).select("sales_key", *LINE_DEDUP_KEYS)
    (late_tickets_df,) = materialize_lookups(
        filter_by_date_keys(lines_df, collect_date_keys(facts_df))
        .select(ticket_keys)
        .distinct()
    )
    facts_df = facts_df.join(late_tickets_df, ticket_keys, "left_semi")
    (duplicates_df,) = materialize_lookups(
        lines_df.unionByName(facts_df, allowMissingColumns=True)
        .groupBy(*LINE_DEDUP_KEYS)
        .agg(
            expr("min(sales_key) AS loaded_sales_key"),
            expr("min(staging_id) AS first_id"),
            expr("count(1) AS copies"),
        )
        .filter("first_id IS NOT NULL AND copies > 1")
    )
    return (
        lines_df.join(duplicates_df, LINE_DEDUP_KEYS)
        .filter("loaded_sales_key IS NOT NULL OR first_id < staging_id")
        .selectExpr(
            "staging_id",
            "ticket_id",
            "ticket_line",
            "total",
            "loaded_sales_key",
            "nullif(first_id, staging_id) AS first_staging_id",
        )
    )
