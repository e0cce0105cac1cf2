"""Sketch-based approximate reports that avoid the full shuffle an exact result would need."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tillhouse.operators.lookup import lookup_join, hide_partitioning
from tillhouse.operators.measures import DISTINCT_COUNTS, summarize
from tillhouse.operators.ranking import assign_keys
from tillhouse.scratch import materialized
from tillhouse.sources.warehouse import Source, open_star

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SKETCH_MEASURES = ("tickets", "customers")

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def monthly_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and HyperLogLog sketches of tickets and customers per month."""
    # Hash first so that empty ticket ids are counted; the sketch ignores empty strings.
    sketches = [
        expr(
            f"hll_sketch_agg(if({DISTINCT_COUNTS[name]} IS NULL, NULL,"
            f" xxhash64({DISTINCT_COUNTS[name]})), {_HLL_LG_CONFIG_K}) AS {name}"
        )
        for name in _SKETCH_MEASURES
    ]
    lines = open_star(spark, source).dated("fact_sales", "year", "month")
    return lines.groupBy("year", "month").agg(expr("count(1) AS lines"), *sketches)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the `monthly_sketches` output of several batches into one row per month."""
    union_aggs = [hll_union_agg(name).alias(name) for name in _SKETCH_MEASURES]
    return sketches.groupBy("year", "month").agg(
        expr("sum(lines) AS lines"), *union_aggs
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickets and customers by month, year and overall from `monthly_sketches`.

    A null month or year marks a rollup row. Filter the sketches first to estimate any other period.
    """
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_estimate")
        for name in _SKETCH_MEASURES
    ]
    return sketches.rollup("year", "month").agg(expr("sum(lines) AS lines"), *estimates)


def approx_ticket_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ticket value per store.

    Each result is an actual ticket value, with a relative rank error of at most 1 / `accuracy`.
    """
    lines = open_star(spark, source).table("fact_sales").filter("ticket_id IS NOT NULL")
    tickets = summarize(lines, ["store_key", "date_key", "ticket_id"], "sales")
    percentiles_agg = percentile_approx("sales", list(_PERCENTILES.values()), accuracy)
    percentile_exprs = [
        f"found[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)
    ]
    # The sketch stores doubles, which lose cent precision on amounts with more than 15 digits.
    is_imprecise = expr(" OR ".join(f"abs({name}) >= 1E13" for name in _PERCENTILES))
    store_percentiles, metrics = materialized(
        tickets.groupBy("store_key")
        .agg(expr("count(1) AS tickets"), percentiles_agg.alias("found"))
        .selectExpr("store_key", "tickets", *percentile_exprs),
        blurred=bool_or(is_imprecise),
    )
    if not metrics["blurred"]:
        return store_percentiles
    fallback_tickets = tickets.join(
        store_percentiles.filter(is_imprecise), "store_key", "left_semi"
    )
    return store_percentiles.filter(~is_imprecise).union(
        _compute_exact_percentiles(fallback_tickets)
    )


def _compute_exact_percentiles(tickets: DataFrame) -> DataFrame:
    ranked = assign_keys(
        tickets, "position", ["store_key", "sales", "date_key", "ticket_id"]
    )
    store_offsets = ranked.groupBy("store_key").agg(
        expr("min(position) - 1 AS before"), expr("count(1) AS tickets")
    )
    percentile_aggs = (
        expr(
            f"min(if(position - before >= {quantile} * tickets, sales, NULL)) AS {name}"
        )
        for name, quantile in _PERCENTILES.items()
    )
    with_offsets = hide_partitioning(
        lookup_join(ranked, store_offsets, "store_key"), "store_key"
    )
    return with_offsets.groupBy("store_key", "tickets").agg(*percentile_aggs)


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the product keys on at least `min_share` of all lines, using a frequent-items sketch.

    Each count is off by at most `error` times the total line count, and no key with a share below
    `min_share - error` is reported. Memory usage is independent of the number of products.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # The error of a sketch with m counters is under 3.5 / m; keep that below half of `error`.
    num_counters = math.ceil(7 / error)
    cutoff = min_share - error / 2
    lines = open_star(spark, source).table("fact_sales")
    return (
        lines.groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr("count(1) AS lines"),
            expr(f"approx_top_k_accumulate(product_key, {num_counters}) AS sketch"),
        )
        # Group by a constant so that an empty table, which has no sketch to read, yields no row.
        .groupBy(lit(True))
        .agg(
            expr("sum(lines) AS all_lines"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "all_lines", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
        )
        .filter(col("count") >= col("all_lines") * cutoff)
        .selectExpr("item AS product_key", "count AS lines_estimate", "all_lines")
    )
