"""Sales fact measures and aggregation helpers shared by all reports.

Sums ignore nulls and are null if every input is null; duplicate lines and refunds are included.
Distinct counts are exact, ignore nulls and count surrogate keys, so two versions of a customer
count as two customers. Ratios are unrounded ratios of sums and are null if the denominator is zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from tillhouse.functions.dates import YEAR_MONTH
from tillhouse.functions.numbers import exact_sum, percent, ratio
from tillhouse.scratch import materialize_lookups

# Measure name -> decimal column to sum.
SUMS = {
    "units": "quantity",
    "sales": "total",
    "discounts": "discount",
    "taxes": "tax",
    "margin": "margin",
}

# Measure name -> column whose distinct values are counted.
DISTINCT_COUNTS = {
    "tickets": "ticket_id",
    "customers": "customer_key",
    "products": "product_key",
    "stores": "store_key",
}

# Measure name -> (formula, numerator, denominator).
RATIOS = {
    "avg_line": (ratio, "sales", "lines"),
    "avg_ticket": (ratio, "sales", "tickets"),
    "avg_price": (ratio, "sales", "units"),
    "units_per_ticket": (ratio, "units", "tickets"),
    "value_per_customer": (ratio, "sales", "customers"),
    "purchase_frequency": (ratio, "tickets", "customers"),
    "margin_pct": (percent, "margin", "sales"),
}

_LINE_COUNT = "line_count"
_TICKET_COUNT = "ticket_count"

_LINES_PER_TASK = 250_000
# Small enough to always broadcast; any key beyond this limit has under 0.1% of all lines.
_MOST_CROWDED_KEYS = 1000


def preaggregate(lines: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate lines by `keys` into a form that `summarize` accepts in place of raw lines.

    Doing this before a join reduces a hot key, such as a best-selling product, to one row. Amount
    columns that are unused downstream are pruned and never read.
    """
    return lines.groupBy(*keys).agg(*_additive_aggregates(lines))


def preaggregate_tickets(lines: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate and materialize tickets so they can be counted by any `keys` without a shuffle.

    Nearly every ticket has a single day, store and customer. A ticket whose lines match on all
    `keys` belongs to one group at any grain, so its id is replaced with an additive count of 1.
    Only the remaining tickets, such as reused ids, keep their id and still need a distinct count.
    """
    single_value_checks = (
        f"min({key}) <=> max({key}) AND count({key}) IN (0, count(1))" for key in keys
    )
    is_single_group = " AND ".join(["ticket_id IS NOT NULL", *single_value_checks])
    (tickets,) = materialize_lookups(
        lines.groupBy("ticket_id")
        .agg(
            *(F.min(key).alias(key) for key in keys),
            *_additive_aggregates(lines),
            expr(f"bigint({is_single_group}) AS {_TICKET_COUNT}"),
        )
        .withColumn("ticket_id", expr(f"if({_TICKET_COUNT} = 0, ticket_id, NULL)"))
    )
    (multi_group_ids,) = materialize_lookups(
        tickets.filter(f"{_TICKET_COUNT} = 0").selectExpr("ticket_id AS scattered")
    )
    multi_group_lines = lines.join(
        multi_group_ids, expr("ticket_id <=> scattered"), "left_semi"
    )
    (multi_group_totals,) = materialize_lookups(
        preaggregate(multi_group_lines, "ticket_id", *keys)
    )
    return tickets.filter(f"{_TICKET_COUNT} = 1").unionByName(
        multi_group_totals, allowMissingColumns=True
    )


def preaggregate_within_groups(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-count tickets within each `by` group so `summarize` needs one shuffle instead of two.

    Intended for groups too small to benefit from map-side aggregation. Each group is sorted by
    ticket in a single task, and each ticket id is replaced with a count of 1 on its first line.
    Large groups must be separated out first with `split_hot_keys`.
    """
    previous_ticket_id = lag("ticket_id").over(
        Window.partitionBy(*by).orderBy("ticket_id")
    )
    is_first_line = ~col("ticket_id").eqNullSafe(previous_ticket_id)
    flagged_lines = lines.withColumn(_TICKET_COUNT, is_first_line.cast("bigint"))
    return flagged_lines.withColumn("ticket_id", expr("string(NULL)"))


def split_hot_keys(
    lines: DataFrame, line_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (regular, hot), where a hot key has too many lines for one task.

    `line_counts` contains the key columns and a `lines` count. If there are no hot keys, adaptive
    query execution eliminates the second DataFrame without scanning it.
    """
    keys = line_counts.drop("lines").columns
    hot_keys = (
        line_counts.filter(col("lines") > _LINES_PER_TASK)
        .orderBy(desc("lines"), *keys)
        .limit(_MOST_CROWDED_KEYS)
        .select(struct(*keys).alias("crowded"))
    )
    join_condition = struct(*keys) == col("crowded")
    return lines.join(hot_keys, join_condition, "left_anti"), lines.join(
        hot_keys, join_condition, "left_semi"
    )


def repartition_by_month(
    lines: DataFrame, line_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition lines by month, co-locating lines that share `keys` within each month.

    Each partition holds a single month, and its id is added as the `task` column. `line_counts` has
    the number of `lines` per `date_key`, which determines how many partitions each month gets.
    """
    month = expr(f"coalesce({YEAR_MONTH}, 0)")
    offsets = {}
    partition_counts = {}
    num_partitions = 0
    for year_month, line_count in sorted(
        line_counts.groupBy(month).sum("lines").collect()
    ):
        offsets[year_month], partition_counts[year_month] = (
            num_partitions,
            line_count // _LINES_PER_TASK + 1,
        )
        num_partitions += partition_counts[year_month]

    def lookup_by_month(values: Mapping[int, int]) -> Column:
        map_entries = ", ".join(f"{key}, {value}" for key, value in values.items())
        return expr(f"CAST(map({map_entries}) AS map<int, int>)")[month]

    partition_id = lookup_by_month(offsets) + pmod(
        F.hash(*keys), lookup_by_month(partition_counts)
    )
    return lines.withColumn("task", partition_id).repartitionById(
        max(num_partitions, 1), "task"
    )


def preaggregated_tickets_expr(lines: DataFrame) -> str:
    """Return a SQL expression for a row's pre-aggregated ticket count, or 0 if there is none."""
    return _TICKET_COUNT if _TICKET_COUNT in lines.columns else "0L"


def summarize(
    lines: DataFrame, by: Sequence[str], *measures: str, **extra_aggregates: Column
) -> DataFrame:
    """Return one row per `by` group, with the named measures and any `extra_aggregates`."""
    aggregates = [
        measure_aggregate(lines, name) for name in _resolve_base_measures(measures)
    ]
    aggregates += [column.alias(name) for name, column in extra_aggregates.items()]
    return (
        lines.groupBy(*by)
        .agg(*aggregates)
        .select(*by, *map(_final_measure_column, measures), *extra_aggregates)
    )


def summarize_multi_pass(
    lines: DataFrame, by: Sequence[str], *measures: str
) -> DataFrame:
    """Like `summarize`, but compute each distinct count in a separate pass.

    Intended for few groups over input that is cheap to scan, such as a fact table by period. A
    single aggregation would shuffle every ticket with its own partial sums, and each additional
    distinct count would duplicate every line. Here each pass reads only its own columns and the
    results are combined per group, which shuffles as little as a third of the bytes.
    """
    distinct_measures = [
        name for name in _resolve_base_measures(measures) if name in DISTINCT_COUNTS
    ]
    return _aggregate_in_passes(lines, lines, distinct_measures, by, measures)


def summarize_partitioned(
    lines: DataFrame, count: int, by: Sequence[str], *measures: str
) -> DataFrame:
    """Like `summarize` with distinct counts, in a single scan of up to `count` lines.

    A distinct count keeps every value that a task sees in memory. Here the number of partitions
    scales with `count`, so memory per task is independent of both table size and file size.
    """
    base_measures = _resolve_base_measures(measures)
    distinct_columns = [
        DISTINCT_COUNTS[name] for name in base_measures if name in DISTINCT_COUNTS
    ]
    num_partitions = max(
        count // _LINES_PER_TASK + 1, lines.sparkSession.sparkContext.defaultParallelism
    )

    def repartition_and_aggregate(df: DataFrame, *keys: str) -> DataFrame:
        return preaggregate(df.repartition(num_partitions, *keys), *keys)

    # Salt the first aggregation by `sales_key` range so that a huge ticket is spread across tasks.
    salt_expr = (
        f"sales_key div {_LINES_PER_TASK}" if "sales_key" in lines.columns else "0"
    )
    partial_totals = repartition_and_aggregate(
        lines.withColumn("_run", expr(salt_expr)), *by, *distinct_columns, "_run"
    ).drop("_run")
    # Explode to one row per distinct-count column; only the first of these rows keeps the sums.
    tag_by_column = {
        name: name if name in distinct_columns else distinct_columns[0]
        for name in partial_totals.columns
        if name not in by
    }
    exploded = partial_totals.withColumn(
        "_own", explode(lit(distinct_columns))
    ).withColumns(
        {
            name: when(col("_own") == tag, col(name))
            for name, tag in tag_by_column.items()
        }
    )
    distinct_values = repartition_and_aggregate(exploded, *by, *distinct_columns)
    aggregates = (
        (
            F.count(DISTINCT_COUNTS[name]).alias(name)
            if name in DISTINCT_COUNTS
            else measure_aggregate(distinct_values, name)
        )
        for name in base_measures
    )
    return (
        distinct_values.groupBy(*by)
        .agg(*aggregates)
        .select(*by, *map(_final_measure_column, measures))
    )


def summarize_sorted(lines: DataFrame, by: Sequence[str], *measures: str) -> DataFrame:
    """Like `summarize` with one shuffle, for small groups such as those left by `split_hot_keys`.

    Tickets are dense-ranked within each group, so the highest rank is the ticket count. Unlike with
    `preaggregate_within_groups`, Spark then aggregates without a hash table regardless of the
    session configuration, which a view cannot control.
    """
    ticket_window = Window.partitionBy(*by).orderBy(asc_nulls_last("ticket_id"))
    ranked_lines = lines.withColumn("_ticket_number", dense_rank().over(ticket_window))
    ticket_count = expr("coalesce(max_by(_ticket_number, ticket_id), 0L)")
    other_measures = (
        name for name in _resolve_base_measures(measures) if name != "tickets"
    )
    return summarize(ranked_lines, by, *other_measures, tickets=ticket_count).select(
        *by, *map(_final_measure_column, measures)
    )


def summarize_by_dimension(
    lines: DataFrame, dimension: DataFrame, *measures: str
) -> DataFrame:
    """Like `summarize`, but group by the attributes of a dimension.

    `dimension` has a surrogate key followed by the attributes to group by. Lines are pre-aggregated
    by key before the join; only distinct counts of other columns need to join the raw lines.
    """
    key, *by = dimension.columns
    distinct_measures = [
        name
        for name in _resolve_base_measures(measures)
        if DISTINCT_COUNTS.get(name, key) != key
    ]
    totals_by_key = preaggregate(lines, key).join(dimension, key)
    return _aggregate_in_passes(
        totals_by_key, lines.join(dimension, key), distinct_measures, by, measures
    )


def _aggregate_in_passes(
    totals: DataFrame,
    lines: DataFrame,
    distinct_measures: list[str],
    by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute each of `distinct_measures` in its own pass over `lines`, the rest from `totals`."""
    other_measures = sorted(
        {"lines", *_resolve_base_measures(measures)} - set(distinct_measures)
    )
    summaries = [
        summarize(totals, by, *other_measures),
        *(summarize(lines, by, name) for name in distinct_measures),
    ]
    return combine_aggregates(summaries, by).select(
        *by, *map(_final_measure_column, measures)
    )


def combine_aggregates(summaries: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine DataFrames with one row per `by` group, equivalent to a null-safe full outer join."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    aggregates = (
        expr(f"max({name}) AS {name}") for name in unioned.columns if name not in by
    )
    return unioned.groupBy(*by).agg(*aggregates)


def summarize_top(
    lines: DataFrame,
    dimension: DataFrame,
    rank_by: str,
    n: int,
    *measures: str,
    **extra_aggregates: Column,
) -> DataFrame:
    """Like `summarize_by_dimension`, for the top `n` groups by the sum `rank_by`, descending.

    Ties are broken by the attributes. The top groups are selected from sums alone, and only their
    lines are used for the other measures. This avoids shuffling the tickets of every other group.
    """
    key, *by = dimension.columns
    sort_order = [desc(rank_by), *by]
    totals = summarize_by_dimension(lines, dimension, rank_by)
    # Shuffle lines with a numeric group id, which is much smaller than the group's attributes.
    group_columns = struct(*by).alias(
        "attributes"
    ), monotonically_increasing_id().alias("leader")
    top_groups = totals.orderBy(*sort_order).limit(n).select(*group_columns)
    (top_members,) = materialize_lookups(
        dimension.join(top_groups, struct(*by) == col("attributes")).drop("attributes")
    )
    top_lines = lines.join(top_members.select(key, "leader"), key)
    return (
        summarize(top_lines, ["leader"], *measures, **extra_aggregates)
        .join(top_members.drop(key).distinct(), "leader")
        .select(*by, *measures, *extra_aggregates)
        .orderBy(*sort_order)
        .limit(n)
    )


def measure_aggregate(lines: DataFrame, measure: str) -> Column:
    """Return the aggregate expression for a base measure: "lines", a sum or a distinct count."""
    if measure == "lines":
        return _count_lines(lines).alias(measure)
    if measure in SUMS:
        return _sum_column(lines, SUMS[measure]).alias(measure)
    if measure == "tickets" and _TICKET_COUNT in lines.columns:
        return expr(
            f"count(DISTINCT ticket_id) + coalesce(sum({_TICKET_COUNT}), 0) AS tickets"
        )
    if measure in DISTINCT_COUNTS:
        return expr(f"count(DISTINCT {DISTINCT_COUNTS[measure]}) AS {measure}")
    valid_measures = ["lines", *SUMS, *DISTINCT_COUNTS, *RATIOS]
    raise ValueError(f"unknown measure {measure!r}; choose from {valid_measures}")


def _additive_aggregates(lines: DataFrame) -> list[Column]:
    input_columns = lines.columns
    aggregates = [_count_lines(lines).alias(_LINE_COUNT)]
    aggregates += [
        _sum_column(lines, name).alias(name)
        for name in SUMS.values()
        if name in input_columns
    ]
    if _TICKET_COUNT in input_columns:
        aggregates.append(F.sum(_TICKET_COUNT).alias(_TICKET_COUNT))
    return aggregates


def _sum_column(lines: DataFrame, column: str) -> Column:
    return exact_sum(column, lines.schema[column].dataType)


def _count_lines(lines: DataFrame) -> Column:
    is_preaggregated = _LINE_COUNT in lines.columns
    return expr(f"coalesce(sum({_LINE_COUNT}), 0)" if is_preaggregated else "count(1)")


def _resolve_base_measures(measures: Sequence[str]) -> list[str]:
    dependencies = (
        RATIOS[name][1:] if name in RATIOS else (name,) for name in measures
    )
    return list(dict.fromkeys(name for names in dependencies for name in names))


def _final_measure_column(measure: str) -> Column | str:
    if measure not in RATIOS:
        return measure
    formula, numerator, denominator = RATIOS[measure]
    return formula(numerator, denominator).alias(measure)
