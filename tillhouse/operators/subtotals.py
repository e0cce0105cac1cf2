"""Cube subtotals for a set of measures, including distinct counts.

A plain cube over three columns with two distinct counts expands every line 24 times before the
shuffle. Here the lines are scanned once and materialized at ticket grain. Each measure is then
pre-aggregated without expansion, and only the aggregated rows are cubed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array, struct

from tillhouse.operators.measures import (
    DISTINCT_COUNTS,
    SUMS,
    measure_aggregate,
    combine_aggregates,
    preaggregate,
)
from tillhouse.scratch import materialized


def compute_subtotals(lines: DataFrame, by: Sequence[str], *measures: str) -> DataFrame:
    """Compute sums and distinct counts for every grouping set of the `by` columns.

    The `by` columns must be non-null, because null in the output marks a rolled-up column.
    """
    additive_measures = {"lines", *measures} - DISTINCT_COUNTS.keys()
    distinct_measures = [name for name in measures if name not in additive_measures]
    distinct_columns = (DISTINCT_COUNTS[name] for name in distinct_measures)
    unused_columns = (column for name, column in SUMS.items() if name not in measures)
    preaggregated, _ = materialized(
        preaggregate(lines, *dict.fromkeys([*by, *distinct_columns])).drop(
            *unused_columns
        )
    )
    base_totals = preaggregate(preaggregated, *by)
    summaries = [
        base_totals.cube(*by).agg(
            *(
                measure_aggregate(base_totals, name)
                for name in sorted(additive_measures)
            )
        )
    ]
    summaries += [
        _compute_distinct_counts(preaggregated, by, name) for name in distinct_measures
    ]
    return (
        combine_aggregates(summaries, by)
        .fillna(0, distinct_measures)
        .select(*by, *measures)
    )


def _compute_distinct_counts(
    lines: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Compute a distinct count for every grouping set.

    Each distinct value, such as a ticket id, is reduced to the set of finest-grain groups it occurs
    in (the `footprint` column). That set is never larger than the result, however many lines the
    value has. Values with the same set contribute to the same subtotals, and most sets are shared
    by many values, so they are counted together before being expanded.
    """
    distinct_column = DISTINCT_COUNTS[measure]
    group_set_counts = (
        lines.filter(f"{distinct_column} IS NOT NULL")
        .groupBy(distinct_column)
        .agg(sort_array(collect_set(struct(*by))).alias("footprint"))
        .groupBy("footprint")
        .count()
    )
    column_options = [(f"finest.{name} AS {name}", f"NULL AS {name}") for name in by]
    _, *subtotal_levels = product(*column_options)
    subtotal_groups_expr = ", ".join(
        f"array_distinct(transform(footprint, finest -> struct({', '.join(level)})))"
        for level in subtotal_levels
    )
    expanded = group_set_counts.selectExpr(
        "count", f"inline(concat(footprint, {subtotal_groups_expr}))"
    )
    return expanded.groupBy(*by).agg(F.sum("count").alias(measure))
