"""As-of lookups: find the dimension version that was valid on a given date.

A date range join compares every fact row with every version of its business key, which is very
expensive when the best-selling product also changes price daily. Each business key's history is
therefore collapsed into one row listing the dates on which its surrogate key changes. A lookup
then needs only an equi-join and a binary search, and overlapping versions cannot duplicate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lag

from tillhouse.operators.lookup import lookup_join
from tillhouse.scratch import materialized

# Interval width in days for open-ended versions, large enough to cover all later dates.
_OPEN_END_DAY = 2**32

# A search with more steps than this does not share a codegen stage with the next lookup.
_LINEAR_SEARCH_LIMIT = 4


@dataclass(frozen=True)
class Timeline:
    """An index of surrogate key changes for each value of the business key column `by`.

    The `turns` column is a sorted array of (since, holder) structs, at most one per day. `since`
    is the number of days since the epoch. `holder` is the highest surrogate key valid from that
    day, or null during a gap in the history.
    """

    members: DataFrame
    by: str
    key: str
    most_turns: int

    @classmethod
    def of(cls, dimension_df: DataFrame, by: str, key: str) -> Timeline:
        """Build the timeline from `valid_from` and the inclusive `valid_to`."""
        previous_key = lag("holder").over(Window.partitionBy(by).orderBy("since"))
        members_df, metrics = materialized(
            _compute_effective_keys(dimension_df, by, key)
            .withColumn("before", previous_key)
            .filter("NOT (holder <=> before)")
            .groupBy(by)
            .agg(expr("sort_array(collect_list(struct(since, holder))) AS turns")),
            most_turns=expr("coalesce(max(size(turns)), 0)"),
        )
        return cls(members_df, by, key, metrics["most_turns"])

    def look_up(self, df: DataFrame, date_expr: str) -> DataFrame:
        """Add the surrogate key valid on `date_expr`, a SQL expression, or null if none matches."""
        joined_df = lookup_join(df, self.members, self.by)
        search_df = joined_df.selectExpr(
            "*", f"unix_date({date_expr}) AS _day", "-1 AS _at"
        )
        num_steps = self.most_turns.bit_length()
        # Use one projection per binary search step to stay within whole-stage codegen.
        for power in reversed(range(num_steps)):
            probe_index = f"_at + {2**power}"
            next_index = expr(
                f"if(get(turns, {probe_index}).since <= _day, {probe_index}, _at)"
            )
            search_df = search_df.withColumn("_at", next_index)
        result_df = search_df.withColumn(self.key, expr("get(turns, _at).holder"))
        result_df = result_df.drop("turns", "_day", "_at")
        # Several long searches would generate one method of over 8,000 bytes, which the JVM does
        # not JIT-compile. This coalesce merges no partitions but ends the codegen stage.
        return (
            result_df.coalesce(2**31 - 1)
            if num_steps > _LINEAR_SEARCH_LIMIT
            else result_df
        )


def _compute_effective_keys(dimension_df: DataFrame, by: str, key: str) -> DataFrame:
    """Return the highest valid surrogate key on each date it may change, without a self-join.

    As in a sparse table, each validity range is covered by two intervals whose width is a power
    of two: one starting on its first day and one ending on its last. Among intervals of equal
    width, those covering a date started less than that width before it, so a sliding window
    finds them.
    """
    intervals_df = (
        dimension_df.filter("valid_to IS NULL OR valid_to >= valid_from")
        .selectExpr(
            by,
            key,
            "unix_date(valid_from) AS first",
            "unix_date(valid_to) + 1L AS after",
        )
        .withColumn("width", expr("shiftleft(1L, length(bin(after - first)) - 1)"))
        .selectExpr(
            by,
            f"coalesce(width, {_OPEN_END_DAY}) AS width",
            f"stack(3, bigint(first), {key}, after - width, {key}, after, NULL) AS (since, key)",
        )
        .filter("since IS NOT NULL")
    )
    # At most 33 widths exist, and only those in use need a window. `greatest` needs at least two.
    width_rows = intervals_df.select("width").distinct().collect()
    widths = sorted({1, _OPEN_END_DAY, *(row.width for row in width_rows)})
    boundaries_df = intervals_df.groupBy(by, "since").agg(
        *(
            expr(f"max(if(width = {width}, key, NULL)) AS key_{width}")
            for width in widths
        )
    )
    window = Window.partitionBy(by).orderBy("since")
    max_keys = (
        F.max(f"key_{width}").over(window.rangeBetween(1 - width, 0))
        for width in widths
    )
    return boundaries_df.select(by, "since", greatest(*max_keys).alias("holder"))
