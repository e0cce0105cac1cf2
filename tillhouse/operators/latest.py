"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_by` with nulls first.

    The last `order_by` column must be non-null and unique within a key. This uses an aggregation
    rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Avoid structs so that fixed-width columns use hash aggregation, which needs no sort.
        latest_values = [
            expr(f"max_by(`{name}`, `{order_by[0]}`) AS `{name}`")
            for name in value_columns
        ]
        return df.groupBy(*keys).agg(*latest_values).select(df.columns)
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*").select(df.columns)
    )
