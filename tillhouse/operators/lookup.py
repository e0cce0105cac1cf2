"""Skew-tolerant lookup joins and surrogate key resolution for versioned dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr


def hide_partitioning(df: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows, with their partitioning by `keys` hidden from the query planner.

    Adaptive query execution (AQE) splits skewed join partitions, but not if the join shares its
    partitioning with an adjacent aggregation on the same keys. The planner treats `greatest(k, k)`
    as a new column, which forces a separate shuffle for that aggregation.
    """
    return df.withColumns({key: expr(f"greatest(`{key}`, `{key}`)") for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a large DataFrame, possibly skewed on a key or on null, to a lookup grouped by key.

    Spark broadcasts the lookup if it is under the broadcast threshold, and otherwise splits skewed
    partitions.
    """
    return df.join(hide_partitioning(lookup_df, *keys), list(keys), how)


def nullable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on a bigint key that is often null, such as the customer key of a sale.

    Null keys are salted with `row_id`, so a shuffle join spreads them evenly across partitions.
    """
    join_condition = col(key).isNotNull() & (coalesce(key, row_id) == col("_matched"))
    return df.join(
        lookup_df.withColumnRenamed(key, "_matched"), join_condition, "left"
    ).drop("_matched")


def get_current_keys(dimension: DataFrame, by: str, surrogate_key: str) -> DataFrame:
    """Return the highest surrogate key among the current versions for each value of `by`.

    Taking the highest prevents a member with two current versions from duplicating fact rows.
    """
    return (
        dimension.filter("is_current")
        .groupBy(by)
        .agg(F.max(surrogate_key).alias(surrogate_key))
    )


def get_superseded_keys(
    dimension: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    """Map the surrogate key of each superseded version to its member's `current_key`."""
    current_keys = get_current_keys(
        dimension, business_key, surrogate_key
    ).withColumnRenamed(surrogate_key, "current_key")
    return (
        lookup_join(
            dimension.select(surrogate_key, business_key),
            current_keys,
            business_key,
            how="inner",
        )
        .filter(f"{surrogate_key} != current_key")
        .select(surrogate_key, "current_key")
    )


def restate_keys(
    facts: DataFrame, superseded_keys: DataFrame, surrogate_key: str
) -> DataFrame:
    """Remap fact keys to current dimension versions, using the output of `get_superseded_keys`.

    A key is left unchanged if it is null or unknown, or if its member has no current version.
    """
    joined = facts.join(superseded_keys, surrogate_key, "left")
    return joined.withColumn(
        surrogate_key, coalesce("current_key", surrogate_key)
    ).select(facts.columns)
