"""Deterministic partitioning of training data."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Repartition and sort by unique `keys`, deriving the number of partitions from `row_count`.

    MLlib seeds its sampling per partition, so a seeded fit is only reproducible if every row keeps
    its partition and position. The number of partitions must therefore not depend on the cluster:
    it is about 30 for a million rows and 1,000 for a billion.
    """
    num_partitions = isqrt(row_count // 1000) + 1
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
