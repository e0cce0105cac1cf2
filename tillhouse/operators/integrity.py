"""The checks that a database would make with unique and foreign keys, as jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from tillhouse.scratch import materialize_lookups


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key with its `row_count`. Keys that contain a null are skipped."""
    complete = rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return complete.groupBy(*keys).agg(expr("count(1) AS row_count"))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that more than one row holds, each with its `row_count`."""
    return count_by_key(rows, keys).filter("row_count > 1")


def summarize_id_blocks(rows: DataFrame, id_column: str) -> DataFrame:
    """Each `block` of 64 integer ids in use: its `rows`, distinct `ids`, and `low` and `high` id.

    A block's ids are the bits of one bigint, so consecutive ids shuffle as one row in 64.
    """
    return rows.groupBy(shiftright(id_column, 6).alias("block")).agg(
        expr("count(1) AS rows"),
        expr(f"bit_count(bit_or(shiftleft(1L, int({id_column} & 63)))) AS ids"),
        F.min(id_column).alias("low"),
        F.max(id_column).alias("high"),
    )


def find_duplicate_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """`repeated_keys` for a surrogate key; it counts only in blocks that have a repeat."""
    (crowded,) = materialize_lookups(
        summarize_id_blocks(rows, id_column).filter("rows > ids").select("block")
    )
    suspects = rows.join(
        crowded, shiftright(id_column, 6) == crowded["block"], "left_semi"
    )
    return find_duplicate_keys(suspects, [id_column])


def find_orphan_keys(
    rows: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The keys that `known` lacks, each with its `row_count`. Rows are counted before the join."""
    return count_by_key(rows, keys).join(known, list(keys), "left_anti")
