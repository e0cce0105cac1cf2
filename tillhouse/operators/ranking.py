"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned into blocks and materialized, which keeps the block boundaries stable.
Each task then computes values within its own block and adds the offset from all preceding blocks.
Only one summary row per block is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Context, Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.scratch import materialized

SortOrder = Sequence[Column | str]

_DECIMAL_CONTEXT = Context(prec=38)

# The histogram is exact if every value gets its own bin, and no job has more partitions than this.
_BLOCK_SIZES_EXPR = f"histogram_numeric(_block, {2**31 - 1})"
# In each partition, `monotonically_increasing_id` starts at the partition id times this value.
_SERIALS_PER_BLOCK = 2**33


class _MaterializedBlocks(NamedTuple):
    """Materialized rows, plus the row count of each block if it was observed during the write."""

    rows: DataFrame
    sizes: dict[int, int] | None = None


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: SortOrder = (),
    start: int = 1,
    apart: str | None = None,
) -> DataFrame:
    """Add a bigint column `key` that numbers the rows consecutively from `start`.

    If `order_by` has no ties, the keys are independent of the input partitioning. Without
    `order_by`, rows are numbered in their existing order, which needs no shuffle or second pass.
    `apart` names a boolean column; a downstream filter on it reads only the matching rows.
    """
    blocks = _materialize_blocks(df, order_by, apart)
    keyed_df = blocks.rows.withColumn(
        key, _global_row_number(_collect_block_summaries(blocks), start)
    )
    return keyed_df.drop("_block", "_serial")


def with_running_totals(
    df: DataFrame, order_by: SortOrder, amount_column: str
) -> DataFrame:
    """Add a 1-based row number `place`, and a decimal column's `running_total` and `grand_total`."""
    blocks = _materialize_blocks(df, order_by)
    summaries = _collect_block_summaries(blocks, F.sum(amount_column).alias("amount"))
    amount_type = df.schema[amount_column].dataType
    offsets, total = {}, Decimal(0)
    for block in summaries:
        offsets[block["_block"]] = total
        total = _DECIMAL_CONTEXT.add(total, block["amount"] or 0)
    block_window = Window.partitionBy("_block").orderBy("_serial")
    running_total = F.sum(amount_column).over(block_window).cast(
        amount_type
    ) + _lookup_by_block(offsets, "BD")
    return blocks.rows.withColumns(
        {
            "place": _global_row_number(summaries, 1),
            "running_total": running_total.cast(amount_type),
            "grand_total": lit(total).cast(amount_type),
        }
    ).drop("_block", "_serial")


def _materialize_blocks(
    df: DataFrame, order_by: SortOrder, apart: str | None = None
) -> _MaterializedBlocks:
    select_exprs = (
        "*",
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _serial",
    )
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        materialized_df, _ = materialized(df.selectExpr(*select_exprs), apart=apart)
        return _MaterializedBlocks(materialized_df)
    materialized_df, metrics = materialized(
        df.selectExpr(*select_exprs), apart=apart, sizes=expr(_BLOCK_SIZES_EXPR)
    )
    return _MaterializedBlocks(
        materialized_df, {block: int(size) for block, size in metrics["sizes"] or ()}
    )


def _collect_block_summaries(
    blocks: _MaterializedBlocks, *extra_aggregates: Column
) -> list[Row]:
    if blocks.sizes is not None and not extra_aggregates:
        return [
            Row(_block=block, rows=size, first_serial=block * _SERIALS_PER_BLOCK)
            for block, size in sorted(blocks.sizes.items())
        ]
    summaries = blocks.rows.groupBy("_block").agg(
        expr("count(1) AS rows"),
        expr("min(_serial) AS first_serial"),
        *extra_aggregates,
    )
    return sorted(summaries.collect(), key=lambda block: block["_block"])


def _global_row_number(summaries: Sequence[Row], start: int) -> Column:
    offsets = {}
    for block in summaries:
        offsets[block["_block"]] = start - block["first_serial"]
        start += block["rows"]
    return col("_serial") + _lookup_by_block(offsets, "L")


def _lookup_by_block(values: Mapping[int, int | Decimal], type_suffix: str) -> Column:
    """Look up the value for each row's block in an array of SQL literals with `type_suffix`."""
    literals = (
        f"{values.get(block, 0)}{type_suffix}"
        for block in range(max(values, default=0) + 1)
    )
    return expr(f"array({', '.join(literals)})[_block]")
