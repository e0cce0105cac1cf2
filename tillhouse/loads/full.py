"""End-to-end ETL run: load the dimensions, then the sales facts that reference them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillhouse.loads.dimensions import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    STORE_FEED,
    load_dimensions,
)
from tillhouse.loads.sales import SalesPolicy, load_sales
from tillhouse.loads.step import LoadResult
from tillhouse.sources.warehouse import Warehouse

_DIMENSION_STEPS = {
    "products": PRODUCT_FEED,
    "customers": CUSTOMER_FEED,
    "stores": STORE_FEED,
}

_SUMMARY_SCHEMA = (
    "step string, step_no int, pending bigint, rejected bigint, inserted bigint, updated bigint,"
    " linked_lines bigint, batch_id string"
)


def run_full_etl(
    warehouse: Warehouse,
    as_of: date | datetime,
    batch_id: str | None = None,
    policy: SalesPolicy = SalesPolicy(),
) -> DataFrame:
    """Load pending products, customers, stores and sales, in that order, under one batch id.

    Each step commits independently. If a step fails, it is rolled back, the error is logged and
    raised, and later steps are skipped, so sales are never joined to stale dimensions. A rerun
    resumes at the failed step, because completed steps have no pending rows.

    Returns the row counts for each step. `linked_lines` is the number of new fact rows that
    reference a dimension version inserted by that step.
    """
    batch_id = batch_id or f"ETL_COMPLETO_{as_of:%Y%m%d}"
    with warehouse.journal.run("run_full_etl", batch_id) as metrics:
        dimension_results = load_dimensions(
            warehouse, list(_DIMENSION_STEPS.values()), as_of, batch_id
        )
        results = dict(zip(_DIMENSION_STEPS, dimension_results))
        results["sales"] = load_sales(warehouse, as_of, batch_id, policy)
        metrics.update(
            rows_processed=sum(result.pending for result in results.values()),
            rows_inserted=sum(result.inserted for result in results.values()),
            rows_updated=sum(result.updated for result in results.values()),
        )
    linked_counts = _count_linked_lines(warehouse, results)
    summary = [
        {
            "step": name,
            "step_no": step_no,
            "pending": result.pending,
            "rejected": result.rejected,
            "inserted": result.inserted,
            "updated": result.updated,
            "linked_lines": linked_counts.get(name),
            "batch_id": batch_id,
        }
        for step_no, (name, result) in enumerate(results.items(), start=1)
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(summary), _SUMMARY_SCHEMA
    )


def _count_linked_lines(
    warehouse: Warehouse, results: Mapping[str, LoadResult]
) -> dict[str, int]:
    """Count the new fact rows that reference a newly inserted version of each dimension.

    New versions have the highest surrogate keys in their dimension, so a range check avoids a join.
    """
    facts = results["sales"].rows
    if facts is None:
        return dict.fromkeys(_DIMENSION_STEPS, 0)
    snapshot = warehouse.snapshot()
    count_exprs = []
    for name, feed in _DIMENSION_STEPS.items():
        max_key = snapshot.entry(feed.dimension.table.name).last_key or 0
        is_new = col(feed.dimension.key).between(
            max_key - results[name].inserted + 1, max_key
        )
        count_exprs.append(count_if(is_new).alias(name))
    return facts.agg(*count_exprs).first().asDict()
