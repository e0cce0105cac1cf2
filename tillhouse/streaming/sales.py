"""Streaming jobs that load sales lines into the sales fact, daily store KPIs and ticket totals.

Ticket deduplication state is unbounded, so it is kept in warehouse tables rather than Spark's
state store. These tables are partitioned by day and ticket hash, and each micro-batch reads and
rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_key
from tillhouse.functions.numbers import MONEY_SUM_TYPE, QUANTITY_SUM_TYPE, ratio
from tillhouse.loads.sales import (
    SalesPolicy,
    append_sales,
    filter_valid_sales,
    make_sales_batch_id,
)
from tillhouse.loads.step import LoadResult, hash_bucket_expr, upsert
from tillhouse.operators.measures import preaggregate, summarize
from tillhouse.schema import STG_SALES
from tillhouse.scratch import materialized
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Arrivals, start_stream

DAILY_STORE_KPIS = "daily_store_kpis"
TICKET_TOTALS = "ticket_totals"

# More buckets mean cheaper rewrites for late data but smaller files. Fixed on the first run.
BUCKETS_PER_DAY = 2

_SEEN_TICKETS = "seen_tickets"
_SEEN_LINES = "seen_ticket_lines"

_STORE_DAY_KEY = ["store_id", "date_key", "date"]
_TICKET_KEY = [*_STORE_DAY_KEY, "ticket_id"]
_LINE_COLUMNS = [*_TICKET_KEY, "ticket_line", "staging_id", "quantity", "total"]
_DAILY_METRICS = ("lines", "tickets", "units", "sales")

_COLUMN_TYPES = STG_SALES.sql_types | {
    "date_key": "int",
    "date": "date",
    "lines": "bigint",
    "tickets": "bigint",
    "copies": "bigint",
    "resent_lines": "bigint",
    "units": QUANTITY_SUM_TYPE,
    "sales": MONEY_SUM_TYPE,
    "avg_ticket": "double",
}


def _get_column_types(*columns: str) -> dict[str, str]:
    return {name: _COLUMN_TYPES[name] for name in columns}


def stream_sales_load(
    warehouse: Warehouse,
    arrivals: Arrivals,
    policy: SalesPolicy = SalesPolicy(),
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Load pending sales lines with the batch load logic, using the latest dimension snapshot."""

    def process_batch(transaction: Transaction, lines: DataFrame) -> LoadResult:
        now, star = clock(), warehouse.star(transaction)
        return append_sales(
            transaction, star, lines, now, make_sales_batch_id(now), policy
        )

    pending_df = arrivals.read(warehouse.spark, STG_SALES).filter("processed = false")
    return start_stream(
        warehouse, "stream_sales_load", arrivals, pending_df, process_batch
    )


def _read_sales_stream(warehouse: Warehouse, arrivals: Arrivals) -> DataFrame:
    lines = filter_valid_sales(arrivals.read(warehouse.spark, STG_SALES))
    return lines.withColumns(
        {"date_key": date_key("sold_at"), "date": expr("date(sold_at)")}
    )


def _day_ticket_bucket_expr(buckets: int) -> str:
    return (
        f"date_key * {buckets}L + {hash_bucket_expr(buckets, 'store_id', 'ticket_id')}"
    )


def stream_daily_store_kpis(
    warehouse: Warehouse, arrivals: Arrivals, buckets: int = BUCKETS_PER_DAY
) -> StreamingQuery:
    """Maintain lines, tickets, units, sales and average ticket per store-day in `daily_store_kpis`.

    Late-arriving lines update the day of the sale, and a ticket is counted once even if it spans
    several micro-batches.
    """
    with warehouse.transaction() as transaction:
        transaction.declare(
            _SEEN_TICKETS,
            _get_column_types(*_TICKET_KEY),
            slice_by=_day_ticket_bucket_expr(buckets),
        )
        kpi_schema = _get_column_types(*_STORE_DAY_KEY, *_DAILY_METRICS, "avg_ticket")
        transaction.declare(DAILY_STORE_KPIS, kpi_schema, slice_by="date_key div 100")
    lines = _read_sales_stream(warehouse, arrivals).select(
        *_TICKET_KEY, "quantity", "total"
    )
    return start_stream(
        warehouse, "stream_daily_store_kpis", arrivals, lines, _upsert_daily_store_kpis
    )


def _upsert_daily_store_kpis(transaction: Transaction, lines: DataFrame) -> LoadResult:
    per_ticket_df, _ = materialized(preaggregate(lines, *_TICKET_KEY))
    tickets_df = per_ticket_df.filter("ticket_id IS NOT NULL").select(_TICKET_KEY)
    new_tickets_df = upsert(
        transaction, _SEEN_TICKETS, tickets_df, _deduplicate_tickets
    ).rows.filter("unseen")
    increments_df = _merge_daily_totals(
        summarize(per_ticket_df, _STORE_DAY_KEY, "lines", "units", "sales"),
        new_tickets_df.selectExpr(*_STORE_DAY_KEY, "1L AS tickets"),
    )
    return upsert(transaction, DAILY_STORE_KPIS, increments_df, _merge_daily_totals)


def _deduplicate_tickets(seen: DataFrame, arrived: DataFrame) -> DataFrame:
    combined_df = seen.selectExpr("*", "false AS new").union(
        arrived.selectExpr("*", "true")
    )
    return combined_df.groupBy(*_TICKET_KEY).agg(bool_and("new").alias("unseen"))


def _merge_daily_totals(some: DataFrame, others: DataFrame) -> DataFrame:
    return (
        some.unionByName(others, allowMissingColumns=True)
        .groupBy(*_STORE_DAY_KEY)
        .agg(
            *(
                F.sum(name).cast(_COLUMN_TYPES[name]).alias(name)
                for name in _DAILY_METRICS
            )
        )
        .fillna({"tickets": 0})
        .withColumn("avg_ticket", ratio("sales", "tickets"))
    )


def stream_ticket_totals(
    warehouse: Warehouse, arrivals: Arrivals, buckets: int = BUCKETS_PER_DAY
) -> StreamingQuery:
    """Maintain lines, units and sales per ticket in `ticket_totals`.

    Tickets are keyed by store, day and ticket id. Lines are deduplicated by keeping the highest
    staging id, regardless of arrival order, and the duplicates are counted in `resent_lines`.
    """
    with warehouse.transaction() as transaction:
        bucket_expr = _day_ticket_bucket_expr(buckets)
        transaction.declare(
            _SEEN_LINES,
            _get_column_types(*_LINE_COLUMNS, "copies"),
            slice_by=bucket_expr,
        )
        totals_schema = _get_column_types(
            *_TICKET_KEY, "lines", "units", "sales", "resent_lines"
        )
        transaction.declare(TICKET_TOTALS, totals_schema, slice_by=bucket_expr)
    lines = (
        _read_sales_stream(warehouse, arrivals)
        .filter(
            "store_id IS NOT NULL AND ticket_id IS NOT NULL AND ticket_line IS NOT NULL"
        )
        .selectExpr(*_LINE_COLUMNS, "1L AS copies")
    )
    return start_stream(
        warehouse, "stream_ticket_totals", arrivals, lines, _upsert_ticket_totals
    )


def _upsert_ticket_totals(transaction: Transaction, rows: DataFrame) -> LoadResult:
    """Upsert ticket lines and recompute the totals for the affected partitions.

    Both tables are partitioned identically, so the rewritten lines cover every total to overwrite.
    """
    lines_result = upsert(
        transaction,
        _SEEN_LINES,
        rows,
        lambda seen, new: _deduplicate_ticket_lines(seen.union(new)),
    )
    resent_count = expr("sum(copies - 1)")
    totals_df = summarize(
        lines_result.rows,
        _TICKET_KEY,
        "lines",
        "units",
        "sales",
        resent_lines=resent_count,
    )
    write_result = transaction.replace_slices(TICKET_TOTALS, totals_df)
    return LoadResult(
        lines_result.pending, updated=write_result.count, rows=write_result.rows
    )


def _deduplicate_ticket_lines(rows: DataFrame) -> DataFrame:
    """Keep the latest row per ticket line. Associative, so it can be reapplied across batches."""
    return rows.groupBy(*_TICKET_KEY, "ticket_line").agg(
        expr("max(staging_id) AS staging_id"),
        expr("max_by(quantity, staging_id) AS quantity"),
        expr("max_by(total, staging_id) AS total"),
        expr("sum(copies) AS copies"),
    )
