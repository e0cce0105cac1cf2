"""Initial loads: populate the calendar, import historical data and seed dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from tillhouse.functions.calendar import Calendar
from tillhouse.loads.sales import COST_RATIO
from tillhouse.loads.step import LoadResult, refresh_table, run_step
from tillhouse.operators.conform import required, split_by_rules, align_to_schema
from tillhouse.operators.history import ARRIVAL_ORDER
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import assign_keys
from tillhouse.parallel import run_concurrently
from tillhouse.schema import DIM_DATE, ETL_RUN_LOG, PRODUCT, STORE, TABLES, Dimension
from tillhouse.sources.journal import aggregate_run_events
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse

# Prepended to the category to form a seeded product's description.
SEED_DESCRIPTION_PREFIX = "Producto de ejemplo de la categoría "


def bootstrap(
    spark: SparkSession,
    root: str,
    as_of: date | datetime,
    history: Mapping[str, DataFrame] | None = None,
    calendar: Calendar = Calendar(),
) -> Warehouse:
    """Create the warehouse under `root`, load its calendar and import `history`, keyed by table name.

    History is stored unchanged, including keys and superseded versions. Only empty tables are
    loaded, so a rerun neither drops nor duplicates rows.
    """

    def load(transaction: Transaction) -> LoadResult:
        def load_if_empty(table_name: str) -> int:
            if transaction.entry(table_name).filled:
                return 0
            if table_name == DIM_DATE.name:
                return _write_calendar(transaction, calendar, as_of).inserted
            return transaction.append(
                table_name,
                align_to_schema(history[table_name], TABLES[table_name], as_of),
            ).count

        table_names = {*(history or {}), DIM_DATE.name}
        row_count = sum(
            run_concurrently(
                spark, *(partial(load_if_empty, name) for name in table_names)
            )
        )
        return LoadResult(pending=row_count, inserted=row_count)

    warehouse = Warehouse.create(spark, root)
    run_step(warehouse, "bootstrap", load)
    return warehouse


def load_calendar(
    warehouse: Warehouse, calendar: Calendar, as_of: date | datetime
) -> LoadResult:
    """Overwrite the date dimension, for example to add years. Reports then use the new calendar."""
    load = partial(_write_calendar, calendar=calendar, as_of=as_of)
    return run_step(warehouse, "fill_calendar", load)


def _write_calendar(
    transaction: Transaction, calendar: Calendar, as_of: date | datetime
) -> LoadResult:
    days = align_to_schema(calendar.days(transaction.spark), DIM_DATE, as_of)
    transaction.set_property("calendar", asdict(calendar))
    return LoadResult.of(transaction.replace(DIM_DATE.name, days))


def import_run_log(warehouse: Warehouse, events: DataFrame) -> LoadResult:
    """Aggregate an external system's log events into runs and write them to the run log.

    This overwrites any previous import. The warehouse's own runs are always listed alongside them.
    """
    return refresh_table(
        warehouse, ETL_RUN_LOG.name, lambda _: aggregate_run_events(events)
    )


def seed_products(
    warehouse: Warehouse, catalogue: DataFrame, valid_from: date, as_of: date | datetime
) -> LoadResult:
    """Seed an empty product dimension from a catalogue, assigning keys in SKU order.

    The catalogue has no costs, so they are derived from the same flat `COST_RATIO` used for sales.
    """
    products = _prepare_seed_members(
        catalogue,
        PRODUCT,
        ["sku", "name", "category"],
        ["subcategory", "brand", "sale_price"],
    )
    derived_columns = {
        "description": concat(lit(SEED_DESCRIPTION_PREFIX), "category"),
        "cost_price": col("sale_price") * lit(COST_RATIO),
        "margin_pct": lit((1 - COST_RATIO) * 100),
    }
    return _seed_dimension(
        warehouse, PRODUCT, products.withColumns(derived_columns), valid_from, as_of
    )


def seed_stores(
    warehouse: Warehouse,
    store_list: DataFrame,
    valid_from: date,
    as_of: date | datetime,
) -> LoadResult:
    """Seed an empty store dimension from a store list, assigning keys in store code order."""
    required_columns = ["store_code", "store_name", "city", "province", "region"]
    stores = _prepare_seed_members(store_list, STORE, required_columns, ["store_type"])
    return _seed_dimension(warehouse, STORE, stores, valid_from, as_of)


def _prepare_seed_members(
    df: DataFrame,
    dimension: Dimension,
    required_columns: list[str],
    optional_columns: list[str],
) -> DataFrame:
    """Drop incomplete rows, keep the latest row per business key, and assign ids starting at 1."""
    if ARRIVAL_ORDER[0] not in df.columns:
        df = df.withColumn(ARRIVAL_ORDER[0], monotonically_increasing_id())
    valid_df = split_by_rules(
        df.select(*required_columns, *optional_columns, *ARRIVAL_ORDER),
        required(*required_columns),
    ).accepted
    members = latest_per_key(valid_df, [dimension.member], ARRIVAL_ORDER)
    return assign_keys(members, dimension.source_id, [dimension.member])


def _seed_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    members: DataFrame,
    valid_from: date,
    as_of: date | datetime,
) -> LoadResult:
    table_name = dimension.table.name
    version_columns = {
        dimension.key: col(dimension.source_id),
        "valid_from": lit(valid_from),
    }
    versions = align_to_schema(
        members.withColumns(version_columns), dimension.table, as_of
    )

    def load(transaction: Transaction) -> LoadResult:
        if not transaction.claim(f"{table_name}/seed"):
            return LoadResult()
        if transaction.entry(table_name).filled:
            raise ValueError(
                f"{table_name} already has versions, whose keys seeding would reuse"
            )
        return LoadResult.of(transaction.append(table_name, versions))

    return run_step(warehouse, f"seed_{dimension.name}s", load)
