"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NOW, CommitFailure, FailingWarehouse, row_multiset, values
from tillhouse import Warehouse
from tillhouse.loads.dimensions import load_products
from tillhouse.loads.sales import load_sales
from tillhouse.schema import DIMENSIONS, STG_SALES
from tillhouse.sources.star import read_table
from tillhouse.sources.tables import Snapshot
from tillhouse.streaming import products, sales, stock
from tillhouse.streaming.runner import Arrivals


class FailAfterCommitWarehouse(Warehouse):
    """Commits a micro-batch, then fails before Spark checkpoints it, forcing a replay."""

    def commit(self, transaction) -> None:
        super().commit(transaction)
        raise CommitFailure


@pytest.fixture
def arrive(rows, tmp_path):
    """Return a helper that writes records to a file and runs a job over all available input."""
    source = Arrivals(str(tmp_path / "arrivals"))

    def write_and_run(job, warehouse, table_name, *records):
        if records:
            rows(table_name, *records).coalesce(1).write.mode("append").parquet(
                source.path
            )
        job(warehouse, source).awaitTermination()

    return write_and_run


def run_with_replay(write_and_run, job, warehouse, table_name, *records):
    with pytest.raises(StreamingQueryException):
        write_and_run(
            job,
            FailAfterCommitWarehouse(warehouse.spark, warehouse.root),
            table_name,
            *records
        )
    write_and_run(job, warehouse, table_name)


def test_sales_stream_matches_batch_load(spark, folders, tmp_path):
    dimension_tables = [dimension.table.name for dimension in DIMENSIONS]
    batch_warehouse = Warehouse.over(
        spark, folders["odd"], [*dimension_tables, "stg_sales"]
    )
    load_sales(batch_warehouse, NOW)

    source = Arrivals(str(tmp_path / "arrivals"), files_per_batch=1)
    read_table(spark, folders["odd"], STG_SALES).repartition(3).write.parquet(
        source.path
    )
    stream_warehouse = Warehouse.over(
        spark, folders["odd"], dimension_tables, str(tmp_path / "warehouse")
    )
    sales.stream_sales_load(
        stream_warehouse, source, clock=lambda: NOW
    ).awaitTermination()

    assert (
        Path(stream_warehouse.root) / "_streams/stream_sales_load/commits/2"
    ).exists()
    for name in ("fact_sales", "rejected_stg_sales"):
        expected = row_multiset(batch_warehouse.table(name).drop("sales_key"))
        assert row_multiset(stream_warehouse.table(name).drop("sales_key")) == expected
    assert set(
        row_multiset(stream_warehouse.table("fact_sales"), "sales_key").values()
    ) == {1}


def test_sales_load_exactly_once_against_current_dimensions(rows, warehouse, arrive):
    job = sales.stream_sales_load
    rows.store(
        warehouse, dim_product=[{"product_key": 5}], stg_products=[{"name": "Renamed"}]
    )
    with pytest.raises(StreamingQueryException):
        arrive(
            job,
            FailingWarehouse(warehouse, "fact_sales"),
            "stg_sales",
            {"product_id": 1},
        )
    assert warehouse.table("fact_sales").isEmpty()
    arrive(job, warehouse, "stg_sales")

    load_products(warehouse, NOW)
    second_batch = [
        {"staging_id": 2, "product_id": 1},
        {"staging_id": 3, "total": None},
    ]
    run_with_replay(arrive, job, warehouse, "stg_sales", *second_batch)
    assert row_multiset(warehouse.table("fact_sales"), "staging_id", "product_key") == {
        (1, 5): 1,
        (2, 6): 1,
    }
    assert values(warehouse.table("rejected_stg_sales"), "reasons") == ["no_total"]


def test_concurrent_streams_keep_running_during_dimension_load(
    rows, warehouse, tmp_path
):
    source = Arrivals(str(tmp_path / "arrivals"), interval="200 milliseconds")

    def write_sale(staging_id):
        sale_df = rows("stg_sales", {"staging_id": staging_id, "product_id": 1})
        sale_df.write.mode("append").parquet(source.path)

    rows.store(
        warehouse, dim_product=[{"product_key": 5}], stg_products=[{"name": "Renamed"}]
    )
    write_sale(1)
    jobs = (sales.stream_sales_load, sales.stream_daily_store_kpis)
    queries = [job(warehouse, source) for job in jobs]
    try:
        queries[0].processAllAvailable()
        load_products(warehouse, NOW)
        write_sale(2)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert sorted(values(warehouse.table("fact_sales"), "product_key")) == [5, 6]
    assert values(warehouse.table(sales.DAILY_STORE_KPIS), "lines", "tickets") == [
        (2, 1)
    ]


def test_daily_store_kpis_include_late_data_and_count_distinct_tickets(
    warehouse, arrive
):
    job = sales.stream_daily_store_kpis
    null_store_sale = {"store_id": None}
    arrive(
        job,
        warehouse,
        "stg_sales",
        {},
        null_store_sale,
        {"sold_at": "2036-01-01", "ticket_id": None},
    )
    late_records = [{}, {"ticket_id": "t"}, null_store_sale, {"total": None}]
    run_with_replay(arrive, job, warehouse, "stg_sales", *late_records)
    columns = ("store_id", "date", "lines", "tickets", "avg_ticket")
    assert row_multiset(warehouse.table(sales.DAILY_STORE_KPIS), *columns) == {
        (1, date(2024, 1, 10), 3, 2, 15): 1,
        (None, date(2024, 1, 10), 2, 1, 20): 1,
        (1, date(2036, 1, 1), 1, 0, None): 1,
    }


def test_ticket_line_deduplication_keeps_highest_staging_id(warehouse, arrive):
    job = sales.stream_ticket_totals

    def make_line(staging_id, ticket_line, total):
        return {"staging_id": staging_id, "ticket_line": ticket_line, "total": total}

    arrive(
        job,
        warehouse,
        "stg_sales",
        make_line(5, 1, 100),
        make_line(6, 2, 20),
        {"ticket_id": "other"},
    )
    run_with_replay(
        arrive,
        job,
        warehouse,
        "stg_sales",
        make_line(4, 1, 999),
        make_line(7, 2, 30),
        make_line(8, 3, 4),
    )
    totals_df = warehouse.table(sales.TICKET_TOTALS)
    assert row_multiset(totals_df, "ticket_id", "lines", "sales", "resent_lines") == {
        ("T", 3, 134, 2): 1,
        ("other", 1, 10, 0): 1,
    }


@pytest.mark.parametrize(
    "job",
    [
        sales.stream_sales_load,
        sales.stream_daily_store_kpis,
        sales.stream_ticket_totals,
    ],
)
def test_manifest_size_and_files_scanned_stay_constant_per_batch(
    rows, warehouse, tmp_path, monkeypatch, job
):
    source = Arrivals(str(tmp_path / "arrivals"), files_per_batch=1)
    num_batches = 6
    sales_df = rows(
        "stg_sales", *({"ticket_line": number} for number in range(num_batches))
    )
    sales_df.write.option("maxRecordsPerFile", 1).parquet(source.path)
    files_scanned = Counter()
    original_scan = Snapshot._scan

    def counting_scan(snapshot, *args, **kwargs):
        df = original_scan(snapshot, *args, **kwargs)
        files_scanned[snapshot.version] += len(df.inputFiles())
        return df

    monkeypatch.setattr(Snapshot, "_scan", counting_scan)
    job(warehouse, source).awaitTermination()
    manifests = sorted(Path(warehouse.root).glob("_manifests/*.json"))[-num_batches:]
    assert len({manifest.stat().st_size for manifest in manifests}) == 1
    assert (
        len(files_scanned) == num_batches
        and len(set(list(files_scanned.values())[1:])) == 1
    )


def test_product_upsert_ignores_stale_updates(rows, warehouse, arrive):
    job = products.stream_product_upserts
    rows.store(warehouse, dim_product=[{"sale_price": 3}, {"sku": "B"}, {"sku": "C"}])
    tied_update = {"sku": "B", "updated_at": "2024-01-01"}
    stale_update = {"sku": "C", "updated_at": "2023-12-31"}
    arrive(job, warehouse, "stg_products", {}, tied_update, stale_update)
    late_update = {"staging_id": 8, "updated_at": "2024-02-01", "sale_price": 9}
    run_with_replay(
        arrive,
        job,
        warehouse,
        "stg_products",
        late_update,
        {"staging_id": 9, "sku": "D"},
    )
    latest_df = warehouse.table(products.LATEST_PRODUCTS).orderBy("sku")
    assert values(latest_df, "staging_id", "sale_price") == [
        (n, None) for n in (1, 2, None, 9)
    ]


def test_only_latest_stock_count_raises_or_clears_alerts(warehouse, arrive):
    job = stock.stream_stock_alerts

    def make_count(product_key, date_key, closing_stock, safety_stock=5):
        return dict(
            product_key=product_key,
            date_key=date_key,
            closing_stock=closing_stock,
            safety_stock=safety_stock,
        )

    def get_alerts():
        return dict(
            values(warehouse.table(stock.STOCK_ALERTS), "product_key", "shortfall")
        )

    first_batch = [
        make_count(1, 20240110, 2),
        make_count(2, 20240110, 1),
        make_count(3, 20240110, 5),
    ]
    arrive(job, warehouse, "fact_inventory", *first_batch)
    assert get_alerts() == {1: 3, 2: 4}
    second_batch = [
        make_count(1, 20240111, 0, None),
        make_count(2, 20991231, 9),
        make_count(4, 20240110, -1),
    ]
    run_with_replay(arrive, job, warehouse, "fact_inventory", *second_batch)
    arrive(
        job,
        warehouse,
        "fact_inventory",
        make_count(1, 20240110, 0),
        make_count(3, 20240109, 0),
    )
    assert get_alerts() == {2: 4, 4: 6}
