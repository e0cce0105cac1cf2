"""Tests for the daily stock snapshot."""

import pytest
from pyspark.sql.functions import day

from tests.support import CommitFailure, FailingWarehouse, values
from tillhouse.loads.stock import STOCK_SNAPSHOT, refresh_stock_snapshot


def test_latest_daily_count_is_forward_filled_until_next_count(rows, warehouse):
    def collect_snapshot():
        snapshot_df = warehouse.table(STOCK_SNAPSHOT).orderBy("date")
        stock_columns = [
            "opening_stock",
            "receipts",
            "closing_stock",
            "inventory_value",
        ]
        return values(snapshot_df, "date_key", day("counted_on"), *stock_columns)

    correction = {
        "product_key": 2,
        "opening_stock": 3,
        "receipts": 2,
        "closing_stock": 5,
    }
    stock_counts = [
        {"date_key": 20240228, "closing_stock": 9, "inventory_value": 90},
        {"date_key": 20240228} | correction,
        {
            "date_key": 20240302,
            "store_key": 2,
            "closing_stock": -1,
            "inventory_value": -10,
        },
        {"date_key": 20240230},
        {"date_key": 20240305, "product_key": 3},
    ]
    versions = [{"is_current": False}, {}]
    rows.store(
        warehouse, fact_inventory=stock_counts, dim_product=versions, dim_store=versions
    )
    refresh_stock_snapshot(warehouse)
    expected = [
        (20240228, 28, 3, 2, 5, None),
        (20240229, 28, 5, None, 5, None),
        (20240301, 28, 5, None, 5, None),
        (20240302, 2, 0, None, -1, -10),
    ]
    assert collect_snapshot() == expected

    rows.store(warehouse, fact_inventory=[{"inventory_key": 6, "date_key": 20240303}])
    with pytest.raises(CommitFailure):
        refresh_stock_snapshot(FailingWarehouse(warehouse, STOCK_SNAPSHOT))
    assert collect_snapshot() == expected
    refresh_stock_snapshot(warehouse)
    assert collect_snapshot() == [*expected, (20240303, 3, 0, None, 0, None)]
    assert warehouse.table("fact_inventory").count() == 6
