"""Tests for lineage and reconciliation between staged sales lines and the fact table."""

from datetime import datetime

import pytest

from tests.support import NOW, CommitFailure, FailingWarehouse, values
from tillhouse.audits.lineage import reconcile_loaded_sales, sales_trail
from tillhouse.loads.sales import load_sales


def test_lineage_links_lines_to_consuming_run_and_ignores_failed_runs(
    spark, rows, warehouse
):
    def get_lineage():
        columns = [
            "outcome",
            "consumed_at",
            "log_id",
            "run_status",
            "run_inserted",
            "sales_key",
        ]
        return values(
            sales_trail(spark, warehouse.root).orderBy("staging_id"), *columns
        )

    streamed_fact = {"sales_key": 40, "staging_id": 2, "batch_id": "STREAM"}
    lines = [{}, {"quantity": 0}, {"processed": True}, {"processed": None}]
    rows.store(warehouse, fact_sales=[streamed_fact], stg_sales=lines)
    first_run_at = datetime(2025, 10, 1, 2, 30, 0, 5)
    first_log_id = load_sales(warehouse, first_run_at).log_id
    initial_lineage = [
        ("loaded", first_run_at, first_log_id, "Fin", 1, 41),
        ("rejected", first_run_at, first_log_id, "Fin", 1, None),
        ("earlier", *[None] * 5),
        ("unflagged", *[None] * 5),
    ]

    for staging_id in (5, 6):
        rows.store(warehouse, stg_sales=[{"staging_id": staging_id}])
    with pytest.raises(CommitFailure):
        load_sales(FailingWarehouse(warehouse, "fact_sales"), datetime(2025, 11, 1))
    assert get_lineage() == initial_lineage + [("pending", *[None] * 5)] * 2

    retry_log_id = load_sales(warehouse, NOW).log_id
    load_sales(warehouse, datetime(2026, 1, 1))
    assert get_lineage() == initial_lineage + [
        ("loaded", NOW, retry_log_id, "Fin", 2, key) for key in (42, 43)
    ]


def test_reconciliation_matches_each_fact_to_earliest_duplicate_line(spark, rows):
    lines = [
        {"batch_id": "B"},
        {"batch_id": None},
        {"batch_id": "A"},
        {"batch_id": "B"},
        {"batch_id": "A", "ticket_id": None, "ticket_line": None, "total": 7},
        {"batch_id": "A", "ticket_id": "t"},
        {"batch_id": "B", "sold_at": "2024-01-11"},
        {"batch_id": "C", "quantity": None},
    ]
    star = rows.star(
        stg_sales=[
            *({"processed": True} | line for line in lines),
            {"batch_id": "waiting"},
        ],
        fact_sales=[
            {},
            {},
            *[{"ticket_id": None, "ticket_line": None, "total": 7}] * 2,
        ],
    )
    assert values(reconcile_loaded_sales(spark, star).orderBy("batch_id")) == [
        (None, 1, 0, 1, 0, 10, 0),
        ("A", 3, 0, 1, 2, 7, 20),
        ("B", 3, 0, 1, 2, 10, 20),
        ("C", 1, 1, 0, 0, 0, 0),
    ]
