"""Tests for loads into a persisted warehouse: results, quarantine, reruns and failures."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import NOW, CommitFailure, FailingWarehouse, row_multiset, values
from tillhouse import Calendar, Star, Warehouse
from tillhouse.audits.keys import table_row_counts
from tillhouse.loads import dimensions, facts, initial, sales, summaries
from tillhouse.loads.full import run_full_etl
from tillhouse.loads.step import LoadResult
from tillhouse.reports.estimates import estimate_distinct_counts
from tillhouse.reports.periods import monthly_sales
from tillhouse.schema import CUSTOMER, PRODUCT


def get_run_log(warehouse, *columns):
    return values(
        warehouse.table("etl_run_log").orderBy("log_id"), "process_name", *columns
    )


@pytest.mark.parametrize(
    "price, quantity, total, cost, margin, margin_pct",
    [
        ("899.99", 2, "1007.98", "1259.99", "539.99", 53.5715),
        ("0.01", "2.1428", 1, "0.01", "0.01", 1),
        ("0.05", 1, 0, "0.04", "0.02", 0),
        ("9999999999999999.99", 2, -1, None, "5999999999999999.99", 0),
    ],
)
def test_cost_and_margin_are_rounded_once(
    rows, price, quantity, total, cost, margin, margin_pct
):
    staged_df = rows(
        "stg_sales", {"unit_price": price, "quantity": quantity, "total": total}
    )
    assert values(
        sales.with_cost_and_margin(staged_df), "total_cost", "margin", "margin_pct"
    ) == [
        (cost and Decimal(cost), Decimal(margin), pytest.approx(margin_pct, abs=1e-4))
    ]


@pytest.mark.parametrize(
    "policy, keys",
    [
        (sales.SalesPolicy(), [8, 1]),
        (sales.SalesPolicy(unknown_key=-1, by_sale_date=True), [2, -1]),
    ],
)
def test_key_lookup_resolves_one_product_version_per_line(rows, policy, keys):
    versions = [
        {"product_key": 2, "is_current": False, "valid_to": "2024-01-10"},
        {"product_key": 3, "valid_from": "2024-01-11"},
        {"product_key": 8, "valid_from": "2024-01-11", "sku": "B"},
    ]
    staged_df = rows(
        "stg_sales", {"product_id": 1, "sold_at": "2024-01-10 23:59"}, {"product_id": 5}
    )
    star = Star.from_frames(rows.star(dim_product=versions))
    keyed_df = sales.with_dimension_keys(staged_df, star, policy, [PRODUCT])
    assert values(keyed_df.orderBy("staging_id"), "product_key") == keys


def test_each_staged_line_is_loaded_or_quarantined_exactly_once(rows, warehouse):
    invalid_lines = [
        {"sold_at": None},
        {"quantity": 0, "total": None},
        {"unit_price": -1},
    ]
    non_pending_lines = [{"processed": True}, {"processed": None}]
    rows.store(
        warehouse,
        fact_sales=[{"sales_key": 40}],
        stg_sales=[{}, {}, *invalid_lines, *non_pending_lines],
    )
    old_files = set(warehouse.table("fact_sales").inputFiles())

    first_result = sales.load_sales(warehouse, NOW)
    rows.store(warehouse, stg_sales=[{"staging_id": 90, "sold_at": "2001-05-05"}])
    second_result = sales.load_sales(warehouse, NOW)
    third_result = sales.load_sales(Warehouse(warehouse.spark, warehouse.root), NOW)

    assert [first_result, second_result, third_result] == [
        LoadResult(5, 3, 2),
        LoadResult(1, 0, 1),
        LoadResult(),
    ]
    fact_df = warehouse.table("fact_sales").orderBy("sales_key")
    assert values(fact_df, "sales_key", "year_month", "batch_id") == [
        (40, 202401, None),
        (41, 202401, "ETL_20251201_000000"),
        (42, 202401, "ETL_20251201_000000"),
        (43, 200105, "ETL_20251201_000000"),
    ]
    assert old_files < set(fact_df.inputFiles())
    assert sorted(
        values(warehouse.table("rejected_stg_sales"), "staging_id", "reasons")
    ) == [
        (3, "no_sale_time"),
        (4, "bad_quantity,no_total"),
        (5, "bad_price"),
    ]
    assert row_multiset(warehouse.table("stg_sales"), "processed") == {True: 7, None: 1}
    assert get_run_log(warehouse, "status", "rows_inserted") == [
        ("load_sales", "Fin", inserted) for inserted in (2, 1, 0)
    ]


def test_product_load_derives_margin_and_quarantines_with_reasons(rows, warehouse):
    updates = [
        {"sale_price": 12, "cost_price": 9},
        {"sku": "B", "name": "Old news", "updated_at": "2023-01-01"},
        {"sku": "C", "name": None},
        {"sku": "D", "sale_price": 1, "cost_price": 12},
        {"sku": "E", "sale_price": 0},
    ]
    rows.store(
        warehouse, dim_product=[{"sale_price": 10}, {"sku": "B"}], stg_products=updates
    )
    assert dimensions.load_products(warehouse, NOW) == LoadResult(
        5, 2, inserted=2, updated=1
    )
    products_df = warehouse.table("dim_product").orderBy("product_key")
    columns = ("sku", "valid_to", "version", "margin_pct", "created_at", "updated_at")
    assert values(products_df, *columns) == [
        ("A", date(2024, 3, 9), 2, None, None, None),
        ("B", None, 1, None, None, None),
        ("A", None, 1, 25, NOW, NOW),
        ("E", None, 1, None, NOW, NOW),
    ]
    assert dict(values(warehouse.table("rejected_stg_products"), "sku", "reasons")) == {
        "B": "older_than_current",
        "C": "name:missing",
        "D": "margin_pct:out_of_range",
    }
    version = warehouse.snapshot().version
    assert dimensions.load_products(warehouse, NOW) == LoadResult()
    assert warehouse.snapshot().version == version


def test_employee_load_is_idempotent(rows, warehouse):
    rows.store(warehouse, dim_employee=[{"store_id": 1, "version": 4}])
    updates_df = rows.plain(
        staging_id=[1],
        employee_id=[1],
        employee_number=["E"],
        full_name=["Seller"],
        store_id=[2],
    )
    assert dimensions.load_employees(warehouse, updates_df, NOW) == LoadResult(
        1, 0, 1, 1
    )
    first_run_rows = row_multiset(warehouse.table("dim_employee"))
    assert dimensions.load_employees(warehouse, updates_df, NOW) == LoadResult(
        pending=1
    )
    assert row_multiset(warehouse.table("dim_employee")) == first_run_rows
    current_df = warehouse.table("dim_employee").filter("is_current")
    assert values(current_df, "store_id", "version", "status") == [(2, 5, "Activo")]


def test_scd_types_can_be_applied_in_sequence(rows, warehouse):
    rows.store(
        warehouse,
        dim_customer=[{"segment": "Nuevo"}],
        stg_customers=[{"full_name": "New"}],
    )
    updates_df = rows("stg_customers", {"segment": "VIP", "city": "Port"})
    for expected_updated in (1, 0):
        result = dimensions.load_dimension_scd3(
            warehouse, CUSTOMER, updates_df, "segment"
        )
        assert result.updated == expected_updated
    dimensions.load_customers(warehouse, NOW)
    assert (
        dimensions.load_dimension_scd1(
            warehouse, CUSTOMER, updates_df, ["city"]
        ).updated
        == 2
    )
    customers_df = warehouse.table("dim_customer").orderBy("customer_key")
    assert values(customers_df, "segment", "previous_segment", "city") == [
        ("VIP", "Nuevo", "Port"),
        (None, None, "Port"),
    ]


def test_full_etl_resumes_after_failures(rows, warehouse):
    line = {"product_id": 1, "customer_id": 1}
    staged_dimensions = {
        "stg_products": [{}],
        "stg_customers": [{}],
        "stg_stores": [{}],
    }
    rows.store(warehouse, **staged_dimensions, stg_sales=[line, line | {"total": None}])

    def get_row_counts():
        star = warehouse.star()
        target_tables = ("dim_product", "dim_customer", "dim_store", "fact_sales")
        pending_counts = [
            star.pending(name).count() for name in (*staged_dimensions, "stg_sales")
        ]
        return [star.table(name).count() for name in target_tables], pending_counts

    with pytest.raises(CommitFailure):
        run_full_etl(FailingWarehouse(warehouse, "dim_customer"), NOW)
    assert get_row_counts() == ([1, 0, 0, 0], [0, 1, 1, 2])
    assert get_run_log(warehouse, "status", "error_message") == [
        ("run_full_etl", "Error", "cannot commit dim_customer"),
        ("load_products", "Fin", None),
        ("load_customers", "Error", "cannot commit dim_customer"),
    ]

    with pytest.raises(CommitFailure):
        run_full_etl(FailingWarehouse(warehouse, "fact_sales"), NOW)
    assert get_row_counts() == ([1, 1, 1, 0], [0, 0, 0, 2])

    assert values(run_full_etl(warehouse, NOW), "inserted") == [0, 0, 0, 1]
    assert values(run_full_etl(warehouse, NOW), "pending") == [0, 0, 0, 0]
    assert get_row_counts() == ([1, 1, 1, 1], [0, 0, 0, 0])
    assert warehouse.table("rejected_stg_sales").count() == 1
    assert values(warehouse.table("fact_sales"), "customer_key", "batch_id") == [
        (1, "ETL_COMPLETO_20251201")
    ]


def test_change_detection_error_stops_load_at_failing_step(rows, warehouse):
    def failing_prepare(df):
        raise ValueError("unreadable feed")

    rows.store(warehouse, stg_products=[{}], stg_customers=[{}], stg_stores=[{}])
    failing_feed = replace(dimensions.CUSTOMER_FEED, prepare=failing_prepare)
    feeds = [dimensions.STORE_FEED, failing_feed, dimensions.PRODUCT_FEED]
    with pytest.raises(ValueError, match="unreadable feed"):
        dimensions.load_dimensions(warehouse, feeds, NOW)
    assert get_run_log(warehouse, "status") == [
        ("load_stores", "Fin"),
        ("load_customers", "Error"),
    ]
    assert list(warehouse.snapshot().consumed) == ["stg_stores"]


def test_batch_staged_after_change_detection_is_also_merged(
    rows, warehouse, monkeypatch
):
    original_start = warehouse.journal.start

    def stage_batch_and_start_run(*args):
        rows.store(warehouse, stg_stores=[{"staging_id": 2, "store_code": "late"}])
        return original_start(*args)

    rows.store(warehouse, stg_stores=[{"staging_id": 1, "store_code": "early"}])
    monkeypatch.setattr(warehouse.journal, "start", stage_batch_and_start_run)
    results = dimensions.load_dimensions(warehouse, [dimensions.STORE_FEED], NOW)
    assert results == [LoadResult(2, 0, 2)]
    assert row_multiset(warehouse.table("dim_store"), "store_code") == {
        "early": 1,
        "late": 1,
    }


def test_retried_inventory_batch_is_appended_once(rows, warehouse):
    first_batch_df = rows("fact_inventory", {}, {"closing_stock": None})
    second_batch_df = rows(
        "fact_inventory",
        {"inventory_key": 3},
        {"inventory_key": 4, "date_key": 20240230},
    )
    assert facts.append_inventory(
        warehouse, first_batch_df, "monday", NOW
    ) == LoadResult(2, 1, 1)
    with pytest.raises(CommitFailure):
        facts.append_inventory(
            FailingWarehouse(warehouse, "fact_inventory"),
            second_batch_df,
            "tuesday",
            NOW,
        )
    for expected_inserted in (2, 0):
        assert (
            facts.append_inventory(warehouse, second_batch_df, "tuesday", NOW).inserted
            == expected_inserted
        )
    assert row_multiset(warehouse.table("fact_inventory"), "year_month") == {
        202401: 2,
        202402: 1,
    }


def test_replace_budget_overwrites_previous_budget(rows, warehouse):
    rows.store(
        warehouse, dim_store=[{"is_current": False}], fact_budget=[{"budget_key": 77}]
    )
    budget_df = rows(
        "fact_budget", {}, {}, {"date_key": 20240115}, {"date_key": 1, "store_key": 9}
    )
    assert facts.replace_budget(warehouse, budget_df, NOW) == LoadResult(4, 2, 2)
    assert dict(
        values(warehouse.table("rejected_fact_budget"), "budget_key", "reasons")
    ) == {
        3: "date_key:not_a_month_start",
        4: "date_key:not_a_month_start,store_key:unknown",
    }
    facts.replace_budget(warehouse, budget_df, NOW)
    assert row_multiset(warehouse.table("fact_budget"), "budget_key") == {1: 1, 2: 1}
    assert warehouse.table("rejected_fact_budget").count() == 2


def test_bootstrap_is_idempotent(spark, rows, tmp_path):
    source_tables = rows.star(
        dim_product=[{}, {}], fact_sales=[{"source_system": None}]
    )
    for _ in range(2):
        warehouse = initial.bootstrap(spark, str(tmp_path), NOW, source_tables)
        assert values(table_row_counts(spark, warehouse), "row_count") == [
            4018,
            2,
            0,
            0,
            0,
            1,
        ]
    source_df = source_tables["fact_sales"]
    assert values(warehouse.table("fact_sales"), *source_df.columns) == values(
        source_df
    )


def test_reports_use_stored_calendar(spark, rows, warehouse):
    rows.store(warehouse, fact_sales=[{"date_key": 19990301}, {"date_key": 20240101}])
    initial.load_calendar(warehouse, Calendar(1999, 1999, locale="es"), NOW)
    assert warehouse.table("dim_date").count() == 365
    assert values(monthly_sales(spark, warehouse.root), "year", "month_name") == [
        (1999, "Marzo")
    ]


def test_seeding_assigns_ids_in_code_point_order_and_is_idempotent(rows, warehouse):
    products = [
        {"sku": "a", "sale_price": 1},
        {"sku": "B"},
        {"sku": "a", "sale_price": "0.05"},
    ]
    seed_df = rows("stg_products", *products, {"name": None}).drop("staging_id")
    for expected_inserted in (2, 0):
        assert (
            initial.seed_products(warehouse, seed_df, NOW.date(), NOW).inserted
            == expected_inserted
        )
    products_df = warehouse.table("dim_product").orderBy("product_id")
    assert values(products_df, "product_id", "sku", "cost_price") == [
        (1, "B", None),
        (2, "a", Decimal("0.04")),
    ]


def test_seeding_non_empty_dimension_raises(rows, warehouse):
    rows.store(warehouse, dim_store=[{}])
    with pytest.raises(ValueError, match="already has versions"):
        initial.seed_stores(warehouse, rows("stg_stores", {}), NOW.date(), NOW)


def test_failed_refresh_preserves_previous_contents(rows, warehouse):
    rows.store(warehouse, fact_sales=[{}])
    summaries.refresh_daily_sales(warehouse)
    rows.store(warehouse, fact_sales=[{}])
    with pytest.raises(CommitFailure):
        summaries.refresh_daily_sales(
            FailingWarehouse(warehouse, summaries.DAILY_SALES)
        )
    assert values(warehouse.table(summaries.DAILY_SALES), "lines") == [1]
    summaries.refresh_daily_sales(warehouse)
    assert values(warehouse.table(summaries.DAILY_SALES), "lines") == [2]


def test_merge_pending_into_summary_is_idempotent(rows, warehouse):
    staged_lines = [{"total": 5}, {"sold_at": "2024-02-01"}]
    rows.store(warehouse, fact_sales=[{}, {"store_key": 2}], stg_sales=staged_lines)
    summaries.refresh_monthly_summary(warehouse)
    for expected_updated in (2, 0):
        assert (
            sales.merge_pending_into_summary(warehouse, "x").updated == expected_updated
        )
    summary_df = warehouse.table(summaries.MONTHLY_SUMMARY).orderBy(
        "year_month", "store_key"
    )
    assert values(summary_df, "lines", "sales", "created_by", "changed_by") == [
        (2, 15, None, "x"),
        (1, 10, None, None),
        (1, 10, "x", "x"),
    ]


@pytest.mark.parametrize("order", ["merge load", "load merge", "merge arrive load"])
def test_merge_and_load_count_each_line_once_in_any_order(rows, warehouse, order):
    steps = {
        "merge": lambda: sales.merge_pending_into_summary(warehouse, "x"),
        "load": lambda: sales.load_sales(warehouse, NOW, "x"),
        # Stage another batch and add a store version that the already merged lines now resolve to.
        "arrive": lambda: rows.store(
            warehouse, stg_sales=[{}], dim_store=[{"store_key": 7}]
        ),
    }
    rows.store(warehouse, fact_sales=[{}], stg_sales=[{}, {"sold_at": "2024-02-01"}])
    summaries.refresh_monthly_summary(warehouse)
    for step in order.split():
        steps[step]()
    incremental_rows = row_multiset(
        warehouse.table(summaries.MONTHLY_SUMMARY).drop("created_by", "changed_by")
    )
    rebuilt_df = summaries.refresh_monthly_summary(warehouse).rows
    assert incremental_rows == row_multiset(rebuilt_df.drop("created_by", "changed_by"))


@pytest.mark.parametrize("ids", [[7, 5, 9], [0, -(2**63), 2**63 - 1], [5, 5, None]])
def test_sales_keys_are_consecutive_regardless_of_staging_ids(rows, warehouse, ids):
    lines = [{"staging_id": staging_id} for staging_id in ids]
    rows.store(
        warehouse, fact_sales=[{"sales_key": 10}], stg_sales=[{"total": None}, *lines]
    )
    loaded_df = sales.load_sales(warehouse, NOW).rows.orderBy("staging_id", "sales_key")
    assert values(loaded_df, "sales_key") == [11, 12, 13]


def test_incremental_monthly_summaries_match_full_rebuild(rows, warehouse):
    def rebuild_summaries():
        summaries.refresh_monthly_summary(warehouse)
        summaries.refresh_monthly_sketches(warehouse)

    def collect_summaries():
        summary_df = warehouse.table(summaries.MONTHLY_SUMMARY).drop(
            "created_by", "changed_by"
        )
        return row_multiset(summary_df), row_multiset(
            estimate_distinct_counts(warehouse.table(summaries.MONTHLY_SKETCHES))
        )

    staged_lines = [{}, {"ticket_id": "U"}, {"sold_at": "2021-06-01"}, {"total": None}]
    rows.store(warehouse, fact_sales=[{}, {"store_key": 2}], stg_sales=staged_lines)
    rebuild_summaries()
    before_load = collect_summaries()
    sales.load_sales(warehouse, NOW)
    after_load = collect_summaries()
    rebuild_summaries()
    assert before_load != after_load == collect_summaries()
