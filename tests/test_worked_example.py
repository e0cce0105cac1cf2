"""Tests of reports and audits against hand-calculated results for a small retail chain."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import values
from tillhouse.audits.staging import audit_key_fallbacks
from tillhouse.audits.stock import audit_stock_balance, reconcile_sales_inventory
from tillhouse.reports import (
    budget,
    customers,
    inventory,
    periods,
    products,
    restatement,
    stores,
)

EXPIRED_VERSION = {"is_current": False}

SALE_COLUMNS = (
    "date_key ticket_id product_key store_key customer_key quantity unit_price total margin "
    "discount"
)
SALES = [
    # A Wednesday, 364 days before the next sale.
    (20230111, "a", 1, 1, 1, 1, 10, 10, 3, None),
    (20240110, "b", 2, 2, 2, 2, 10, 20, 6, 1),
    (20240110, "b", 3, 2, 2, 3, 10, 30, 9, None),
    # A Monday, with an anonymous sale and a refund without a ticket.
    (20240115, "c", 4, 2, None, 4, 10, 40, None, None),
    (20240115, None, 2, 3, 3, -1, 10, -10, -3, None),
    # A Wednesday in the second quarter.
    (20240403, "d", 4, 3, 3, 10, 2, 20, 4, None),
    # An invalid date key (February 30).
    (20240230, "e", 2, 3, 3, 5, 20, 100, 30, None),
]

INVENTORY_COLUMNS = (
    "date_key product_key opening_stock receipts units_sold shrinkage closing_stock min_stock "
    "max_stock"
)
INVENTORY_ROWS = [
    (20231212, 1, 9, None, 7, None, 2, 5, 20),
    (20240110, 2, 0, None, 9, 1, 0, 5, 20),
    # A correction of the previous stock count.
    (20240110, 2, 10, None, 2, None, 8, 5, 20),
    (20240111, 2, 7, 1, 4, 2, 3, 5, 20),
    (20240115, 4, 9, None, 3, None, 6, 5, 20),
]


@pytest.fixture(scope="module")
def chain(rows):
    return rows.star(
        dim_product=[
            EXPIRED_VERSION | {"category": "Snacks", "cost_price": 5},
            {"cost_price": 6},
            {"product_id": 2, "sku": "B"},
            {
                "product_id": 3,
                "sku": "C",
                "name": "Cake",
                "category": "Bakery",
                "cost_price": 3,
            },
        ],
        dim_store=[
            EXPIRED_VERSION,
            {},
            {"store_id": 2, "store_code": "Z", "region": "South"},
        ],
        dim_customer=[EXPIRED_VERSION, {"segment": "VIP"}, {"customer_id": 2}],
        dim_employee=[EXPIRED_VERSION],
        fact_sales=[dict(zip(SALE_COLUMNS.split(), sale)) for sale in SALES],
        fact_inventory=[
            dict(zip(INVENTORY_COLUMNS.split(), row), store_key=2)
            for row in INVENTORY_ROWS
        ],
        fact_budget=[
            {"store_key": 1, "budget_sales": 180},
            {"store_key": 2, "product_key": 2},
            {"store_key": 3, "date_key": 20240201, "budget_sales": 5},
        ],
    )


def test_quarterly_sales(spark, chain):
    assert values(periods.quarterly_sales(spark, chain)) == [
        (2023, 1, "T1", 1, 1, 10, 3, 30),
        (2024, 1, "T1", 2, 8, 80, 12, 15),
        (2024, 2, "T2", 1, 10, 20, 4, 20),
    ]


def test_year_over_year(spark, chain):
    assert values(periods.year_over_year(spark, chain)) == [
        (2024, 100, 3, 16, 2, 90, 900),
        (2023, 10, 1, 3, 1, None, None),
    ]


def test_weekday_share(spark, chain):
    actual = values(periods.weekday_share(spark, chain))
    assert actual == [("Monday", 1, 30, 15, 20), ("Wednesday", 3, 80, 20, 60)]


def test_region_sales_and_top_stores(spark, chain):
    south_metrics = (2, 14, 110, 31, 110 / 3)
    north_metrics = (2, 9, 90, 15, 30)
    assert values(stores.region_sales(spark, chain)) == [
        ("South", 1, *south_metrics),
        ("North", 1, *north_metrics),
    ]
    top_stores = values(stores.top_stores(spark, chain, n=1))
    assert top_stores == [("Z", "Shop", "Town", "South", None, *south_metrics)]


def test_invalid_dates_are_excluded_from_top_customers_but_not_segments(spark, chain):
    assert values(customers.top_customers(spark, chain).drop("full_name", "city")) == [
        (1, "VIP", 1, 5, 50, 25, date(2024, 1, 10), date(2024, 1, 10)),
        (2, None, 1, 9, 10, 5, date(2024, 1, 15), date(2024, 4, 3)),
    ]
    assert values(customers.customer_segments(spark, chain)) == [
        (None, 1, 2, 110, 110 / 3, 110),
        ("VIP", 1, 1, 50, 25, 50),
    ]


def test_top_products_by_name(spark, chain):
    actual = values(products.top_products_by_name(spark, chain))
    assert actual == [("Cake", "Bakery", 14, 60, 4), ("Apple", "Fruit", 9, 140, 42)]


def test_top_products_per_region(spark, chain):
    assert sorted(values(products.top_products_per_region(spark, chain, n=2))) == [
        ("North", 2023, 1, 1, "A", 1, 10, 100),
        ("North", 2024, 1, 1, "C", 4, 40, 400 / 9),
        ("North", 2024, 1, 2, "B", 3, 30, 300 / 9),
        ("South", 2024, 1, 1, "A", -1, -10, 100),
        ("South", 2024, 2, 1, "C", 10, 20, 100),
    ]


def test_margin_at_product_cost(spark, chain):
    assert sorted(values(products.margin_at_product_cost(spark, chain))) == [
        (2023, 1, "Snacks", 1, 1, 3, 5, 0),
        (2024, 1, "Bakery", 1, 1, None, 28, 0),
        (2024, 1, "Fruit", 3, 2, 3, 3, 1),
        (2024, 4, "Bakery", 1, 1, 4, -10, 1),
    ]


def test_rolling_store_sales(spark, chain):
    assert sorted(values(stores.rolling_store_sales(spark, chain))) == [
        (1, date(2023, 1, 11), 10, 10, 10, 10, None),
        (1, date(2024, 1, 10), 50, 50, 50, 50, 10),
        (1, date(2024, 1, 15), 40, 90, 90, 90, None),
        (2, date(2024, 1, 15), -10, -10, -10, -10, None),
        (2, date(2024, 4, 3), 20, 20, 20, 10, None),
    ]


def test_cohort_retention(spark, chain):
    assert sorted(
        values(customers.cohort_retention(spark, chain, date(2024, 4, 3)))
    ) == [
        (date(2023, 1, 1), 0, 1, 1, 100, 10),
        (date(2023, 1, 1), 12, 1, 1, 100, 50),
        (date(2024, 1, 1), 0, 1, 1, 100, -10),
    ]


def test_category_sales_restated(spark, chain):
    assert sorted(values(restatement.category_sales_restated(spark, chain))) == [
        ("Bakery", 60, 60, 60),
        ("Fruit", 140, 150, 140),
        ("Snacks", 10, 0, 0),
    ]


def test_reorder_list(spark, chain):
    actual = values(inventory.reorder_list(spark, chain))
    assert actual == [("A", 1, date(2024, 1, 11), 3, 5, 17, 6, 15)]


def test_store_scorecard(spark, chain):
    assert sorted(values(budget.store_scorecard(spark, chain))) == [
        (1, 2023, 1, 10, 3, 1, None, None, None, None),
        (1, 2023, 12, None, None, None, None, None, None, 2),
        (1, 2024, 1, 90, 15, 2, 180, 50, 3, 9),
        (2, 2024, 1, -10, -3, 0, None, None, None, None),
        (2, 2024, 2, None, None, None, 5, None, None, None),
        (2, 2024, 4, 20, 4, 1, None, None, None, None),
    ]


def test_stock_balance(spark, chain):
    assert values(audit_stock_balance(spark, chain)) == [
        (4, 2, 2, date(2024, 1, 11), 1, -1)
    ]


def test_reconcile_sales_inventory(spark, chain):
    assert sorted(values(reconcile_sales_inventory(spark, chain))) == [
        (2, 2023, 12, 1, 7, 0, 7, 1),
        (2, 2024, 1, 3, 9, 6, 3, 2),
    ]


def test_key_fallbacks(spark, rows, chain):
    known_ids = {"product_id": 1, "customer_id": 1, "employee_id": 1}
    sales_records = [
        known_ids,
        known_ids | {"product_id": 8, "total": "2.5"},
        {"store_id": 9},
        {"quantity": 0},
    ]
    staging_tables = rows.star(
        stg_sales=sales_records,
        stg_products=[{"product_id": 8}],
        stg_customers=[],
        stg_stores=[{"store_id": 9, "processed": True}],
    )
    assert set(values(audit_key_fallbacks(spark, chain | staging_tables))) == {
        ("product", 8, "staged", 1, Decimal("2.5")),
        ("employee", 1, "retired", 2, Decimal("12.5")),
        ("store", 9, "unknown", 1, 10),
        *(
            (dimension, None, "no_id", 1, 10)
            for dimension in ("product", "customer", "employee")
        ),
    }
