"""Hand-computed tests for error-prone report logic and quirks that could be fixed by accident."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import row_multiset, run_duckdb_sql, values
from tillhouse import Star
from tillhouse.audits.duplicates import duplicate_customer_groups
from tillhouse.audits.history import audit_dimension_history
from tillhouse.audits.runs import load_health
from tillhouse.audits.staging import audit_resent_lines
from tillhouse.audits.tills import audit_line_totals, audit_till_delays
from tillhouse.reports import (
    budget,
    customers,
    inventory,
    kpis,
    periods,
    products,
    stores,
    views,
)
from tillhouse.reports.pack import (
    compute_control_totals,
    publish_reports,
    get_standard_reports,
)
from tillhouse.reports.prices import price_change_impact
from tillhouse.reports.restatement import with_restated_sales
from tillhouse.statements import load_statement


def test_avg_line_differs_from_avg_ticket(spark, rows):
    star = rows.star(
        fact_sales=[{"total": 10}, {"total": 30}, {"total": 20, "ticket_id": "t"}]
    )
    assert values(periods.monthly_sales(spark, star), "tickets", "avg_line") == [
        (2, 20)
    ]
    assert values(kpis.sales_kpis(spark, star, by=()), "avg_ticket") == [30]


def test_kpis_support_arbitrary_grain(spark, rows):
    lines = [
        {"date_key": 20240106, "customer_key": 4},
        {"date_key": 20240107},
        {"product_key": 2},
    ]
    star = rows.star(fact_sales=lines)
    result = kpis.customer_kpis(spark, star, by=["is_weekend", "product_key"])
    assert row_multiset(result) == {
        (True, 1, 1, 20, 1): 1,
        (False, 2, 0, None, None): 1,
    }


def test_sales_of_superseded_versions_are_dropped_until_restated(spark, rows):
    frames = rows.star(
        dim_product=[{"is_current": False}, {}],
        dim_customer=[],
        dim_store=[],
        fact_sales=[{"total": 100}, {"total": 50, "product_key": 2}],
    )
    star = Star.from_frames(frames)
    assert values(products.category_sales(spark, star), "sales") == [50]
    assert values(
        products.category_sales(spark, with_restated_sales(star)), "sales"
    ) == [150]


def test_month_over_month_skips_months_without_sales(spark, rows):
    star = rows.star(fact_sales=[{"total": 100}, {"total": 150, "date_key": 20240305}])
    assert values(
        periods.month_over_month(spark, star), "month", "prev_sales", "change_pct"
    ) == [
        (3, 100, 50),
        (1, None, None),
    ]


@pytest.mark.parametrize("hour, days", [(0, 2), (10, 1)])
def test_daily_kpis_include_window_start_date_only_at_midnight(spark, rows, hour, days):
    star = rows.star(
        fact_sales=[{"date_key": key} for key in (20240228, 20240229, 20290101)]
    )
    assert periods.daily_kpis(spark, star, datetime(2024, 3, 31, hour)).count() == days


def test_weekday_ticket_pct_uses_all_tickets_as_denominator(spark, rows):
    lines = [
        {"date_key": 20240107},
        {"date_key": 20240108},
        {"date_key": 0, "ticket_id": "other"},
    ]
    result = periods.weekday_kpis(spark, rows.star(fact_sales=lines))
    assert values(result, "weekday_name", "ticket_pct") == [
        ("Sunday", 50),
        ("Monday", 50),
    ]


def test_top_products_merges_current_versions_and_breaks_ties_by_name(spark, rows):
    star = rows.star(
        dim_product=[
            {"sku": "C"},
            {"sku": "C"},
            {"sku": "B", "brand": "x"},
            {"sku": "B"},
        ],
        fact_sales=[{"product_key": key, "store_key": key} for key in (1, 2, 3, 4)],
    )
    assert values(
        products.top_products(spark, star, n=2), "sku", "brand", "units", "stores"
    ) == [
        ("C", None, 2, 2),
        ("B", None, 1, 1),
    ]


@pytest.mark.parametrize(
    "report, before, after, as_of, expected",
    [
        (products.bcg_matrix, 20240315, 20240615, date(2024, 8, 15), (20, "ESTRELLA")),
        (products.bcg_matrix, 20240915, 20241215, date(2025, 2, 15), (0, "PERRO")),
        (
            products.bcg_matrix_rolling,
            20240915,
            20241215,
            date(2025, 2, 15),
            (20, "ESTRELLA"),
        ),
    ],
)
def test_only_rolling_bcg_matrix_spans_year_boundary(
    spark, rows, report, before, after, as_of, expected
):
    lines = [{"date_key": before, "total": 100}, {"date_key": after, "total": 120}]
    star = rows.star(dim_product=[{}], fact_sales=lines)
    assert values(report(spark, star, as_of), "growth_pct", "quadrant") == [expected]


def test_bcg_quadrants_use_unrounded_values(spark, rows):
    product_totals = {
        1: (1000, 1100),
        2: (1000, "1099.99"),
        3: (10, 11),
        4: (10, 10),
        5: (-10, -20),
    }
    lines = [
        {"product_key": key, "date_key": day, "total": total}
        for key, totals in product_totals.items()
        for day, total in zip((20240315, 20240615), totals)
    ]
    star = rows.star(dim_product=[{}] * 5, fact_sales=lines)
    result = products.bcg_matrix(spark, star, date(2024, 8, 15))
    assert values(result, "growth_pct", "quadrant") == [
        (10, "ESTRELLA"),
        (10, "VACA"),
        (10, "INTERROGANTE"),
        (0, "PERRO"),
        (0, "INTERROGANTE"),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, rows):
    totals = [80, 15, 5, 0, -3]
    star = rows.star(
        dim_product=[{"sku": sku} for sku in "ABCDE"],
        fact_sales=[
            {"product_key": key, "total": total} for key, total in enumerate(totals, 1)
        ],
    )
    result = products.product_abc(spark, star).orderBy("place")
    assert values(result, "cumulative_pct", "abc_class") == [
        (80, "A"),
        (95, "B"),
        (100, "C"),
    ]


def test_tied_customers_get_equal_rfm_scores(spark, rows):
    totals = [5, 5, 5, 7, 9, 9, 20]
    star = rows.star(
        dim_customer=[{"customer_id": i} for i in range(7)],
        fact_sales=[
            {"customer_key": key, "total": total} for key, total in enumerate(totals, 1)
        ],
    )
    result = customers.customer_rfm(spark, star, date(2024, 2, 1)).orderBy(
        "customer_id"
    )
    assert values(result, "spend_score") == [1, 1, 1, 3, 3, 3, 5]
    assert row_multiset(result, "recency_days", "recency_score", "frequency_score") == {
        (22, 1, 1): 7
    }


def test_holiday_baseline_includes_days_without_sales(spark, rows):
    daily_totals = {
        20241225: 30,
        20241218: 40,
        20241127: 40,
        20241120: 999,
        20241224: 999,
    }
    lines = [{"date_key": day, "total": total} for day, total in daily_totals.items()]
    result = stores.holiday_uplift(spark, rows.star(dim_store=[{}], fact_sales=lines))
    assert values(result, "holiday_name", "baseline", "uplift_pct") == [
        ("Navidad", 20, 50)
    ]


def test_legacy_budget_report_fans_out_budget_per_sales_line(spark, rows):
    sales = [(20240101, 100), (20240101, 200), (20240102, 300)]
    star = rows.star(
        dim_store=[{}],
        fact_budget=[{}],
        fact_sales=[{"date_key": day, "total": total} for day, total in sales],
    )
    columns = ("sales", "budget", "variance_pct")
    assert values(budget.sales_vs_budget(spark, star), *columns) == [(600, 2000, -70)]
    assert values(budget.budget_attainment(spark, star), *columns) == [(600, 1000, -40)]


def test_budget_attainment_uses_coarsest_budget_grain_per_store(spark, rows):
    category_budget = {"category_key": 1, "budget_sales": 30}
    budgets = [
        category_budget,
        category_budget,
        {"product_key": 1},
        {"store_key": 2, "budget_sales": 0},
    ]
    budgets.append(category_budget | {"store_key": 2})
    star = rows.star(dim_store=[{}, {}], fact_budget=budgets, fact_sales=[])
    assert values(budget.budget_attainment(spark, star), "sales", "budget") == [
        (None, 60)
    ]


def test_turnover_is_integer_in_report_and_fractional_in_kpis(spark, rows):
    snapshots = [
        {"closing_stock": 3, "units_sold": 10},
        {"closing_stock": 4, "date_key": 20240111},
    ]
    star = rows.star(dim_product=[{}], fact_inventory=snapshots)
    assert values(
        inventory.inventory_turnover(spark, star), "avg_stock", "turnover"
    ) == [(3, 3)]
    result = inventory.inventory_kpis(spark, star, by=["year"])
    assert values(result, "closing_stock", "turnover", "days_of_inventory") == [
        (4, 10 / 3.5, 12)
    ]


def test_turnover_is_null_when_mean_stocks_sum_to_zero(spark, rows):
    snapshots = [
        {"product_key": key, "closing_stock": stock, "units_sold": 1}
        for key, initial_stock in enumerate((1, 1, -2))
        for stock in (initial_stock, 0, 0)
    ]
    result = inventory.inventory_kpis(spark, rows.star(fact_inventory=snapshots))
    assert values(result, "mean_stock", "turnover") == [(0, None)]


def test_current_stock_uses_one_snapshot_date_for_all_stores(spark, rows):
    snapshots = [
        {"date_key": 20240111},
        {"store_key": 2, "closing_stock": 9},
        {"date_key": 20991231},
    ]
    star = rows.star(dim_store=[{}, {"store_code": "B"}], fact_inventory=snapshots)
    result = inventory.current_stock(spark, star)
    assert values(result, "store_code", "stock", "products") == [("S", 0, 1)]


def test_stockout_ends_on_restock_or_missing_snapshot(spark, rows):
    stock = [(20231231, 0), (20240101, 5), (20240101, -1), (20240102, 3), (20240103, 0)]
    snapshots = [
        {"date_key": day, "closing_stock": units}
        for day, units in [*stock, (20240105, 0)]
    ]
    result = inventory.stockout_spells(
        spark, rows.star(fact_inventory=snapshots)
    ).orderBy("first_day")
    assert values(result, "days", "restocked") == [(2, True), (1, False), (1, False)]


def test_executive_summary_rounds_half_up_and_handles_zero_sales(spark, rows):
    star = rows.star(
        fact_sales=[{"quantity": "1234.5", "total": 0, "margin": "-1234.5"}]
    )
    assert values(kpis.executive_summary(spark, star)) == [
        ("Ventas Totales", "0.00"),
        ("Margen Total", "-1,234.50"),
        ("Tickets Únicos", "1"),
        ("Productos Vendidos", "1,235"),
        ("Clientes Únicos", "0"),
        ("Ticket Promedio", "0.00"),
        ("Margen Porcentaje", None),
    ]


def test_registered_views_can_be_queried_by_name(spark, rows):
    views.register_views(
        spark, rows.star(dim_product=[{}], dim_store=[{}], fact_sales=[{}, {}])
    )
    query = "SELECT avg_line, avg_ticket FROM daily_sales_view JOIN kpi_view USING (year, month)"
    assert values(spark.sql(query)) == [(10, 20)]


def test_registered_views_reflect_later_loads(spark, rows, warehouse):
    rows.store(warehouse, dim_product=[{}], dim_store=[{}], fact_sales=[{}])
    views.register_views(spark, warehouse.root)
    rows.store(warehouse, fact_sales=[{"total": 5}])
    for name in ("daily_sales_view", "kpi_view"):
        assert values(spark.table(name), "sales") == [15]


def test_publish_reports_is_idempotent_and_matches_standalone_runs(
    spark, folders, tmp_path
):
    as_of = datetime(2025, 9, 1)
    first_run = publish_reports(spark, folders["empty"], as_of, str(tmp_path))
    assert row_multiset(compute_control_totals(first_run), "row_count") == {0: 16, 7: 1}
    for _ in range(2):
        publish_reports(spark, folders["odd"], as_of, str(tmp_path))
    for name, report in get_standard_reports(as_of).items():
        published = spark.read.parquet(f"{tmp_path}/{name}")
        expected = report(spark, folders["odd"])
        assert published.dtypes == expected.dtypes, name
        assert row_multiset(published) == row_multiset(expected), name


def test_history_audit_detects_overlaps_gaps_empty_ranges_and_bad_flags(spark, rows):
    def make_version(start_day, end_day):
        valid_to = end_day and f"2024-01-{end_day}"
        return {
            "valid_from": f"2024-01-{start_day}",
            "valid_to": valid_to,
            "is_current": False,
        }

    versions = [
        make_version(10, 20),
        make_version(10, 11),
        make_version(15, 16),
        make_version(21, 22),
    ]
    versions += [make_version(24, 23), make_version(24, None)]
    star = rows.star(
        dim_product=versions, dim_customer=[], dim_store=[], dim_employee=[]
    )
    assert sorted(
        values(audit_dimension_history(spark, star), "version_key", "problem")
    ) == [
        (2, "overlap"),
        (3, "overlap"),
        (5, "empty"),
        (6, "flag"),
        (6, "gap"),
    ]


def test_resent_lines_reference_first_occurrence(spark, rows):
    new_line = {"ticket_id": "new"}
    star = rows.star(
        fact_sales=[{}, {}],
        stg_sales=[{}, new_line, new_line, new_line | {"total": Decimal(11)}],
    )
    result = audit_resent_lines(spark, star).orderBy("staging_id")
    assert values(result, "staging_id", "loaded_sales_key", "first_staging_id") == [
        (1, 1, None),
        (3, None, 2),
    ]


def test_duplicate_customers_match_on_identifiers_of_same_type(spark, rows):
    # The document numbers and email addresses are synthetic.
    accounts = [
        (1, "7", None),
        (2, " 7", "a@example.com"),
        (3, "", "A@EXAMPLE.COM "),
        (4, " ", "7"),
        (5, None, "é@example.com"),
        (6, None, "É@example.com"),
    ]
    versions = [
        dict(zip(("customer_id", "document_number", "email"), row)) for row in accounts
    ]
    result = duplicate_customer_groups(spark, rows.star(dim_customer=versions))
    groups = values(result.orderBy("customer_id"), "group_id", "group_size")
    assert groups == [(1, 3), (1, 3), (1, 3), (4, 1), (5, 1), (6, 1)]


def test_same_store_growth_ignores_opened_and_closed_stores(spark, rows):
    def make_sale(store_key, year, total):
        return {"store_key": store_key, "date_key": year * 10000 + 110, "total": total}

    lines = [
        make_sale(1, 2023, 100),
        make_sale(2, 2024, 110),
        make_sale(3, 2023, 70),
        make_sale(4, 2024, 500),
    ]
    star = rows.star(
        fact_sales=lines, dim_store=[{}, {}, {"store_id": 2}, {"store_id": 3}]
    )
    assert values(
        stores.same_store_sales(spark, star), "sales", "same_stores", "growth_pct"
    ) == [
        (170, 0, None),
        (610, 1, 10),
    ]


def test_store_productivity_uses_last_non_null_sales_area(spark, rows):
    versions = [{"sales_area": 5, "headcount": 1}, {"headcount": 4}]
    star = rows.star(fact_sales=[{}, {"store_key": 2}], dim_store=versions)
    columns = ("sales_per_day", "sales_per_square_metre", "sales_per_head")
    assert values(stores.store_productivity(spark, star), *columns) == [(20, 4, 5)]


def test_expenses_come_from_coarsest_budget_grain_even_when_null(spark, rows):
    product_budget = {"product_key": 1, "operating_expenses": 99}
    budgets = [{"budget_margin": 50, "operating_expenses": 20}, product_budget]
    budgets += [{"date_key": 20240201}, product_budget | {"date_key": 20240201}]
    star = rows.star(fact_sales=[{"margin": 15}], fact_budget=budgets, dim_store=[{}])
    result = budget.operating_result(spark, star, date(2024, 3, 1)).orderBy("month")
    assert values(result, "margin", "result", "budget_result") == [
        (15, -5, 30),
        (0, None, None),
    ]


def test_incomplete_month_has_null_actuals(spark, rows):
    budget_row = {"product_key": 1, "budget_sales": 40, "operating_expenses": 20}
    star = rows.star(
        fact_budget=[
            budget_row | {"date_key": 20240001 + 100 * month} for month in (1, 2, 3, 4)
        ],
        fact_sales=[{"margin": 25}, {"date_key": 20240302, "margin": 1}],
        dim_product=[{}],
        dim_store=[{}],
    )
    results = budget.operating_result(spark, star, date(2024, 3, 15))
    assert values(results.orderBy("month"), "result") == [5, -20, None, None]
    attainment = budget.product_plan_attainment(spark, star, date(2024, 3, 15))
    assert values(attainment.orderBy("month"), "sales_pct") == [25, 0, None, None]


def test_product_plan_attainment_includes_sales_of_later_versions(spark, rows):
    star = rows.star(
        fact_sales=[{"product_key": 2}, {"product_key": 3}],
        fact_budget=[{"product_key": 1, "budget_sales": 40, "budget_quantity": 2}, {}],
        dim_product=[{"is_current": False}, {}, {"sku": "B"}],
        dim_store=[{}],
    )
    result = budget.product_plan_attainment(spark, star, date(2024, 2, 1))
    assert values(result, "sku", "units_pct", "sales_pct") == [("A", 50, 25)]


def test_segment_migration_distinguishes_null_segment_from_missing_customer(
    spark, rows
):
    versions = [
        {"segment": "Regular", "valid_to": "2024-12-31"},
        {"segment": "VIP", "valid_from": "2025-01-01"},
        {"customer_id": 2},
        {"customer_id": 3, "valid_from": "2024-01-02"},
        {"customer_id": 4, "valid_to": "2024-01-01"},
    ]
    result = customers.segment_migration(
        spark, rows.star(dim_customer=versions), date(2025, 1, 1)
    )
    assert set(values(result)) == {
        ("moved", "Regular", "VIP", 1),
        *((change, None, None, 1) for change in ("stayed", "joined", "left")),
    }


def test_price_change_date_falls_in_after_window(spark, rows):
    versions = [{"sale_price": 10}, {"valid_from": "2024-01-05"}]
    versions += [
        {"sale_price": 8, "valid_from": day} for day in ("2024-01-10", "2024-01-11")
    ]
    daily_units = {7: 99, 8: 2, 10: 1, 11: 2, 12: 99}
    lines = [
        {"date_key": 20240100 + day, "quantity": units}
        for day, units in daily_units.items()
    ]
    star = rows.star(dim_product=versions, fact_sales=lines)
    result = price_change_impact(spark, star, date(2024, 2, 1), days=2)
    assert values(result) == [
        ("A", date(2024, 1, 10), 10, 8, 2, 3, 2, 2, -20, 50, -2.5)
    ]


def test_elasticity_is_null_when_either_window_is_incomplete(spark, rows):
    changes = {1: 10, 11: 20, 13: 30, 17: 40, 18: 50}
    star = rows.star(
        dim_product=[
            {"valid_from": date(2024, 1, d), "sale_price": p}
            for d, p in changes.items()
        ],
        fact_sales=[{"date_key": 20240100 + day} for day in range(10, 25)],
    )
    result = price_change_impact(spark, star, date(2024, 1, 20), days=3).orderBy(
        "changed_on"
    )
    assert values(result, "days_before", "days_after", "units_after", "elasticity") == [
        (1, 3, 3, None),
        (3, 3, 3, 0),
        (3, 3, 3, 0),
        (3, 2, 2, None),
    ]


def test_idle_stock_ignores_refunds(spark, rows):
    snapshot = {"date_key": 20240120, "closing_stock": 3}
    refund = {"product_key": 3, "quantity": -1}
    star = rows.star(
        fact_inventory=[
            {"product_key": 3},
            *(snapshot | {"product_key": key} for key in (1, 2, 3)),
        ],
        fact_sales=[{}, {"product_key": 2, "date_key": 20240111}, refund],
        dim_product=[{"sku": sku} for sku in "ABC"],
        dim_store=[{}],
    )
    result = inventory.idle_stock(spark, star, days=10)
    assert dict(values(result, "sku", "idle_days")) == {"A": 10, "C": 10}


def test_idle_stock_excludes_new_stock_and_stock_with_recent_snapshot_sales(
    spark, rows
):
    def snapshot(product_key, day, units_sold):
        fields = {
            "date_key": 20240100 + day,
            "units_sold": units_sold,
            "closing_stock": 3,
        }
        return fields | {"product_key": product_key}

    snapshots = [
        snapshot(1, 11, 0),
        snapshot(2, 1, 0),
        snapshot(2, 11, 1),
        snapshot(3, 1, 0),
        snapshot(3, 5, 2),
    ]
    star = rows.star(
        fact_inventory=[*snapshots, *(snapshot(key, 20, None) for key in (1, 2, 3))],
        fact_sales=[],
        dim_product=[{"sku": sku} for sku in ("new", "selling", "idle")],
        dim_store=[{}],
    )
    result = inventory.idle_stock(spark, star, days=10)
    assert values(result, "sku", "last_sold_on", "idle_days") == [
        ("idle", date(2024, 1, 5), 15)
    ]


def test_idle_stock_with_short_threshold_matches_reference_sql(spark, folders):
    _, expected = run_duckdb_sql(
        load_statement("idle_stock").replace(">= 90", ">= 2"), folders["given"]
    )
    assert expected and row_multiset(
        inventory.idle_stock(spark, folders["given"], 2)
    ) == Counter(expected)


def test_line_total_audit_tolerates_one_cent_rounding_difference(spark, rows):
    lines = [
        {"discount": 2, "tax": 1, "total": "9.01"},
        {"total": "9.98"},
        {"quantity": 0},
    ]
    result = audit_line_totals(spark, rows.star(stg_sales=lines))
    assert values(result, "staging_id", "difference") == [(2, Decimal("-0.02"))]


def test_next_day_arrival_is_not_late(spark, rows):
    load_times = ("2024-01-11 23:59", "2024-01-12", "2024-01-09 23:59", None)
    star = rows.star(stg_sales=[{"loaded_at": loaded_at} for loaded_at in load_times])
    assert values(audit_till_delays(spark, star)) == [(1, 3, 1, 10, 2, 1)]


def test_load_health_reads_warehouse_run_journal(spark, warehouse):
    with warehouse.journal.run("job", None):
        pass
    with pytest.raises(ValueError), warehouse.journal.run("job", None):
        raise ValueError("broken")
    result = load_health(spark, warehouse)
    assert values(result, "runs", "finished", "failed", "last_error") == [
        (2, 1, 1, "broken")
    ]
