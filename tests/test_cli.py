"""End-to-end tests of the warehouse lifecycle through the CLI."""

import pytest

from tests.support import values
from tillhouse import Warehouse
from tillhouse.cli import main


def test_end_to_end_from_init_to_report(spark, rows, tmp_path, capsys):
    root = tmp_path / "warehouse"

    def run_cli(command, *args):
        main([command, str(root), *map(str, args), "--as-of", "2024-02-01"])
        return capsys.readouterr().out

    rows("dim_store", {}).write.parquet(str(tmp_path / "history" / "dim_store.parquet"))
    assert "366" in run_cli(
        "init", "--history", tmp_path / "history", "--years", 2024, 2024
    )

    rows("stg_products", {}).write.parquet(str(tmp_path / "catalogue"))
    assert "inserted=1" in run_cli("seed", "products", tmp_path / "catalogue")

    columns = ["sold_at", "product_id", "store_id", "quantity", "unit_price", "total"]
    for day in ("2024-01-01", "2024-01-02"):
        csv_path = tmp_path / f"{day}.csv"
        csv_path.write_text(f"{','.join(columns)}\n{day},1,1,2,5,11\n{day},1,1,0,5,0\n")
        assert "inserted=2" in run_cli(
            "stage", "sales", csv_path, "--columns", *columns
        )
        assert "ETL_COMPLETO_20240201" in run_cli("load")

    rows("fact_budget", {"budget_sales": 44}).write.parquet(str(tmp_path / "plan"))
    run_cli("deliver", "budget", tmp_path / "plan")
    run_cli("run", "budget_attainment", "--output", tmp_path / "report")
    assert values(spark.read.parquet(str(tmp_path / "report")), "attainment_pct") == [
        50
    ]

    assert "inserted=2" in run_cli("refresh", "daily_sales")
    assert "22.00" in run_cli("sql", "SELECT sales FROM kpi_view")
    assert "22.00" in run_cli("export", tmp_path / "mart")
    assert run_cli("run", "sales_trail").count("rejected") == 2
    assert "22.00" in run_cli("run", "reconcile_loaded_sales")
    assert "inserted=0" in run_cli("refresh", "stock_snapshot")
    assert "inserted=0" in run_cli("load", "employees")
    assert "inserted=731" in run_cli(
        "calendar", "--years", 2024, 2025, "--locale", "es"
    )
    assert "Enero" in run_cli("run", "monthly_sales")
    assert Warehouse(spark, root).table("rejected_stg_sales").count() == 2


def test_stage_accepts_custom_csv_options(warehouse, tmp_path):
    csv_path = tmp_path / "stores.csv"
    csv_path.write_bytes(b"store_code;city\r\nS;Town, North\r\n")
    option_args = ["--option", "sep", ";", "--option", "lineSep", "\r\n"]
    column_args = ["--columns", "store_code", "city"]
    main(["stage", warehouse.root, "stores", str(csv_path), *option_args, *column_args])
    assert values(warehouse.table("stg_stores"), "store_code", "city") == [
        ("S", "Town, North")
    ]


def test_unknown_report_error_lists_available_reports(capsys):
    with pytest.raises(SystemExit):
        main(["run", "anywhere", "profit"])
    assert "monthly_sales" in capsys.readouterr().err


def test_load_accepts_policy_flags_and_run_accepts_report_arguments(
    rows, warehouse, capsys
):
    rows.store(warehouse, stg_sales=[{}])
    main(
        ["load", warehouse.root, "sales", "--cost-ratio", "0.25", "--unknown-key", "-1"]
    )
    assert values(warehouse.table("fact_sales"), "product_key", "margin") == [(-1, 7.5)]
    main(["run", warehouse.root, "sales_kpis", "--arguments", '{"by": ["is_weekend"]}'])
    assert "is_weekend" in capsys.readouterr().out


def test_correct_and_shift_apply_scd1_and_scd3_updates_from_files(
    rows, warehouse, tmp_path
):
    rows.store(warehouse, dim_customer=[{"segment": "Regular"}])
    changes_path = str(tmp_path / "changes")
    rows("stg_customers", {"segment": "VIP", "city": "Town"}).write.parquet(
        changes_path
    )
    main(["correct", warehouse.root, "customers", changes_path, "city"])
    main(["shift", warehouse.root, "customers", changes_path, "segment"])
    actual = values(
        warehouse.table("dim_customer"), "city", "segment", "previous_segment"
    )
    assert actual == [("Town", "VIP", "Regular")]


def test_check_fails_only_when_audits_have_findings(rows, warehouse, capsys):
    rows.store(warehouse, stg_sales=[{}, {}])
    main(["check", warehouse.root, "--audits", "audit_line_totals"])
    assert "audit_line_totals: 0 findings" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="audit_resent_lines: 1 findings"):
        main(["check", warehouse.root])
