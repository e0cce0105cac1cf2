"""Tests for ingesting extracts into the staging tables."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.odd_tables import EDGE_CASE_STRINGS, EDGE_CASE_TIMESTAMPS
from tests.support import NOW, row_multiset, collect_stage_metrics, values
from tillhouse.audits.staging import staging_backlog
from tillhouse.loads.dimensions import load_staged_employees
from tillhouse.loads.staging import stage_files, stage_rows
from tillhouse.loads.step import LoadResult
from tillhouse.schema import STG_SALES
from tillhouse.sources.extracts import (
    CSV_DIALECT,
    JSON_MICROSECONDS,
    get_extract_schema,
)

WRITER_OPTIONS = {
    "csv": {"header": "true", **CSV_DIALECT, **JSON_MICROSECONDS},
    "json": JSON_MICROSECONDS,
    "parquet": {},
}


@pytest.mark.parametrize("file_format", WRITER_OPTIONS)
def test_values_round_trip_through_files(rows, warehouse, tmp_path, file_format):
    rng = random.Random(8)
    fragments = [text for text in EDGE_CASE_STRINGS if len(text) < 9]

    def random_text():
        return rng.choice(
            [None, "", "".join(rng.choices(fragments, k=rng.randint(1, 4)))]
        )

    records = [
        {
            "source_row": row_number,
            "sold_at": rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
            "quantity": rng.choice([None, "0.0001", "-99999999999999.9999"]),
            **{name: random_text() for name in ("ticket_id", "sku", "source_system")},
        }
        for row_number in range(500)
    ]
    source_df = rows("stg_sales", *records).select(
        get_extract_schema(STG_SALES).columns
    )
    path = str(tmp_path / "delivery")
    source_df.write.format(file_format).options(**WRITER_OPTIONS[file_format]).save(
        path
    )

    assert stage_files(warehouse, "sales", path, file_format, NOW) == LoadResult(
        500, 0, 500
    )
    assert stage_files(warehouse, "sales", path, file_format, NOW) == LoadResult()
    staged_df = warehouse.table("stg_sales")
    assert row_multiset(staged_df, *source_df.columns) == row_multiset(source_df)
    assert sorted(values(staged_df, "staging_id")) == list(range(1, 501))
    assert row_multiset(staged_df, "loaded_at", "processed", "batch_id") == {
        (NOW, False, "POS_20251201"): 500
    }


def test_invalid_csv_records_are_rejected_with_raw_text(warehouse, tmp_path):
    # The invalid records are synthetic test data.
    records = [
        "1,2024-01-10 09:30:00,T,2",
        "2,noon,T,n/a",
        f"3,,{'T' * 51},1",
        "4,,T",
        "5,,T,1,1",
    ]
    columns = ["source_row", "sold_at", "ticket_id", "quantity"]
    path = tmp_path / "lines.csv"
    path.write_text("\n".join([",".join(columns), *records]))
    stage_files(warehouse, "sales", str(path), "csv", NOW, columns=columns)
    assert values(warehouse.table("stg_sales"), *columns) == [
        (1, datetime(2024, 1, 10, 9, 30), "T", Decimal(2))
    ]
    rejected_df = warehouse.table("rejected_extracts").orderBy("source_row")
    assert values(rejected_df, "raw_text") == records[1:]
    assert values(rejected_df, "reasons") == [
        "quantity:bad_type,sold_at:bad_type",
        "ticket_id:too_long",
        "record:malformed",
        "record:malformed",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_invalid_csv_line_is_rejected_verbatim_without_affecting_others(
    warehouse, tmp_path, line_end
):
    # The invalid records are synthetic test data. Two of them have an unterminated quote.
    invalid_records = [
        '"-1","T1","n/a"',
        '-2,"T,1',
        '"-3,T,1',
        f'-4, {"T" * 50},"1"',
        '-5,"T"x,1',
    ]
    csv_encoded = {
        'a,\0"b': '"a,\0""b"',
        "x\r\ny\n": '"x\r\ny\n"',
        '5" nail': '5" nail',
        "": '""',
    }
    valid_tickets = {number: "T" for number in range(60_000)} | dict(
        enumerate(csv_encoded, start=30_000)
    )
    records = [
        f"{number},{csv_encoded.get(ticket, ticket)},2"
        for number, ticket in valid_tickets.items()
    ]
    for index, record in zip((59_000, 58_000, 9, 5, 0), invalid_records):
        records.insert(index, record)
    columns = ["source_row", "ticket_id", "quantity"]
    path = tmp_path / "lines.csv"
    path.write_bytes(line_end.join([",".join(columns), *records, ""]).encode())
    stage_files(
        warehouse,
        "sales",
        str(path),
        "csv",
        NOW,
        columns=columns,
        inputBufferSize="1000",
    )
    assert row_multiset(
        warehouse.table("stg_sales"), "source_row", "ticket_id"
    ) == Counter(valid_tickets.items())
    assert row_multiset(warehouse.table("rejected_extracts"), "raw_text") == Counter(
        invalid_records
    )


def test_staging_reads_each_record_back_only_once(spark, warehouse):
    source_df = spark.range(1000, numPartitions=4).selectExpr(
        "id AS source_row", "if(id % 100 = 0, 'n/a', '1') AS quantity"
    )
    stages = collect_stage_metrics(
        spark, lambda: stage_rows(warehouse, "sales", source_df, "first", NOW)
    )
    assert [stage.inputRecords() for stage in stages] == [1000, 990, 10]
    assert not any(stage.peakExecutionMemory() for stage in stages)


@pytest.mark.parametrize(
    "quantities", [[], ["n/a", "n/a"], [None, None], ["1", "n/a", None, "1"]]
)
def test_valid_and_rejected_records_both_consume_staging_ids(
    spark, warehouse, quantities
):
    records = [(7, quantity) for quantity in quantities]
    source_df = spark.createDataFrame(records, "source_row bigint, quantity string")
    for name in ("first", "second"):
        stage_rows(warehouse, "sales", source_df, name, NOW)
    expected_ids = [
        n for n, quantity in enumerate(quantities * 2, start=1) if quantity != "n/a"
    ]
    assert sorted(values(warehouse.table("stg_sales"), "staging_id")) == expected_ids
    assert warehouse.table("rejected_extracts").count() == quantities.count("n/a") * 2


def test_csv_header_mismatch_fails_the_load(warehouse, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("quantity,total\n1,2\n")
    with pytest.raises(Exception, match="lines.csv"):
        stage_files(
            warehouse, "sales", str(path), "csv", NOW, columns=["total", "quantity"]
        )
    assert warehouse.table("stg_sales").isEmpty()
    assert values(warehouse.table("etl_run_log"), "status") == ["Error"]


def test_master_data_staging_ids_follow_source_row_order(warehouse, tmp_path):
    # The invalid records are synthetic test data.
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.json").write_text(
        '{"source_row": 9, "full_name": "later"}\n{not json\n'
    )
    (input_dir / "b.json").write_text(
        '{"source_row": 2, "full_name": "earlier"}\n{"gender": "ab"}\n'
    )
    assert stage_files(
        warehouse, "customers", str(input_dir), "json", NOW
    ) == LoadResult(4, 2, 2)
    staged_df = warehouse.table("stg_customers").orderBy("staging_id")
    assert values(staged_df, "full_name") == ["earlier", "later"]
    assert dict(
        values(warehouse.table("rejected_extracts"), "reasons", "raw_text")
    ) == {
        "record:malformed": "{not json",
        "gender:too_long": '{"gender": "ab"}',
    }


def test_staging_ids_continue_across_deliveries(rows, warehouse):
    rows.store(warehouse, stg_stores=[{"staging_id": 20}])
    for name in ("first", "second"):
        stage_rows(warehouse, "stores", rows.plain(store_code=[name]), name, NOW)
    assert dict(values(warehouse.table("stg_stores"), "staging_id", "store_code")) == {
        20: "S",
        21: "first",
        22: "second",
    }


def test_invalid_json_lines_are_rejected_verbatim(warehouse, tmp_path):
    # The invalid records are synthetic test data.
    invalid_records = [
        '{ "gender":"ab" , "note": 1.50}',
        '{"birth_date": "soon"}',
        "[{}]",
        "null",
        "7",
    ]
    path = tmp_path / "customers.json"
    path.write_bytes("\r\n".join([*invalid_records, "", " ", '{"city": ""}']).encode())
    assert stage_files(warehouse, "customers", str(path), "json", NOW) == LoadResult(
        6, 5, 1
    )
    assert row_multiset(warehouse.table("rejected_extracts"), "raw_text") == Counter(
        invalid_records
    )
    assert values(warehouse.table("stg_customers"), "city", "phone") == [("", None)]


def test_staged_employees_stay_pending_until_dimension_load(
    spark, rows, warehouse, tmp_path
):
    rows.store(warehouse, dim_employee=[{"store_id": 1}])
    assert warehouse.table("stg_employees").isEmpty()
    assert load_staged_employees(warehouse, NOW) == LoadResult()

    # The employee records are synthetic test data.
    columns = ["source_row", "employee_id", "employee_number", "full_name", "store_id"]
    (tmp_path / "csv").write_text(
        f"{','.join(columns)}\n1,1,E,Seller,2\n2,x,E,Seller,2\n"
    )
    (tmp_path / "json").write_text(
        '{"employee_id": 2, "employee_number": "F", "full_name": "New"}'
    )
    for file_format in ("csv", "json", "csv"):
        stage_files(
            warehouse,
            "employees",
            str(tmp_path / file_format),
            file_format,
            NOW,
            columns=columns,
        )
    rejected_rows = values(
        warehouse.table("rejected_extracts"), "feed", "raw_text", "reasons"
    )
    assert rejected_rows == [("employees", "2,x,E,Seller,2", "employee_id:bad_type")]

    def get_backlog():
        return values(
            staging_backlog(spark, warehouse), "feed", "batch_id", "pending", "done"
        )

    assert get_backlog() == [("employees", "STAFF_20251201", 2, 0)]
    assert load_staged_employees(warehouse, NOW) == LoadResult(2, 0, 2, 1)
    assert get_backlog() == [("employees", "STAFF_20251201", 0, 2)]
    assert load_staged_employees(warehouse, NOW) == LoadResult()
    versions_df = warehouse.table("dim_employee").orderBy("employee_key")
    assert values(versions_df, "employee_id", "store_id", "is_current") == [
        (1, 1, False),
        (1, 2, True),
        (2, None, True),
    ]
