"""Tests for the denormalized sales mart and its export for external tools."""

from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from tests.support import values
from tillhouse.operators.lookup import nullable_lookup_join
from tillhouse.reports.mart import export_mart, sales_mart
from tillhouse.session import changed_settings
from tillhouse.sources.files import replace_directory


def build_star(rows, *sales_lines):
    return rows.star(
        fact_sales=sales_lines,
        dim_product=[{"is_current": False}, {"name": "Renamed"}],
        dim_customer=[{"segment": "VIP"}],
        dim_store=[{}],
        dim_employee=[{}],
    )


def test_mart_keeps_all_lines_with_point_in_time_dimension_versions(spark, rows):
    star = build_star(
        rows,
        {"date_key": 20241225, "margin": 3},
        {"date_key": 20240230, "product_key": 9, "customer_key": 1, "total": -10},
    )
    columns = ["date", "weekday", "is_holiday", "product_name", "segment", "margin_pct"]
    assert values(sales_mart(spark, star).orderBy("sales_key"), *columns) == [
        (date(2024, 12, 25), 4, True, "Apple", None, 30),
        (None, None, None, None, "VIP", 0),
    ]


def test_export_overwrites_previous_output_only_on_success(spark, rows, tmp_path):
    def read_export(month="*"):
        path_glob = f"{tmp_path}/sales_mart/year_month={month}/*.parquet"
        return duckdb.sql(
            f"SELECT year_month, total FROM '{path_glob}' ORDER BY ALL"
        ).fetchall()

    export_mart(spark, build_star(rows, {"date_key": 20230505}), str(tmp_path))
    star = build_star(rows, {"total": 5}, {"date_key": 0})
    export_mart(spark, star, str(tmp_path))
    assert read_export() == [(0, 10), (202401, 5)] and read_export(202401) == [
        (202401, 5)
    ]

    failing_df = star["fact_sales"].withColumn(
        "ticket_id", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        export_mart(spark, star | {"fact_sales": failing_df}, str(tmp_path))
    with pytest.raises(Exception, match="absent"):
        replace_directory(
            spark, f"{tmp_path}/absent", f"{tmp_path}/sales_mart", f"{tmp_path}/aside"
        )
    assert read_export() == [(0, 10), (202401, 5)]


def test_null_join_keys_do_not_cause_partition_skew(spark):
    fact_df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, id, NULL) AS key")
    lookup_df = spark.range(8000).selectExpr("id AS key", "id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, shuffle_join_conf):
        joined_df = nullable_lookup_join(fact_df, lookup_df, "key", "id")
        assert joined_df.filter("key <=> value").count() == joined_df.count() == 8000
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 1200
        )
