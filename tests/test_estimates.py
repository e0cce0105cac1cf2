"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_sql, values
from tillhouse.plans.closing import approx_distinct_kpis
from tillhouse.reports import estimates
from tillhouse.statements import expand_references

CASES = ["given", "odd", "empty"]


@pytest.mark.parametrize("tables", CASES)
def test_approx_distinct_counts_within_error_bounds(spark, folders, tables):
    exact_sql = expand_references(
        """SELECT year, month, count(*), count(DISTINCT ticket_id), count(DISTINCT customer_key)
        FROM $dated_sales GROUP BY ROLLUP (year, month) HAVING count(*) > 0"""
    )
    expected = {
        row[:2]: row[2:] for row in run_duckdb_sql(exact_sql, folders[tables])[1]
    }
    actual = {
        row[:2]: row[2:] for row in values(approx_distinct_kpis(spark, folders[tables]))
    }
    assert actual.keys() == expected.keys()
    for period, (line_count, *distinct_counts) in expected.items():
        assert actual[period][0] == line_count
        assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_sketches_ignore_nulls_but_count_empty_strings(spark, rows):
    tables = rows.star(fact_sales=[{"ticket_id": ""}, {"ticket_id": None}])
    result_df = estimates.estimate_distinct_counts(
        estimates.monthly_sketches(spark, tables)
    )
    assert (
        values(result_df, "lines", "tickets_estimate", "customers_estimate")
        == [(2, 1, 0)] * 3
    )


def assert_percentiles(actual, totals_by_store):
    assert {row[0] for row in actual} == set(totals_by_store)
    for store_key, count, *percentiles in actual:
        ticket_totals = sorted(totals_by_store[store_key])
        assert count == len(ticket_totals) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(ticket_totals, value) + 1
            max_rank = bisect_right(ticket_totals, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", CASES)
def test_ticket_percentiles_within_error_bounds(spark, folders, tables):
    exact_sql = """SELECT store_key, list(value) FROM (
        SELECT store_key, sum(total) AS value FROM fact_sales WHERE ticket_id IS NOT NULL
        GROUP BY store_key, date_key, ticket_id) GROUP BY store_key"""
    actual = values(estimates.approx_ticket_percentiles(spark, folders[tables]))
    assert_percentiles(actual, dict(run_duckdb_sql(exact_sql, folders[tables])[1]))


def test_percentiles_when_ticket_count_exceeds_sketch_capacity(spark):
    sales_df = spark.range(60000, numPartitions=6).selectExpr(
        "1L AS store_key",
        "0 AS date_key",
        "string(id) AS ticket_id",
        "CAST(pmod(hash(id), 10000000) / 100 AS decimal(18,2)) AS total",
    )
    actual = values(
        estimates.approx_ticket_percentiles(spark, {"fact_sales": sales_df})
    )
    assert_percentiles(actual, {1: values(sales_df, "total")})


def assert_best_sellers(actual, exact_counts):
    total_lines = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_lines
    } <= {r[0] for r in actual}
    for key, estimate, reported_total in actual:
        assert (
            reported_total == total_lines and exact_counts[key] >= 0.004 * total_lines
        )
        assert abs(estimate - exact_counts[key]) <= 0.001 * total_lines


@pytest.mark.parametrize("tables", CASES)
def test_best_sellers_within_error_bounds(spark, folders, tables):
    _, exact_counts = run_duckdb_sql(
        "SELECT product_key, count(*) FROM fact_sales GROUP BY 1", folders[tables]
    )
    assert_best_sellers(
        values(estimates.approx_best_sellers(spark, folders[tables])),
        dict(exact_counts),
    )


def test_best_sellers_when_product_count_exceeds_sketch_capacity(spark):
    product_key_expr = """CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2
        WHEN id % 3 = 0 THEN -3 ELSE id END AS product_key"""
    sales_df = spark.range(200000, numPartitions=5).selectExpr(product_key_expr)
    actual = values(estimates.approx_best_sellers(spark, {"fact_sales": sales_df}))
    assert {row[0] for row in actual} == {-1, -3}
    assert_best_sellers(actual, dict(values(sales_df.groupBy("product_key").count())))
