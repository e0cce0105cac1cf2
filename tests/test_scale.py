"""Test the query plan properties that the jobs rely on to scale."""

import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from tests.support import row_multiset, get_executed_plan, collect_stage_metrics, values
from tillhouse import open_star
from tillhouse.audits.staging import audit_resent_lines
from tillhouse.audits.stock import reconcile_sales_inventory
from tillhouse.loads.sales import validate_sales_lines
from tillhouse.loads.summaries import DAILY_SALES, refresh_daily_sales
from tillhouse.models import segments
from tillhouse.operators import measures
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.plans import catch_up, closing
from tillhouse.reports import (
    budget,
    customers,
    inventory,
    kpis,
    mart,
    periods,
    products,
    restatement,
    views,
)
from tillhouse.schema import DIMENSIONS
from tillhouse.session import changed_settings

# Simulate dimensions too large to broadcast, and scale AQE skew thresholds down to the test data.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, folders):
    """Return a star schema where a third of the fact and staging sales share the same join keys."""
    star = open_star(spark, folders["given"])

    def add_skew(table_name, id_col, condition):
        df = star.table(table_name)
        hot_row = (
            df.filter(condition)
            .dropna(subset=["ticket_id", "ticket_line", "total"])
            .limit(1)
        )
        copies = hot_row.withColumn(
            id_col, explode(sequence(lit(-df.count() // 2), lit(-1)))
        )
        return df.unionByName(copies).repartition(8).checkpoint()

    # Spark detects skew by compressed size, so the rows must differ in a column that is read.
    key_hash = expr("CAST(hash(sales_key) AS decimal(18,2))")
    sales_df = add_skew("fact_sales", "sales_key", "customer_key IS NOT NULL")
    return star.replacing(
        fact_sales=sales_df.withColumns(
            {"margin": key_hash, "ticket_id": key_hash.cast("string")}
        ),
        stg_sales=add_skew("stg_sales", "staging_id", "NOT processed AND quantity > 0"),
    )


@pytest.mark.parametrize(
    "job, joins",
    [
        (catch_up.resolve_keys, 4),
        (catch_up.resolve_keys_as_of, 4),
        (restatement.restate_to_current, 3),
        (views.kpi_view, 2),
        # The hot row has no seller, so the fourth join spreads its copies and needs no skew split.
        (mart.sales_mart, 3),
        (products.margin_at_product_cost, 1),
        (audit_resent_lines, 1),
        (customers.customer_segments, 1),
        (lambda _, star: customers.build_purchase_profiles(star, date(2030, 1, 1)), 1),
        (lambda _, star: segments.build_customer_features(star, date(2030, 1, 1)), 1),
    ],
)
def test_line_level_joins_split_skewed_partitions(spark, skewed, job, joins):
    with changed_settings(spark, LARGE_CLUSTER_CONF):
        plan = get_executed_plan(job(spark, skewed))
    assert "Broadcast" not in plan
    assert plan.count("Join(skew=true)") >= joins


def get_operators_after_sales_scan(df):
    """List the Join, Aggregate and Expand operators after each sales fact scan, in order."""

    def walk(node, downstream):
        name = node.nodeName()
        if name == "LogicalRelation" and "sales_key" in node.schema().fieldNames():
            yield downstream
        downstream = (
            [name, *downstream]
            if name in ("Join", "Aggregate", "Expand")
            else downstream
        )
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i), downstream)

    return list(walk(df._jdf.queryExecution().optimizedPlan(), []))


@pytest.mark.parametrize(
    "job, first_steps",
    [
        (views.kpi_view, ["Join", "Join", "Aggregate"]),
        (reconcile_sales_inventory, ["Join", "Aggregate"]),
        (inventory.idle_stock, ["Aggregate"]),
        (closing.product_plan_attainment, ["Aggregate"]),
        (closing.price_change_impact, ["Aggregate"]),
    ],
)
def test_sales_are_scanned_once_and_aggregated_early(spark, folders, job, first_steps):
    (operators,) = get_operators_after_sales_scan(job(spark, folders["given"]))
    assert operators[: len(first_steps)] == first_steps


def test_kpi_view_scales_shuffle_partitions_with_ticket_volume(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(measures, "_LINES_PER_TASK", 1, raising=False)
    num_lines = spark.sparkContext.defaultParallelism * 2 + 10
    keys = {"date_key": 20240110, "product_key": 1, "store_key": 1}
    sales = [
        keys
        | {"sales_key": n, "ticket_id": f"T{n // 2}", "customer_key": n % 4 or None}
        for n in range(num_lines)
    ]
    star = rows.star(
        fact_sales=sales,
        dim_product=[{"product_key": 1, "is_current": True}],
        dim_store=[{"store_key": 1, "is_current": True}],
    )
    view = views.kpi_view(spark, star)
    assert values(view, "tickets", "customers") == [(num_lines // 2, 3)]
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*ticket_id[^)]*, (\d+)\)", get_executed_plan(view)
    )
    assert set(partition_counts) == {str(num_lines + 1)}


def count_shuffled_records(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def make_edge_case_sales():
    """Build duplicated sales lines with null or invalid keys and null or near-equal ticket IDs."""
    columns = "date_key", "product_key", "store_key", "ticket_id"
    days = [20240110, 20240230, 7, None]
    tickets = ["T", "t", "T ", "", None]
    lines = [
        dict(zip(columns, keys))
        for keys in product(days, [1, 2, None], [1, 2, None], tickets)
    ]
    lines += [
        {"ticket_id": f"T{n // 3}", "discount": n, "total": -n} for n in range(60)
    ]
    lines += [{"product_key": 3, "store_key": 3, "ticket_id": None, "total": None}]
    return [line | {"sales_key": i} for i, line in enumerate(lines)] * 2


def test_daily_refresh_shuffles_each_line_once(spark, rows, warehouse):
    days = [20240110, 20240111, 20240210]
    sales = [
        {"date_key": day, "product_key": key} for day in days for key in range(400)
    ]
    rows.store(warehouse, fact_sales=sales)
    assert count_shuffled_records(
        spark, lambda: refresh_daily_sales(warehouse)
    ) < 1.1 * len(sales)
    assert len(warehouse.table(DAILY_SALES).inputFiles()) == 2


@pytest.mark.parametrize(
    "lines_per_task, most_crowded", [(1000, 1000), (40, 1000), (20, 3)]
)
def test_daily_refresh_result_is_independent_of_hot_key_thresholds(
    rows, warehouse, monkeypatch, lines_per_task, most_crowded
):
    monkeypatch.setattr(measures, "_LINES_PER_TASK", lines_per_task)
    monkeypatch.setattr(measures, "_MOST_CROWDED_KEYS", most_crowded)
    rows.store(warehouse, fact_sales=make_edge_case_sales())
    refresh_daily_sales(warehouse)
    daily_df = warehouse.table(DAILY_SALES).drop("year_month")
    grain = daily_df.columns[:3]
    measure_cols = daily_df.columns[3:]
    assert row_multiset(daily_df) == row_multiset(
        measures.summarize(warehouse.table("fact_sales"), grain, *measure_cols)
    )


def test_partitions_scale_with_month_size_and_exclude_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(measures, "_LINES_PER_TASK", 100)
    lines = spark.range(1500).selectExpr(
        "id AS product_key",
        "if(id < 50, 20231231, 20240110) AS date_key",
        "if(id < 1000, id % 20, NULL) AS store_key",
    )
    counts = measures.summarize(lines, ["date_key", "store_key"], "lines")
    regular_df, hot_df = measures.split_hot_keys(lines, counts)
    assert row_multiset(hot_df, "store_key") == {None: 500}
    repartitioned_df = measures.repartition_by_month(
        regular_df, counts, ["product_key"]
    )
    partition_sizes = row_multiset(
        repartitioned_df.select(spark_partition_id(), "date_key")
    )
    assert sorted(partition_sizes) == [
        (0, 20231231),
        *((pid, 20240110) for pid in range(1, 16)),
    ]
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) <= 100


def test_daily_view_shuffles_once_without_store_name_in_shuffle_key(spark, rows):
    brands = [{"brand": f"B{i}"} for i in range(400)]
    days = [20240110, 20240111, 20240210]
    sales = [
        {"date_key": day, "product_key": key + 1} for day in days for key in range(400)
    ]
    star = rows.star(fact_sales=sales, dim_product=brands, dim_store=[{}])
    view = views.daily_sales_view(spark, star)
    assert count_shuffled_records(spark, view.collect) < 1.1 * len(sales)
    (shuffle_keys,) = re.findall(
        r"hashpartitioning\([^)]*brand[^)]*\)", get_executed_plan(view)
    )
    assert "store_name" not in shuffle_keys


@pytest.mark.parametrize(
    "lines_per_task, most_crowded", [(1000, 1000), (100, 1000), (1, 2)]
)
def test_daily_view_result_is_independent_of_hot_key_thresholds(
    spark, rows, monkeypatch, lines_per_task, most_crowded
):
    monkeypatch.setattr(measures, "_LINES_PER_TASK", lines_per_task)
    monkeypatch.setattr(measures, "_MOST_CROWDED_KEYS", most_crowded)
    same_name = [{"store_key": 1}, {"store_key": 2}, {"store_key": 2}]
    reused_key = [
        {"store_key": 1, "store_name": "shop"},
        {"store_key": 1, "is_current": False},
    ]
    # Spark's hash function skips nulls, so these two stores hash to the same value.
    same_hash = [
        {"store_key": 2, "city": None, "store_name": "Town"},
        {"store_key": 3, "city": "Town", "store_name": None},
    ]
    frames = rows.star(
        fact_sales=make_edge_case_sales(),
        dim_store=[*same_name, *reused_key, *same_hash, {"store_key": None}],
        dim_product=[{}, {}, {"brand": ""}, {"product_key": 2, "category": None}],
    )
    view = views.daily_sales_view(spark, frames)
    product_cols = view.columns[4:6]
    store_cols = view.columns[6:9]
    measure_cols = view.columns[9:]
    lines = views.join_current_dimensions(
        open_star(spark, frames), view.columns[:4], product_cols, store_cols
    )
    assert row_multiset(view) == row_multiset(
        measures.summarize(lines, view.columns[:9], *measure_cols)
    )
    assert values(view.filter("store_name IS NULL"), "tickets", "sales") == [(0, None)]


def test_daily_view_treats_same_name_stores_as_one_hot_key(spark, rows, monkeypatch):
    monkeypatch.setattr(measures, "_LINES_PER_TASK", 100)
    sales = [{"store_key": n % 2 + 1, "ticket_id": f"T{n // 3}"} for n in range(150)]
    star = rows.star(fact_sales=sales, dim_product=[{}], dim_store=[{}, {}])
    view = views.daily_sales_view(spark, star)
    assert re.search(r"hashpartitioning\([^)]*ticket_id", get_executed_plan(view))
    assert values(view, "tickets", "sales") == [(50, 1500)]


@pytest.mark.parametrize("lines_per_task", [1000, 10**6])
def test_daily_view_splits_skewed_product_join_on_hot_and_regular_days(
    spark, skewed, monkeypatch, lines_per_task
):
    monkeypatch.setattr(measures, "_LINES_PER_TASK", lines_per_task)
    star = skewed.replacing(dim_product=skewed.table("dim_product").hint("merge"))
    with changed_settings(
        spark, LARGE_CLUSTER_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ):
        plan = get_executed_plan(views.daily_sales_view(spark, star))
    assert "Join(skew=true) [product_key" in plan


def test_daily_view_aggregates_line_counts_before_store_join(spark, folders):
    scans = get_operators_after_sales_scan(
        views.daily_sales_view(spark, folders["given"])
    )
    assert {tuple(ops[:2]) for ops in scans} == {
        ("Join", "Join"),
        ("Aggregate", "Join"),
    }


def test_subtotals_reuse_one_materialized_star_join(spark, folders):
    totals = kpis.sales_hierarchy_totals(spark, folders["given"])
    assert not get_operators_after_sales_scan(
        totals
    ) and "Join" not in get_executed_plan(totals)


def test_report_prunes_columns_and_pushes_down_date_filter(spark, folders):
    plan = get_executed_plan(periods.monthly_sales_brief(spark, folders["given"]))
    scans = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scans == [["date_key", "total", "margin"], ["date_key", "ticket_id"]]
    assert plan.count("GreaterThanOrEqual(date_key,20200101)") == 2
    assert "Join" not in plan


def test_daily_kpis_prune_older_month_partitions(spark, rows, warehouse):
    rows.store(warehouse, fact_sales=[{"date_key": 20240110}, {"date_key": 20240610}])
    plan = get_executed_plan(periods.daily_kpis(spark, warehouse, date(2024, 7, 1)))
    assert re.search(r"PartitionFilters: \[[^]]*year_month#\d+ >= 202406", plan)


def test_validation_filters_are_pushed_down_to_staging_scan(spark, folders):
    plan = get_executed_plan(catch_up.derive_measures(spark, folders["given"]))
    assert (
        "Not(EqualTo(processed,true))" in plan
        and "GreaterThan(quantity,0.0000)" in plan
    )


def test_rejected_line_filters_are_pushed_down_for_row_group_skipping(spark, folders):
    lines = open_star(spark, folders["given"]).table("stg_sales")
    pushed_filters = get_executed_plan(validate_sales_lines(lines).rejected).split(
        "PushedFilters"
    )[1]
    assert (
        "LessThanOrEqual(quantity,0.0000)" in pushed_filters
        and "IsNull(quantity)" in pushed_filters
    )


def test_top_n_limit_is_applied_before_shuffle(spark, folders):
    plan = get_executed_plan(products.top_products_per_region(spark, folders["given"]))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "TakeOrdered" in get_executed_plan(
        customers.top_customers(spark, folders["given"])
    )


def test_as_of_lookup_codegen_stays_under_jit_limit_for_long_histories(
    spark, rows, capsys
):
    versions = [
        {"valid_from": date(2020, 1, 1) + timedelta(days=i)} for i in range(1100)
    ]
    star = rows.star(
        stg_sales=[{}], **{dimension.table.name: versions for dimension in DIMENSIONS}
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        catch_up.resolve_keys_as_of(spark, star).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_budget_variance_avoids_materializing_many_to_many_join(spark):
    def make_duplicate_rows(amount_col):
        amount_expr = f"CAST(1 AS decimal(18,2)) AS {amount_col}"
        return spark.range(10**6).selectExpr("20240101 AS date_key", amount_expr)

    frames = {
        "fact_sales": make_duplicate_rows("total"),
        "fact_budget": make_duplicate_rows("budget_sales"),
    }
    result = budget.monthly_budget_variance(spark, frames)
    assert values(result, "sales", "budget") == [(10**12, 10**12)]


def test_frequent_pairs_avoid_pair_explosion_on_oversized_baskets(spark, rows):
    oversized_baskets = spark.range(400000).selectExpr(
        "id % 4 AS basket", "id div 4 AS item"
    )
    lines = oversized_baskets.union(rows.plain(basket=[9, 9], item=[17, 99999]))
    assert values(find_frequent_pairs(lines, min_baskets=5)) == [
        (17, 99999, 5, 5, 5, 5)
    ]
