"""Tests for the slowly changing dimension (SCD) operators."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import row_multiset, values
from tillhouse.operators.history import (
    Type2Rules,
    Versioning,
    overwrite_versions,
    rebuild_history,
    scd2_merge,
    shift_column,
)

SCD2_RULES = Type2Rules(
    "product_key", "sku", ("name", "sale_price"), ("updated_at", "staging_id")
)
RESULT_COLUMNS = ("outcome", "product_key", "valid_from", "valid_to", "is_current")
JAN_1 = date(2024, 1, 1)
MAR_9 = date(2024, 3, 9)
MAR_10 = date(2024, 3, 10)


def merge(rows, versions, updates, **rule_overrides):
    dimension_df = rows("dim_product", *versions)
    staged_df = rows("stg_products", *updates)
    result = scd2_merge(
        dimension_df,
        staged_df,
        replace(SCD2_RULES, **rule_overrides),
        col("updated_at"),
    )
    return result._replace(versions=result.versions.orderBy("product_key"))


def test_scd2_applies_latest_update_without_inheriting_old_values(rows):
    updates = [
        {"name": "second"},
        {"name": "third"},
        {"name": "first", "updated_at": "2024-02-01"},
    ]
    merged_df = merge(rows, [{"brand": "Old", "weight": 2}], updates).versions
    assert values(
        merged_df, *RESULT_COLUMNS, "name", "brand", "weight", "origin_id"
    ) == [
        ("closed", 1, JAN_1, MAR_9, False, "Apple", "Old", 2, 1),
        ("inserted", 2, MAR_10, None, True, "third", None, None, 2),
    ]


@pytest.mark.parametrize(
    "versioning, numbers",
    [
        (Versioning.AFTER_HIGHEST, [7, 3, None, 8, 1, 1]),
        (Versioning.AFTER_CURRENT, [7, 3, None, 4, None, 1]),
        (Versioning.BUMP_CLOSED, [7, 4, None, 1, 1, 1]),
        (Versioning.CONSTANT, [7, 3, None, 1, 1, 1]),
    ],
)
def test_scd2_version_numbers_follow_versioning_strategy(rows, versioning, numbers):
    versions = [
        {"version": 7, "is_current": False},
        {"version": 3},
        {"sku": "B", "version": None},
    ]
    updates = [{"sku": sku, "name": "new"} for sku in "ABC"]
    assert (
        values(
            merge(rows, versions, updates, versioning=versioning).versions, "version"
        )
        == numbers
    )


@pytest.mark.parametrize(
    "null_safe, outcomes",
    [(False, ["kept", "kept"]), (True, ["closed", "kept", "inserted"])],
)
def test_scd2_change_detection_respects_null_safe_and_ignores_untracked_columns(
    rows, null_safe, outcomes
):
    updates = [{"sale_price": 5}, {"sku": "B", "brand": "New"}]
    result = merge(rows, [{}, {"sku": "B"}], updates, null_safe=null_safe)
    assert values(result.versions, "outcome") == outcomes


def test_scd2_applies_same_day_update_and_rejects_stale_update(rows):
    versions = [{"valid_from": MAR_10}, {"sku": "B", "valid_from": MAR_10}]
    updates = [{"name": "new"}, {"sku": "B", "name": "new", "updated_at": "2024-03-01"}]
    result = merge(rows, versions, updates)
    assert values(result.versions, *RESULT_COLUMNS) == [
        ("closed", 1, MAR_10, MAR_9, False),
        ("kept", 2, MAR_10, None, True),
        ("inserted", 3, MAR_10, None, True),
    ]
    assert values(result.outdated, "sku") == ["B"]


def test_scd2_inserts_only_when_no_current_version_remains(rows):
    versions = [{}, {"name": "other"}, {"sku": "B", "is_current": None}]
    merged_df = merge(rows, versions, [{}, {"sku": "B"}]).versions
    assert values(merged_df, "sku", "outcome", "is_current") == [
        ("A", "kept", True),
        ("A", "closed", False),
        ("B", "kept", None),
        ("B", "inserted", True),
    ]


def test_scd2_incremental_merge_matches_full_rebuild_and_is_idempotent(rows):
    rng = random.Random(6)
    days = [JAN_1 + timedelta(n) for n in (0, 1, 9)]
    updates = [
        {
            "sku": rng.choice("ABCDEFGH"),
            "sale_price": rng.choice([None, 1, 2]),
            "updated_at": f"{rng.choice(days)} 0{rng.randrange(3)}:00",
        }
        for _ in range(40)
    ]
    updates_df = rows("stg_products", *updates)
    rules = replace(SCD2_RULES, null_safe=True)
    dimension_df = rows("dim_product")
    for day in (*days, days[-1]):
        result = scd2_merge(
            dimension_df, updates_df.filter(f"date(updated_at) = '{day}'"), rules, day
        )
        dimension_df = result.versions.drop("outcome", "origin_id").checkpoint()
    assert set(values(result.versions, "outcome")) == {"kept"}
    rebuilt_df = rebuild_history(updates_df, "sku", rules.tracked, rules.order_by)
    columns = ("sku", "sale_price", "valid_from", "valid_to", "is_current", "version")
    assert row_multiset(dimension_df, *columns) == row_multiset(rebuilt_df, *columns)
    assert sorted(values(dimension_df, "product_key")) == list(
        range(1, rebuilt_df.count() + 1)
    )


def test_scd1_overwrites_all_versions_without_inserting(rows):
    priced_row = {"sale_price": 3}
    dimension_df = rows(
        "dim_product",
        priced_row | {"is_current": False},
        priced_row,
        priced_row | {"sku": "B"},
    )
    updates = [{"sale_price": 9}, {"sale_price": None}, {"sku": "Z"}, {"sku": None}]
    updates_df = rows("stg_products", *updates)
    result_df = overwrite_versions(
        dimension_df, updates_df, "sku", ["sale_price"]
    ).orderBy("product_key")
    assert values(result_df, "sale_price") == [None, None, 3]
    assert values(result_df, "overwritten") == [True, True, False]


def test_scd3_rerun_preserves_previous_value(rows):
    dimension_df = rows(
        "dim_customer", {"segment": "Nuevo", "is_current": False}, {"segment": "VIP"}
    )
    updates_df = rows("stg_customers", {"segment": None})
    first_run_df = shift_column(
        dimension_df, updates_df, "customer_id", "segment"
    ).orderBy("customer_key")
    second_run_df = shift_column(
        first_run_df.drop("shifted"), updates_df, "customer_id", "segment"
    )
    columns = ("segment", "previous_segment", "shifted")
    assert values(first_run_df, *columns) == [
        ("Nuevo", None, False),
        (None, "VIP", True),
    ]
    assert row_multiset(second_run_df, *columns) == {
        ("Nuevo", None, False): 1,
        (None, "VIP", False): 1,
    }
