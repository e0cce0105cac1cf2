"""Test the generic operators against brute-force references on small random and edge-case data."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from tests.support import NOW, row_multiset, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.conform import invalid_column_names, conform, split_by_rules
from tillhouse.operators.hierarchy import roll_up
from tillhouse.operators.integrity import (
    find_orphan_keys,
    find_duplicate_ids,
    find_duplicate_keys,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.measures import (
    measure_aggregate,
    preaggregate_tickets,
    preaggregate,
    summarize,
    summarize_multi_pass,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranking import assign_keys, with_running_totals
from tillhouse.operators.subtotals import compute_subtotals
from tillhouse.operators.timeline import Timeline
from tillhouse.schema import DIM_PRODUCT
from tillhouse.session import changed_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_assign_keys_follows_sort_order_for_any_partitioning(spark, partitions):
    rows = (
        spark.range(1000)
        .selectExpr("id", "nullif(id % 3, 1) AS hot")
        .repartition(partitions)
    )
    with changed_settings(spark, NO_COALESCE_CONF):
        keyed_df = assign_keys(rows, "key", ["hot", "id"], start=50)
    sorted_ids = sorted(range(1000), key=lambda n: (n % 3 != 1, n % 3, n))
    assert keyed_df.rdd.getNumPartitions() > 1
    assert sorted(values(keyed_df, "key", "id")) == list(
        enumerate(sorted_ids, start=50)
    )


def test_unordered_keys_are_consecutive_across_empty_partitions(spark):
    rows = spark.range(100, numPartitions=10).filter("id < 15 OR id > 70")
    assert sorted(values(assign_keys(rows, "key"), "key")) == list(range(1, 45))


def test_unordered_keys_preserve_row_order_across_uneven_partitions(spark):
    rows = spark.range(3000, numPartitions=150).filter("hash(id) % 3 = 0")
    keyed_df = assign_keys(
        rows.selectExpr("id", "id % 2 = 0 AS even"), "key", start=5, apart="even"
    )
    assert sorted(values(keyed_df, "key", "id")) == list(
        enumerate(values(rows), start=5)
    )


def test_running_totals_accumulate_across_partitions(spark):
    rows = spark.range(500).selectExpr(
        "id", "CAST((id % 17 - 5) / 4 AS decimal(28,2)) AS amount"
    )
    with changed_settings(spark, NO_COALESCE_CONF):
        totals = with_running_totals(
            rows.repartition(5), [desc("id")], "amount"
        ).orderBy("place")
    expected = list(accumulate(Decimal(n % 17 - 5) / 4 for n in reversed(range(500))))
    assert values(totals, "place", "running_total", "grand_total") == [
        (rank, total, expected[-1]) for rank, total in enumerate(expected, start=1)
    ]


def test_latest_per_key_returns_entire_row_including_nulls(rows):
    df = rows.plain(
        key=[1, 1, 1, None], at=[5, 5, None, None], id=[1, 2, 3, 4], v=[7, None, 9, 1]
    )
    assert row_multiset(latest_per_key(df, ["key"], ["at", "id"]), "id", "v") == {
        (2, None): 1,
        (4, 1): 1,
    }
    assert row_multiset(latest_per_key(df, ["key"], ["id"]), "id", "at") == {
        (3, None): 1,
        (4, None): 1,
    }


def test_as_of_lookup_returns_highest_valid_key(rows):
    rng, start = random.Random(2), date(2024, 1, 1)
    versions = []
    for key in range(1, 90):
        from_date = start + timedelta(rng.randrange(30))
        to_date = (
            None if rng.random() < 0.1 else from_date + timedelta(rng.randrange(-2, 9))
        )
        product_id = rng.choice([1, 1, 1, *range(2, 12)])
        versions.append(
            dict(
                product_key=key,
                product_id=product_id,
                valid_from=from_date,
                valid_to=to_date,
            )
        )
    lookups = [
        (pid, start + timedelta(n))
        for pid in (None, *range(1, 13))
        for n in range(-2, 45)
    ]

    def get_expected_row(product_id, day):
        valid_keys = (
            v["product_key"]
            for v in versions
            if v["product_id"] == product_id
            and v["valid_from"] <= day <= (v["valid_to"] or day)
        )
        return product_id, day, max(valid_keys, default=None)

    lines = rows.plain(
        product_id=[pid for pid, _ in lookups], day=[day for _, day in lookups]
    )
    timeline = Timeline.of(rows("dim_product", *versions), "product_id", "product_key")
    result = timeline.look_up(lines, "day")
    assert row_multiset(result) == Counter(
        get_expected_row(*lookup) for lookup in lookups
    )


def test_split_by_rules_rejects_row_when_condition_is_null(rows):
    accepted, rejected = split_by_rules(
        rows.plain(n=[1, 0, None, 12]), {"low": "n > 0", "high": "n < 9"}
    )
    assert values(accepted) == [1]
    assert dict(values(rejected)) == {0: "low", None: "low,high", 12: "high"}


def test_conform_casts_validates_and_defaults_only_missing_columns(rows):
    input_df = rows.plain(
        product_id=["1", "x", "3"],
        sku=["\U0001f600" * 50, "s" * 51, ""],
        name=["a", None, "c"],
        category=["k", "k", "k"],
        valid_from=["2024-02-29", "2023-02-29", "2024-01-01"],
        is_current=[None, True, False],
        note=["kept", "as", "given"],
    )
    accepted, rejected = conform(input_df, DIM_PRODUCT.without("product_key"), NOW)
    columns = (
        "product_id",
        "valid_from",
        "is_current",
        "status",
        "created_at",
        "weight",
        "note",
    )
    assert values(accepted, *columns) == [
        (1, date(2024, 2, 29), None, "Activo", NOW, None, "kept"),
        (3, date(2024, 1, 1), False, "Activo", NOW, None, "given"),
    ]
    assert values(rejected.select("reasons", invalid_column_names())) == [
        (
            "name:missing,product_id:bad_type,sku:too_long,valid_from:bad_type",
            "name,product_id,sku,valid_from",
        )
    ]
    assert conform(input_df, DIM_PRODUCT, NOW).accepted.isEmpty()


def test_integrity_checks_skip_null_keys(rows):
    df = rows.plain(key=[1, 1, 2, 3, 3, 3, None, None])
    assert dict(values(find_duplicate_keys(df, ["key"]))) == {1: 2, 3: 3}
    assert dict(values(find_orphan_keys(df, rows.plain(key=[1, 1]), ["key"]))) == {
        2: 1,
        3: 3,
    }


def test_duplicate_ids_are_found_at_block_boundaries(rows):
    duplicate_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    df = rows.plain(
        key=[*{*range(-200, 200), *duplicate_ids}, *duplicate_ids, None, None]
    )
    assert dict(values(find_duplicate_ids(df, "key"))) == dict.fromkeys(
        duplicate_ids, 2
    )


@pytest.fixture(scope="module")
def lines(rows):
    rng = random.Random(3)
    records = [
        {
            "store_key": rng.randrange(3),
            "product_key": rng.randrange(4),
            "ticket_id": rng.choice([None, "", *"abcdefghijklmnop"]),
            "customer_key": rng.choice([None, 1, 2, 3, 4, 5]),
            "total": rng.randrange(-5, 50),
        }
        for _ in range(80)
    ]
    return rows("fact_sales", *records, {"store_key": 9, "ticket_id": None})


def test_preaggregate_preserves_measures(lines):
    measures = ("lines", "sales", "margin", "tickets", "avg_line", "avg_ticket")
    preaggregated_df = preaggregate(lines, "store_key", "ticket_id")
    assert row_multiset(
        summarize(preaggregated_df, ["store_key"], *measures)
    ) == row_multiset(summarize(lines, ["store_key"], *measures))


@pytest.mark.parametrize("by", [[], ["store_key"], ["customer_key", "product_key"]])
def test_summarize_multi_pass_matches_summarize(lines, by):
    measures = ("customers", "avg_ticket", "margin", "avg_line")
    assert row_multiset(summarize_multi_pass(lines, by, *measures)) == row_multiset(
        summarize(lines, by, *measures)
    )


def test_preaggregate_tickets_preserves_measures_at_every_grain(rows, lines):
    single_group = [{"ticket_id": f"whole {i // 3}"} for i in range(9)]
    partly_anonymous = [{"ticket_id": "half"}, {"ticket_id": "half", "customer_key": 1}]
    lines = lines.unionByName(
        rows("fact_sales", *single_group, *partly_anonymous).select(lines.columns)
    )
    tickets = preaggregate_tickets(lines, "store_key", "customer_key")
    retained_ids = set(values(tickets, "ticket_id"))
    assert "half" in retained_ids and "whole 0" not in retained_ids
    measures = ("lines", "tickets", "sales", "margin")
    for by in ([], ["store_key"], ["customer_key"]):
        expected = row_multiset(summarize(lines, by, *measures))
        assert row_multiset(summarize(tickets, by, *measures)) == expected
        assert (
            row_multiset(
                summarize(preaggregate(tickets, *by, "ticket_id"), by, *measures)
            )
            == expected
        )


def test_unknown_measure_raises_error_with_its_name(lines):
    with pytest.raises(ValueError, match="profit"):
        summarize(lines, [], "profit")


def test_subtotals_match_builtin_cube(lines):
    by = ["store_key", "product_key"]
    measures = ("tickets", "customers", "sales")
    cube = lines.cube(*by).agg(*(measure_aggregate(lines, name) for name in measures))
    assert row_multiset(compute_subtotals(lines, by, *measures)) == row_multiset(cube)


@pytest.mark.parametrize("min_baskets, chunk_size", [(3, 100), (3, 4), (1, 3), (5, 8)])
def test_frequent_pairs_are_exact_with_oversized_baskets(rows, min_baskets, chunk_size):
    rng = random.Random(min_baskets)
    sizes = [30, 30, 25, 18, 12, 12, 9, 9, *(rng.randint(1, 5) for _ in range(60))]
    baskets = [rng.sample(range(30), size) for size in sizes] + [[1, 2] * 80]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    basket_items_df = rows.plain(
        basket=[basket_id for basket_id, basket in enumerate(baskets) for _ in basket],
        item=[item for basket in baskets for item in basket],
    )
    assert row_multiset(
        find_frequent_pairs(basket_items_df, min_baskets, chunk_size)
    ) == Counter(
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(rows):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(900, 1100)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    edges_df = rows.plain(a=[a for a, _ in edges], b=[b for _, b in edges]).repartition(
        3
    )
    assert row_multiset(connected_components(edges_df, "a", "b")) == Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def random_parents(seed: int) -> dict:
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(60)]) for node in range(60)}


@pytest.mark.parametrize(
    "parents",
    [
        {1: None},
        {1: 1, 2: 3, 3: 2},
        {node: node + 1 for node in range(33)},
        {**{node: (node + 7) % 19 for node in range(19)}, -1: 4, -2: -1},
        {0: 0, **{-node: 1 - node for node in range(1, 17)}},
        random_parents(5),
    ],
    ids=[
        "alone",
        "short loops",
        "deep chain",
        "long loop",
        "chain into loop",
        "random",
    ],
)
def test_roll_up_counts_each_node_once(rows, parents):
    def get_ancestor_path(node):
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path

    paths = {node: get_ancestor_path(node) for node in parents}
    expected = Counter()
    for node, path in paths.items():
        subtree = [other for other in parents if node in paths[other]]
        root_and_depth = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
        expected[
            node,
            *root_and_depth,
            len(subtree),
            node * node,
            sum(n * n for n in subtree),
        ] += 1
    nodes_df = rows.plain(
        node=list(parents),
        parent=pa.array(parents.values(), pa.int64()),
        amount=[node * node for node in parents],
    )
    assert row_multiset(roll_up(nodes_df)) == expected
