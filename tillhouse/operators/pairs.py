"""Exact co-occurrence counts of frequent item pairs for market basket analysis.

Pair generation is quadratic in basket size, and a till that reuses one ticket id can produce a
basket containing every product. So only baskets of bounded size are expanded directly, within
their row, with counts partially aggregated before the shuffle. Oversized baskets take a separate
path that still yields exact counts:

* For each item, its `min_baskets - 1` largest oversized baskets are deferred. Two items that share
  `min_baskets` baskets still co-occur in the smallest of those, so deferred entries are never
  expanded into pairs; they are only probed for candidate pairs found elsewhere. This is the prefix
  filter of Chaudhuri, Ganti and Kaushik (2006).
* The rest of an oversized basket is split into chunks and paired chunk by chunk, so that no row
  or task holds the whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from tillhouse.operators.lookup import hide_partitioning
from tillhouse.scratch import materialized, observe_metrics, materialize_lookups

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    lines: DataFrame, min_baskets: int, chunk_size: int = 400
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_baskets` baskets, from (basket, item) rows.

    Returns `item_a` < `item_b`, the number of `baskets` containing both, the per-item basket counts
    `baskets_a` and `baskets_b`, and the total count `all_baskets`. A basket is oversized if it has
    more than `chunk_size` distinct items; that setting does not affect the result.
    """
    if min_baskets < 1 or chunk_size < 1:
        raise ValueError("min_baskets and chunk_size must be at least 1")
    lines = lines.select("basket", "item")
    line_counts, basket_observation = observe_metrics(_count_basket_sizes(lines))
    oversized = _find_oversized_baskets(lines, line_counts, chunk_size)
    if oversized is None:
        pair_counts = _count_pairs(
            _generate_intra_chunk_pairs(_collect_item_sets(lines, "basket"))
        )
    else:
        pair_counts = _count_with_oversized(lines, *oversized, min_baskets, chunk_size)

    # Each item is also paired with itself, which gives per-item basket counts in the same pass.
    frequent_pairs, _ = materialized(pair_counts.filter(f"baskets >= {min_baskets}"))
    pairs = frequent_pairs.filter("item_a < item_b")
    self_pairs = frequent_pairs.filter("item_a = item_b")
    for side in "ab":
        item_counts = self_pairs.selectExpr(
            f"item_{side}", f"baskets AS baskets_{side}"
        )
        pairs = pairs.join(item_counts, f"item_{side}")
    return pairs.selectExpr(
        *_PAIR_COLUMNS,
        "baskets",
        "baskets_a",
        "baskets_b",
        f"{basket_observation.get['rows']}L AS all_baskets",
    )


def _count_basket_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("basket").agg(expr("count(1) AS size"))


def _find_oversized_baskets(
    lines: DataFrame, line_counts: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame] | None:
    """Return the oversized baskets and their distinct (basket, item, size) rows, or None.

    Filters on line count first, which is far cheaper than a distinct item count and rules out
    nearly every basket.
    """
    candidate_baskets, metrics = materialized(
        line_counts.filter(f"size > {max_size}").select("basket")
    )
    if not metrics["rows"]:
        return None
    basket_items, _ = materialized(
        hide_partitioning(lines.join(candidate_baskets, "basket"), "basket").distinct()
    )
    oversized_baskets, metrics = materialized(
        _count_basket_sizes(basket_items).filter(f"size > {max_size}")
    )
    return (
        (oversized_baskets, basket_items.join(oversized_baskets, "basket"))
        if metrics["rows"]
        else None
    )


def _count_with_oversized(
    lines: DataFrame,
    oversized_baskets: DataFrame,
    oversized_items: DataFrame,
    min_baskets: int,
    chunk_size: int,
) -> DataFrame:
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    (deferred_items,) = materialize_lookups(
        oversized_items.withColumn("place", size_rank)
        .filter(f"place < {min_baskets}")
        .select("basket", "item")
    )
    chunks = _chunk_baskets(
        oversized_items.join(deferred_items, ["basket", "item"], "left_anti"),
        chunk_size,
    )
    regular_lines = hide_partitioning(
        lines.join(oversized_baskets, "basket", "left_anti"), "basket"
    )
    partial_counts, _ = materialized(
        _count_pairs(
            _generate_intra_chunk_pairs(_collect_item_sets(regular_lines, "basket"))
            .union(_generate_intra_chunk_pairs(chunks))
            .union(_generate_cross_chunk_pairs(chunks))
            .union(deferred_items.select("item", "item"))
        )
    )
    (deferred_counts,) = materialize_lookups(
        _count_pairs(
            _find_deferred_pair_baskets(
                partial_counts.filter("item_a < item_b"),
                deferred_items,
                oversized_items,
            )
        )
    )
    return partial_counts.join(
        deferred_counts.withColumnRenamed("baskets", "missed"), _PAIR_COLUMNS, "left"
    ).selectExpr(*_PAIR_COLUMNS, "baskets + coalesce(missed, 0) AS baskets")


def _find_deferred_pair_baskets(
    pairs: DataFrame, deferred_items: DataFrame, oversized_items: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both items, at least one of them deferred."""
    probes = [
        pairs.join(
            deferred_items.withColumnRenamed("item", deferred_column), deferred_column
        ).selectExpr(*_PAIR_COLUMNS, "basket", f"{probe_column} AS item")
        for deferred_column, probe_column in (_PAIR_COLUMNS, reversed(_PAIR_COLUMNS))
    ]
    matches = (
        probes[0]
        .union(probes[1])
        .join(oversized_items, ["basket", "item"], "left_semi")
    )
    return matches.select(*_PAIR_COLUMNS, "basket").distinct()


def _collect_item_sets(lines: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's sorted distinct items. Only safe for groups up to about one chunk."""
    return lines.groupBy(*keys).agg(expr("sort_array(collect_set(item)) AS items"))


def _chunk_baskets(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    (chunk_counts,) = materialize_lookups(
        _count_basket_sizes(basket_items).selectExpr(
            "basket", f"ceil(size / {chunk_size}) AS chunks"
        )
    )
    chunked_items = basket_items.join(chunk_counts, "basket").withColumn(
        "chunk", expr("pmod(xxhash64(item), chunks)")
    )
    return _collect_item_sets(chunked_items, "basket", "chunks", "chunk")


def _generate_intra_chunk_pairs(item_sets: DataFrame) -> DataFrame:
    return item_sets.selectExpr(
        "items", "posexplode(items) AS (position, item_a)"
    ).selectExpr("item_a", "explode(slice(items, position + 1, size(items))) AS item_b")


def _generate_cross_chunk_pairs(chunks: DataFrame) -> DataFrame:
    """Generate the item pairs that span two chunks of the same basket.

    Each pair of chunks has its own join key, which spreads the work across tasks. The partition
    count is explicit because Spark would otherwise coalesce these small partitions, not knowing how
    much they grow when exploded.
    """
    join_keys = ["basket", "one", "other"]
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_chunks = chunks.filter("chunk < chunks - 1").selectExpr(
        "basket",
        "chunk AS one",
        "explode(sequence(chunk + 1, chunks - 1)) AS other",
        "items",
    )
    right_chunks = chunks.filter("chunk > 0").selectExpr(
        "basket",
        "explode(sequence(0L, chunk - 1)) AS one",
        "chunk AS other",
        "items AS partners",
    )
    return (
        left_chunks.repartition(num_partitions, *join_keys)
        .join(right_chunks.repartition(num_partitions, *join_keys), join_keys)
        .selectExpr("explode(items) AS item", "partners")
        .selectExpr("item", "explode(partners) AS partner")
        .selectExpr(
            "least(item, partner) AS item_a", "greatest(item, partner) AS item_b"
        )
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(expr("count(1) AS baskets"))
