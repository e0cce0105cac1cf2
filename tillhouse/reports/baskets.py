"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least

from tillhouse.functions.numbers import ratio
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.schema import PRODUCT
from tillhouse.scratch import materialize_lookups
from tillhouse.sources.warehouse import Source, open_star


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    A basket is identified by ticket id, store and date, has no size limit, and excludes refunds.
    Confidence is the share of baskets containing `sku_a` that also contain `sku_b`. Lift is the
    ratio of observed co-occurrence to that expected by chance.
    """
    star = open_star(spark, source)
    # Pairs far outnumber sales lines, so encode each SKU as an integer: its lowest surrogate key.
    versions_df = star.versions(PRODUCT, "sku")
    min_keys_df = versions_df.groupBy("sku").agg(expr("min(product_key) AS item"))
    (items_df,) = materialize_lookups(lookup_join(versions_df, min_keys_df, "sku"))
    lines_df = (
        star.table("fact_sales")
        .filter("ticket_id IS NOT NULL AND quantity > 0")
        .join(items_df, "product_key")
        .selectExpr("concat_ws(' ', date_key, store_key, ticket_id) AS basket", "item")
    )
    pairs_df = find_frequent_pairs(lines_df, min_baskets)
    skus_df = items_df.filter("product_key = item")
    for side in "ab":
        lookup_df = skus_df.selectExpr(f"item AS item_{side}", "sku")
        sku_struct = expr(f"struct(sku, baskets_{side} AS baskets)")
        pairs_df = (
            pairs_df.join(lookup_df, f"item_{side}")
            .withColumn(side, sku_struct)
            .drop("sku")
        )
    return pairs_df.withColumns({"a": least("a", "b"), "b": greatest("a", "b")}).select(
        col("a.sku").alias("sku_a"),
        col("b.sku").alias("sku_b"),
        "baskets",
        col("a.baskets").alias("baskets_a"),
        col("b.baskets").alias("baskets_b"),
        ratio("baskets", "a.baskets").alias("confidence"),
        ratio("double(baskets) * all_baskets", "double(a.baskets) * b.baskets").alias(
            "lift"
        ),
    )
