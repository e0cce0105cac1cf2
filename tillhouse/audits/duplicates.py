"""Detection of duplicate customer accounts (entity resolution)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.warehouse import Source, open_star

_IDENTIFIER_COLUMNS = ("document_number", "email")
_NORMALISE_SQL_TEMPLATE = (
    f"translate(trim({{}}), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer ID with the ID and size of its duplicate group.

    Two accounts are linked if any of their versions share a document number or an email address,
    ignoring surrounding spaces and ASCII case. Groups are the connected components of this graph,
    identified by their smallest customer ID. Each account is linked only to the smallest ID with
    the same identifier, so the edge count stays linear rather than quadratic even when millions
    of accounts share an address.
    """
    versions_df = open_star(spark, source).table("dim_customer")
    normalised_exprs = map(_NORMALISE_SQL_TEMPLATE.format, _IDENTIFIER_COLUMNS)
    identifiers_df = versions_df.selectExpr(
        "customer_id",
        f"posexplode(array({', '.join(normalised_exprs)})) AS (kind, identifier)",
    ).filter("identifier != ''")
    shared_identifiers_df = (
        identifiers_df.groupBy("kind", "identifier")
        .agg(expr("min(customer_id) AS first_id"), expr("max(customer_id) AS last_id"))
        .filter("first_id < last_id")
    )
    edges_df = lookup_join(
        identifiers_df, shared_identifiers_df, "kind", "identifier", how="inner"
    )
    non_root_accounts_df = connected_components(
        edges_df, "customer_id", "first_id"
    ).selectExpr("node AS customer_id", "component AS group_id")
    group_sizes_df = non_root_accounts_df.groupBy("group_id").agg(
        expr("count(1) + 1 AS group_size")
    )
    accounts_df = (
        versions_df.select("customer_id")
        .distinct()
        .join(non_root_accounts_df, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return lookup_join(accounts_df, group_sizes_df, "group_id").selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
