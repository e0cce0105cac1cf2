"""Consistency checks for SCD Type 2 dimension history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.lookup import lookup_join
from tillhouse.schema import DIMENSIONS
from tillhouse.sources.warehouse import Source, open_star

# An epoch day later than any valid date, used as the end date of open-ended versions.
_OPEN_END_SENTINEL = 2**31


def audit_dimension_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per problem found in each dimension version.

    "flag": `is_current` is null or contradicts `valid_to`. "empty": `valid_to` precedes
    `valid_from`. "overlap": the version starts while an earlier version of the same member is
    still valid. "gap": it starts more than a day after all earlier versions have ended. Empty
    versions are excluded from the overlap and gap checks.
    """
    star = open_star(spark, source)
    versions_df = reduce(
        DataFrame.union,
        (
            star.table(dimension.table.name).selectExpr(
                f"'{dimension.name}' AS dimension",
                f"string({dimension.member}) AS member",
                f"{dimension.key} AS version_key",
                "bigint(unix_date(valid_from)) AS first_day",
                f"coalesce(unix_date(valid_to), {_OPEN_END_SENTINEL}) AS last_day",
                "NOT (is_current <=> (valid_to IS NULL)) AS bad_flag",
            )
            for dimension in DIMENSIONS
        ),
    )
    # Among a member's versions with the same start date, all but the first overlap the first.
    # The window therefore needs only one row per member and day, regardless of the version count.
    join_keys = ["dimension", "member", "first_day"]
    preceding_window = (
        Window.partitionBy("dimension", "member")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = (
        versions_df.filter("last_day >= first_day")
        .groupBy(*join_keys)
        .agg(expr("min(version_key) AS first_key"), expr("max(last_day) AS last_day"))
        .select(
            *join_keys,
            "first_key",
            F.max("last_day").over(preceding_window).alias("covered_to"),
        )
    )
    date_problem_expr = """CASE
        WHEN last_day < first_day THEN 'empty'
        WHEN version_key > first_key OR first_day <= covered_to THEN 'overlap'
        WHEN first_day > covered_to + 1 THEN 'gap' END"""
    return (
        lookup_join(versions_df, coverage_df, *join_keys)
        .selectExpr(
            "dimension",
            "version_key",
            f"explode(array(if(bad_flag, 'flag', NULL), {date_problem_expr})) AS problem",
            "member",
        )
        .filter("problem IS NOT NULL")
    )
