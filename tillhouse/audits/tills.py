"""Point-of-sale errors that pass load validation: wrong totals, late data and clock skew."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.numbers import exact_sum
from tillhouse.loads.sales import filter_valid_sales
from tillhouse.schema import MONEY
from tillhouse.sources.warehouse import Source, open_star

_WIDE_AMOUNT_TYPE = "decimal(38,2)"


def audit_line_totals(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find pending sales lines whose total differs from price * quantity - discount + tax.

    The sales load stores the total as charged, so such a line would distort every report. A null
    discount or tax is treated as 0, and a `difference` within `tolerance` as rounding error.
    """
    expected_total = (
        "round(unit_price * quantity, 2) - coalesce(discount, 0) + coalesce(tax, 0)"
    )
    return (
        filter_valid_sales(open_star(spark, source).pending("stg_sales"))
        .selectExpr(
            "staging_id",
            "store_id",
            "ticket_id",
            "ticket_line",
            "total",
            f"CAST({expected_total} AS {_WIDE_AMOUNT_TYPE}) AS expected_total",
            f"CAST(total - ({expected_total}) AS {_WIDE_AMOUNT_TYPE}) AS difference",
        )
        .filter(F.abs("difference") > lit(tolerance))
    )


def audit_till_delays(
    spark: SparkSession, source: Source, grace_days: int = 1
) -> DataFrame:
    """Count late-arriving and future-dated valid sales lines per store.

    A line is late if it arrived more than `grace_days` calendar days after its sale, and so changes
    figures that were already reported. Lines dated after their arrival indicate clock skew.
    Processed lines are included; lines without an arrival time are excluded.
    """
    is_late = f"days_late > {grace_days}"
    return (
        filter_valid_sales(open_star(spark, source).table("stg_sales"))
        .filter("loaded_at IS NOT NULL")
        .withColumn("days_late", expr("datediff(date(loaded_at), date(sold_at))"))
        .groupBy("store_id")
        .agg(
            expr("count(1) AS lines"),
            expr(f"count_if({is_late}) AS late_lines"),
            exact_sum(f"if({is_late}, total, 0)", MONEY).alias("late_sales"),
            expr(f"max(if({is_late}, days_late, NULL)) AS most_days_late"),
            expr("count_if(days_late < 0) AS future_lines"),
        )
    )
