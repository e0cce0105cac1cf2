"""Reliability and duration metrics for ETL runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, month, year

from tillhouse.functions.numbers import ratio
from tillhouse.sources.journal import FAILED, FINISHED, STARTED
from tillhouse.sources.warehouse import Source, open_star


def load_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize run statuses and durations by process and start month.

    `unfinished` runs have no final status: they are still running, or their application crashed.
    Durations cover successful runs only, and `last_error` is the latest failure's message.
    """
    duration_expr = f"if(status = '{FINISHED}', duration_seconds, NULL)"
    failure_order = f"if(status = '{FAILED}', struct(ended_at, log_id), NULL)"
    return (
        open_star(spark, source)
        .table("etl_run_log")
        .groupBy(
            "process_name",
            year("started_at").alias("year"),
            month("started_at").alias("month"),
        )
        .agg(
            expr("count(1) AS runs"),
            expr(f"count_if(status = '{FINISHED}') AS finished"),
            expr(f"count_if(status = '{FAILED}') AS failed"),
            expr(f"count_if(status = '{STARTED}') AS unfinished"),
            ratio(f"sum({duration_expr})", f"count({duration_expr})").alias(
                "mean_seconds"
            ),
            expr(f"max({duration_expr}) AS most_seconds"),
            expr(f"max_by(error_message, {failure_order}) AS last_error"),
        )
    )
