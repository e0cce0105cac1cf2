"""Spark session configuration for the warehouse jobs.

These settings only affect performance and cleanup. Results are the same in any session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Join keys are skewed: a best-selling product, the walk-in account or a null customer can
    # account for a third of all sales lines.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load overflows the default codegen cache, and streaming jobs reuse the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them when the block exits.

    Settings that already have the requested value are skipped, so blocks may overlap in any order.
    """
    current_values = {name: spark.conf.get(name) for name in settings}
    to_restore = {
        name: value for name, value in current_values.items() if value != settings[name]
    }
    for name in to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in to_restore.items():
            spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
