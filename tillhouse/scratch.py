"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in `spark.checkpoint.dir`. The setting is
optional only in local mode, where everything runs on one machine.

A materialized table is deleted by `drop_materialized`, when the `passing_tables` block that
created it exits, or otherwise at application exit.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache, partial
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillhouse.parallel import run_concurrently
from tillhouse.session import changed_settings
from tillhouse.sources.files import make_directory_deleter

# With one open writer each for true, false and null, partitioning by a boolean needs no sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_SETUP_LOCK = Lock()
_table_roots: set[str] = set()
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


@cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`."""
    context = spark.sparkContext
    with _SETUP_LOCK:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(configured_dir or _create_temp_folder())
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `metrics` and a "rows" count during the next action."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, expr("count(1) AS rows"), *aliased_metrics),
        observation,
    )


def materialized(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    /,
    *,
    apart: str | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` as a Parquet table and collect `metrics` in the same pass.

    Unlike a checkpoint, a written table has a known size, which Spark uses to choose between
    broadcast and shuffle joins, and it supports column pruning on later reads.
    `options` are passed to the Parquet writer. `apart` names a boolean column to partition by, so
    that filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = _new_table_folder(spark)
    observed_df, observation = observe_metrics(rows, **metrics)
    with changed_settings(spark, _CONCURRENT_WRITERS_CONF if apart else {}):
        observed_df.write.options(**(options or {})).parquet(folder, partitionBy=apart)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df, observation.get


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `materialized`. It must not be read again."""
    make_directory_deleter(df.sparkSession, _materialized_folders.pop(df))()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in the block. Long-running jobs need this cleanup."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            make_directory_deleter(spark, folder)()


def materialize_lookups(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize lookup tables before joining them to a fact table.

    Spark overestimates the size of any join result and would start shuffling the fact table before
    runtime statistics correct the estimate. Given the actual size, it broadcasts tables under the
    broadcast threshold and shuffles only for larger ones.
    """
    results = run_concurrently(
        dfs[0].sparkSession, *(partial(materialized, df) for df in dfs)
    )
    return [df for df, _ in results]


def _new_table_folder(spark: SparkSession) -> str:
    root = f"{get_shared_folder(spark)}/tables"
    if root not in _table_roots:
        _table_roots.add(root)
        atexit.register(_run_ignoring_spark_errors, make_directory_deleter(spark, root))
    folder = f"{root}/{uuid4().hex}"
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def _run_ignoring_spark_errors(action: Callable[[], object]) -> None:
    with suppress(Py4JError, ConnectionError):
        action()
