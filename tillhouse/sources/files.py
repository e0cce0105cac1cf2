"""Small-file and directory operations on any Hadoop-compatible file system.

Manifests and log events are a few hundred bytes and must be writable even when Spark jobs are
failing, so they are written through the Hadoop FileSystem API instead of a Spark job.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import closing
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PUBLISH_LOCK = Lock()


class JsonDocumentStore:
    """A directory of write-once JSON documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._make_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._folder)

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the directory entries that match a glob pattern."""
        statuses = self._files.globStatus(self._make_path(self._folder, pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def last_name(self) -> str | None:
        """Return the last document name in sort order, or None if there are no documents."""
        statuses = self._files.globStatus(self._document("*"))
        return (
            statuses[len(statuses) - 1].getPath().getName().removesuffix(".json")
            if statuses
            else None
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._document(name))

    def read(self, name: str) -> dict[str, Any]:
        with closing(self._files.open(self._document(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def publish(self, name: str, document: dict[str, Any]) -> None:
        """Write a document atomically. Raises FileExistsError if `name` already exists."""
        temp_path = self._make_path(self._folder, f".{uuid4().hex}.draft")
        target_path = self._document(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(document).encode())
        with _PUBLISH_LOCK:
            if self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                error_type = (
                    FileExistsError if self._files.exists(target_path) else OSError
                )
                raise error_type(f"cannot publish {self.path}/{name}.json")

    def _document(self, name: str) -> JavaObject:
        return self._make_path(self._folder, f"{name}.json")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def replace_directory(
    spark: SparkSession, source: str, target: str, backup: str
) -> None:
    """Move `source` to `target`. An existing target is moved to `backup` and restored on failure."""
    target_exists = JsonDocumentStore(spark, target).exists()
    if target_exists:
        _move(spark, target, backup)
    try:
        _move(spark, source, target)
    except Exception:
        if target_exists:
            _move(spark, backup, target)
        raise


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_resolve_hadoop_path(spark, source)[1], target_path)
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_directory_deleter(spark: SparkSession, path: str) -> Callable[[], object]:
    """Return a callable that recursively deletes a directory, even after the session stops."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return partial(fs.delete, hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
