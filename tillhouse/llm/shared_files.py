"""Atomic task output files and byte-range reads on any shared filesystem that Arrow supports."""

from __future__ import annotations

import hashlib
from contextlib import ExitStack
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

_MAX_OPEN_FILES = 32


class AtomicTaskFile(ExitStack):
    """A task output file that is committed under its final `name` only if the `with` block succeeds.

    The name includes a content hash, so retries are idempotent: a rerun task overwrites its file
    with identical bytes and can never change a file whose offsets were already passed downstream.
    """

    def __init__(self, folder: str, suffix: str):
        super().__init__()
        self._files, self._folder = FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}.draft"
        self._suffix = suffix
        self._digest = hashlib.sha1()
        self.name: str | None = None
        self.push(self._publish)
        self._stream = self.enter_context(self._files.open_output_stream(self._draft))

    def append(self, content: bytes) -> tuple[int, int]:
        """Append `content` to the file and return its offset and length."""
        offset = self._stream.tell()
        self._stream.write(content)
        self._digest.update(content)
        return offset, len(content)

    def _publish(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            partition_id = TaskContext.get().partitionId()
            self.name = (
                f"{partition_id:06d}-{self._digest.hexdigest()[:16]}{self._suffix}"
            )
            self._files.move(self._draft, f"{self._folder}/{self.name}")


class RangeReader(ExitStack):
    """Reads byte ranges from the files in a folder, caching a limited number of open file handles."""

    def __init__(self, folder: str):
        super().__init__()
        self._files, self._folder = FileSystem.from_uri(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        if name not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self.close()
                self._open.clear()
            path = f"{self._folder}/{name}"
            self._open[name] = self.enter_context(self._files.open_input_file(path))
        file = self._open[name]
        return file.read_at(file.size() - offset if length is None else length, offset)
