"""List folders and store small JSON records on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written to the target path."""


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The folder's fully qualified URI."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def new_temporary_folder(self) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its name."""
        name = f"noticemart-{uuid.uuid4().hex}"
        folder = self._new_path(self._root, name)
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return name

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Like `new_temporary_folder`, but delete the subfolder when the `with` block exits."""
        name = self.new_temporary_folder()
        try:
            yield name
        finally:
            self._files.delete(self._new_path(self._root, name), True)

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._files.create(self._new_path(self._root, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._root, name))

    def subfolders(self, depth: int) -> list[str]:
        """Return the relative paths of the entries `depth` levels down. Depth 0 gives only the empty path."""
        paths, root_uri = [""], self.address
        for _ in range(depth):
            paths = [
                f"{parent}/{name}".lstrip("/")
                for parent in paths
                for name in Folder(self._spark, f"{root_uri}/{parent}").names()
            ]
        return paths

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The target path must not already exist."""
        source = self._new_path(self._root, name)
        target = self._new_path(self._root, new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise ConcurrentWriteError(
                f"{target.toString()} was written by another job"
            )

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, record: dict) -> None:
        self.create_file(name, json.dumps(record, default=str).encode())


class Journal:
    """An append-only log of JSON records in a folder, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest sequence number and its record, or (0, None) if the journal is empty.

        Uses exponential search from the last known record to avoid listing the folder.
        """
        step = 1
        while self._folder.has(_record_name(self._known + step)):
            self._known, step = self._known + step, 2 * step
        while step := step // 2:
            if self._folder.has(_record_name(self._known + step)):
                self._known += step
        return self._known, (
            self._folder.read_json(_record_name(self._known)) if self._known else None
        )

    def add(self, sequence_number: int, record: dict) -> None:
        """Append a record. Raises ConcurrentWriteError if the sequence number already exists."""
        self._folder.create_json(_record_name(sequence_number), record)


def _record_name(sequence_number: int) -> str:
    return f"{sequence_number:010d}.json"
