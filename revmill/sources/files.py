"""Manage small metadata files and temporary directories on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of files and subdirectories that start with ``prefix``."""
        names = [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create``."""
        self.create(name, text.encode("utf-8"))

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was created by another writer")

    def claim(self, name: str) -> Callable[[], object]:
        """Check that ``name`` is unused and return a callback that recursively deletes its path."""
        if self.has(name):
            raise FileExistsError(f"{self._child(name)} is in use")
        return partial(self._files.delete, self._child(name), True)

    def child_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        subdir = self._make_child(prefix)
        self._files.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subdirectory that is deleted when the context exits."""
        subdir = self._make_child(prefix)
        try:
            yield subdir.toString()
        finally:
            self._files.delete(subdir, True)

    def _make_child(self, prefix: str):
        subdir = self._child(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(subdir)
        return subdir

    def _child(self, name: str):
        return self._make_path(self._path, name)
