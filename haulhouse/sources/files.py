"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import time
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, which resolves to the same location in any context."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.holds(name):
            raise FileExistsError(self._child(name).toString())
        temp_path = self._child(f".{uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def move_in(self, staging: TemporaryFolder, names: Iterable[str]) -> None:
        """Move staged files into this folder in order, giving them strictly increasing modification times."""
        mtime_ms = 0
        for name in names:
            source_path = self._new_path(staging.path, name)
            mtime_ms = max(time.time_ns() // 1_000_000, mtime_ms + 1)
            self._system.setTimes(source_path, mtime_ms, -1)
            if not self._system.rename(source_path, self._child(name)):
                raise FileExistsError(self._child(name).toString())

    def new_temporary(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        return TemporaryFolder(self._system, self._child(f"{prefix}-{uuid4().hex}"))

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder:
    """A temporary folder created by the current run. The library never deletes any other kind of folder."""

    def __init__(self, fs, path):
        self._system = fs
        self._path = path
        self.path: str = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
