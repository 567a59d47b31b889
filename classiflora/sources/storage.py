"""Small-file I/O and folder listings on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of a path that may be relative or lack a scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> Iterator[str]:
        """List the names of a folder's entries. A missing folder is treated as empty."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return (entry.getPath().getName() for entry in entries)

    def claim(self, path: str) -> bool:
        """Create an empty file, returning False if it already exists."""
        return self._system.createNewFile(self._path(path))

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}.")
