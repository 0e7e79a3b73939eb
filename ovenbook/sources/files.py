"""Manage small metadata files on any file system accessible to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def matches_anything(self) -> bool:
        """Return whether the path is a non-empty directory or has matches as a glob, as Spark's readers treat it."""
        if self._system.isDirectory(self._root):
            return self._system.listStatusIterator(self._root).hasNext()
        return bool(self._system.globStatus(self._root))

    def count(self, pattern: str) -> int:
        return len(self._system.globStatus(self._child(pattern)) or [])

    def uri(self) -> str:
        """Return the fully qualified URI, for code that is unaware of Hadoop's default file system."""
        return self._system.makeQualified(self._root).toUri().toString()

    def mount_path(self) -> str | None:
        """Return the local file system path, or None if the directory is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def is_same_as(self, path: str) -> bool:
        other = Folder(self.spark, path)
        return self._system.makeQualified(self._root).equals(
            other._system.makeQualified(other._root)
        )

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._root) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def add_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise OSError(
                f"could not create {self.path}/{name}; is another run writing here?"
            )

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)


class ManagedFolder(Folder):
    """A new, uniquely named directory under ``parent``. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._root)

    def discard(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the entry ``first`` if given."""
        if first:
            self._system.delete(self._child(first), False)
        self._system.delete(self._root, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._root)
