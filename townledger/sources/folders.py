"""Small-file I/O and directory listings through the Hadoop FileSystem that Spark uses."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.root = os.fspath(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self.root

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists as a file or directory."""
        return self._system.exists(self._hadoop_path(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a file."""
        return self._system.isFile(self._hadoop_path(name))

    def has_files(self, name: str) -> bool:
        """Return whether the entry is a file or contains one at any depth."""
        return self._system.listFiles(self._hadoop_path(name), True).hasNext()

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._hadoop_path(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically; return False if the target already exists."""
        target_path = self._hadoop_path(name)
        temp_path = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )

    def move(self, name: str, target: str) -> None:
        """Move an entry to ``target``, which must not already exist."""
        self._system.mkdirs(self._hadoop_path(target).getParent())
        if self.exists(target) or not self._system.rename(
            *map(self._hadoop_path, (name, target))
        ):
            raise OSError(
                f"{self.path(name)} could not be moved to {self.path(target)}"
            )

    def remove(self, name: str) -> None:
        """Delete an entry recursively."""
        self._system.delete(self._hadoop_path(name), True)

    def remove_at_exit(self) -> None:
        """Mark the root directory for deletion when the application exits."""
        self._system.mkdirs(self._hadoop_path(""))
        self._system.deleteOnExit(self._hadoop_path(""))

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))
