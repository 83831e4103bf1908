"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def data_bytes(self) -> int:
        """Return the total size in bytes of the Spark part files, excluding checksum and marker files."""
        return sum(entry.getLen() for entry in self._entries("part-*"))

    def file_bytes(self) -> int:
        """Return the size in bytes of the file at this path, or 0 if it is a directory."""
        status = self._system.getFileStatus(self._location)
        return status.getLen() if status.isFile() else 0

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._system.create((self / name)._location, False).close()

    def move_to(self, target: Folder) -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def claim(self) -> OwnedFolder:
        """Take ownership of a path that does not exist yet. Only directories claimed this way can be deleted."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already.")
        return OwnedFolder(self._spark, self.path)

    @cached_property
    def _location(self) -> JavaObject:
        return self._hadoop("Path", self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._system.listStatus(self._location, self._hadoop("GlobFilter", pattern))
            if self.exists()
            else []
        )

    def _hadoop(self, class_name: str, constructor_arg: str) -> JavaObject:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")(
            constructor_arg
        )


class OwnedFolder(Folder):
    """A directory that the current run created and is therefore allowed to delete."""

    def remove(self) -> None:
        self._system.delete(self._location, True)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, failing fast if it does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"The input {path} does not exist.")
    return path
