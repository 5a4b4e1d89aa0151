"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class ParquetSize(NamedTuple):
    n_rows: int
    uncompressed_bytes: int


@lru_cache(maxsize=10_000)
def parquet_size(spark: SparkSession, uri: str) -> ParquetSize:
    """Read the row count and uncompressed size from a Parquet file's footer."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        row_groups = reader.getRowGroups()
        n_bytes = sum(
            row_groups.get(i).getTotalByteSize() for i in range(row_groups.size())
        )
        return ParquetSize(reader.getRecordCount(), n_bytes)


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match `pattern`."""
        statuses = self._system.globStatus(self._path_type(self._path, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: str) -> bool:
        """Rename this directory to `target`. Return False if `target` already exists."""
        destination = self._path_type(target)
        if self._system.exists(destination):
            return False
        if not self._system.rename(self._path, destination):
            raise OSError(f"could not rename {self.path} to {target}")
        # If the target was created concurrently, Hadoop moves the source inside it. Undo that.
        nested_path = self._path_type(destination, self._path.getName())
        if self._system.exists(nested_path):
            self._system.rename(nested_path, self._path)
            return False
        return True


class TempDirectory(HadoopPath):
    """A newly created, uniquely named directory. This is the only path type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tripflow-{uuid.uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
