"""File and folder utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# With the default maxFileAge, a file stream skips files written over a week before they arrive.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LOCKS: dict[str, threading.Lock] = {}


def parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including its subfolders."""
    return spark.readStream.load(
        str(path), "parquet", schema, **_FILE_SOURCE_OPTIONS | options
    )


def read_binary_files(
    spark: SparkSession,
    folder: str,
    extension: str,
    stream: bool,
    max_bytes: int | None = None,
) -> DataFrame:
    """Recursively read the ``path``, ``length`` and ``content`` of the files under ``folder``.

    When streaming, each micro-batch holds up to ``max_bytes`` of files, or a single larger file.
    """
    reader = spark.readStream if stream else spark.read
    options = (
        _FILE_SOURCE_OPTIONS
        | batch_limit_options(max_bytes)
        | {"pathGlobFilter": f"*.{extension}"}
    )
    return reader.load(str(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options)


def small_file_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return session settings tuned for reading many small files.

    By default, Spark runs one listing task per file in a micro-batch. It also adds a 4 MB open
    cost to each file, so a task reads only 32 files and then writes a tiny output file.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2 * cores,
        "spark.sql.files.openCostInBytes": "64k",
    }


def batch_limit_options(max_bytes: int | None) -> dict[str, str]:
    """Return file stream options that limit the micro-batch size. None means no limit."""
    return {} if max_bytes is None else {"maxBytesPerTrigger": str(max_bytes)}


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it on exit."""
    folder = Folder(spark, parent)
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield f"{folder.path}/{name}"
    finally:
        folder._files.delete(folder._at(name), True)


class Folder:
    """A Hadoop FileSystem wrapper for listing a folder and reading and writing small files.

    File names are relative to the folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._files.makeQualified(self._new_path(self.path)).toUri().toString()

    def whole_path(self) -> str:
        """Return the absolute path, qualified with its file system."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def split(self) -> tuple[Folder, str]:
        """Return the parent folder and this folder's base name."""
        qualified_path = self._files.makeQualified(self._new_path(self.path))
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def lock(self, name: str) -> threading.Lock:
        """Return the lock for ``name``, shared by all jobs in this application."""
        qualified_path = self._files.makeQualified(self._at(name)).toString()
        return _LOCKS.setdefault(qualified_path, threading.Lock())

    def is_unused(self) -> bool:
        """Return whether the path is missing or is an empty folder."""
        hadoop_path = self._new_path(self.path)
        return (
            not self._files.exists(hadoop_path)
            or not self._files.listStatusIterator(hadoop_path).hasNext()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already.")
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not move {self.path}/{name} to {new_name}.")

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. If two writers race, one gets an error."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() == "file":
                # An HDFS rename fails if the target exists; on local disk, only a hard link does.
                os.link(self._local(temp_name), self._local(name))
            else:
                self.rename(temp_name, name)
        finally:
            self._files.delete(self._at(temp_name), False)

    def _local(self, name: str) -> str:
        return self._files.makeQualified(self._at(name)).toUri().getPath()
