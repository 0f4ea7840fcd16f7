"""Metadata operations on any file system that Spark can read (HDFS, S3, ABFS, GCS, local).

PySpark has no public API for these, so this is the only module that calls the JVM directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# A caller-supplied callback that deletes one file or folder. The library never deletes a caller's
# path itself; jobs that free storage (purge, retention, overwrite) delegate to this callback.
DeleteCallback = Callable[[str], None]

# Matches the string representation of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(
    r"path=.*/(.*?); isDirectory=(?:true|false; length=(\d+)).*?; modification_time=(-?\d+)",
    re.S,
)


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_millis: int


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the sources of ``df`` from query plan statistics."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    # Skip sources of unknown size, which report Long.MaxValue.
    return sum(size for size in sizes if size < 2**63 - 1)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the normalised absolute path, without scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the absolute path with its scheme and authority, not percent-encoded."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        return sorted(entry.getPath().getName() for entry in self._entries(folder))

    def walk(
        self, folder: str, path_filter: Callable[[str], bool]
    ) -> Iterator[FileEntry]:
        """Recursively yield files with relative paths, pruning paths that fail ``path_filter``."""
        to_scala_seq = getattr(self._jvm, "scala.Predef").genericWrapArray
        pending = [""]
        while pending:
            prefix = pending.pop()
            # Fetch the whole listing as one string; per-entry access takes thousands of Py4J calls.
            entries = self._entries(f"{folder}/{prefix}")
            for status in (
                to_scala_seq(entries).mkString("\0").split("\0") if entries else ()
            ):
                name, size, modified = _FILE_STATUS_PATTERN.search(status).groups()
                if path_filter(prefix + name) and size is None:
                    pending.append(f"{prefix}{name}/")
                elif path_filter(prefix + name):
                    yield FileEntry(prefix + name, int(size), int(modified))

    def count(self, folder: str) -> int:
        """Return the number of entries in a folder, or 0 if it does not exist."""
        return len(self._entries(folder))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, destination: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        fs = self._fs
        if ":" in destination.rpartition("/")[2] and fs.getScheme() == "file":
            # LocalFileSystem cannot build the checksum file's path when the name contains a colon.
            fs = fs.getRawFileSystem()
        if not fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"cannot rename {source} to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_owned_folder(self, folder: str) -> DeleteCallback:
        """Create a new folder and return a delete callback restricted to paths inside it."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)

        def remove(path: str) -> None:
            if not self.absolute(path).startswith(self.absolute(folder) + "/"):
                raise PermissionError(f"{path} lies outside {folder}")
            self._fs.delete(self._path(path), True)

        return remove

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder and delete it on exit."""
        folder = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _entries(self, folder: str) -> Sequence:
        return self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
