"""Metadata operations on any file system that Spark can access. This module never deletes files."""

from collections.abc import Callable
from os.path import commonprefix
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}" if name else self.location

    def _path(self, name: str = ""):
        return self._hadoop_path(self / name)

    def qualified(self) -> str:
        """Return the location as a fully qualified URI."""
        return self._fs.makeQualified(self._path()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def between(self, first: str, last: str, suffix: str = "") -> list[str]:
        """Return a glob for `suffix` under paths `first` to `last`, or [] if nothing matches. It may overmatch."""
        pattern = f"{commonprefix([first, last])}*{suffix}"
        return (
            [f"{self.qualified()}/{pattern}"]
            if self._fs.globStatus(self._path(pattern))
            else []
        )

    def last_numbered(self, get_path: Callable[[int], str]) -> int:
        """Return the last of 0, 1, ... whose path exists, or -1. Binary search avoids a full listing."""
        low, high = -1, 0
        while self.exists(get_path(high)):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.exists(get_path(mid)) else (low, mid)
        return low

    def is_file(self) -> bool:
        return self._fs.isFile(self._path())

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path()).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which limits its read parallelism."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._fs.getConf(), self._path()).getBlocks().size()

    def create(self, name: str = "") -> None:
        if not self.exists(name):
            self._fs.mkdirs(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entries, excluding those hidden from Spark, or [] if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def claim(self, staging_dir: str, name: str) -> str:
        """Try to rename `staging_dir` to `name` and return its resulting path.

        Hadoop moves a directory into an existing target instead of replacing it, so exactly one
        concurrent writer acquires the name, and readers never see a partial write under it.
        """
        self.create(name.rpartition("/")[0])
        self.rename(staging_dir, name)
        nested_path = f"{name}/{staging_dir.rpartition('/')[2]}"
        return nested_path if self.exists(nested_path) else name

    def write_once(self, name: str, text: str) -> bool:
        """Atomically create directory `name` with `text` in its `note` file. Return False if it already exists."""
        staging_dir = new_staging_name()
        self.write_note(staging_dir, text)
        return self.claim(staging_dir, name) == name

    def write_note(self, folder: str, text: str) -> None:
        stream = self._fs.create(self._path(f"{folder}/note"))
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_note(self, folder: str) -> str:
        return self.read_text(f"{folder}/note")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


def new_staging_name() -> str:
    """Return a unique staging directory name. Spark skips it when listing the parent."""
    return f"_drafts/{uuid4().hex}"
