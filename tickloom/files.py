"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(uri: str) -> str:
    """Decode a URI from ``inputFiles`` and escape its glob characters so that a reader matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


class HadoopPath:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set increasing modification times on the named files, raising OSError if the file system ignores them."""
        for mtime_ms, name in enumerate(names, time.time_ns() // 10**6):
            path = (self / name)._path
            self._system.setTimes(path, mtime_ms, -1)
            if (
                len(names) > 1
                and self._system.getFileStatus(path).getModificationTime() != mtime_ms
            ):
                raise OSError(
                    f"the file system of {self.path} does not let modification times be set"
                )

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller wrote during the current run."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
