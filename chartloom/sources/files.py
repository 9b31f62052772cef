"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderUsage(NamedTuple):
    """File count and total size of a directory, including its subdirectories."""

    files: int
    bytes: int


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers treat as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._system.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._system.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses or ()
        ]

    def usage(self) -> FolderUsage:
        if not self.exists():
            return FolderUsage(0, 0)
        summary = self._system.getContentSummary(self._path)
        return FolderUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._to_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(f"{self.path}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._to_path(f"{self.path}/{name}")):
            raise OSError(f"could not add {name} to {self.path}")

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir.path

    @contextlib.contextmanager
    def staged_additions(self) -> Iterator[str]:
        """Yield a unique hidden staging path and move its contents into this directory on success.

        Jobs that append directly to one directory share a staging area and delete each other's files.
        """
        staging_dir = self.child(f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir.path
            self._move_contents(staging_dir._path, self._path)
        finally:
            staging_dir.discard()

    def discard(self) -> None:
        """Recursively delete this directory. Intended for the current run's intermediate output."""
        self._system.delete(self._path, True)

    def _move_contents(self, source: JavaObject, target: JavaObject) -> None:
        for status in self._system.listStatus(source):
            src_path = status.getPath()
            dest_path = self._to_path(target, src_path.getName())
            if status.isDirectory() and self._system.exists(dest_path):
                self._move_contents(src_path, dest_path)
            elif src_path.getName() != "_SUCCESS" and not self._system.rename(
                src_path, dest_path
            ):
                raise OSError(f"could not add {dest_path.toString()}")
