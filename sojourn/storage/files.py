"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """List the sorted names of this folder's direct children; empty if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total bytes, or zeros if the path does not exist."""
        if not self.exists():
            return 0, 0
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or replaced."""
        if not self.exists():
            return self.path
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return (
            f"{self.path} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except OSError:
            temp_file.remove()
            raise

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def take_place_of(self, target: Location, keep_as: Location) -> None:
        """Rename to `target`. Back up any existing target to `keep_as` and restore it on failure."""
        if target.exists():
            target.move_to(keep_as)
        try:
            self.move_to(target)
        finally:
            if keep_as.exists() and not target.exists():
                keep_as.move_to(target)

    def remove(self) -> None:
        """Delete this file or folder recursively. Use only on paths created by the current job."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
