"""Hadoop FileSystem wrapper that works on any storage Spark can read and write."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, for use by non-Hadoop readers."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def numbered_children(self, directory: str, key: str) -> list[int]:
        """Return the integer N of each entry named ``key=N``, in ascending order."""
        name_parts = (name.partition("=") for name in self.children(directory))
        return sorted(int(value) for prefix, _, value in name_parts if prefix == key)

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_millis, -1)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to the unused path ``target``. Retrying a completed move is a no-op."""
        target_path = self._path(target)
        self._hadoop.mkdirs(target_path.getParent())
        cause = None
        try:
            if self._hadoop.rename(self._path(source), target_path):
                return
        except Py4JJavaError as error:
            cause = error
        if self.exists(source) or not self.exists(target):
            raise OSError(f"Could not move {source} to {target}") from cause

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on ones the caller created in this run."""
        self._hadoop.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, path: str) -> str:
        try:
            with closing(self._hadoop.open(self._path(path))) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            raise OSError(f"Could not read {path}") from error
