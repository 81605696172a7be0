"""Directory operations on any Hadoop-compatible file system available to Spark.

Commits rely on atomic rename, as provided by HDFS, POSIX file systems and object stores with a
hierarchical namespace. Where rename is implemented as a copy, a small file still appears
atomically, but a directory does not, and there is no protection against concurrent writers.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """File operations relative to a base directory. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._new_path(self.location).getFileSystem(hadoop_conf)

    def uri(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.location}/{relative_path}"

    def absolute(self) -> str:
        """Return the fully qualified base location, including its scheme."""
        return self._fs.makeQualified(self._new_path(self.location)).toString()

    def qualified_uri(self, relative_path: str) -> str:
        """Return the fully qualified URI of a path, for readers other than Spark."""
        return self._fs.makeQualified(self._path(relative_path)).toUri().toASCIIString()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in lexicographic order."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last glob match, without fetching the others."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1], pattern) if matches else None

    def stamp(self, relative_path: str) -> str:
        """Return a fingerprint that changes when a file or part-file directory is rewritten."""
        statuses = self._matches(f"{relative_path}/*") or self._matches(relative_path)
        size = self._fs.getContentSummary(self._path(relative_path)).getLength()
        return f"{size}@{statuses[len(statuses) - 1].getModificationTime()}"

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.uri(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {self.uri(source)} to {self.uri(target)}")

    def _path(self, relative_path: str):
        return self._new_path(self.uri(relative_path))

    def _matches(self, pattern: str):
        escaped_location = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.location)
        return (
            self._fs.globStatus(self._new_path(f"{escaped_location}/{pattern}")) or []
        )

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
