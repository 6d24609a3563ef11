"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``root``. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The root URI, including scheme and authority, for use by other libraries."""
        return self._system.makeQualified(self._at("")).toString()

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def _at(self, relative_path: str):
        return self._path_class(self.path(relative_path))

    def _matches(self, pattern: str):
        return self._system.globStatus(self._at(pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-pattern.count("/") - 1 :]
        )

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._at(relative_path))

    def size(self, relative_path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._at(relative_path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths in sorted order."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching path, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return (
            self._relative(matches[len(matches) - 1], pattern) if len(matches) else None
        )

    def walk(self) -> Iterator[str]:
        """Recursively yield all file paths, including hidden files."""
        statuses = self._system.listFiles(self._at(""), True)
        prefix_len = len(self.uri.rstrip("/")) + 1
        while statuses.hasNext():
            yield statuses.next().getPath().toString()[prefix_len:]

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._at(f"{relative_path}.{uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._at(relative_path)
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(self.path(relative_path))

    def make_folder(self, relative_path: str) -> None:
        self._system.mkdirs(self._at(relative_path))
