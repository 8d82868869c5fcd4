"""Directory listing and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_file_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI from Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def input_file_suffix(depth: int) -> Column:
    """Return the last ``depth`` path segments of each row's input file."""
    return decode_file_uri(substring_index("_metadata.file_path", "/", -depth))


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        statuses = self._system.globStatus(
            self._path_class(f"{literal_path(self.path)}/{pattern}")
        )
        return [] if statuses is None else statuses

    def uri(self) -> str:
        """Return the fully qualified URI of the directory, including its scheme."""
        return self._system.makeQualified(self._path_class(self.path)).toString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the directory is not on a mounted file system."""
        uri = self._system.makeQualified(self._path_class(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path_class(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, sorted by name."""
        return [_relative_path(status, pattern) for status in self._matches(pattern)]

    def find_from_last(self, pattern: str) -> Iterator[str]:
        """Iterate over matching relative paths in reverse name order, fetching each lazily."""
        statuses = self._matches(pattern)
        return (
            _relative_path(statuses[i], pattern) for i in reversed(range(len(statuses)))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._at(name)) or not self._system.rename(
            temp_path, self._at(name)
        ):
            raise FileExistsError(f"Another writer has created {self.path}/{name}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subdirectory of ``parent`` and delete only that subdirectory on exit."""
    folder = Folder(spark, f"{parent.rstrip('/')}/tidemark-{uuid.uuid4().hex}")
    folder.create()
    try:
        yield folder.path
    finally:
        folder._system.delete(folder._path_class(folder.path), True)


def _relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
