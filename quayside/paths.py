"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import islice
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class PathEntry:
    """A file or directory returned by a listing."""

    path: str
    size: int
    is_file: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass(frozen=True)
class SharedPath:
    """A Hadoop FileSystem path for listing, renaming and small-file I/O on HDFS and object stores."""

    spark: SparkSession = field(repr=False)
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The glob-escaped form of this path, for Spark readers."""
        return escape_glob(self.location)

    def new_child(self, prefix: str) -> OwnedPath:
        """Return a new, unique path in this directory."""
        return OwnedPath(self.spark, str(self / f"{prefix}{uuid4().hex}"))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as reported by Spark scans."""
        qualified_path = self._system.makeQualified(self._path).toString()
        return SharedPath(self.spark, qualified_path)._path.toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> Iterator[PathEntry]:
        """Expand this path as a glob pattern and return the matches, sorted by name."""
        return map(_to_entry, self._glob(self.location))

    def children(self, pattern: str = "*", limit: int | None = None) -> list[PathEntry]:
        """List the entries in this directory that match `pattern`, sorted by name."""
        return [
            _to_entry(status)
            for status in islice(self._glob(f"{self.pattern}/{pattern}"), limit)
        ]

    def last_child(self, pattern: str) -> PathEntry | None:
        """Return the last entry of `children` without fetching the others from the JVM."""
        statuses = self._glob(f"{self.pattern}/{pattern}")
        count = len(statuses)
        return _to_entry(statuses[count - 1]) if count else None

    def read_bytes(self, limit: int | None = None) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a small file without overwriting an existing one."""
        temp_path = SharedPath(self.spark, self.location.rpartition("/")[0]).new_child(
            "."
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            temp_path.move_to(self)
        except FileExistsError:
            temp_path.discard()
            raise

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path to `destination`, which must not already exist."""
        self._system.mkdirs(destination._path.getParent())
        if destination.exists():
            raise FileExistsError(destination.location)
        if not self._system.rename(self._path, destination._path):
            error_class = FileExistsError if destination.exists() else OSError
            raise error_class(f"could not rename {self} to {destination}")

    def _glob(self, pattern: str):
        statuses = self._system.globStatus(
            _get_path_class(self.spark.sparkContext)(pattern)
        )
        return () if statuses is None else statuses

    @cached_property
    def _path(self):
        return _get_path_class(self.spark.sparkContext)(self.location)

    @property
    def _system(self):
        scheme_and_host = re.match(r"([\w+.-]+:(//[^/]*)?)?", self.location).group()
        return _get_file_system(self.spark.sparkContext, f"{scheme_and_host}/")


class OwnedPath(SharedPath):
    """A path from `new_child`. Only these paths can be deleted; a `with` block does so on exit."""

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def __enter__(self) -> OwnedPath:
        return self

    def __exit__(self, *error) -> None:
        self.discard()


@lru_cache(maxsize=1)
def _get_path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


@lru_cache(maxsize=64)
def _get_file_system(context: SparkContext, root: str):
    return _get_path_class(context)(root).getFileSystem(
        context._jsc.hadoopConfiguration()
    )


def _to_entry(status) -> PathEntry:
    return PathEntry(status.getPath().toString(), status.getLen(), status.isFile())
