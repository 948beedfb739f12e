"""Shared helpers for file readers: file discovery, selection by name and row ordering.

A file's name is its path relative to the source folder. Name order is treated as arrival order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, struct

from quayside.errors import SourceNotFound
from quayside.functions.columns import FILE_COL, POSITION_COL
from quayside.paths import PathEntry, SharedPath, escape_glob

# Up to this many files, one file system call per file is faster than a Spark job.
FEW_FILES = 1000
# Above this many paths, Spark launches a job to list them.
_MAX_EXPLICIT_PATHS = 32

# The names of the files to read; None for all.
FileNames = frozenset[str] | None


@dataclass(frozen=True)
class SourceFolder:
    """The selected `files` at a source path, which may be a folder, a single file or a glob."""

    spark: SparkSession = field(repr=False)
    path: str
    files: FileNames = None

    def require_files(self) -> SourceFolder:
        """Raise SourceNotFound if the folder is missing or empty."""
        self._first_entries(1)
        return self

    @cached_property
    def chosen_files(self) -> list[PathEntry]:
        """The selected non-empty files, sorted by name. The listing is cached."""
        entries = self._first_entries(FEW_FILES + 1)
        if len(entries) > FEW_FILES or not all(entry.is_file for entry in entries):
            listing = self._listing().select("_metadata.file_path", "length").collect()
            entries = [
                PathEntry(unquote(uri), size, is_file=True) for uri, size in listing
            ]
        if self.files is not None:
            entries = [
                entry for entry in entries if self._name_of(entry.path) in self.files
            ]
        return sorted(
            (entry for entry in entries if entry.size), key=lambda entry: entry.path
        )

    def names(self) -> DataFrame:
        """Return FILE_COL for every non-empty file in the folder."""
        return self.require_files()._listing().select(FILE_COL)

    def path_of(self, name: str) -> str:
        return unquote(self._root_uri) + name

    def load(self, reader: DataFrameReader) -> DataFrame:
        """Load all selected files, raising SourceNotFound if there are none."""
        if self.files is None:
            return reader.load(self.require_files().path)
        if not self.chosen_files:
            raise SourceNotFound(f"none of the chosen files is at {self.path}")
        return self.scan(reader, [file.path for file in self.chosen_files])

    def scan(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        """Load exactly this subset of the selected files, with any Hive-style partition columns."""
        # Spark looks up each explicit path, so load the folder instead when there are many. Check
        # the file count, since a new file may have arrived after the listing.
        if (
            _MAX_EXPLICIT_PATHS < len(paths) == len(self.chosen_files)
            and self.files is None
        ):
            folder_df = reader.load(self.path)
            if len(folder_df.inputFiles()) == len(paths):
                return folder_df
        if "=" in dirname(self._name_of(paths[0])):
            reader = reader.option("basePath", unquote(self._root_uri))
        return reader.load([escape_glob(path) for path in paths])

    def rows(
        self, df: DataFrame, row: str = "monotonically_increasing_id()"
    ) -> DataFrame:
        """Add FILE_COL and POSITION_COL to a file scan.

        `row` only has to order rows within one file block, so the overall order depends on neither
        file sizes nor how Spark packs files into tasks.
        """
        name = self._name
        position_fields = (
            expr("_metadata.file_block_start AS block"),
            expr(f"{row} AS row"),
        )
        return df.withColumns(
            {FILE_COL: name, POSITION_COL: struct(name.alias("file"), *position_fields)}
        )

    def _first_entries(self, limit: int) -> list[PathEntry]:
        """List up to `limit` files and subfolders, skipping hidden entries as Spark does."""
        entries: list[PathEntry] = []
        for match in SharedPath(self.spark, self.path).matches():
            if match.is_file:
                entries.append(match)
            else:
                entries += SharedPath(self.spark, match.path).children("[!_.]*", limit)
            if len(entries) >= limit:
                break
        if not entries:
            raise SourceNotFound(f"no file at {self.path}")
        return entries[:limit]

    def _listing(self) -> DataFrame:
        """Return one row per file. File content is not read unless that column is selected."""
        return self.rows(self.spark.read.format("binaryFile").load(self.path), row="0L")

    def _name_of(self, file_path: str) -> str:
        return file_path.removeprefix(unquote(self._root_uri))

    @property
    def _name(self) -> Column:
        # Spark reports paths percent-encoded.
        name = f"substring(_metadata.file_path, {len(self._root_uri) + 1})"
        return expr(
            f"IF(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
        )

    @cached_property
    def _root_uri(self) -> str:
        """The base URI that file names are relative to, with a trailing slash."""
        literal_prefix = re.split(r"[*?\[{]", self.path)[0]
        root = SharedPath(self.spark, self.path)
        if literal_prefix != self.path or root.is_file():
            root = SharedPath(self.spark, dirname(literal_prefix) or ".")
        return f"{root.uri().rstrip('/')}/"
