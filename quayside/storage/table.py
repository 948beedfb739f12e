"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a Parquet directory while reading it, and a failed overwrite loses the
existing data. Each change is therefore written to a new directory and committed with a small
numbered manifest that lists the table's partitions:

    _data/__write=<id>/<date column>=<day> or __range=<n>/*.parquet
    _versions/00000007.json

Readers use the latest manifest. Committed files are never modified or deleted, so incomplete
writes are invisible and any earlier version can be read or restored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ConfigError
from quayside.functions.times import utc_now
from quayside.paths import SharedPath
from quayside.storage import data_files
from quayside.storage.draft import TableTransaction
from quayside.storage.versions import Version, read_version, commit_version


@dataclass(frozen=True)
class Table:
    """A versioned table stored at `path`.

    `replace`, `append`, `merge`, `rewrite` and `compact` each commit a single transaction. See
    `TableTransaction` for their semantics, or use it directly to control when a change commits.
    """

    spark: SparkSession = field(repr=False)
    path: str

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        return read_version(self._versions, version_number)

    def history(self, limit: int | None = None) -> list[Version]:
        """Return all versions, or the latest `limit` versions, oldest first."""
        return [self.version(number) for number in self._numbers()[-(limit or 0) :]]

    def number_at(self, as_of: datetime) -> int:
        """Return the version number as of a UTC timestamp, or 0 before the first commit."""
        return bisect_right(
            self._numbers(),
            as_of.isoformat(),
            key=lambda number: self.version(number).committed_at,
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self,
        version_number: int | None = None,
        days: Collection[str | None] | None = None,
    ) -> DataFrame:
        """Read a snapshot, optionally pruned to `days`. Later commits do not affect the result."""
        version = self.version(version_number)
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if days is None:
            return data_files.scan(self._data, version)
        if not version.partition_by:
            raise ConfigError(f"{self.path} is not partitioned by a date")
        return self._scan(
            version, [p for p in version.parts if data_files.day_of(p) in days]
        )

    def read_unshared(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read two versions, skipping the partitions they share."""
        old = self.version(from_version)
        new = self.version(to_version)
        shared = set(old.parts) & set(new.parts)
        return self._scan(old, set(old.parts) - shared), self._scan(
            new, set(new.parts) - shared
        )

    def draft(self) -> TableTransaction:
        """Begin a transaction based on the current version."""
        return TableTransaction(self._data, self._versions)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        unique_key: Sequence[str] = (),
    ) -> Version:
        return self.draft().replace(rows, partition_by, unique_key).publish()

    def append(self, rows: DataFrame, partition_by: str | None = None) -> Version:
        return self.draft().append(rows, partition_by).publish()

    def merge(
        self, batch_df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
    ) -> Version:
        return self.draft().merge(batch_df, key_cols, order_by=order_by).publish()

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], operation: str
    ) -> Version:
        return self.draft().rewrite(transform, operation).publish()

    def compact(self) -> Version:
        return self.draft().compact().publish()

    def append_days(self, rows: DataFrame, date_col: str) -> list[Version]:
        """Append multiple days in a single write, committing one version per day in date order."""
        txn = self.draft()
        base = txn.version
        if base.number and base.partition_by != date_col:
            raise ConfigError(f"{self.path} is not partitioned by {date_col}")
        pending = txn.append(rows, date_col).version
        end_offsets = range(len(base.parts) + 1, len(pending.parts) + 1)
        return [
            self._store(pending, number=number, parts=pending.parts[:end])
            for number, end in enumerate(end_offsets, start=base.number + 1)
        ]

    def restore(self, version_number: int) -> Version:
        """Restore an earlier version. The operation is metadata-only and can itself be undone."""
        version = self.version(version_number)
        return self._store(
            version,
            number=self.version().number + 1,
            operation=f"restore {version_number}",
        )

    def unused_folders(self, keep: int) -> list[str]:
        """List the data directories not referenced by any of the latest `keep` versions.

        The loader never deletes them. To reclaim space, remove them while no load is running.
        """
        referenced = {
            part.split("/")[0]
            for version in self.history(keep)
            for part in version.parts
        }
        return [
            folder.path
            for folder in self._data.children()
            if folder.name not in referenced
        ]

    def _scan(self, version: Version, partitions: Collection[str]) -> DataFrame:
        return data_files.scan(self._data, replace(version, parts=tuple(partitions)))

    def _numbers(self) -> range:
        return range(1, self.version().number + 1)

    def _store(self, template: Version, **overrides: object) -> Version:
        version = replace(template, committed_at=utc_now().isoformat(), **overrides)
        commit_version(self._versions, version)
        return version

    @property
    def _data(self) -> SharedPath:
        return SharedPath(self.spark, self.path) / "_data"

    @property
    def _versions(self) -> SharedPath:
        return SharedPath(self.spark, self.path) / "_versions"
