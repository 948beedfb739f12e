"""Track the landing files that a source config has already loaded into its target."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.frames import empty, from_records
from quayside.functions.columns import FILE_COL
from quayside.paths import SharedPath
from quayside.storage.table import Table

_LOADED_FILES_SCHEMA = f"{FILE_COL} STRING"


@dataclass(frozen=True)
class LoadedFiles:
    """A manifest of loaded file names.

    The target's commit metadata references the current manifest, so both change atomically.
    """

    target: Table
    list_id: str | None

    def unread(self, listing_df: DataFrame) -> frozenset[str]:
        """Return the listed file names that have not been loaded, regardless of sort order."""
        return frozenset(
            name
            for (name,) in listing_df.join(self._names(), FILE_COL, "anti").collect()
        )

    def extended(self, file_names: Collection[str]) -> str:
        """Write a new manifest with `file_names` added and return its ID."""
        new_files_df = from_records(
            self.target.spark,
            ({FILE_COL: name} for name in file_names),
            _LOADED_FILES_SCHEMA,
        )
        manifest_dir = self._lists.new_child("")
        self._names().union(new_files_df).hint("rebalance").write.parquet(
            str(manifest_dir)
        )
        return str(manifest_dir).rpartition("/")[2]

    def _names(self) -> DataFrame:
        if self.list_id is None:
            return empty(self.target.spark, _LOADED_FILES_SCHEMA)
        return self.target.spark.read.schema(_LOADED_FILES_SCHEMA).parquet(
            (self._lists / self.list_id).pattern
        )

    @property
    def _lists(self) -> SharedPath:
        return SharedPath(self.target.spark, self.target.path) / "_loaded"
