"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.paths import OwnedPath, SharedPath
from quayside.scratch import materialise, new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_TASK = 50_000


def coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce based on an estimated row count, since file write overhead dominates tiny tasks."""
    return df.coalesce(1 + n_rows // _ROWS_PER_TASK)


def stored(df: DataFrame, path: SharedPath | None = None) -> DataFrame:
    """Write a DataFrame once and read it back, cleaning up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Workspace:
    """Context manager for materialized tables, which are deleted on exit or earlier by `drop`."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._root = new_scratch_dir(spark, label)
        self._folders: dict[DataFrame, OwnedPath] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        self._root.discard()

    def table(self, df: DataFrame) -> DataFrame:
        path = self._root.new_child("")
        table = stored(df, path)
        self._folders[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).discard()
