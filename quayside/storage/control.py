"""Storage for the control table, which has one row per source-to-target mapping."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from quayside.config import SourceConfig
from quayside.errors import ConcurrentWrite, ConfigError
from quayside.frames import empty, from_records
from quayside.functions.settings import is_active
from quayside.functions.times import timestamp_ntz_lit, utc_now
from quayside.operators.control import normalise
from quayside.operators.merge import merge_rows
from quayside.operators.schema import conform_to_schema
from quayside.operators.validation import validate
from quayside.schemas import CONTROL_SCHEMA
from quayside.storage.table import Table
from quayside.storage.versions import Version

_MAX_ATTEMPTS = 5


class ControlTable:
    """Manages source configs and their watermarks. Use `table` for version history and rollback."""

    def __init__(self, table: Table):
        self.table = table
        self._writing = Lock()

    def read(self) -> DataFrame:
        """Return the stored rows without applying defaults."""
        return self.table.read()

    def create(self, seed_df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, and populate it from `seed_df` if it is empty."""
        if self.table.exists() and (seed_df is None or not self.read().isEmpty()):
            return
        df = empty(self.table.spark, CONTROL_SCHEMA) if seed_df is None else seed_df
        self.table.replace(conform_to_schema(df, _build_control_schema(df.columns)))

    def add(self, *configs: SourceConfig) -> None:
        """Append an active row for each config."""
        now = utc_now()
        rows = [
            {**config.to_row(), "created_at": now, "updated_at": now}
            for config in configs
        ]
        schema = _build_control_schema([name for row in rows for name in row])
        with self._writing:
            self.table.append(from_records(self.table.spark, rows, schema).coalesce(1))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by config_id, updating only the supplied columns of matching rows."""
        schema = StructType(
            [f for f in _build_control_schema(df.columns) if f.name in df.columns]
        )
        updates_df = validate(conform_to_schema(df, schema), ["config_id"]).kept()
        updates_df = updates_df.withColumn("updated_at", timestamp_ntz_lit(utc_now()))

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            merged_df = merge_rows(existing_df, updates_df, ["config_id"])
            return merged_df.withColumn(
                "created_at", coalesce("created_at", "updated_at")
            )

        self._rewrite(merge_updates, "configure")

    def active(self) -> list[SourceConfig]:
        """Return the active configs in execution order (by config_id)."""
        return sorted(
            to_configs(self.read().filter(is_active())), key=lambda c: c.config_id
        )

    def get(self, config_id: int) -> SourceConfig:
        """Return a config by ID, active or not. A duplicated ID returns an arbitrary match."""
        configs = to_configs(self.read().filter(_matches_config_id(config_id)).limit(1))
        if not configs:
            raise ConfigError(f"the control table has no config_id {config_id}")
        return configs[0]

    def store_marks(
        self, where: int | Column, watermarks: Mapping[int, str | None]
    ) -> None:
        """Set watermarks by slot, and `updated_at`, on rows matching a config ID or condition."""
        if not watermarks:
            return
        condition = where if isinstance(where, Column) else _matches_config_id(where)
        updates = {
            f"incremental_value_{slot}": lit(value)
            for slot, value in watermarks.items()
        }
        updates["updated_at"] = timestamp_ntz_lit(utc_now())
        columns = {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
        self._rewrite(lambda df: df.withColumns(columns), "store marks")

    def _rewrite(
        self, transform: Callable[[DataFrame], DataFrame], operation: str
    ) -> Version:
        """Rewrite the table under a thread lock, retrying on conflicts with other processes."""
        with self._writing:
            for _ in range(_MAX_ATTEMPTS - 1):
                with suppress(ConcurrentWrite):
                    return self.table.rewrite(transform, operation)
            return self.table.rewrite(transform, operation)


def to_configs(control_df: DataFrame) -> list[SourceConfig]:
    """Collect control rows as configs. Each launches its own Spark jobs, so few are expected."""
    return [
        SourceConfig.from_settings(row.asDict())
        for row in normalise(control_df).collect()
    ]


def _matches_config_id(config_id: int) -> Column:
    stored_id = col("config_id")
    return (stored_id == config_id) | (stored_id.isNull() & lit(config_id == 0))


def _build_control_schema(names: list[str]) -> StructType:
    """Return CONTROL_SCHEMA plus a string column for each optional setting in `names`."""
    optional_cols = [
        name for name in dict.fromkeys(names) if name not in CONTROL_SCHEMA.names
    ]
    return StructType(
        [*CONTROL_SCHEMA, *(StructField(n, StringType()) for n in optional_cols)]
    )
