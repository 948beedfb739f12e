"""Table transactions, which stage the next version of a table until it is committed."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import spark_partition_id, xxhash64

from quayside.errors import ConcurrentWrite
from quayside.functions.columns import named, quoted
from quayside.functions.times import utc_now
from quayside.operators.merge import (
    filter_to_key_range,
    merge_in_ranges,
    merge_rows,
    observe_key_range,
    key_join_condition,
)
from quayside.operators.schema import conform_to_schema, widen_schema
from quayside.paths import OwnedPath, SharedPath
from quayside.scratch import materialise, new_scratch_dir
from quayside.storage import data_files
from quayside.storage.versions import Version, read_version, commit_version

# Target size of a key range. Small tables use smaller ranges so that merges can skip most of them.
_TARGET_RANGE_BYTES = 128 << 20
_MIN_RANGE_BYTES = 32 << 10
_MIN_RANGES = 16


class TableTransaction:
    """Staged changes to a table's current version, invisible to readers until `publish`."""

    def __init__(self, data: SharedPath, versions_dir: SharedPath):
        self.version = read_version(versions_dir)
        self._data, self._versions = data, versions_dir
        self._written: list[OwnedPath] = []

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        unique_key: Sequence[str] = (),
    ) -> TableTransaction:
        """Overwrite the data, schema and partitioning; `partition_by` must be a date column.

        Declaring a `unique_key` makes later merges on that key cheaper without changing their
        result. Without `partition_by`, `rows` is partitioned by RANGE_COL if it has that column.
        """
        schema = rows.drop(data_files.RANGE_COL).schema.toNullable()
        self._set(
            schema=schema, partition_by=partition_by, unique_key=tuple(unique_key)
        )
        return self._add("replace", self._by_day(rows), kept=())

    def append(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> TableTransaction:
        """Append rows, widening the schema as needed. `partition_by` applies only to new tables."""
        self._widen(rows, partition_by)
        self._set(unique_key=())
        append_df = self._by_day(conform_to_schema(rows, self.version.schema))
        return self._add("append", append_df, self.version.parts)

    def replace_days(
        self, rows: DataFrame, partition_by: str, days: Collection[str]
    ) -> TableTransaction:
        """Overwrite the given date partitions. Each task writes one file per date it holds."""
        self._widen(rows, partition_by)
        self._set(unique_key=())
        retained_parts = [
            part for part in self.version.parts if data_files.day_of(part) not in days
        ]
        return self._add(
            "replace days", conform_to_schema(rows, self.version.schema), retained_parts
        )

    def merge(
        self,
        batch_df: DataFrame,
        key_cols: Sequence[str],
        *,
        order_by: Sequence[str] = (),
        nulls_match: bool = False,
        partition_by: str | None = None,
    ) -> TableTransaction:
        """Upsert a batch with one row per key (see `merge_rows`), creating the table if needed.

        Tables not partitioned by date are range-partitioned by key. A semi-join on the key columns
        finds the parts containing keys from the batch, and only those are rewritten.
        """
        join_condition = key_join_condition(key_cols, nulls_match)
        self._widen(batch_df, partition_by)
        is_unique = not self.version.parts or self.version.unique_key == tuple(key_cols)
        self._set(unique_key=tuple(key_cols) if is_unique else ())
        key_range = Observation()
        if self.version.parts:
            batch_df = observe_key_range(batch_df, key_cols[0], key_range)
        with new_scratch_dir(batch_df.sparkSession, "batch") as scratch_dir:
            staged_df = materialise(batch_df, scratch_dir)
            matched_parts = self._parts_matching(
                staged_df, key_cols, join_condition, key_range
            )
            retained_parts = [
                part for part in self.version.parts if part not in matched_parts
            ]
            min_ranges = len(matched_parts) if retained_parts else _MIN_RANGES
            n_ranges = _compute_range_count(
                scratch_dir.size() + self._size_of(matched_parts), min_ranges
            )
            merge_options = {"order_by": order_by, "nulls_match": nulls_match}
            return self._add(
                "merge",
                self._merged(
                    matched_parts, staged_df, key_cols, n_ranges, merge_options
                ),
                retained_parts,
            )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], operation: str
    ) -> TableTransaction:
        """Overwrite the table with `transform(rows)`, preserving any date partitioning."""
        rows = transform(self._stored_rows())
        self._set(schema=rows.schema.toNullable(), unique_key=())
        return self._add(operation, self._by_day(rows), kept=())

    def compact(self) -> TableTransaction:
        """Compact small files into evenly sized ones, rebalancing any key ranges."""
        rows = self._stored_rows()
        key_cols = self.version.unique_key
        if key_cols or self.version.partition_by:
            rows = self._by_key(
                rows, key_cols, _compute_range_count(self._size_of(self.version.parts))
            )
        else:
            rows = rows.hint("rebalance")
        return self._add("compact", rows, kept=())

    def publish(self, commit_metadata: Mapping[str, Any] | None = None) -> Version:
        """Commit the changes atomically, merging `commit_metadata` into the version's `receipts`.

        Raise ConcurrentWrite if another writer committed first.
        """
        self._set(
            number=self.version.number + 1,
            committed_at=utc_now().isoformat(),
            receipts={**self.version.receipts, **(commit_metadata or {})},
        )
        staged_dirs, self._written = self._written, []
        try:
            commit_version(self._versions, self.version)
        except ConcurrentWrite:
            for write_dir in staged_dirs:
                write_dir.discard()
            raise
        return self.version

    def _set(self, **changes: Any) -> None:
        self.version = replace(self.version, **changes)

    def _add(
        self, operation: str, rows: DataFrame, kept: Sequence[str]
    ) -> TableTransaction:
        write_dir, new_parts = data_files.write(
            self._data, rows, self.version.partition_by
        )
        self._written.append(write_dir)
        self._set(operation=operation, parts=(*kept, *new_parts))
        return self

    def _stored_rows(self) -> DataFrame:
        if self.version.schema is None:
            raise FileNotFoundError(f"there is no version in {self._versions}")
        return data_files.scan(self._data, self.version)

    def _widen(self, rows: DataFrame, partition_by: str | None) -> None:
        if self.version.schema is None:
            self._set(schema=rows.schema.toNullable(), partition_by=partition_by)
        else:
            self._set(schema=widen_schema(self.version.schema, rows.schema))

    def _by_day(self, rows: DataFrame) -> DataFrame:
        """Rebalance on the date column, if any, to limit small files and split large partitions."""
        date_col = self.version.partition_by
        return rows.hint("rebalance", named(date_col)) if date_col else rows

    def _merged(
        self,
        parts: set[str],
        batch_df: DataFrame,
        key_cols: Sequence[str],
        n_ranges: int,
        merge_options: Mapping,
    ) -> DataFrame:
        """Merge the batch with the rows in `parts` and partition the result for writing."""
        rows = batch_df
        is_unique = bool(self.version.unique_key)
        if parts:
            existing_df = data_files.scan(
                self._data, replace(self.version, parts=tuple(parts))
            )
            if is_unique and not self.version.partition_by:
                return _add_range_id(
                    merge_in_ranges(
                        existing_df, batch_df, key_cols, n_ranges, **merge_options
                    )
                )
            rows = merge_rows(
                existing_df,
                batch_df,
                key_cols,
                **merge_options,
                stored_is_unique=is_unique,
            )
        return self._by_key(
            conform_to_schema(rows, self.version.schema), key_cols, n_ranges
        )

    def _by_key(
        self, rows: DataFrame, key_cols: Sequence[str], n_ranges: int
    ) -> DataFrame:
        """Range-partition rows by key, or rebalance by date if the table is date-partitioned."""
        if self.version.partition_by:
            return self._by_day(rows)
        range_exprs = [named(name) for name in key_cols]
        if not self.version.unique_key:
            # Salt with a row hash so that a hot key can span several ranges.
            range_exprs.append(
                xxhash64(
                    *(named(name) for name, dtype in rows.dtypes if "map<" not in dtype)
                )
            )
        return _add_range_id(rows.repartitionByRange(n_ranges, *range_exprs))

    def _size_of(self, parts: Collection[str]) -> int:
        """Return the total bytes in `parts`, or 0 for date partitioning, which needs no size."""
        return (
            0
            if self.version.partition_by
            else sum((self._data / p).size() for p in parts)
        )

    def _parts_matching(
        self,
        batch_df: DataFrame,
        key_cols: Sequence[str],
        join_condition: Column,
        key_range: Observation,
    ) -> set[str]:
        if not self.version.parts:
            return set()
        existing_df = data_files.scan_with_parts(self._data, self.version)
        in_range_df = filter_to_key_range(existing_df, batch_df, key_cols[0], key_range)
        key_parts_df = in_range_df.select(*map(quoted, key_cols), data_files.PART)
        if not self.version.unique_key:
            key_parts_df = key_parts_df.distinct()
        matched_df = key_parts_df.alias("old").join(
            batch_df.alias("new"), join_condition, "left_semi"
        )
        return {
            part for (part,) in matched_df.select(data_files.PART).distinct().collect()
        }


def _compute_range_count(size_bytes: int, min_ranges: int = _MIN_RANGES) -> int:
    """Return the range count for a data size: at least `min_ranges`, unless they would be tiny."""
    return max(
        ceil(size_bytes / _TARGET_RANGE_BYTES),
        min(min_ranges, size_bytes // _MIN_RANGE_BYTES),
        1,
    )


def _add_range_id(partitioned_df: DataFrame) -> DataFrame:
    return partitioned_df.withColumn(data_files.RANGE_COL, spark_partition_id())
