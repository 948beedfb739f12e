"""Typed source configuration, parsed from a control table row."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass
from typing import Any

from quayside.errors import ConfigError

LOAD_TYPES = ("full", "append", "incremental")
WATERMARK_SLOTS = (1, 2)

# Settings stored unchanged in the control column of the same name.
_PASSTHROUGH_FIELDS = (
    "config_id source_system source_type datasource source_schema source_table source_path "
    "delimiter sheet_name load_type partition_column num_partitions declared_schema type_hints "
    "records_field look_back partition_by file_name_column"
).split()
# Flags that are false unless their optional control column is 'true'.
_BOOLEAN_FIELDS = (
    "newer_wins filter_by_mark new_files_only block_lost_columns quarantine match_by_position "
    "first_columns_only keep_repeats wide_types"
).split()


@dataclass(frozen=True)
class Target:
    """The three-part name of a bronze table."""

    table: str
    schema: str = "bronze"
    catalog: str = "local"

    def __str__(self) -> str:
        return ".".join((self.catalog, self.schema, self.table))

    @property
    def path(self) -> str:
        """The table path, relative to the warehouse root."""
        return f"{self.catalog}.db/{self.schema}/{self.table}"


@dataclass(frozen=True)
class Mark:
    """A watermark: a column's highest loaded value, as a string, and its control table slot."""

    column: str
    value: str | None = None
    slot: int = 1


@dataclass(frozen=True)
class SourceConfig:
    """Read, validation and write settings for one source. The README describes each setting."""

    target: Target
    _: KW_ONLY
    config_id: int = 0

    # Filtering, deduplication and write options.
    load_type: str = "full"
    key: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    newer_wins: bool = False
    keep_repeats: bool = False
    marks: tuple[Mark, ...] = ()
    filter_by_mark: bool = False
    look_back: str | None = None
    new_files_only: bool = False
    block_lost_columns: bool = False
    quarantine: bool = False
    partition_by: str | None = None
    file_name_column: str | None = None

    # Read options for files and API pages.
    source_type: str = ""
    source_path: str | None = None
    declared_schema: str | None = None
    type_hints: str | None = None
    infer_types: bool = True
    wide_types: bool = False
    header: bool = True
    match_by_position: bool = False
    first_columns_only: bool = False
    delimiter: str = ","
    records_field: str | None = None
    sheet_name: str | None = None

    # Source system and database read options.
    source_system: str = ""
    datasource: str = ""
    source_schema: str | None = None
    source_table: str = ""
    partition_column: str | None = None
    num_partitions: int = 1

    # Boolean control columns whose values could not be parsed.
    unreadable_flags: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, row: Mapping[str, Any]) -> SourceConfig:
        """Build a config from a row of `operators.control.normalise`. Empty strings mean unset."""
        return cls(
            Target(row["target_table"], row["target_schema"], row["target_catalog"]),
            key=_names(row["primary_key"]),
            order_by=_names(row.get("order_by")),
            marks=tuple(
                Mark(
                    row[f"incremental_key_{slot}"],
                    row[f"incremental_value_{slot}"] or None,
                    slot,
                )
                for slot in WATERMARK_SLOTS
                if row[f"incremental_key_{slot}"]
            ),
            header=row["header_flag"].lower() != "false",
            infer_types=row["infer_schema"].lower() != "false",
            **{name: row[name] for name in _PASSTHROUGH_FIELDS if row.get(name)},
            **{name: str(row.get(name)).lower() == "true" for name in _BOOLEAN_FIELDS},
            unreadable_flags=tuple(
                name
                for name in ("header_flag", "infer_schema", *_BOOLEAN_FIELDS)
                if str(row.get(name) or "null").lower() not in ("true", "false", "null")
            ),
        )

    def to_row(self) -> dict[str, Any]:
        """Serialise this config as an active control row, omitting unset columns."""
        row = {
            **{name: getattr(self, name) for name in _PASSTHROUGH_FIELDS},
            **{name: "true" for name in _BOOLEAN_FIELDS if getattr(self, name)},
            **{
                f"incremental_key_{watermark.slot}": watermark.column
                for watermark in self.marks
            },
            **{
                f"incremental_value_{watermark.slot}": watermark.value
                for watermark in self.marks
            },
            "primary_key": ",".join(self.key),
            "order_by": ",".join(self.order_by),
            "header_flag": str(self.header).lower(),
            "infer_schema": str(self.infer_types).lower(),
            "target_catalog": self.target.catalog,
            "target_schema": self.target.schema,
            "target_table": self.target.table,
            "is_active": "Y",
        }
        return {name: value for name, value in row.items() if value not in (None, "")}

    @property
    def look_back_days(self) -> int:
        """The lookback window before the watermark in days, parsed from a string like '3 days'."""
        match = re.fullmatch(r"([0-9]+) days?", self.look_back or "0 days")
        if match is None:
            raise ConfigError(
                f"look_back must read like '3 days', not {self.look_back!r}"
            )
        return int(match[1])

    def check_flags(self) -> None:
        """Raise ConfigError for invalid boolean flags; a wrong default would misread every file."""
        if self.unreadable_flags:
            raise ConfigError(
                f"{' and '.join(self.unreadable_flags)} must be true or false"
            )

    def check(self) -> None:
        """Raise ConfigError for invalid or conflicting settings before any data is read."""
        self.check_flags()
        if self.keep_repeats and self.load_type != "append":
            raise ConfigError("only an append can keep the repeats of a key")
        if self.load_type not in LOAD_TYPES:
            raise ConfigError(
                f"load type {self.load_type!r} is not one of {', '.join(LOAD_TYPES)}"
            )
        if self.load_type == "incremental" and not self.key:
            raise ConfigError(
                "an incremental load merges by key, but no primary_key is set"
            )
        if self.newer_wins and not self.order_by:
            raise ConfigError(
                "newer_wins needs an order_by that says which row is newer"
            )
        if self.load_type == "full" and (self.filter_by_mark or self.new_files_only):
            raise ConfigError(
                "a full load of only what is new would drop all older rows"
            )
        if self.look_back_days and not (
            self.filter_by_mark and self.load_type == "incremental"
        ):
            raise ConfigError(
                "look_back reads rows again, so it needs a merge filtered by a mark"
            )


def _names(text: str | None) -> tuple[str, ...]:
    """Parse a comma-separated list of column names. A single name is not trimmed."""
    if not text:
        return ()
    return tuple(name.strip() for name in text.split(",")) if "," in text else (text,)
