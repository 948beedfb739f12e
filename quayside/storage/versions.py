"""Table versions, each stored as a small JSON manifest listing its Parquet directories."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from threading import Lock
from typing import Any

from pyspark.sql.types import StructType

from quayside.errors import ConcurrentWrite
from quayside.paths import SharedPath

# A local rename overwrites an existing file, so the existence check and the rename must be
# atomic across threads.
_commit_lock = Lock()


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 means the table has never been written."""

    number: int = 0
    operation: str = ""
    committed_at: str = ""
    schema: StructType | None = None
    # Partition directories, relative to the table's data directory.
    parts: tuple[str, ...] = ()
    # Date column the table is partitioned by.
    partition_by: str | None = None
    # Columns that uniquely identify a row.
    unique_key: tuple[str, ...] = ()
    # Idempotency token from each writer's last commit, used to prevent duplicate writes.
    receipts: Mapping[str, Any] = field(default_factory=dict)


def read_version(versions_dir: SharedPath, number: int | None = None) -> Version:
    """Read the given version's manifest, or the latest one by default."""
    manifest_file = versions_dir.last_child(
        "[0-9]*.json" if number is None else _format_version_file_name(number)
    )
    if manifest_file is None:
        if number is not None:
            raise LookupError(f"there is no version {number} in {versions_dir}")
        return Version()
    manifest = json.loads((versions_dir / manifest_file.name).read_bytes())
    manifest["schema"] = StructType.fromJson(manifest["schema"])
    manifest["parts"], manifest["unique_key"] = tuple(manifest["parts"]), tuple(
        manifest["unique_key"]
    )
    return Version(**manifest)


def commit_version(versions_dir: SharedPath, version: Version) -> None:
    """Commit a version, raising `ConcurrentWrite` if another writer committed its number first."""
    content = json.dumps({**vars(version), "schema": version.schema.jsonValue()})
    try:
        with _commit_lock:
            (versions_dir / _format_version_file_name(version.number)).create(
                content.encode()
            )
    except FileExistsError as error:
        message = (
            f"another writer has stored version {version.number} in {versions_dir}"
        )
        raise ConcurrentWrite(message) from error


def _format_version_file_name(number: int) -> str:
    return f"{number:08d}.json"
