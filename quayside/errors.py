"""Exceptions raised by loads and batches."""

from __future__ import annotations


class LoadError(Exception):
    """A load cannot proceed; its target is unchanged."""


class ConfigError(LoadError, ValueError):
    """A control row is missing or has invalid settings."""


class NoValidRows(LoadError):
    """No rows passed validation, so a write would truncate the target or add an empty commit."""


class SourceNotFound(NoValidRows):
    """The source folder is missing or contains no files."""


class NoNewData(NoValidRows):
    """All source data has already been loaded. Audited runs record this as a success."""


class SchemaConflict(LoadError):
    """The source schema is incompatible with the existing target."""


class ConcurrentWrite(LoadError):
    """Another writer changed the table after this one had read it."""


class BatchFailed(RuntimeError):
    """Raised at the end of a batch if any of its runs failed."""

    def __init__(self, batch_id: str, failed_ids: list[int]):
        super().__init__(
            f"batch {batch_id} has failed runs for config ids {failed_ids}"
        )
        self.batch_id = batch_id
        self.failed_ids = failed_ids
