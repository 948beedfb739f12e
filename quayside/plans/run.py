"""Run one source config with audit logging: read, validate, write and save the watermark."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame

from quayside.config import SourceConfig
from quayside.errors import NoNewData, NoValidRows
from quayside.operators.validation import ValidationMetrics
from quayside.plans.load import validate_and_stage
from quayside.plans.receipts import LoadCheckpoint
from quayside.sources.files import SourceFolder
from quayside.sources.registry import Sources
from quayside.storage.audit import AuditRecord
from quayside.storage.loaded_files import LoadedFiles
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run: its metrics on success, or its error on failure."""

    config_id: int
    run_id: str
    metrics: ValidationMetrics = ValidationMetrics(status="failed")
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "success" if self.error is None else "failed"

    def raise_unless(self, *expected: type[Exception]) -> RunResult:
        """Raise the run's error unless it is one of the expected exception types."""
        if self.error is not None and not isinstance(self.error, expected):
            raise self.error
        return self

    def raise_unless_empty(self) -> RunResult:
        """Raise the run's error unless it is NoValidRows, for callers that allow empty sources."""
        return self.raise_unless(NoValidRows)


def new_batch_id() -> str:
    return str(uuid4())


def run_source(warehouse: Warehouse, sources: Sources, config_id: int) -> RunResult:
    """Run one config from the control table, active or not. An unknown id raises ConfigError."""
    return run(warehouse, sources, warehouse.control.get(config_id))


def run(
    warehouse: Warehouse,
    source: Sources | DataFrame,
    config: SourceConfig,
    batch_id: str | None = None,
    *,
    resuming: bool = False,
) -> RunResult:
    """Run a load with start and terminal audit records. Load errors are returned, not raised.

    `source` is a registry that reads the configured source, or the DataFrame to load. When
    `resuming`, rows committed by an earlier run of the same batch are not written again.
    """
    started = warehouse.audit.started(config, batch_id or new_batch_id())
    return finish(warehouse, source, config, started, resuming=resuming)


def finish(
    warehouse: Warehouse,
    source: Sources | DataFrame,
    config: SourceConfig,
    started: AuditRecord,
    *,
    resuming: bool = False,
) -> RunResult:
    """Execute a run whose start record is already in the audit log.

    The watermark is saved only after the target is committed, so it is never ahead of the data.
    """
    log.info(
        "config %s starts run %s into %s",
        config.config_id,
        started["run_id"],
        config.target,
    )
    try:
        config.check()
        table = warehouse.table(config.target)
        metrics = write_idempotently(source, table, config, started, resuming)
        warehouse.control.store_marks(config.config_id, metrics.marks)
    except NoNewData as reason:
        log.info("config %s is up to date: %s", config.config_id, reason)
        metrics = ValidationMetrics()
    except Exception as error:
        failure_record = warehouse.audit.failed(started, error)
        log.error(
            "config %s failed: %s", config.config_id, failure_record["error_message"]
        )
        return RunResult(config.config_id, started["run_id"], error=error)
    warehouse.audit.succeeded(started, metrics)
    return RunResult(config.config_id, started["run_id"], metrics)


def write_idempotently(
    source: Sources | DataFrame,
    table: Table,
    config: SourceConfig,
    started: AuditRecord,
    resuming: bool,
) -> ValidationMetrics:
    """Commit the data not yet covered by the target's checkpoint, along with a new checkpoint."""
    txn, batch_id = table.draft(), started["batch_id"]
    checkpoint = LoadCheckpoint.find(txn.version, config)
    if resuming and checkpoint.batch_id == batch_id:
        log.info("config %s was already stored in batch %s", config.config_id, batch_id)
        return checkpoint.metrics

    loaded_files = LoadedFiles(table, checkpoint.file_list)
    new_files = frozenset()
    if isinstance(source, Sources):
        if config.new_files_only:
            new_files = loaded_files.unread(
                SourceFolder(source.spark, source.path(config)).names()
            )
            if checkpoint.file_list and not new_files:
                raise NoNewData("every file has been loaded")
            source = replace(source, files=new_files)
        source = source.read(config, txn.version.schema)
    metrics = validate_and_stage(
        source, table, txn, checkpoint.caught_up(config), started["run_id"]
    )
    file_list = loaded_files.extended(new_files) if new_files else checkpoint.file_list
    txn.publish(
        LoadCheckpoint(batch_id, metrics, config.marks, file_list).entry(config)
    )
    return metrics
