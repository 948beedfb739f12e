"""Audit log with a start record and an end record for every run.

A crashed run can be identified by a start record with no matching end record.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from typing import Any
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.config import SourceConfig
from quayside.frames import as_schema
from quayside.functions.times import utc_now
from quayside.operators.validation import ValidationMetrics
from quayside.paths import SharedPath
from quayside.schemas import AUDIT_SCHEMA
from quayside.storage.daily_log import BATCH_DATE_COL, DailyLog

MAX_ERROR_LENGTH = 500

_FINDINGS_SCHEMA = f"run_id STRING, duplicate_records BIGINT, drift_columns ARRAY<STRING>, {BATCH_DATE_COL} DATE"

AuditRecord = Mapping[str, Any]


class AuditLog:
    """Stores audit `records` and per-run `findings` (duplicate count and added columns)."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.records = DailyLog(folder, AUDIT_SCHEMA)
        self.findings = DailyLog(folder / "_findings", as_schema(_FINDINGS_SCHEMA))

    def create(self) -> None:
        """Initialise a missing log with a schema-only file, so that it is queryable while empty."""
        if not self.folder.exists():
            self.records.put(utc_now().date(), "schema", [])

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read all records, or one batch's records, pruning partitions to the dates it ran on."""
        if batch_id is None:
            return self.records.read()
        days = [entry.name for entry in self._days_of(batch_id).children("[0-9]*")]
        return self.records.read(days or None).filter(col("batch_id") == batch_id)

    def fold(self) -> list[str]:
        """Compact small files in all but the latest date partition; return the compacted dates."""
        self.findings.fold()
        return self.records.fold()

    def started(self, config: SourceConfig, batch_id: str) -> AuditRecord:
        """Record the start of a run."""
        run_id = uuid4()
        return self._append(
            audit_id=run_id.int >> 65,
            run_id=str(run_id),
            batch_id=batch_id,
            config_id=config.config_id,
            source_system=config.source_system,
            source_table=config.source_table,
            target_table=str(config.target),
            status="started",
            load_type=config.load_type,
            start_time=utc_now(),
            **_metrics_to_audit_fields(ValidationMetrics(status="pending")),
        )

    def succeeded(
        self, start_record: AuditRecord, metrics: ValidationMetrics
    ) -> AuditRecord:
        """Record a successful run with its row counts."""
        return self._close(
            start_record, metrics, status="success", **_metrics_to_audit_fields(metrics)
        )

    def failed(self, start_record: AuditRecord, error: Exception) -> AuditRecord:
        """Record a failed run with its error message; row counts remain 0."""
        message = f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
        return self._close(
            start_record,
            ValidationMetrics(),
            status="failed",
            validation_status="failed",
            error_message=message,
        )

    def _close(
        self, start_record: AuditRecord, metrics: ValidationMetrics, **outcome: Any
    ) -> AuditRecord:
        end_time = max(utc_now(), start_record["start_time"])
        findings_record = {
            "run_id": start_record["run_id"],
            "duplicate_records": metrics.duplicate_count,
            "drift_columns": metrics.drift.added,
            BATCH_DATE_COL: end_time.date(),
        }
        self.findings.put(end_time.date(), start_record["run_id"], [findings_record])
        elapsed_seconds = (end_time - start_record["start_time"]).total_seconds()
        return self._append(
            **{**start_record, **outcome},
            end_time=end_time,
            execution_seconds=elapsed_seconds,
        )

    def _append(self, **record: Any) -> AuditRecord:
        day = record[BATCH_DATE_COL] = utc_now().date()
        marker_file = self._days_of(record["batch_id"]) / str(day)
        if not marker_file.exists():
            with suppress(FileExistsError):
                marker_file.create(b"")
        self.records.put(day, f"{record['run_id']}-{record['status']}", [record])
        return record

    def _days_of(self, batch_id: str) -> SharedPath:
        """Return the batch's index directory, with a marker file for each date it wrote records."""
        return self.folder / f"_batches/{crc32(batch_id.encode()):08x}"


def _metrics_to_audit_fields(metrics: ValidationMetrics) -> dict[str, Any]:
    return {
        "source_count": metrics.source_count,
        "records_inserted": metrics.final_count,
        "rejected_records": metrics.rejected_count,
        "validation_status": metrics.status,
    }
