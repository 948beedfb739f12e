"""Load checkpoints, stored in the target so that later runs do not write the same rows again.

The target, the watermark and the terminal audit record are three separate writes, and a run can
be interrupted between any two. The checkpoint is committed atomically with the data, so the two
are always consistent.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

from quayside.config import Mark, SourceConfig
from quayside.operators.schema import SchemaDrift
from quayside.operators.validation import ValidationMetrics
from quayside.storage.versions import Version


@dataclass(frozen=True)
class LoadCheckpoint:
    """The batch id, metrics, watermarks and file list of a source config's latest load."""

    batch_id: str | None = None
    metrics: ValidationMetrics = ValidationMetrics()
    marks_before: tuple[Mark, ...] = ()
    file_list: str | None = None

    @classmethod
    def find(cls, version: Version, config: SourceConfig) -> LoadCheckpoint:
        """Return the config's checkpoint in a target version, or an empty one if none exists."""
        serialised = version.receipts.get(_writer_id(config))
        if serialised is None:
            return cls()
        watermarks = tuple(
            Mark(**watermark) for watermark in serialised["marks_before"]
        )
        return cls(
            serialised["batch_id"],
            _metrics(serialised["metrics"]),
            watermarks,
            serialised["file_list"],
        )

    def entry(self, config: SourceConfig) -> dict[str, Any]:
        """Serialise this checkpoint for `TableTransaction.publish`."""
        return {_writer_id(config): asdict(self)}

    def caught_up(self, config: SourceConfig) -> SourceConfig:
        """Return the config with this load's watermarks if it was interrupted before saving them.

        Only appends need this. Merges are idempotent, so their watermarks can be reset manually
        to reprocess rows.
        """
        if config.load_type != "append" or config.marks != self.marks_before:
            return config
        committed_values = self.metrics.marks
        watermarks = (
            replace(w, value=committed_values.get(w.slot, w.value))
            for w in config.marks
        )
        return replace(config, marks=tuple(watermarks))


def _writer_id(config: SourceConfig) -> str:
    return f"config {config.config_id} from {config.source_path or config.source_table}"


def _metrics(serialised: dict[str, Any]) -> ValidationMetrics:
    watermarks = {int(slot): value for slot, value in serialised["marks"].items()}
    drift = SchemaDrift(
        **{change: tuple(names) for change, names in serialised["drift"].items()}
    )
    return ValidationMetrics(**{**serialised, "marks": watermarks, "drift": drift})
