"""Roll back loads by restoring an earlier table version."""

from __future__ import annotations

import logging
from datetime import datetime

from quayside.config import SourceConfig, Target
from quayside.storage.control import to_configs
from quayside.storage.versions import Version
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def restore_target(
    warehouse: Warehouse, target: Target, version_number: int
) -> Version:
    """Restore a target to an earlier version and roll back its configs' watermarks to match.

    A watermark left ahead would permanently filter out the rolled-back rows. Watermarks are reset
    first, so an interruption between the two steps only makes the next load read more data.
    """
    table = warehouse.table(target)
    if table.version(version_number).number < table.version().number:
        superseded_at = datetime.fromisoformat(
            table.version(version_number + 1).committed_at
        )
        for config in _read_configs_as_of(warehouse, superseded_at):
            if config.target == target:
                watermarks = {
                    watermark.slot: watermark.value for watermark in config.marks
                }
                warehouse.control.store_marks(config.config_id, watermarks)
    restored = table.restore(version_number)
    log.info(
        "restored %s to version %d as version %d",
        target,
        version_number,
        restored.number,
    )
    return restored


def _read_configs_as_of(
    warehouse: Warehouse, timestamp: datetime
) -> list[SourceConfig]:
    control_table = warehouse.control.table
    version_number = control_table.number_at(timestamp)
    return to_configs(control_table.read(version_number)) if version_number else []
