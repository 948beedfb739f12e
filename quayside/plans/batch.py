"""Run the nightly batch: all active source configs under one batch id, with failures isolated."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.functions import bool_or, col

from quayside.config import SourceConfig
from quayside.errors import BatchFailed
from quayside.plans.load import load
from quayside.plans.parallel import DEFAULT_WORKERS, map_valid_configs, start_in_order
from quayside.plans.run import RunResult, finish, new_batch_id
from quayside.sources.registry import Sources
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_batch(
    warehouse: Warehouse,
    sources: Sources,
    *,
    batch_id: str | None = None,
    workers: int = DEFAULT_WORKERS,
) -> list[RunResult]:
    """Run all active configs in config_id order, then raise BatchFailed if any failed."""
    configs = warehouse.control.active()
    return run_configs(
        warehouse, sources, configs, batch_id or new_batch_id(), workers=workers
    )


def resume_batch(
    warehouse: Warehouse,
    sources: Sources,
    batch_id: str,
    *,
    workers: int = DEFAULT_WORKERS,
) -> list[RunResult]:
    """Run the active configs that have no success record in an interrupted or failed batch.

    A run interrupted between its write and its terminal audit record does not write twice.
    """
    by_config = warehouse.audit.read(batch_id).groupBy("config_id", "target_table")
    outcomes = by_config.agg(bool_or(col("status") == "success")).collect()
    if not outcomes:
        raise LookupError(f"the audit log has no batch {batch_id}")
    completed = {
        (config_id, target) for config_id, target, succeeded in outcomes if succeeded
    }
    pending = [
        c
        for c in warehouse.control.active()
        if (c.config_id, str(c.target)) not in completed
    ]
    return run_configs(
        warehouse, sources, pending, batch_id, workers=workers, resuming=True
    )


def run_configs(
    warehouse: Warehouse,
    sources: Sources,
    configs: Sequence[SourceConfig],
    batch_id: str,
    *,
    workers: int = DEFAULT_WORKERS,
    resuming: bool = False,
) -> list[RunResult]:
    """Run the given configs as all or part of a batch, then raise BatchFailed if any failed."""
    if not configs:
        log.warning("batch %s has nothing to run", batch_id)
        return []
    log.info("batch %s starts with %d sources", batch_id, len(configs))

    def start_run(config: SourceConfig) -> Callable[[], RunResult]:
        started = warehouse.audit.started(config, batch_id)
        return partial(finish, warehouse, sources, config, started, resuming=resuming)

    results = []
    for config, future in zip(
        configs, start_in_order(warehouse.spark, configs, start_run, workers)
    ):
        # Runs catch their own errors, so an exception here comes from writing the audit log.
        if error := future.exception():
            log.error("config %s could not be audited: %s", config.config_id, error)
        results.append(
            RunResult(config.config_id, "", error=error) if error else future.result()
        )
    failed_ids = [result.config_id for result in results if result.error is not None]
    log.info(
        "batch %s ran %d sources, of which %d failed",
        batch_id,
        len(results),
        len(failed_ids),
    )
    if failed_ids:
        raise BatchFailed(batch_id, failed_ids)
    return results


def load_unaudited(
    warehouse: Warehouse, sources: Sources, configs: Sequence[SourceConfig]
) -> list[SourceConfig]:
    """Load the targets without updating the audit log or watermarks; return the loaded configs."""

    def load_source(config: SourceConfig) -> SourceConfig:
        config.check()
        table = warehouse.table(config.target)
        load(sources.read(config, table.version().schema), table, config)
        return config

    return map_valid_configs(sources.spark, configs, load_source)
