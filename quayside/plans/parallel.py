"""Process multiple source configs concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quayside.config import SourceConfig
from quayside.errors import LoadError

log = logging.getLogger(__name__)

DEFAULT_WORKERS = 8

Result = TypeVar("Result")


def start_in_order(
    spark: SparkSession,
    configs: Sequence[SourceConfig],
    create_task: Callable[[SourceConfig], Callable[[], Result]],
    workers: int = DEFAULT_WORKERS,
) -> list[Future[Result]]:
    """Call `create_task` for each config in order, run the tasks in a thread pool, and wait.

    One load rarely saturates a cluster, so up to `workers` run concurrently, in the caller's job
    group and scheduler pool. A config waits for any earlier task that conflicts with it on a
    table, so the result matches sequential execution.
    """
    futures: list[Future[Result]] = []
    running: dict[Future[Result], SourceConfig] = {}
    with ThreadPoolExecutor(workers) as pool:
        for config in configs:
            while len(running) >= workers or any(
                _configs_conflict(config, c) for c in running.values()
            ):
                for finished in wait(running, return_when=FIRST_COMPLETED).done:
                    del running[finished]
            try:
                future = pool.submit(
                    inheritable_thread_target(spark)(create_task(config))
                )
            except Exception as error:
                future = Future()
                future.set_exception(error)
            running[future] = config
            futures.append(future)
    return futures


def map_valid_configs(
    spark: SparkSession,
    configs: Sequence[SourceConfig],
    func: Callable[[SourceConfig], Result],
) -> list[Result]:
    """Return the result of `func` for each config, skipping configs that raise LoadError."""
    futures = start_in_order(spark, configs, lambda config: partial(func, config))
    results = []
    for config, future in zip(configs, futures):
        try:
            results.append(future.result())
        except LoadError as error:
            log.warning("skipped config %s: %s", config.config_id, error)
    return results


def _configs_conflict(first: SourceConfig, second: SourceConfig) -> bool:
    def depends_on(reader: SourceConfig, writer: SourceConfig) -> bool:
        return (reader.source_path or "").rstrip("/").endswith(writer.target.path)

    return (
        first.target == second.target
        or depends_on(first, second)
        or depends_on(second, first)
    )
