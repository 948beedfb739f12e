"""Streaming variants of the batch loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from quayside.config import SourceConfig
from quayside.errors import ConfigError
from quayside.functions.columns import named
from quayside.operators.merge import key_join_condition
from quayside.plans.run import run
from quayside.sources.registry import Sources
from quayside.storage.draft import TableTransaction
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse
from quayside.streaming.sinks import for_each_batch, write_stream
from quayside.streaming.sources import stream_landing_files

EVENT_DATE_COL = "event_date"

_FILE_SOURCES = ("csv", "json", "parquet", "excel")


def watch_source(
    warehouse: Warehouse,
    sources: Sources,
    config: SourceConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Watch a source directory and load each micro-batch of new files as an audited run.

    Files are parsed by the batch readers. The checkpoint is stored in the warehouse, so a later
    call resumes where this one stopped.
    """
    config.check()
    if config.source_type not in _FILE_SOURCES or config.new_files_only:
        raise ConfigError(
            "only a folder can be watched, and its stream finds the new files itself"
        )
    if config.load_type == "full":
        raise ConfigError("a full load of each new file would drop all older rows")

    def load_batch(files_df: DataFrame, stream_id: str, batch_id: int) -> None:
        batch_sources = replace(
            sources, files=frozenset(name for (name,) in files_df.collect())
        )
        run(
            warehouse, batch_sources, config, f"{stream_id}-{batch_id}", resuming=True
        ).raise_unless_empty()

    stream = stream_landing_files(sources.spark, sources.path(config))
    return for_each_batch(
        stream, warehouse.stream_progress(config.config_id), load_batch, every=every
    )


def load_stream(
    stream: DataFrame,
    checkpoint: str,
    warehouse: Warehouse,
    config: SourceConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch as an audited run of `config`.

    With `newer_wins`, the result of an incremental load is independent of micro-batch boundaries.
    A batch with no valid rows is audited as failed and skipped; any other failure stops the
    stream so that the batch is retried on restart.
    """

    def load_batch(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        run(
            warehouse, batch_df, config, f"{stream_id}-{batch_id}", resuming=True
        ).raise_unless_empty()

    return for_each_batch(stream, checkpoint, load_batch, every=every)


def append_new_events(
    stream: DataFrame,
    checkpoint: str,
    table: Table,
    key: str,
    time: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows with a non-null key, dropping exact duplicates however late they arrive.

    Deduplicating against the target avoids both a watermark, which would drop late rows, and
    unbounded streaming state. The target is partitioned by EVENT_DATE_COL, derived from `time`,
    and each batch reads only the partitions for its own dates.
    """

    def stage_batch(batch_df: DataFrame) -> TableTransaction:
        txn = table.draft()
        events_df = batch_df.withColumn(EVENT_DATE_COL, to_date(named(time)))
        new_df = events_df.distinct().alias("new")
        if txn.version.parts:
            days = (
                events_df.select(col(EVENT_DATE_COL).cast("string"))
                .distinct()
                .collect()
            )
            existing_df = table.read(
                txn.version.number, days={day for (day,) in days}
            ).alias("old")
            new_df = new_df.join(
                existing_df,
                key_join_condition(batch_df.columns, nulls_match=True),
                "left_anti",
            )
        return txn.append(new_df, EVENT_DATE_COL)

    valid_df = stream.filter(named(key).isNotNull())
    return write_stream(valid_df, checkpoint, table, stage_batch, every=every)
