"""Streaming monitors for event arrivals and run health.

Neither monitor sets a watermark, so late records are always counted. Both use update mode, so
only the groups changed by a micro-batch are emitted to the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import seconds_between, truncate_to_hour
from quayside.reports.audit import IS_CLOSING
from quayside.scratch import staged
from quayside.storage.draft import TableTransaction
from quayside.storage.table import Table
from quayside.streaming.sinks import write_stream


def count_arrivals(
    events: DataFrame, checkpoint: str, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain total, null-key and late event counts per hour and event type."""
    key_cols = ["hour_start", "event_type"]
    counts_df = events.groupBy(
        truncate_to_hour("event_time").alias("hour_start"), "event_type"
    ).agg(
        count("*").alias("event_count"),
        expr("count_if(event_id IS NULL) AS null_key_count"),
        expr("count_if(landed_on > to_date(event_time)) AS late_count"),
    )

    def stage_batch(updates_df: DataFrame) -> TableTransaction:
        return table.draft().merge(updates_df, key_cols, nulls_match=True)

    return write_stream(
        counts_df, checkpoint, table, stage_batch, output_mode="update", every=every
    )


def watch_runs(
    audit: DataFrame,
    checkpoint: str,
    table: Table,
    *,
    slow_seconds: float = 600,
    hung_seconds: float = 3600,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a watchlist of runs whose `alert` is 'failed', 'slow', 'hung' or still null.

    The latest start time in the audit log serves as the current time. Runs that finish without an
    alert are removed, except the most recently started one, which preserves that reference time.
    The cost of a micro-batch therefore scales with the batch and the watchlist, not the full log.
    """
    runs_df = audit.groupBy("run_id").agg(
        F.min("config_id").alias("config_id"),
        F.min("start_time").alias("start_time"),
        F.max("start_time").alias("latest_start"),
        expr("bool_or(status = 'failed') AS failed"),
        expr(f"bool_or({IS_CLOSING}) AS closed"),
        expr("max(IF(status = 'success', end_time, NULL)) AS succeeded_at"),
    )

    def stage_batch(updates_df: DataFrame) -> TableTransaction:
        txn = table.draft()
        with staged(updates_df) as watchlist_df:
            if txn.version.parts:
                unchanged_df = (
                    table.read().drop("alert").join(watchlist_df, "run_id", "left_anti")
                )
                watchlist_df = unchanged_df.unionByName(watchlist_df)
            start = col("start_time")
            is_open = ~col("closed")
            reference_time = watchlist_df.agg(F.max("latest_start")).scalar()
            alert = (
                when(col("failed"), "failed")
                .when(
                    seconds_between(start, col("succeeded_at")) > slow_seconds, "slow"
                )
                .when(
                    is_open & (seconds_between(start, reference_time) > hung_seconds),
                    "hung",
                )
            )
            should_retain = (
                col("alert").isNotNull()
                | is_open
                | (col("latest_start") == reference_time)
            )
            return txn.replace(
                watchlist_df.withColumn("alert", alert).filter(should_retain)
            )

    return write_stream(
        runs_df, checkpoint, table, stage_batch, output_mode="update", every=every
    )
