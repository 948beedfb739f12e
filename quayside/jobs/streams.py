"""Streaming load and monitoring jobs. Each is stopped and restarted partway through its input."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.config import Target
from quayside.jobs.common.folders import (
    TRANSACTIONS_SCHEMA,
    build_csv_config,
    stage_files_incrementally,
)
from quayside.jobs.common.sql import (
    AUDIT_RUNS,
    LATEST_TRANSACTIONS,
    csv_records_sql,
    latest_records_sql,
    upsert_batch_sql,
    seconds_between_sql,
)
from quayside.jobs.common.tables import (
    LANDING_DATE_COL,
    ARRIVAL_ORDER,
    TRANSACTION_COLUMNS,
    read_table,
)
from quayside.jobs.common.warehouses import (
    MERGE_TRANSACTIONS_CONFIG,
    create_warehouse,
    read_target,
    create_seeded_warehouse,
)
from quayside.streaming.loads import append_new_events, load_stream, watch_source
from quayside.streaming.monitors import count_arrivals, watch_runs
from quayside.streaming.sources import replay, create_stateful_session


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each transaction file exactly once, even if it arrives while the stream is stopped."""
    config = build_csv_config(
        "transactions",
        load_type="append",
        key=("txn_id",),
        keep_repeats=True,
        declared_schema=TRANSACTIONS_SCHEMA,
        file_name_column="file_name",
    )
    warehouse = create_warehouse(spark)
    for sources in stage_files_incrementally(spark, data_dir, config.source_path):
        watch_source(warehouse, sources, config).awaitTermination()
    return read_target(
        warehouse.table(config.target), f"file_name STRING, {TRANSACTIONS_SCHEMA}"
    )


STREAM_LANDING_FILES_SQL = f"""
SELECT file_name, txn_id, customer_id, amount, txn_date, status
FROM {csv_records_sql("landing/transactions", TRANSACTIONS_SCHEMA)} WHERE txn_id IS NOT NULL
"""


def stream_watch_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the configured transaction folder, upserting and auditing files as they arrive."""
    config = build_csv_config(
        "transactions",
        load_type="incremental",
        key=("txn_id",),
        declared_schema=TRANSACTIONS_SCHEMA,
    )
    warehouse = create_warehouse(spark)
    for sources in stage_files_incrementally(spark, data_dir, config.source_path):
        watch_source(warehouse, sources, config).awaitTermination()
    return read_target(warehouse.table(config.target), TRANSACTIONS_SCHEMA)


STREAM_WATCH_SOURCE_SQL = f"""
SELECT txn_id, customer_id, amount, txn_date, status
FROM {latest_records_sql(csv_records_sql("landing/transactions", TRANSACTIONS_SCHEMA), "txn_id")}
"""


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the transactions table as a stream, handling out-of-order records.

    The target stores each row's arrival order, so an earlier row never overwrites a later one.
    """
    columns = [*TRANSACTION_COLUMNS, "branch_code"]
    config = replace(MERGE_TRANSACTIONS_CONFIG, order_by=ARRIVAL_ORDER, newer_wins=True)
    warehouse, table = create_seeded_warehouse(
        read_table(spark, data_dir, "bronze_txn").select(*columns)
    )
    feed_df = read_table(spark, data_dir, "txn_feed").select(
        *TRANSACTION_COLUMNS, *ARRIVAL_ORDER
    )
    replay(feed_df, partial(load_stream, warehouse=warehouse, config=config))
    return table.read().select(*columns)


STREAM_UPSERT_TRANSACTIONS_SQL = f"""
SELECT m.*, t.branch_code
FROM {upsert_batch_sql(LATEST_TRANSACTIONS)} m LEFT JOIN bronze_txn t ON t.txn_id = m.txn_id
"""


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store streaming app events, even when duplicates arrive days later."""
    feed_df = read_table(spark, data_dir, "event_feed")
    feed_df = feed_df.select(
        LANDING_DATE_COL, "event_id", "customer_id", "event_time", "event_type"
    )
    table = create_warehouse(spark).table(Target("events"))

    def start_query(stream_df: DataFrame, checkpoint: str) -> StreamingQuery:
        return append_new_events(
            stream_df.drop(LANDING_DATE_COL),
            checkpoint,
            table,
            "event_id",
            "event_time",
        )

    replay(feed_df, start_query)
    return read_target(table, feed_df.drop(LANDING_DATE_COL).schema)


STREAM_DEDUPE_EVENTS_SQL = """
SELECT DISTINCT event_id, customer_id, event_time, event_type
FROM event_feed WHERE event_id IS NOT NULL
"""


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly app event counts, including counts of late and null-key events."""
    events_df = read_table(create_stateful_session(spark), data_dir, "event_feed")
    events_df = events_df.select("event_id", "landed_on", "event_time", "event_type")
    table = create_warehouse(spark).table(Target("arrival_counts", schema="monitoring"))
    replay(events_df, partial(count_arrivals, table=table))
    return read_target(
        table,
        "hour_start TIMESTAMP_NTZ, event_type STRING, event_count BIGINT, null_key_count BIGINT,"
        " late_count BIGINT",
    )


STREAM_ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count,
       count(*) - count(event_id) AS null_key_count,
       count(*) FILTER (landed_on > event_time::DATE) AS late_count
FROM event_feed GROUP BY hour_start, event_type
"""


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return alerts for failed, slow or hung runs."""
    audit_df = read_table(create_stateful_session(spark), data_dir, "ingest_audit")
    audit_df = audit_df.select(
        "run_id", "config_id", "status", "start_time", "end_time"
    )
    table = create_warehouse(spark).table(Target("watched_runs", schema="monitoring"))
    replay(audit_df, partial(watch_runs, table=table))
    schema = "run_id STRING, config_id BIGINT, start_time TIMESTAMP_NTZ, alert STRING"
    return read_target(table, schema).filter("alert IS NOT NULL")


STREAM_RUN_MONITOR_SQL = f"""
WITH successes AS (SELECT DISTINCT run_id, end_time FROM ingest_audit WHERE status = 'success')
SELECT run_id, config_id, start_time, CASE
    WHEN outcome = 'failed' THEN 'failed'
    WHEN {seconds_between_sql("start_time", "end_time")} > 600 THEN 'slow'
    WHEN outcome = 'unfinished'
     AND {seconds_between_sql("start_time", "(SELECT max(start_time) FROM ingest_audit)")} > 3600 THEN 'hung'
    END AS alert
FROM {AUDIT_RUNS} LEFT JOIN successes USING (run_id) WHERE alert IS NOT NULL
"""
