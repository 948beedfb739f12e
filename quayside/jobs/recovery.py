"""Jobs that protect target tables from invalid sources and recover them after bad loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayside.config import SourceConfig, Target
from quayside.frames import from_records, union_all
from quayside.jobs.common.folders import (
    CUSTOMERS_SCHEMA,
    build_csv_config,
    land,
    landing_lines,
)
from quayside.jobs.common.sql import (
    LATEST_TRANSACTIONS,
    deduplicate_sql,
    upsert_batch_sql,
)
from quayside.jobs.common.tables import (
    LANDING_DATE_COL,
    SECOND_RUN_DATE,
    TRANSACTION_COLUMNS,
    split_feed_by_run,
    read_feed,
    read_table,
    read_initial_transactions,
    transactions_of,
)
from quayside.jobs.common.warehouses import (
    MERGE_TRANSACTIONS_CONFIG,
    select_row_labels,
    create_warehouse,
    create_seeded_warehouse,
)
from quayside.operators.dedupe import collapse_duplicates
from quayside.plans.restore import restore_target
from quayside.plans.run import run
from quayside.reports import audit, targets
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse


def failed_load_keeps_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that keyless, empty and missing sources leave a fully loaded target unchanged."""
    folders = [
        f"landing/customers{suffix}"
        for suffix in ("", "_unkeyed", "_empty", "_missing")
    ]
    sources = land(landing_lines(spark, data_dir, *folders))
    warehouse = create_warehouse(spark)
    config = build_csv_config(
        "customers", declared_schema=CUSTOMERS_SCHEMA, key=("customer_id",)
    )
    runs, target_snapshots = [], []
    for run_no, folder in enumerate(folders, start=1):
        result = run(warehouse, sources, replace(config, source_path=folder))
        runs.append({"run_id": result.run_id, "run_no": run_no, "folder": folder})
        target_snapshots.append(
            select_row_labels(warehouse.table(config.target), run_no=run_no)
        )
    return (
        from_records(spark, runs, "run_id STRING, run_no INT, folder STRING")
        .join(warehouse.audit.read().filter(audit.IS_CLOSING), "run_id")
        .join(union_all(target_snapshots).groupBy("run_no").count(), "run_no", "left")
        .selectExpr(
            "run_no",
            "folder",
            "status",
            "validation_status",
            "records_inserted",
            "coalesce(count, 0) AS target_rows",
        )
    )


def target_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two runs into the transactions table, then roll back the second."""
    warehouse, table, first_run_version = _merge_two_runs(spark, data_dir)
    restore_target(warehouse, MERGE_TRANSACTIONS_CONFIG.target, first_run_version)
    return table.read()


_FIRST_RUN_TRANSACTIONS = deduplicate_sql(
    f"(FROM txn_feed WHERE landed_on < '{SECOND_RUN_DATE}')", "txn_id"
)
TARGET_RESTORE_SQL = f"SELECT * FROM {upsert_batch_sql(_FIRST_RUN_TRANSACTIONS)}"


def target_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and columns that rolling back the second of two runs would affect."""
    _, table, first_run_version = _merge_two_runs(spark, data_dir)
    return targets.diff_versions(
        table, MERGE_TRANSACTIONS_CONFIG.key, first_run_version
    )


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM o.{name} THEN '{name}' END"
    for name in TRANSACTION_COLUMNS[1:]
)
TARGET_VERSION_CHANGES_SQL = f"""
SELECT n.txn_id, CASE WHEN o.txn_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS changed_columns
FROM {upsert_batch_sql(LATEST_TRANSACTIONS)} n
LEFT JOIN {upsert_batch_sql(_FIRST_RUN_TRANSACTIONS)} o ON o.txn_id = n.txn_id
WHERE o.txn_id IS NULL OR len(changed_columns) > 0
"""


def _merge_two_runs(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Table, int]:
    """Merge both runs and return the warehouse, the table and its version after the first run."""
    warehouse, table = create_seeded_warehouse(
        read_initial_transactions(spark, data_dir)
    )
    first_batch_df, second_batch_df = map(
        transactions_of, split_feed_by_run(read_feed(spark, data_dir))
    )
    run(warehouse, first_batch_df, MERGE_TRANSACTIONS_CONFIG).raise_unless_empty()
    first_run_version = table.version().number
    run(warehouse, second_batch_df, MERGE_TRANSACTIONS_CONFIG).raise_unless_empty()
    return warehouse, table, first_run_version


def append_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the events table, keeping each event's first landing date and row count."""
    events_df = read_table(spark, data_dir, "event_feed")
    _, table = create_seeded_warehouse(events_df, SourceConfig(Target("events")))
    table.rewrite(
        lambda df: collapse_duplicates(df, first_seen=LANDING_DATE_COL), "repair"
    )
    return table.read().selectExpr(
        LANDING_DATE_COL,
        f"* EXCEPT ({LANDING_DATE_COL}, device, tags, copies)",
        "device.os AS device_os",
        "device.version AS device_version",
        "tags",
        "copies",
    )


APPEND_REPAIR_SQL = """
SELECT min(landed_on) AS landed_on, event_id, customer_id, event_time, event_type,
       device.os AS device_os, device.version AS device_version, tags, count(*) AS copies
FROM event_feed GROUP BY event_id, customer_id, event_time, event_type, device, tags
"""
