"""Jobs that detect and handle schema drift."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, substring

from quayside.errors import NoValidRows, SchemaConflict
from quayside.frames import empty, from_records, union_all
from quayside.functions.columns import get_data_schema
from quayside.functions.names import spelling
from quayside.jobs.common.folders import (
    ACCOUNTS_SCHEMA,
    build_csv_config,
    stage_files_by_area,
    landing_lines,
)
from quayside.jobs.common.sql import csv_records_sql, latest_records_sql
from quayside.jobs.common.tables import ARRIVAL_ORDER, read_table
from quayside.jobs.common.warehouses import (
    select_row_labels,
    create_warehouse,
    read_target,
)
from quayside.operators.schema import find_drift
from quayside.plans.run import run
from quayside.reports import audit, quality
from quayside.storage.warehouse import Warehouse

MERGE_ACCOUNTS_CONFIG = build_csv_config(
    "accounts",
    load_type="incremental",
    key=("account_id",),
    type_hints=ACCOUNTS_SCHEMA,
    infer_types=False,
)

_DRIFT_RESULT_SCHEMA = "delivery STRING, status STRING, new_columns ARRAY<STRING>, missing_columns ARRAY<STRING>"


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the transaction feed and its target table."""
    source_df = read_table(spark, data_dir, "txn_feed", declared=False).drop(
        *ARRIVAL_ORDER
    )
    return quality.report_schema_drift(
        source_df, read_table(spark, data_dir, "bronze_txn", declared=False)
    )


def _columns_sql(query: str) -> str:
    return f"""(
        SELECT column_name, filled,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE {query})
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query})) ON COLUMNS(*)
              INTO NAME column_name VALUE filled) USING (column_name))"""


SCHEMA_DRIFT_SQL = f"""
SELECT column_name,
       CASE WHEN t.data_type IS NULL THEN 'added' WHEN s.data_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       s.data_type AS source_type, t.data_type AS target_type,
       coalesce(s.filled, t.filled) AS filled_rows
FROM {_columns_sql("SELECT * EXCLUDE (arrival_no, landed_on) FROM txn_feed")} s
FULL JOIN {_columns_sql("SELECT * FROM bronze_txn")} t USING (column_name)
WHERE s.data_type IS DISTINCT FROM t.data_type
"""


def breaking_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account deliveries in order, blocking any that is missing a target column.

    Returns each delivery's status and schema drift, and the target row count after it.
    """
    config = replace(MERGE_ACCOUNTS_CONFIG, block_lost_columns=True)
    warehouse = create_warehouse(spark)
    table = warehouse.table(config.target)
    drift_records = []
    label_dfs = [empty(spark, "delivery STRING")]
    for delivery, batch_df in _iter_account_deliveries(spark, data_dir):
        drift = find_drift(get_data_schema(batch_df), table.version().schema)
        result = run(warehouse, _require_key_column(batch_df), config).raise_unless(
            NoValidRows, SchemaConflict
        )
        drift_records.append(
            {
                "delivery": delivery,
                "status": "blocked" if drift.removed else result.metrics.status,
                "new_columns": drift.added,
                "missing_columns": drift.removed,
            }
        )
        label_dfs.append(select_row_labels(table, delivery=delivery))
    counts_df = (
        union_all(label_dfs).groupBy("delivery").agg(count("*").alias("target_rows"))
    )
    return (
        from_records(spark, drift_records, _DRIFT_RESULT_SCHEMA)
        .join(counts_df, "delivery", "left")
        .fillna(0)
    )


def upsert_drifting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all account deliveries, adding new columns and keeping the values of missing ones."""
    return read_target(
        _merge_deliveries(spark, data_dir).table(MERGE_ACCOUNTS_CONFIG.target),
        ACCOUNTS_SCHEMA,
    )


_LATEST_VALUE_EXPRS = ", ".join(
    f"last({name} ORDER BY delivery) FILTER (list_contains(delivered, '{name}')) AS {name}"
    for name in ("customer_id", "balance", "tier", "currency", "closed_on")
)
UPSERT_DRIFTING_FILES_SQL = f"""
WITH records AS (
    SELECT *, left(file_name, 10) AS delivery FROM {csv_records_sql("landing/accounts", ACCOUNTS_SCHEMA)}),
deliveries AS (
    SELECT delivery, flatten(list(DISTINCT header)) AS delivered FROM records GROUP BY delivery)
SELECT account_id, {_LATEST_VALUE_EXPRS}
FROM {latest_records_sql("records", "delivery, account_id")} JOIN deliveries USING (delivery)
GROUP BY account_id
"""


def audit_run_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account deliveries, then summarise each run's findings from the audit log alone."""
    audit_log = _merge_deliveries(spark, data_dir).audit
    summary_df = audit.summarise_run_findings(
        audit_log.read(), audit_log.findings.read()
    )
    return summary_df.drop("config_id").withColumnRenamed("batch_id", "delivery")


def _merge_deliveries(spark: SparkSession, data_dir: str) -> Warehouse:
    """Merge each delivery into a new warehouse, using the delivery date as the batch ID.

    Raises on any failure other than an empty delivery.
    """
    warehouse = create_warehouse(spark)
    for delivery, batch_df in _iter_account_deliveries(spark, data_dir):
        run(
            warehouse,
            _require_key_column(batch_df),
            MERGE_ACCOUNTS_CONFIG,
            batch_id=delivery,
        ).raise_unless_empty()
    return warehouse


def _require_key_column(df: DataFrame) -> DataFrame:
    """Drop all columns if the key column is missing, since no record can be loaded without it."""
    return (
        df
        if set(MERGE_ACCOUNTS_CONFIG.key) <= set(map(spelling, df.columns))
        else df.select()
    )


def _iter_account_deliveries(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each delivery's date and DataFrame in order. The date is the file name prefix."""
    lines_df = landing_lines(spark, data_dir, MERGE_ACCOUNTS_CONFIG.source_path)
    for delivery, sources in stage_files_by_area(
        lines_df, substring("file_name", 1, 10)
    ).items():
        yield delivery, sources.read(MERGE_ACCOUNTS_CONFIG)
