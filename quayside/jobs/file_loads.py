"""Audited load jobs for individual landing folders. Each returns its target table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.config import Mark, SourceConfig, Target
from quayside.jobs.common.folders import (
    APP_LOG_SCHEMA,
    CUSTOMERS_SCHEMA,
    PAYMENTS_SCHEMA,
    PRODUCTS_SCHEMA,
    READINGS_SCHEMA,
    TICKET_PAGE_SCHEMA,
    TICKETS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    build_csv_config,
    stage_source_files,
    stage_files_by_run,
    stage_files_incrementally,
    landing_lines,
)
from quayside.jobs.common.sql import (
    IS_MALFORMED_PAYMENT,
    csv_records_sql,
    latest_records_sql,
)
from quayside.jobs.common.tables import INITIAL_DATE_WATERMARK, SECOND_RUN_DATE
from quayside.jobs.common.warehouses import (
    create_warehouse,
    read_target,
    with_stored_watermark,
)
from quayside.plans.run import run
from quayside.reports.targets import rejections
from quayside.sources.registry import Sources
from quayside.storage.quarantine import Quarantine
from quayside.storage.warehouse import Warehouse

APPEND_READINGS_CONFIG = build_csv_config(
    "readings",
    load_type="append",
    delimiter="\t",
    header=False,
    declared_schema=READINGS_SCHEMA,
)
APPEND_PAYMENTS_CONFIG = build_csv_config(
    "payments", load_type="append", declared_schema=PAYMENTS_SCHEMA, quarantine=True
)


def products_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the products table. String keys are case- and space-sensitive and may be empty."""
    return _run_full_load(spark, data_dir, "products", PRODUCTS_SCHEMA, "product_id")


PRODUCTS_FULL_LOAD_SQL = f"""
SELECT product_id, product_name, category, price
FROM {latest_records_sql(csv_records_sql("landing/products", PRODUCTS_SCHEMA), "product_id")}
"""


def customers_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customers table with each customer's latest record. Names may be multiline."""
    return _run_full_load(spark, data_dir, "customers", CUSTOMERS_SCHEMA, "customer_id")


CUSTOMERS_FULL_LOAD_SQL = f"""
SELECT customer_id, name, city, signup_date
FROM {latest_records_sql(csv_records_sql("landing/customers", CUSTOMERS_SCHEMA), "customer_id")}
"""


def transactions_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial transaction files, upsert later ones and return rows with the watermark."""
    config = build_csv_config(
        "transactions",
        load_type="incremental",
        key=("txn_id",),
        declared_schema=TRANSACTIONS_SCHEMA,
        marks=(Mark("txn_date", str(INITIAL_DATE_WATERMARK)),),
    )
    warehouse = create_warehouse(spark)
    warehouse.control.add(config)
    source_batches = stage_files_by_run(
        landing_lines(spark, data_dir, config.source_path)
    )
    return with_stored_watermark(
        _run_loads(warehouse, source_batches, config, TRANSACTIONS_SCHEMA), warehouse
    )


TRANSACTIONS_INCREMENTAL_LOAD_SQL = f"""
WITH records AS (
    SELECT *, file_name >= '{SECOND_RUN_DATE}' AS is_second
    FROM {csv_records_sql("landing/transactions", TRANSACTIONS_SCHEMA)}),
marks AS (
    SELECT max(txn_date) AS mark FROM {latest_records_sql("records", "is_second, txn_id")}
    GROUP BY is_second HAVING mark IS NOT NULL ORDER BY is_second DESC LIMIT 1)
SELECT txn_id, customer_id, amount, txn_date, status,
       coalesce((SELECT mark::VARCHAR FROM marks), '{INITIAL_DATE_WATERMARK}') AS stored_mark
FROM {latest_records_sql("records", "txn_id")}
"""


def readings_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append headerless sensor TSV files in two runs. With no key, rows are not deduplicated."""
    source_batches = stage_files_by_run(
        landing_lines(spark, data_dir, APPEND_READINGS_CONFIG.source_path)
    )
    return _run_loads(
        create_warehouse(spark), source_batches, APPEND_READINGS_CONFIG, READINGS_SCHEMA
    )


_READING_RECORDS = csv_records_sql(
    "landing/readings", READINGS_SCHEMA, "\t", header=False
)
READINGS_APPEND_LOAD_SQL = f"SELECT _c0, _c1, _c2, _c3 FROM {_READING_RECORDS}"


def append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each sensor file exactly once from a landing folder that is never cleared.

    On the second run, the folder contains both new and previously loaded files.
    """
    config = replace(APPEND_READINGS_CONFIG, new_files_only=True)
    warehouse = create_warehouse(spark)
    source_batches = stage_files_incrementally(spark, data_dir, config.source_path)
    return _run_loads(warehouse, source_batches, config, READINGS_SCHEMA)


APPEND_NEW_FILES_SQL = READINGS_APPEND_LOAD_SQL


def json_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the JSON Lines app log, including nested fields, and quarantine malformed lines."""
    config = SourceConfig(
        Target("app_log"),
        load_type="append",
        key=("event_id",),
        source_type="json",
        source_path="landing/app_log",
        declared_schema=APP_LOG_SCHEMA,
        quarantine=True,
    )
    sources = stage_source_files(spark, data_dir, [config])
    return _run_loads(
        create_warehouse(spark), [sources], config, APP_LOG_SCHEMA
    ).selectExpr(
        "* EXCEPT (device, tags, screen)",
        "device.os AS device_os",
        "device.version AS device_version",
        "tags",
        "screen",
    )


JSON_LINES_LOAD_SQL = f"""
WITH objects AS (
    SELECT file_name, line_no AS record_no, TRY_CAST(line_text AS JSON) AS o
    FROM landing_lines WHERE folder = 'landing/app_log'),
records AS (
    SELECT file_name, record_no,
           TRY_CAST(o ->> 'event_id' AS BIGINT) AS event_id,
           TRY_CAST(o ->> 'customer_id' AS BIGINT) AS customer_id,
           TRY_CAST(o ->> 'event_time' AS TIMESTAMP) AS event_time,
           o ->> 'event_type' AS event_type,
           o ->> '$.device.os' AS device_os, o ->> '$.device.version' AS device_version,
           TRY_CAST(json_extract(o, 'tags') AS VARCHAR[]) AS tags, o ->> 'screen' AS screen
    FROM objects)
SELECT * EXCLUDE (file_name, record_no) FROM {latest_records_sql("records", "event_id")}
"""


def api_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tickets from saved API pages in two runs. A truncated page yields no tickets."""
    config = SourceConfig(
        Target("tickets"),
        load_type="incremental",
        key=("ticket_id",),
        source_type="json",
        source_path="landing/tickets",
        records_field="data",
        declared_schema=TICKET_PAGE_SCHEMA,
        quarantine=True,
    )
    source_batches = stage_files_by_run(
        landing_lines(spark, data_dir, config.source_path)
    )
    return _run_loads(create_warehouse(spark), source_batches, config, TICKETS_SCHEMA)


API_PAGES_LOAD_SQL = f"""
WITH documents AS (
    SELECT file_name, TRY_CAST(string_agg(line_text, chr(10) ORDER BY line_no) AS JSON) AS d
    FROM landing_lines WHERE folder = 'landing/tickets' GROUP BY file_name),
listed AS (SELECT *, json_extract(d, '$.data[*]') AS items FROM documents),
elements AS (
    SELECT file_name, d, unnest(items) AS e, generate_subscripts(items, 1) AS record_no
    FROM listed),
records AS (
    SELECT file_name, record_no,
           TRY_CAST(e ->> 'ticket_id' AS BIGINT) AS ticket_id,
           TRY_CAST(e ->> 'customer_id' AS BIGINT) AS customer_id, e ->> 'state' AS state,
           TRY_CAST(e ->> 'updated_at' AS TIMESTAMP) AS updated_at,
           TRY_CAST(d ->> 'page' AS BIGINT) AS page
    FROM elements)
SELECT * EXCLUDE (file_name, record_no) FROM {latest_records_sql("records", "ticket_id")}
"""


def csv_typed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payments into the target and quarantine malformed ones with their raw text.

    Returns the union of both, with each row's source file and successfully parsed values.
    """
    config = replace(APPEND_PAYMENTS_CONFIG, file_name_column="file_name")
    schema = f"file_name STRING, {PAYMENTS_SCHEMA}"
    warehouse = create_warehouse(spark)
    valid_df = _run_loads(
        warehouse, [stage_source_files(spark, data_dir, [config])], config, schema
    )
    malformed_df = Quarantine(warehouse.table(config.target)).rows(schema)
    return valid_df.withColumn("malformed", lit(False)).unionByName(
        malformed_df.withColumn("malformed", lit(True))
    )


CSV_TYPED_QUARANTINE_SQL = f"""
SELECT file_name, payment_id, customer_id, amount, paid_on, method,
       {IS_MALFORMED_PAYMENT} AS malformed
FROM {csv_records_sql("landing/payments", PAYMENTS_SCHEMA)}
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments and count rejected records by file and reason, to report to the provider."""
    config = replace(APPEND_PAYMENTS_CONFIG, key=("payment_id",))
    warehouse = create_warehouse(spark)
    run(
        warehouse, stage_source_files(spark, data_dir, [config]), config
    ).raise_unless_empty()
    return rejections(warehouse.table(config.target)).select(
        "file_name", "reason", "records"
    )


QUARANTINE_SUMMARY_SQL = f"""
SELECT file_name,
       CASE WHEN {IS_MALFORMED_PAYMENT} THEN 'malformed'
            WHEN payment_id IS NULL THEN 'null_key' END AS reason,
       count(*) AS records
FROM {csv_records_sql("landing/payments", PAYMENTS_SCHEMA)}
WHERE reason IS NOT NULL GROUP BY file_name, reason
"""


def _run_full_load(
    spark: SparkSession, data_dir: str, table_name: str, schema: str, key_col: str
) -> DataFrame:
    config = build_csv_config(table_name, key=(key_col,), declared_schema=schema)
    return _run_loads(
        create_warehouse(spark),
        [stage_source_files(spark, data_dir, [config])],
        config,
        schema,
    )


def _run_loads(
    warehouse: Warehouse,
    source_batches: Iterable[Sources],
    config: SourceConfig,
    schema: str,
) -> DataFrame:
    for sources in source_batches:
        run(warehouse, sources, config).raise_unless_empty()
    return read_target(warehouse.table(config.target), schema)
