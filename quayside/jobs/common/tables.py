"""Schemas, cutoff dates and readers for the jobs' input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.columns import POSITION_COL, with_arrival_order
from quayside.schemas import AUDIT_SCHEMA, CONTROL_SCHEMA

# Feed rows have a landing date and a sequence number that increases in arrival order.
LANDING_DATE_COL = "landed_on"
ARRIVAL_SEQ_COL = "arrival_no"
ARRIVAL_ORDER = (LANDING_DATE_COL, ARRIVAL_SEQ_COL)

# The initial transactions end on this date; the feeds start after it.
INITIAL_DATE_WATERMARK = date(2024, 3, 31)
INITIAL_TIMESTAMP_WATERMARK = f"{INITIAL_DATE_WATERMARK} 23:59:59"
# In two-run jobs, the second run loads data that landed on or after this date.
SECOND_RUN_DATE = date(2024, 4, 6)

TRANSACTION_COLUMNS = (
    "txn_id customer_id product_id amount txn_date status updated_at".split()
)

_LANDING_SCHEMA = "arrival_no BIGINT, landed_on DATE"
_TRANSACTION_SCHEMA = (
    "txn_id BIGINT, customer_id BIGINT, product_id STRING, amount DOUBLE, txn_date DATE,"
    " status STRING, updated_at TIMESTAMP_NTZ"
)
# Declared schemas of the input tables.
TABLE_SCHEMAS = {
    "txn_feed": f"{_LANDING_SCHEMA}, {_TRANSACTION_SCHEMA}, fee_micros BIGINT, channel STRING, memo STRING",
    "bronze_txn": f"{_TRANSACTION_SCHEMA}, fee_micros INT, branch_code STRING",
    "customer_feed": f"{_LANDING_SCHEMA}, customer_id BIGINT, name STRING, city STRING, signup_date DATE",
    "product_feed": (
        f"{_LANDING_SCHEMA}, product_id STRING, product_name STRING, category STRING, price DOUBLE"
    ),
    "event_feed": (
        "event_id BIGINT, landed_on DATE, customer_id BIGINT, event_time TIMESTAMP_NTZ,"
        " event_type STRING, device STRUCT<os: STRING, version: STRING>, tags ARRAY<STRING>"
    ),
    "landing_lines": "folder STRING, file_name STRING, line_no BIGINT, line_text STRING",
    "ingest_config": CONTROL_SCHEMA,
    "fleet_config": CONTROL_SCHEMA,
    "config_history": (
        "change_no BIGINT, config_id BIGINT, changed_at TIMESTAMP_NTZ, operation STRING,"
        " primary_key STRING, load_type STRING, incremental_key_1 STRING,"
        " incremental_value_1 STRING, is_active STRING"
    ),
    "ingest_audit": AUDIT_SCHEMA,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read an input table, applying its declared schema if it has one and `declared` is true."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name])
        if declared and name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str = "txn_feed") -> DataFrame:
    """Read a feed and attach its arrival order."""
    return with_arrival_order(read_table(spark, data_dir, name), *ARRIVAL_ORDER)


def transactions_of(feed: DataFrame) -> DataFrame:
    """Select the target columns and the arrival position from the transaction feed."""
    return feed.select(*TRANSACTION_COLUMNS, POSITION_COL)


def read_initial_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions that predate the first delivery, using columns shared with the feed."""
    return read_table(spark, data_dir, "bronze_txn").select(*TRANSACTION_COLUMNS)


def split_feed_by_run(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows that landed before SECOND_RUN_DATE and rows on or after it."""
    is_first_run = col(LANDING_DATE_COL) < lit(SECOND_RUN_DATE)
    return feed.filter(is_first_run), feed.filter(~is_first_run)
