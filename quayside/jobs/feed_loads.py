"""Full, append and merge loads of the input feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from quayside.config import SourceConfig, Target
from quayside.functions.columns import get_data_schema
from quayside.jobs.common.sql import (
    LATEST_TRANSACTIONS,
    NEWEST_FIRST,
    TRANSACTION_SELECT_LIST,
    deduplicate_sql,
    upsert_batch_sql,
)
from quayside.jobs.common.tables import (
    LANDING_DATE_COL,
    ARRIVAL_ORDER,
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
    create_warehouse,
    read_target,
    create_seeded_warehouse,
)
from quayside.plans.backlog import append_backlog
from quayside.plans.run import run
from quayside.reports import deliveries
from quayside.storage.data_files import RANGE_COL, day_of
from quayside.storage.table import Table


def full_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed by each weekly export."""
    exports_df = read_feed(spark, data_dir, "customer_feed")
    compare_cols = ["name", "city", "signup_date"]
    return deliveries.find_full_load_changes(
        exports_df, LANDING_DATE_COL, "customer_id", compare_cols
    )


FULL_LOAD_CHANGES_SQL = f"""
WITH kept AS (
    SELECT *, dense_rank() OVER (ORDER BY landed_on) AS export_no
    FROM {deduplicate_sql("customer_feed", "landed_on, customer_id")})
SELECT d.landed_on, coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.name AS old_name, n.name AS new_name, o.city AS old_city, n.city AS new_city,
       o.signup_date AS old_signup_date, n.signup_date AS new_signup_date
FROM kept o FULL JOIN kept n ON n.customer_id = o.customer_id AND n.export_no = o.export_no + 1
JOIN (SELECT DISTINCT export_no, landed_on FROM kept WHERE export_no > 1) d
    ON d.export_no = coalesce(n.export_no, o.export_no + 1)
WHERE (o.customer_id, o.name, o.city, o.signup_date)
    IS DISTINCT FROM (n.customer_id, n.name, n.city, n.signup_date)
"""


def append_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each transaction delivery and append it, leaving existing rows unchanged."""
    config = replace(MERGE_TRANSACTIONS_CONFIG, load_type="append")
    feed_df = read_feed(spark, data_dir)
    table = create_warehouse(spark).table(config.target)
    append_backlog(feed_df, table, config, LANDING_DATE_COL)
    return read_target(table, get_data_schema(feed_df))


APPEND_KEYED_SQL = f"SELECT * FROM {deduplicate_sql('txn_feed', 'landed_on, txn_id')}"


def append_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append events without a primary key in two runs, preserving their nested columns."""
    config = SourceConfig(Target("events"), load_type="append")
    events_df = read_table(spark, data_dir, "event_feed")
    warehouse = create_warehouse(spark)
    for batch_df in split_feed_by_run(events_df):
        run(warehouse, batch_df, config).raise_unless_empty()
    return read_target(warehouse.table(config.target), events_df.schema).selectExpr(
        LANDING_DATE_COL,
        f"* EXCEPT ({LANDING_DATE_COL}, device, tags)",
        "device IS NOT NULL AS has_device",
        "device.os AS device_os",
        "device.version AS device_version",
        "tags",
    )


APPEND_NESTED_SQL = """
SELECT landed_on, event_id, customer_id, event_time, event_type, device IS NOT NULL AS has_device,
       device.os AS device_os, device.version AS device_version, tags
FROM event_feed
"""


def append_widen_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with new, missing and type-widened columns without rewriting existing files."""
    batch_df = read_feed(spark, data_dir).drop(*ARRIVAL_ORDER)
    config = replace(MERGE_TRANSACTIONS_CONFIG, load_type="append")
    return _seed_and_load_target(
        read_table(spark, data_dir, "bronze_txn"), batch_df, config
    ).read()


APPEND_WIDEN_SCHEMA_SQL = f"""
SELECT * FROM bronze_txn
UNION ALL BY NAME SELECT * EXCLUDE (arrival_no, landed_on) FROM {LATEST_TRANSACTIONS}
"""


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the existing transactions when each has columns the other lacks."""
    batch_df = read_feed(spark, data_dir).drop(*ARRIVAL_ORDER)
    return _seed_and_load_target(
        read_table(spark, data_dir, "bronze_txn"), batch_df
    ).read()


UPSERT_TRANSACTIONS_SQL = f"""
SELECT * FROM bronze_txn ANTI JOIN {LATEST_TRANSACTIONS} USING (txn_id)
UNION ALL BY NAME
SELECT b.* EXCLUDE (arrival_no, landed_on), t.branch_code
FROM {LATEST_TRANSACTIONS} b LEFT JOIN bronze_txn t ON t.txn_id = b.txn_id
"""


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged transactions in each daily upsert."""
    target_df = read_table(spark, data_dir, "bronze_txn")
    feed_df = read_feed(spark, data_dir)
    compare_cols = ["customer_id", "amount", "txn_date", "status"]
    return deliveries.compute_merge_counts(
        target_df, feed_df, LANDING_DATE_COL, "txn_id", compare_cols
    )


UPSERT_CHANGE_COUNTS_SQL = f"""
WITH kept AS (
    SELECT landed_on, txn_id, struct_pack(customer_id, amount, txn_date, status) AS content
    FROM {deduplicate_sql("txn_feed", "landed_on, txn_id")}),
states AS (
    FROM kept UNION ALL
    SELECT DATE '0001-01-01', txn_id, struct_pack(customer_id, amount, txn_date, status)
    FROM bronze_txn),
effects AS (
    SELECT k.landed_on, s.txn_id IS NULL AS is_new, k.content IS DISTINCT FROM s.content AS differs
    FROM kept k ASOF LEFT JOIN states s ON s.txn_id = k.txn_id AND s.landed_on < k.landed_on)
SELECT d.landed_on, count(is_new) AS attempted, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND differs) AS updated,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
       (SELECT count(DISTINCT txn_id) FROM states WHERE landed_on <= d.landed_on) AS target_rows
FROM (SELECT DISTINCT landed_on FROM txn_feed) d LEFT JOIN effects e ON e.landed_on = d.landed_on
GROUP BY d.landed_on
"""


def upsert_newer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert in `updated_at` order, so a stale record never overwrites a newer target row."""
    return _seed_and_load_target(
        read_initial_transactions(spark, data_dir).withColumn("origin", lit("target")),
        transactions_of(read_feed(spark, data_dir)).withColumn("origin", lit("feed")),
        replace(MERGE_TRANSACTIONS_CONFIG, order_by=("updated_at",), newer_wins=True),
    ).read()


UPSERT_NEWER_WINS_SQL = f"""
SELECT * FROM (
    SELECT {TRANSACTION_SELECT_LIST}, 'feed' AS origin FROM {deduplicate_sql("txn_feed", "txn_id", NEWEST_FIRST)}
    UNION ALL SELECT {TRANSACTION_SELECT_LIST}, 'target' FROM bronze_txn)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC NULLS LAST, origin) = 1
"""


def upsert_dirty_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a target that has null and duplicate keys from earlier unkeyed appends."""
    appended_df, batch_df = split_feed_by_run(read_feed(spark, data_dir))
    seed_df = appended_df.select(*TRANSACTION_COLUMNS)
    return _seed_and_load_target(
        seed_df, transactions_of(batch_df), unique=False
    ).read()


UPSERT_DIRTY_TARGET_SQL = f"""
WITH target AS (SELECT {TRANSACTION_SELECT_LIST} FROM txn_feed WHERE landed_on < '{SECOND_RUN_DATE}'),
later AS (FROM txn_feed WHERE landed_on >= '{SECOND_RUN_DATE}'),
batch AS (SELECT {TRANSACTION_SELECT_LIST} FROM {deduplicate_sql("later", "txn_id")})
SELECT * FROM target ANTI JOIN batch USING (txn_id)
UNION ALL SELECT b.* FROM batch b LEFT JOIN target t ON t.txn_id = b.txn_id
"""


def upsert_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into date-partitioned transactions; `touched` flags rows in modified partitions."""
    seed_df = read_initial_transactions(spark, data_dir)
    config = replace(MERGE_TRANSACTIONS_CONFIG, partition_by="txn_date")
    table = _seed_and_load_target(
        seed_df, transactions_of(read_feed(spark, data_dir)), config
    )
    changed_dates = {
        day_of(part)
        for part in set(table.version(1).parts) ^ set(table.version().parts)
    }
    partition_date = coalesce(col("txn_date").cast("string"), lit(""))
    return table.read().withColumn(
        "touched", partition_date.isin([day or "" for day in changed_dates])
    )


UPSERT_PARTITIONED_SQL = f"""
WITH batch AS {LATEST_TRANSACTIONS},
days AS (
    SELECT txn_date FROM batch UNION SELECT txn_date FROM bronze_txn SEMI JOIN batch USING (txn_id))
SELECT *, EXISTS (FROM days WHERE days.txn_date IS NOT DISTINCT FROM m.txn_date) AS touched
FROM {upsert_batch_sql("batch")} m
"""


def upsert_sorted_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into a target range-partitioned by key, then rebalance the ranges."""
    warehouse, table = create_seeded_warehouse(
        read_initial_transactions(spark, data_dir)
    )
    for batch_df in split_feed_by_run(read_feed(spark, data_dir)):
        run(
            warehouse, transactions_of(batch_df), MERGE_TRANSACTIONS_CONFIG
        ).raise_unless_empty()
    key = MERGE_TRANSACTIONS_CONFIG.key
    num_ranges = max(len(table.version().parts), 1)
    repartitioned_df = table.read().repartitionByRange(num_ranges, *key)
    table.replace(
        repartitioned_df.withColumn(RANGE_COL, spark_partition_id()), unique_key=key
    )
    return table.read()


UPSERT_SORTED_TARGET_SQL = f"SELECT * FROM {upsert_batch_sql(LATEST_TRANSACTIONS)}"


def _seed_and_load_target(
    seed_df: DataFrame,
    batch_df: DataFrame,
    config: SourceConfig = MERGE_TRANSACTIONS_CONFIG,
    *,
    unique: bool = True,
) -> Table:
    warehouse, table = create_seeded_warehouse(seed_df, config, unique=unique)
    run(warehouse, batch_df, config).raise_unless_empty()
    return table
