"""Standalone validation jobs and data quality reports for the feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.config import Target
from quayside.functions.columns import POSITION_COL
from quayside.jobs.common.sql import LATEST_TRANSACTIONS, NEWEST_FIRST, deduplicate_sql
from quayside.jobs.common.tables import (
    ARRIVAL_SEQ_COL,
    LANDING_DATE_COL,
    read_feed,
    read_table,
)
from quayside.jobs.common.warehouses import create_warehouse
from quayside.operators.dedupe import keep_last
from quayside.operators.validation import validate
from quayside.reports import quality
from quayside.storage.quarantine import Quarantine

log = logging.getLogger(__name__)


def reject_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transactions with a null key and return every row with its validation result."""
    validation = validate(read_feed(spark, data_dir), ["txn_id"])
    quarantine = Quarantine(create_warehouse(spark).table(Target("transactions")))
    quarantine.add(validation.rejected())
    rejected_count = quarantine.records().count()
    log.warning(
        "quarantined %d rows without a key in %s", rejected_count, quarantine.table.path
    )
    return validation.with_verdict("verdict")


REJECT_NULL_KEYS_SQL = """
SELECT *, CASE WHEN txn_id IS NULL THEN 'rejected' ELSE 'accepted' END AS verdict FROM txn_feed
"""


def dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction by arrival order."""
    return validate(read_feed(spark, data_dir), ["txn_id"]).kept()


DEDUPE_LAST_SQL = f"SELECT * FROM {LATEST_TRANSACTIONS}"


def dedupe_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recently updated transaction, even if older ones arrive later."""
    return validate(
        read_feed(spark, data_dir), ["customer_id"], order_by=["updated_at"]
    ).kept()


DEDUPE_ORDERED_SQL = (
    f"SELECT * FROM {deduplicate_sql('txn_feed', 'customer_id', NEWEST_FIRST)}"
)

_LINEITEM_KEY_COLUMNS = ["l_orderkey", "l_linenumber"]
_LINEITEM_VALUE_COLUMNS = [
    "l_shipdate",
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
]


def dedupe_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines by latest ship date and include the source row count per key.

    Ties are broken by the remaining columns, descending, so the result is independent of
    partitioning and row order.
    """
    lineitem_df = read_table(spark, data_dir, "lineitem").select(
        *_LINEITEM_KEY_COLUMNS, *_LINEITEM_VALUE_COLUMNS
    )
    return keep_last(
        lineitem_df.dropna(subset=_LINEITEM_KEY_COLUMNS),
        _LINEITEM_KEY_COLUMNS,
        _LINEITEM_VALUE_COLUMNS,
        copies="copies",
    )


DEDUPE_COMPOSITE_KEY_SQL = f"""
SELECT {", ".join(_LINEITEM_KEY_COLUMNS + _LINEITEM_VALUE_COLUMNS)}, count(*) OVER line AS copies
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
WINDOW line AS (PARTITION BY l_orderkey, l_linenumber)
QUALIFY row_number() OVER (
    line ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _LINEITEM_VALUE_COLUMNS)}) = 1
"""


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction validation counts and status for each landing date."""
    return validate(read_feed(spark, data_dir), ["txn_id"]).summary(
        by=[LANDING_DATE_COL]
    )


VALIDATION_METRICS_SQL = """
SELECT landed_on, count(*) AS source_count, count(*) - count(txn_id) AS rejected_count,
       count(txn_id) - count(DISTINCT txn_id) AS duplicate_count,
       count(DISTINCT txn_id) AS final_count,
       CASE WHEN count(txn_id) = 0 THEN 'failed' WHEN count(txn_id) < count(*) THEN 'warning'
            ELSE 'passed' END AS status
FROM txn_feed GROUP BY landed_on
"""


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys per landing date: row and version counts, and dropped newer rows."""
    feed_df = read_table(spark, data_dir, "txn_feed")
    return quality.find_duplicate_conflicts(
        feed_df, [LANDING_DATE_COL, "txn_id"], ARRIVAL_SEQ_COL, "updated_at"
    )


DUPLICATE_KEY_CONFLICTS_SQL = """
SELECT landed_on, txn_id, count(*) AS copies,
       count(DISTINCT (customer_id, product_id, amount, txn_date, status, updated_at, fee_micros,
                       channel, memo)) AS versions,
       max(arrival_no) AS kept_arrival_no,
       max(updated_at) IS DISTINCT FROM last(updated_at ORDER BY arrival_no) AS drops_newer
FROM txn_feed WHERE txn_id IS NOT NULL GROUP BY landed_on, txn_id HAVING count(*) > 1
"""


def text_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs that differ only in case or padding, with row counts for each variant."""
    tables = {"product_rows": "product_feed", "txn_rows": "txn_feed"}
    feeds = {
        count_col: read_table(spark, data_dir, name)
        for count_col, name in tables.items()
    }
    return quality.find_key_collisions(feeds, "product_id")


TEXT_KEY_COLLISIONS_SQL = """
SELECT product_id,
       translate(trim(product_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                 'abcdefghijklmnopqrstuvwxyz') AS folded_key,
       count(*) OVER (PARTITION BY folded_key) AS spellings,
       (SELECT count(*) FROM product_feed p WHERE p.product_id = s.product_id) AS product_rows,
       (SELECT count(*) FROM txn_feed t WHERE t.product_id = s.product_id) AS txn_rows
FROM (SELECT product_id FROM product_feed UNION SELECT product_id FROM txn_feed) s
WHERE product_id IS NOT NULL QUALIFY spellings > 1
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per transaction feed column to identify candidate keys."""
    return quality.profile_columns(read_table(spark, data_dir, "txn_feed"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           count(*) - count(DISTINCT {name}) AS lost_as_key,
           count(*) = count(DISTINCT {name}) AS usable_as_key
    FROM txn_feed"""
    for name in (
        "arrival_no landed_on txn_id customer_id product_id amount txn_date status updated_at"
        " fee_micros channel memo"
    ).split()
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded transactions whose customer or product is missing from the latest snapshot."""

    def read_latest_keys(table_name: str, key_col: str) -> DataFrame:
        snapshots_df = read_table(spark, data_dir, table_name)
        return snapshots_df.filter(
            col(LANDING_DATE_COL) == snapshots_df.agg(F.max(LANDING_DATE_COL)).scalar()
        ).select(key_col)

    feed_df = read_feed(spark, data_dir).select(
        "txn_id", "customer_id", "product_id", POSITION_COL
    )
    dimensions = {
        "customer_missing": read_latest_keys("customer_feed", "customer_id"),
        "product_missing": read_latest_keys("product_feed", "product_id"),
    }
    return quality.find_orphans(
        validate(feed_df, ["txn_id"]).kept(), dimensions, like=feed_df
    )


ORPHAN_REFERENCES_SQL = f"""
SELECT * FROM (
    SELECT txn_id, customer_id, product_id,
           customer_id IS NOT NULL AND NOT EXISTS (
               FROM customer_feed c WHERE c.customer_id = t.customer_id
               AND c.landed_on = (SELECT max(landed_on) FROM customer_feed)) AS customer_missing,
           product_id IS NOT NULL AND NOT EXISTS (
               FROM product_feed p WHERE p.product_id = t.product_id
               AND p.landed_on = (SELECT max(landed_on) FROM product_feed)) AS product_missing
    FROM {LATEST_TRANSACTIONS} t)
WHERE customer_missing OR product_missing
"""


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and target transactions per customer, with pre- and post-merge totals."""
    columns = ["customer_id", "amount", "txn_date", "status"]
    feed_df = read_feed(spark, data_dir).select("txn_id", *columns, POSITION_COL)
    source_df = validate(feed_df, ["txn_id"]).kept()
    target_df = read_table(spark, data_dir, "bronze_txn")
    return quality.reconcile(
        source_df,
        target_df,
        ["txn_id"],
        by="customer_id",
        amount="amount",
        compared=columns,
    )


RECONCILE_SOURCE_TARGET_SQL = f"""
WITH paired AS (
    SELECT s.txn_id IS NOT NULL AS in_source, t.txn_id IS NOT NULL AS in_target,
           CASE WHEN in_source THEN s.customer_id ELSE t.customer_id END AS owner,
           s.customer_id IS NOT DISTINCT FROM t.customer_id
               AND s.amount IS NOT DISTINCT FROM t.amount
               AND s.txn_date IS NOT DISTINCT FROM t.txn_date
               AND s.status IS NOT DISTINCT FROM t.status AS is_equal,
           t.amount AS old_amount, CASE WHEN in_source THEN s.amount ELSE t.amount END AS new_amount
    FROM {LATEST_TRANSACTIONS} s FULL JOIN bronze_txn t ON s.txn_id = t.txn_id)
SELECT owner AS customer_id,
       count(*) FILTER (NOT in_target) AS source_only,
       count(*) FILTER (NOT in_source) AS target_only,
       count(*) FILTER (in_source AND in_target AND is_equal) AS same_rows,
       count(*) FILTER (in_source AND in_target AND NOT is_equal) AS different_rows,
       coalesce(sum(old_amount), 0) AS amount_before, coalesce(sum(new_amount), 0) AS amount_after
FROM paired GROUP BY owner
"""
