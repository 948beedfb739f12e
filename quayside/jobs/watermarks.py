"""Incremental load jobs based on high watermarks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quayside.config import Mark
from quayside.functions.columns import POSITION_COL, get_data_schema, with_arrival_order
from quayside.functions.settings import is_set
from quayside.jobs.common.sql import (
    TRANSACTION_SELECT_LIST,
    deduplicate_sql,
    upsert_batch_sql,
)
from quayside.jobs.common.tables import (
    ARRIVAL_SEQ_COL,
    LANDING_DATE_COL,
    INITIAL_DATE_WATERMARK,
    INITIAL_TIMESTAMP_WATERMARK,
    TRANSACTION_COLUMNS,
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
    with_stored_watermark,
)
from quayside.operators.marks import filter_after_watermarks
from quayside.operators.validation import validate
from quayside.plans.backlog import merge_backlog
from quayside.plans.run import run
from quayside.reports import control, deliveries

LOOKBACK_DAYS = 14


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each incremental config's txn_date watermark to the validated feed's maximum date."""
    control_table = create_warehouse(spark).control
    control_table.create(read_table(spark, data_dir, "ingest_config"))
    validation = validate(
        read_feed(spark, data_dir), ["txn_id"], marks=[Mark("txn_date")]
    )
    watermarks = validation.measure().marks
    tracks_txn_date = is_set("incremental_value_1") & expr(
        "lower(load_type) <=> 'incremental' AND incremental_key_1 <=> 'txn_date'"
    )
    control_table.store_marks(tracks_txn_date, watermarks)
    return control_table.read().select(
        "config_id",
        "target_table",
        "incremental_value_1",
        "incremental_value_2",
        (tracks_txn_date & lit(bool(watermarks))).alias("advanced"),
        "updated_at",
    )


def watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after the watermark of the first control row that tracks txn_date."""
    watermark_row = (
        read_table(spark, data_dir, "ingest_config")
        .filter("incremental_key_1 = 'txn_date'")
        .orderBy("config_id")
        .select("incremental_key_1", "incremental_value_1")
        .first()
    )
    return filter_after_watermarks(
        read_table(spark, data_dir, "txn_feed"),
        [Mark(*watermark_row)] if watermark_row else [],
    )


WATERMARK_FILTER_SQL = r"""
WITH mark AS (
    SELECT CASE WHEN regexp_full_match(incremental_value_1, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(incremental_value_1 AS DATE) END
    FROM ingest_config WHERE incremental_key_1 = 'txn_date' ORDER BY config_id LIMIT 1)
SELECT * FROM txn_feed WHERE (FROM mark) IS NULL OR txn_date > (FROM mark)
"""


def watermark_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows after either the txn_date or updated_at watermark, then advance both together."""
    watermarks = (
        Mark("txn_date", str(INITIAL_DATE_WATERMARK)),
        Mark("updated_at", INITIAL_TIMESTAMP_WATERMARK, slot=2),
    )
    config = replace(MERGE_TRANSACTIONS_CONFIG, marks=watermarks, filter_by_mark=True)
    feed_df = transactions_of(read_feed(spark, data_dir))
    warehouse = create_warehouse(spark)
    warehouse.control.add(config)
    run(warehouse, feed_df, config).raise_unless_empty()

    table = warehouse.table(config.target)
    control_row = warehouse.control.read().first()
    return read_target(table, get_data_schema(feed_df)).withColumns(
        {
            "next_value_1": lit(control_row.incremental_value_1),
            "next_value_2": lit(control_row.incremental_value_2).cast("timestamp_ntz"),
        }
    )


WATERMARK_TWO_KEYS_SQL = f"""
WITH selected AS (FROM txn_feed WHERE txn_date > '{INITIAL_DATE_WATERMARK}' OR updated_at > '{INITIAL_TIMESTAMP_WATERMARK}')
SELECT {TRANSACTION_SELECT_LIST},
       greatest(DATE '{INITIAL_DATE_WATERMARK}', max(txn_date) OVER ())::VARCHAR AS next_value_1,
       greatest(TIMESTAMP '{INITIAL_TIMESTAMP_WATERMARK}', max(updated_at) OVER ()) AS next_value_2
FROM {deduplicate_sql("selected", "txn_id")}
"""


def watermark_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all batches, filtering each by the watermark set by the previous batch."""
    config = replace(
        MERGE_TRANSACTIONS_CONFIG,
        marks=(Mark("txn_date", str(INITIAL_DATE_WATERMARK)),),
    )
    warehouse, _ = create_seeded_warehouse(
        read_initial_transactions(spark, data_dir), config
    )
    feed_df = with_arrival_order(
        read_table(spark, data_dir, "txn_feed"), ARRIVAL_SEQ_COL
    )
    return merge_backlog(
        warehouse,
        feed_df.select(LANDING_DATE_COL, *TRANSACTION_COLUMNS, POSITION_COL),
        config,
        LANDING_DATE_COL,
    )


def watermark_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction lag behind the watermark to size a lookback that avoids data loss."""
    feed_df = read_table(spark, data_dir, "txn_feed")
    return deliveries.compute_lateness(
        feed_df, LANDING_DATE_COL, "txn_id", "txn_date", INITIAL_DATE_WATERMARK
    )


WATERMARK_LATENESS_SQL = f"""
WITH dated AS (FROM txn_feed WHERE txn_id IS NOT NULL AND txn_date IS NOT NULL),
marks AS (
    SELECT landed_on, greatest(DATE '{INITIAL_DATE_WATERMARK}',
        (SELECT max(txn_date) FROM dated WHERE dated.landed_on < d.landed_on)) AS mark
    FROM (SELECT DISTINCT landed_on FROM dated) d)
SELECT (mark - txn_date)::INT AS days_behind, count(*) AS late_rows,
       count(DISTINCT txn_id) AS late_keys,
       sum(count(*)) OVER (ORDER BY days_behind) / sum(count(*)) OVER () AS covered_share
FROM dated JOIN marks USING (landed_on) WHERE txn_date <= mark GROUP BY days_behind
"""


def watermark_look_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows after the watermark, with a two-week lookback for late-arriving updates."""
    config = replace(
        MERGE_TRANSACTIONS_CONFIG,
        marks=(Mark("txn_date", str(INITIAL_DATE_WATERMARK)),),
        filter_by_mark=True,
        look_back=f"{LOOKBACK_DAYS} days",
    )
    warehouse, table = create_seeded_warehouse(
        read_initial_transactions(spark, data_dir), config
    )
    run(
        warehouse, transactions_of(read_feed(spark, data_dir)), config
    ).raise_unless_empty()
    return with_stored_watermark(table.read(), warehouse)


_LOOKBACK_TRANSACTIONS = f"(FROM txn_feed WHERE txn_date > DATE '{INITIAL_DATE_WATERMARK}' - {LOOKBACK_DAYS})"
WATERMARK_LOOK_BACK_SQL = f"""
WITH batch AS {deduplicate_sql(_LOOKBACK_TRANSACTIONS, "txn_id")}
SELECT *, greatest(DATE '{INITIAL_DATE_WATERMARK}', (SELECT max(txn_date) FROM batch))::VARCHAR AS stored_mark
FROM {upsert_batch_sql("batch")}
"""


def watermark_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored watermarks that moved backwards, a sign that stale data overwrote newer data."""
    return control.find_watermark_regressions(
        read_table(spark, data_dir, "config_history")
    )


WATERMARK_REGRESSIONS_SQL = """
SELECT change_no, config_id, changed_at, incremental_key_1, old_value, new_value
FROM (
    SELECT *, incremental_value_1 AS new_value, lag(incremental_value_1) OVER w AS old_value,
           lag(incremental_key_1) OVER w AS old_key
    FROM config_history WHERE config_id IS NOT NULL
    WINDOW w AS (PARTITION BY config_id ORDER BY changed_at, change_no))
WHERE old_key = incremental_key_1
  AND lower(old_value) NOT IN ('', 'null') AND lower(new_value) NOT IN ('', 'null')
  AND CASE WHEN regexp_full_match(old_value, '[0-9]{1,18}')
                AND regexp_full_match(new_value, '[0-9]{1,18}')
           THEN TRY_CAST(new_value AS BIGINT) < TRY_CAST(old_value AS BIGINT)
           ELSE new_value < old_value END
"""
