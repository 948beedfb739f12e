"""Audit log reports for nightly batches across multiple sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.jobs.common.sql import (
    ACTIVE_IDS,
    AUDIT_RECORDS,
    AUDIT_RUNS,
    deduplicate_sql,
    seconds_between_sql,
)
from quayside.jobs.common.tables import read_table
from quayside.jobs.common.warehouses import create_warehouse
from quayside.reports import audit


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, with its outcome, duration and row counts."""
    return audit.runs(read_table(spark, data_dir, "ingest_audit"))


AUDIT_RUNS_SQL = f"""
WITH folded AS (
    SELECT run_id, min(batch_id) AS batch_id, bool_or(status = 'started') AS has_start,
           max(end_time) AS end_time
    FROM ingest_audit GROUP BY run_id),
counts AS (
    SELECT run_id, source_count, records_inserted, rejected_records
    FROM {AUDIT_RECORDS} WHERE status = 'success')
SELECT run_id, batch_id, config_id, outcome, has_start, start_time, end_time,
       {seconds_between_sql("start_time", "end_time")} AS execution_seconds,
       source_count, records_inserted, rejected_records,
       source_count - records_inserted - rejected_records AS duplicates
FROM {AUDIT_RUNS} JOIN folded USING (run_id) LEFT JOIN counts USING (run_id)
"""


def audit_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append audit records by status, compact closed days and report daily file counts."""
    audit_df = read_table(spark, data_dir, "ingest_audit")
    audit_log = create_warehouse(spark).audit
    for condition in ("= 'started'", "= 'success'", "NOT IN ('started', 'success')"):
        audit_log.records.append(audit_df.filter(f"status {condition}"))
    before_df = audit.summarise_daily_storage(audit_log.read()).selectExpr(
        "batch_date", "files AS files_before"
    )
    audit_log.fold()
    after_df = audit.summarise_daily_storage(audit_log.read())
    is_closed = col("batch_date") < audit_log.read().agg(F.max("batch_date")).scalar()
    return after_df.join(before_df, "batch_date").select(
        "batch_date",
        is_closed.alias("closed"),
        "records",
        "runs",
        "rows_written",
        "files_before",
        col("files").alias("files_after"),
    )


def audit_unfinished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started but never finished."""
    return audit.find_unfinished_runs(read_table(spark, data_dir, "ingest_audit"))


AUDIT_UNFINISHED_SQL = f"""
SELECT run_id, batch_id, config_id, target_table, start_time,
       {seconds_between_sql("start_time", "(SELECT max(start_time) FROM ingest_audit)")} AS open_seconds
FROM {AUDIT_RECORDS} WHERE status = 'started'
AND run_id NOT IN (SELECT run_id FROM ingest_audit WHERE status IN ('success', 'failed'))
"""


def audit_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed runs with their error message and the source's recovery time."""
    return audit.find_failed_runs(read_table(spark, data_dir, "ingest_audit"))


AUDIT_FAILED_SQL = f"""
SELECT run_id, batch_id, config_id, target_table, start_time, end_time,
       left(error_message, 500) AS error_message,
       (SELECT min(s.start_time) FROM ingest_audit s WHERE s.status = 'success'
        AND s.config_id = f.config_id AND s.start_time > f.start_time) AS recovered_at
FROM {AUDIT_RECORDS} f WHERE status = 'failed'
"""


def audit_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit records for the most recent batch."""
    return audit.get_batch_records(read_table(spark, data_dir, "ingest_audit"))


AUDIT_LATEST_BATCH_SQL = """
SELECT DISTINCT * FROM ingest_audit
WHERE batch_id = (SELECT batch_id FROM ingest_audit ORDER BY start_time DESC, batch_id DESC LIMIT 1)
"""


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run outcomes and failed sources for each batch."""
    return audit.summarise_batches(read_table(spark, data_dir, "ingest_audit"))


BATCH_SUMMARY_SQL = """
SELECT batch_id, count(DISTINCT run_id) AS total,
       count(DISTINCT run_id) FILTER (status = 'failed') AS failed,
       count(DISTINCT run_id) FILTER (status IN ('success', 'failed')) - failed AS succeeded,
       total - failed - succeeded AS unfinished,
       coalesce(list_sort(list(DISTINCT config_id) FILTER (status = 'failed')), [])
           AS failed_config_ids,
       min(start_time) AS started_at, max(end_time) AS ended_at,
       CASE WHEN failed > 0 THEN 'failed' WHEN unfinished > 0 THEN 'unfinished'
            ELSE 'success' END AS batch_status
FROM ingest_audit GROUP BY batch_id
"""


def retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active sources to retry, with the reason for each."""
    audit_df = read_table(spark, data_dir, "ingest_audit")
    return audit.find_sources_to_retry(
        audit_df, read_table(spark, data_dir, "fleet_config")
    )


RETRY_LIST_SQL = f"""
SELECT config_id, coalesce(outcome, 'never_run') AS reason, run_id, start_time
FROM {ACTIVE_IDS}
LEFT JOIN {deduplicate_sql(AUDIT_RUNS, "config_id", "start_time DESC, run_id DESC")} USING (config_id)
WHERE outcome IS DISTINCT FROM 'success'
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that wrote to the same target concurrently."""
    return audit.find_overlapping_runs(read_table(spark, data_dir, "ingest_audit"))


OVERLAPPING_RUNS_SQL = f"""
WITH spans AS (FROM {AUDIT_RECORDS} WHERE status = 'success' AND end_time > start_time)
SELECT a.run_id AS first_run_id, b.run_id AS second_run_id, a.target_table,
       {seconds_between_sql("b.start_time", "least(a.end_time, b.end_time)")} AS overlap_seconds
FROM spans a JOIN spans b ON a.target_table = b.target_table
WHERE a.start_time < b.end_time AND b.start_time < a.end_time
  AND (a.start_time, a.run_id) < (b.start_time, b.run_id)
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each active source's last successful load, flagging it as stale after 24 hours."""
    audit_df = read_table(spark, data_dir, "ingest_audit")
    return audit.compute_source_freshness(
        audit_df, read_table(spark, data_dir, "fleet_config")
    )


SOURCE_FRESHNESS_SQL = f"""
WITH successes AS (
    SELECT *, (SELECT max(end_time) FROM ingest_audit) AS log_end
    FROM ingest_audit WHERE status = 'success' AND end_time IS NOT NULL)
SELECT config_id, end_time AS last_success_at, records_inserted,
       {seconds_between_sql("end_time", "log_end")} / 3600 AS age_hours, coalesce(age_hours > 24, true) AS stale
FROM {ACTIVE_IDS}
LEFT JOIN {deduplicate_sql("successes", "config_id", "end_time DESC, run_id DESC")} USING (config_id)
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's streaks of consecutive failures and their recovery times."""
    return audit.find_failure_streaks(read_table(spark, data_dir, "ingest_audit"))


FAILURE_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER w AS successes,
           lead(start_time) OVER w AS next_start
    FROM {AUDIT_RUNS} WHERE outcome <> 'unfinished'
    WINDOW w AS (PARTITION BY config_id ORDER BY start_time, run_id))
SELECT first(run_id ORDER BY start_time, run_id) AS first_run_id, config_id, count(*) AS failures,
       min(start_time) AS first_failed_at, max(start_time) AS last_failed_at,
       last(next_start ORDER BY start_time, run_id) AS recovered_at
FROM numbered WHERE outcome = 'failed' GROUP BY config_id, successes
"""


def daily_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts, failures and run time by day and source system, with subtotals."""
    return audit.compute_daily_totals(read_table(spark, data_dir, "ingest_audit"))


DAILY_LOAD_TOTALS_SQL = f"""
SELECT CASE grouping(batch_date, source_system) WHEN 0 THEN 'system' WHEN 1 THEN 'day'
            ELSE 'all' END AS level,
       batch_date, source_system,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'failed') AS failures,
       coalesce(sum(source_count), 0)::BIGINT AS rows_read,
       coalesce(sum(records_inserted), 0)::BIGINT AS rows_written,
       coalesce(sum(rejected_records), 0)::BIGINT AS rows_rejected,
       coalesce(sum(execution_seconds), 0) AS run_seconds,
       rows_rejected / nullif(rows_read, 0) AS reject_rate
FROM {AUDIT_RECORDS} WHERE status IN ('success', 'failed')
GROUP BY ROLLUP (batch_date, source_system)
"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by normalised error message, so that each cause appears once."""
    return audit.group_errors_by_signature(read_table(spark, data_dir, "ingest_audit"))


_QUOTED_TEXT_PATTERN = "'''[^'']*'''"
ERROR_SIGNATURES_SQL = f"""
SELECT regexp_replace(
           regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1),
                          {_QUOTED_TEXT_PATTERN}, '?', 'g'),
           '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT config_id) AS sources,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM {AUDIT_RECORDS} WHERE status = 'failed' GROUP BY signature
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads whose row count is far above or below the source's rolling median."""
    return audit.find_volume_anomalies(read_table(spark, data_dir, "ingest_audit"))


VOLUME_ANOMALIES_SQL = f"""
WITH judged AS (
    SELECT run_id, config_id, start_time, source_count,
           quantile_disc(source_count, 0.5) OVER week AS usual_count
    FROM {AUDIT_RECORDS} WHERE status = 'success' AND source_count IS NOT NULL
    WINDOW week AS (PARTITION BY config_id ORDER BY start_time, run_id
                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7)
SELECT *, CASE WHEN 3 * source_count < usual_count THEN 'low'
               WHEN source_count > 3 * usual_count THEN 'high' END AS direction
FROM judged WHERE direction IS NOT NULL
"""


def costliest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sources by total run time for each load type."""
    return audit.find_costliest_loads(read_table(spark, data_dir, "ingest_audit"))


COSTLIEST_LOADS_SQL = f"""
SELECT load_type,
       (row_number() OVER (PARTITION BY load_type
                           ORDER BY sum(execution_seconds) DESC, config_id))::INT AS place,
       config_id, count(*) AS runs, sum(execution_seconds) AS total_seconds,
       sum(source_count) / sum(execution_seconds) AS rows_per_second
FROM {AUDIT_RECORDS}
WHERE status = 'success' AND source_count IS NOT NULL
  AND execution_seconds > 0 AND isfinite(execution_seconds)
GROUP BY load_type, config_id QUALIFY place <= 20
"""
