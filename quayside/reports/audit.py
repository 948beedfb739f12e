"""Operational reports on the audit log.

Records may be duplicated, and a run may lack its start or terminal record, or have both a success
and a failure record. Records with the same run_id and status are duplicates and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    get,
    input_file_name,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    substring_index,
    try_divide,
)

from quayside.functions.settings import is_active
from quayside.functions.times import seconds_between, ten_minute_bucket
from quayside.operators.dedupe import keep_last
from quayside.operators.intervals import find_overlapping_pairs
from quayside.operators.ordered import (
    slice_hot_keys,
    with_running_aggregates,
    with_trailing_values,
)
from quayside.storage.audit import MAX_ERROR_LENGTH

IS_CLOSING = "status IN ('success', 'failed')"
HAS_FINITE_DURATION = "abs(execution_seconds) < DOUBLE('Infinity')"
RUN_ORDER = ("start_time", "run_id")

_OUTCOME_SQL = """
    CASE WHEN bool_or(status = 'failed') THEN 'failed'
         WHEN bool_or(status = 'success') THEN 'success' ELSE 'unfinished' END"""


def records(audit_df: DataFrame, condition: str, *columns: str | Column) -> DataFrame:
    """Select run_id, status and the given columns from matching records, without duplicates."""
    return audit_df.filter(condition).select("run_id", "status", *columns).distinct()


def runs(audit_df: DataFrame) -> DataFrame:
    """Return one row per run with its outcome, duration and counts. Failure overrides success."""
    count_cols = ("source_count", "records_inserted", "rejected_records")
    start = F.min("start_time")
    end = F.max("end_time")
    return (
        audit_df.groupBy("run_id")
        .agg(
            F.min("batch_id").alias("batch_id"),
            F.min("config_id").alias("config_id"),
            F.expr(_OUTCOME_SQL).alias("outcome"),
            F.expr("bool_or(status = 'started') AS has_start"),
            start.alias("start_time"),
            end.alias("end_time"),
            seconds_between(start, end).alias("execution_seconds"),
            *(
                F.expr(f"max(IF(status = 'success', {name}, NULL)) AS {name}")
                for name in count_cols
            ),
        )
        .withColumn("duplicates", F.expr(" - ".join(count_cols)))
    )


def summarise_run_findings(audit_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return each finished run's validation status, rejected and duplicate counts, and new columns."""
    validation_cols = ("validation_status", "source_count", "rejected_records")
    finished_df = records(
        audit_df,
        IS_CLOSING,
        "batch_id",
        "config_id",
        *validation_cols,
        "records_inserted",
    )
    distinct_findings_df = findings_df.select(
        "run_id", "duplicate_records", "drift_columns"
    ).distinct()
    return finished_df.join(distinct_findings_df, "run_id", "left").select(
        "batch_id",
        "config_id",
        "run_id",
        *validation_cols,
        "duplicate_records",
        "records_inserted",
        "drift_columns",
    )


def summarise_daily_storage(audit_df: DataFrame) -> DataFrame:
    """Count the records, runs, rows written and log files per day of a file-backed audit log."""
    return (
        audit_df.withColumn("file", input_file_name())
        .groupBy("batch_date")
        .agg(
            count("*").alias("records"),
            count_distinct("run_id").alias("runs"),
            coalesce(F.sum("records_inserted"), lit(0)).alias("rows_written"),
            count_distinct("file").alias("files"),
        )
    )


def find_unfinished_runs(audit_df: DataFrame) -> DataFrame:
    """Find hung or crashed runs, with their age relative to the log's latest start time."""
    started_sql = "IF(status = 'started', struct(batch_id, config_id, target_table, start_time), NULL)"
    latest_start = audit_df.agg(F.max("start_time")).scalar()
    return (
        audit_df.groupBy("run_id")
        .agg(
            F.expr(f"max({started_sql}) AS started"),
            F.expr(f"bool_or({IS_CLOSING}) AS closed"),
        )
        .filter("started IS NOT NULL AND NOT closed")
        .select("run_id", "started.*")
        .withColumn("open_seconds", seconds_between(col("start_time"), latest_start))
    )


def find_failed_runs(audit_df: DataFrame) -> DataFrame:
    """Return each failed run with its error message and the start of its source's next success."""
    message = substring("error_message", 1, MAX_ERROR_LENGTH).alias("error_message")
    columns = (
        "batch_id",
        "config_id",
        "target_table",
        "start_time",
        "end_time",
        message,
    )
    failures_df = records(audit_df, "status = 'failed'", *columns).drop("status")
    successes_df = (
        audit_df.filter("status = 'success'")
        .select("config_id", "start_time")
        .distinct()
    )
    # Successes get a null run_id, so they sort before failures with the same start time.
    timeline_df = failures_df.unionByName(successes_df, allowMissingColumns=True)
    success_start = F.expr("IF(run_id IS NULL, start_time, NULL)")
    return _with_next_run_value(
        timeline_df, audit_df, "recovered_at", success_start
    ).filter("run_id IS NOT NULL")


def find_failure_streaks(audit_df: DataFrame) -> DataFrame:
    """Find outages: consecutive failed runs of a source with no success between them."""
    finished_df = runs(audit_df).filter("outcome <> 'unfinished'")
    successful_run = F.expr("IF(outcome = 'success', struct(start_time, run_id), NULL)")
    return (
        _with_next_run_value(
            finished_df.select("config_id", *RUN_ORDER, "outcome"),
            audit_df,
            "ended_by",
            successful_run,
        )
        .filter("outcome = 'failed'")
        .groupBy("config_id", "ended_by")
        .agg(
            F.min(struct(*RUN_ORDER)).alias("first"),
            count("*").alias("failures"),
            F.max("start_time").alias("last_failed_at"),
        )
        .selectExpr(
            "first.run_id AS first_run_id",
            "config_id",
            "failures",
            "first.start_time AS first_failed_at",
            "last_failed_at",
            "ended_by.start_time AS recovered_at",
        )
    )


def get_batch_records(audit_df: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Return all records of a batch, defaulting to the batch of the most recently started run."""
    latest_batch_df = audit_df.agg(F.max(struct("start_time", "batch_id"))["batch_id"])
    return audit_df.filter(
        col("batch_id") == (batch_id or latest_batch_df.scalar())
    ).distinct()


def summarise_batches(audit_df: DataFrame) -> DataFrame:
    """Return each batch's run counts by outcome, failed sources, and start and end times."""
    # Count each run once per batch, but list every config_id found on a failure record.
    batch_runs_df = audit_df.groupBy("batch_id", "run_id").agg(
        F.expr(_OUTCOME_SQL).alias("outcome"),
        F.expr("max(IF(status = 'failed', config_id, NULL)) AS failed_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
    status_sql = """
        CASE WHEN failed > 0 THEN 'failed' WHEN unfinished > 0 THEN 'unfinished'
             ELSE 'success' END"""
    return (
        batch_runs_df.groupBy("batch_id")
        .agg(
            count("*").alias("total"),
            F.expr("count_if(outcome = 'success') AS succeeded"),
            F.expr("count_if(outcome = 'failed') AS failed"),
            F.expr("count_if(outcome = 'unfinished') AS unfinished"),
            sort_array(collect_set("failed_id")).alias("failed_config_ids"),
            F.min("start_time").alias("started_at"),
            F.max("end_time").alias("ended_at"),
        )
        .withColumn("batch_status", F.expr(status_sql))
    )


def find_sources_to_retry(audit_df: DataFrame, control_df: DataFrame) -> DataFrame:
    """Find active sources whose latest run failed or never finished, or that have never run."""
    runs_df = runs(audit_df).select("config_id", "outcome", *RUN_ORDER)
    latest_df = keep_last(runs_df, ["config_id"], RUN_ORDER)
    reason_sql = "coalesce(outcome, 'never_run') AS reason"
    return (
        _get_active_ids(control_df)
        .join(latest_df, "config_id", "left")
        .selectExpr("config_id", reason_sql, "run_id", "start_time")
        .filter("reason <> 'success'")
    )


def compute_source_freshness(
    audit_df: DataFrame, control_df: DataFrame, stale_hours: float = 24
) -> DataFrame:
    """Compute the age of each active source's last success, as of the log's latest end time."""
    successes_df = audit_df.filter(
        "status = 'success' AND end_time IS NOT NULL"
    ).selectExpr(
        "config_id", "end_time AS last_success_at", "records_inserted", "run_id"
    )
    latest_df = keep_last(
        successes_df, ["config_id"], ["last_success_at", "run_id"]
    ).drop("run_id")
    latest_end = audit_df.agg(F.max("end_time")).scalar()
    return (
        _get_active_ids(control_df)
        .join(latest_df, "config_id", "left")
        .withColumn(
            "age_hours", seconds_between(col("last_success_at"), latest_end) / 3600
        )
        .withColumn("stale", coalesce(col("age_hours") > stale_hours, lit(True)))
    )


def find_overlapping_runs(audit_df: DataFrame) -> DataFrame:
    """Find pairs of successful runs that loaded the same target concurrently."""
    intervals_df = records(
        audit_df, "status = 'success'", "target_table", "start_time", "end_time"
    )
    return find_overlapping_pairs(
        intervals_df, "target_table", "run_id", "start_time", "end_time"
    ).selectExpr(
        "first AS first_run_id",
        "second AS second_run_id",
        "target_table",
        "overlap_seconds",
    )


def compute_daily_totals(audit_df: DataFrame) -> DataFrame:
    """Sum runs, rows and run time per day and source system, per day, and overall."""
    metric_exprs = {
        "successes": "IF(status = 'success', 1, 0)",
        "failures": "IF(status = 'failed', 1, 0)",
        "rows_read": "source_count",
        "rows_written": "records_inserted",
        "rows_rejected": "rejected_records",
        "run_seconds": "execution_seconds",
    }
    metric_cols = (F.expr(expr).alias(name) for name, expr in metric_exprs.items())
    finished_df = records(
        audit_df, IS_CLOSING, "batch_date", "source_system", *metric_cols
    )

    def sum_metrics(df: DataFrame, level: str, *group_cols: str) -> DataFrame:
        sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_exprs)
        return df.groupBy(*group_cols).agg(*sums).select(lit(level).alias("level"), "*")

    # Unlike a rollup, this returns the grand total row even when the log is empty.
    system_totals_df = sum_metrics(finished_df, "system", "batch_date", "source_system")
    return (
        system_totals_df.unionByName(
            sum_metrics(system_totals_df, "day", "batch_date"), allowMissingColumns=True
        )
        .unionByName(sum_metrics(system_totals_df, "all"), allowMissingColumns=True)
        .withColumn("reject_rate", try_divide("rows_rejected", "rows_read"))
    )


def group_errors_by_signature(audit_df: DataFrame) -> DataFrame:
    """Group failures by the first line of their message, masking quoted names and numbers."""
    first_line = substring_index(coalesce("error_message", lit("")), "\n", 1)
    signature = regexp_replace(
        regexp_replace(first_line, "'[^']*'", "?"), "[0-9]+", "#"
    )
    return (
        records(
            audit_df,
            "status = 'failed'",
            "config_id",
            "start_time",
            signature.alias("signature"),
        )
        .groupBy("signature")
        .agg(
            count("*").alias("failures"),
            count_distinct("config_id").alias("sources"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def find_volume_anomalies(
    audit_df: DataFrame, history: int = 7, factor: int = 3
) -> DataFrame:
    """Find loads whose row count is more than `factor` times above or below the rolling median.

    The median covers the source's previous `history` successful loads.
    """
    if history < 1 or not history & 1:
        raise ValueError(
            "history must be odd, so that the median is a count that occurred"
        )
    success_with_count = "status = 'success' AND source_count IS NOT NULL"
    loads_df = records(
        audit_df, success_with_count, "config_id", "start_time", "source_count"
    ).drop("status")
    skew_bucket = _source_slices(audit_df)
    with_history_df = with_trailing_values(
        loads_df,
        ["config_id"],
        RUN_ORDER,
        skew_bucket,
        value="source_count",
        count=history,
        name="before",
    )
    # Use decimal arithmetic because multiplying a count could overflow 64 bits.
    direction_sql = f"""
        CASE WHEN source_count * {factor}BD < usual_count THEN 'low'
             WHEN source_count > usual_count * {factor}BD THEN 'high' END"""
    return (
        with_history_df.filter(get("before", history - 1).isNotNull())
        .select(
            *loads_df.columns,
            get(sort_array("before"), history // 2).alias("usual_count"),
        )
        .withColumn("direction", F.expr(direction_sql))
        .filter("direction IS NOT NULL")
    )


def find_costliest_loads(audit_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` sources by total run time for each load type, with their throughput."""
    has_valid_metrics = (
        f"source_count IS NOT NULL AND execution_seconds > 0 AND {HAS_FINITE_DURATION}"
    )
    columns = ("load_type", "config_id", "source_count", "execution_seconds")
    rank_window = Window.partitionBy("load_type").orderBy(
        desc("total_seconds"), "config_id"
    )
    return (
        records(audit_df, f"status = 'success' AND {has_valid_metrics}", *columns)
        .groupBy("load_type", "config_id")
        .agg(
            count("*").alias("runs"),
            F.sum("execution_seconds").alias("total_seconds"),
            F.expr(
                "sum(DOUBLE(source_count)) / sum(execution_seconds) AS rows_per_second"
            ),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "load_type",
            "place",
            "config_id",
            "runs",
            "total_seconds",
            "rows_per_second",
        )
    )


def _get_active_ids(control_df: DataFrame) -> DataFrame:
    return control_df.filter(is_active()).select("config_id").dropna().distinct()


def _source_slices(audit_df: DataFrame) -> Column | None:
    return slice_hot_keys(audit_df, ["config_id"], ten_minute_bucket("start_time"))


def _with_next_run_value(
    timeline_df: DataFrame, audit_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add `output_col` with the minimum `value` over later runs of the same source."""
    skew_bucket = _source_slices(audit_df)
    aggregates = {output_col: (F.min, value)}
    return with_running_aggregates(
        timeline_df, ["config_id"], RUN_ORDER, skew_bucket, aggregates, backwards=True
    )
