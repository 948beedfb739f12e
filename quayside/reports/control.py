"""Validation and reporting for the control table and its change history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    format_string,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from quayside.config import LOAD_TYPES
from quayside.functions.settings import is_active, is_set
from quayside.functions.times import timestamp_ntz_lit, ten_minute_bucket
from quayside.operators.control import normalise
from quayside.operators.dedupe import keep_last
from quayside.operators.ordered import (
    join_as_of,
    slice_hot_keys,
    with_rank,
    with_running_aggregates,
)
from quayside.operators.reach import find_shortest_paths

# Source types supported by every deployment. Deployments with extra readers pass their own list.
STANDARD_SOURCE_TYPES = ("csv", "json", "parquet", "jdbc", "api")

_CHANGE_ORDER = ("changed_at", "change_no")


def run_order(control: DataFrame) -> DataFrame:
    """Return the active rows as stored, ranked in batch run order. Equal IDs share a rank."""
    return with_rank(control.filter(is_active()), "config_id", "run_order")


def lookup_config_ids(control: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up each config_id in `ids` and mark its control row as found, missing or ambiguous."""
    detail_cols = ["source_type", "load_type", "target_table"]
    deduped = keep_last(
        control.select("config_id", *detail_cols),
        ["config_id"],
        detail_cols,
        copies="matches",
    )
    return (
        ids.select("config_id")
        .distinct()
        .join(deduped, "config_id", "left")
        .selectExpr(
            "config_id",
            "coalesce(matches, 0) AS matches",
            "CASE WHEN matches = 1 THEN 'found' WHEN matches > 1 THEN 'ambiguous'"
            " ELSE 'missing' END AS lookup",
            *detail_cols,
        )
    )


def preflight(
    control: DataFrame, source_types: Collection[str] = STANDARD_SOURCE_TYPES
) -> DataFrame:
    """Validate the active control rows and return one row per config_id and problem found."""
    source_type = col("source_type")
    load_type = col("load_type")
    is_known_source = source_type.isin(*source_types)
    is_incremental = load_type == "incremental"
    row_checks = {
        "unknown_source_type": ~is_known_source,
        "missing_path": is_known_source
        & ~source_type.isin("jdbc", "api")
        & ~is_set("source_path"),
        "unknown_load_type": ~load_type.isin(*LOAD_TYPES),
        "missing_key": is_incremental & ~is_set("primary_key"),
        "missing_mark": is_incremental & ~col("has_watermark"),
        "missing_target": ~is_set("target_table"),
        "missing_id": col("stored_id").isNull(),
    }
    checks = {problem: bool_or(condition) for problem, condition in row_checks.items()}
    checks["repeated_id"] = count("stored_id") > 1
    problems = array_compact(
        array(*(when(failed, problem) for problem, failed in checks.items()))
    )
    return (
        _get_active_settings(control)
        .groupBy("stored_id")
        .agg(problems.alias("problems"))
        .selectExpr("stored_id AS config_id", "explode(problems) AS problem")
    )


def find_target_collisions(control: DataFrame) -> DataFrame:
    """Find targets written by multiple active configs, flagging those a full load overwrites."""
    return (
        _get_active_settings(control)
        .groupBy("target_name")
        .agg(
            count("*").alias("writers"),
            sort_array(collect_set("stored_id")).alias("config_ids"),
            expr("bool_or(load_type = 'full') AS overwrites"),
        )
        .filter("writers > 1")
    )


def lineage(control: DataFrame, warehouse_path: str = "warehouse") -> DataFrame:
    """Match source paths to targets and return active config dependencies with their hop counts.

    `warehouse_path` is the warehouse root exactly as it appears in the configured source paths.
    """
    settings = _get_active_settings(control).filter("stored_id IS NOT NULL")
    target_path = format_string(
        "%s/%s.db/%s/%s",
        lit(warehouse_path),
        "target_catalog",
        "target_schema",
        "target_table",
    )
    writers = settings.select(
        target_path.alias("path"), col("stored_id").alias("upstream")
    )
    readers = settings.selectExpr("source_path AS path", "stored_id AS downstream")
    edges = writers.distinct().join(readers.distinct(), "path")
    return find_shortest_paths(edges).toDF("upstream_id", "downstream_id", "hops")


def find_watermark_regressions(history: DataFrame) -> DataFrame:
    """Find watermark decreases. Unsigned integers compare numerically, other values as strings."""
    changes = history.filter("config_id IS NOT NULL").select(
        "change_no",
        "config_id",
        "changed_at",
        "incremental_key_1",
        when(is_set("incremental_value_1"), col("incremental_value_1")).alias(
            "new_value"
        ),
    )
    previous_agg = {
        "old": (F.max, struct(*_CHANGE_ORDER, "incremental_key_1", "new_value"))
    }
    is_regression = r"""
        IF(old_value RLIKE r'^\d{1,18}\z' AND new_value RLIKE r'^\d{1,18}\z',
           try_cast(new_value AS BIGINT) < try_cast(old_value AS BIGINT), new_value < old_value)"""
    slices = slice_hot_keys(changes, ["config_id"], ten_minute_bucket("changed_at"))
    return (
        with_running_aggregates(
            changes, ["config_id"], _CHANGE_ORDER, slices, previous_agg
        )
        .filter("old.incremental_key_1 = incremental_key_1")
        .selectExpr(
            "* EXCEPT (old, new_value)", "old.new_value AS old_value", "new_value"
        )
        .filter(is_regression)
    )


def get_settings_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the settings in effect at `as_of` and the number of later changes per config_id."""
    setting_cols = [
        name for name in history.columns if name not in ("config_id", "changed_at")
    ]
    is_later = col("changed_at") > timestamp_ntz_lit(as_of)
    effective_version = max_by(
        struct(*setting_cols), when(~is_later, struct(*_CHANGE_ORDER))
    )
    return (
        history.filter("config_id IS NOT NULL")
        .groupBy("config_id")
        .agg(
            effective_version.alias("version"),
            count_if(is_later).alias("undone_changes"),
        )
        .filter("version.operation <> 'delete'")
        .select("config_id", "version.*", "undone_changes")
        .drop("operation")
    )


def get_run_settings(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Return each started run with its settings and watermark at start time, and a failure flag."""
    setting_cols = ("change_no", "primary_key", "load_type", "incremental_value_1")
    started_runs = (
        audit.filter("status IN ('started', 'failed')")
        .groupBy("run_id")
        .agg(
            expr("max(IF(status = 'started', config_id, NULL)) AS config_id"),
            expr("max(IF(status = 'started', start_time, NULL)) AS start_time"),
            expr("bool_or(status = 'failed') AS failed"),
        )
        .filter("start_time IS NOT NULL")
    )
    versions = history.filter("config_id IS NOT NULL")
    versions = versions.select("config_id", "changed_at", "operation", *setting_cols)
    return join_as_of(
        started_runs,
        versions,
        "config_id",
        at="start_time",
        version_order=_CHANGE_ORDER,
        name="version",
        like=audit,
    ).selectExpr(
        "run_id",
        "config_id",
        "start_time",
        *(
            f"IF(version.operation = 'delete', NULL, version.{name}) AS {name}"
            for name in setting_cols
        ),
        "failed",
    )


def _get_active_settings(control: DataFrame) -> DataFrame:
    """Return active rows with defaults applied. `stored_id` keeps the raw ID, even if null."""
    return normalise(
        control.filter(is_active()).withColumn("stored_id", col("config_id"))
    )
