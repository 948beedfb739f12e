"""Reports on manually edited control rows across sites, and on their change history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.config import Target
from quayside.jobs.common.sql import AUDIT_RECORDS, with_default_sql
from quayside.jobs.common.tables import read_table
from quayside.jobs.common.warehouses import create_warehouse
from quayside.operators.control import normalise
from quayside.reports import control

RESTORE_POINT = datetime(2024, 4, 1)

_CATALOG_EXPR = with_default_sql("target_catalog", "'local'")
_SCHEMA_EXPR = with_default_sql("target_schema", "'bronze'")
_TABLE_EXPR = with_default_sql("target_table", "''")
_LOAD_TYPE_EXPR = "lower(" + with_default_sql("load_type", "'full'") + ")"


def active_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active control rows with their run order within a batch."""
    return control.run_order(read_table(spark, data_dir, "fleet_config")).select(
        "run_order",
        "config_id",
        "source_type",
        "source_path",
        "primary_key",
        "load_type",
        "target_table",
    )


ACTIVE_CONFIGS_SQL = """
SELECT rank() OVER (ORDER BY config_id NULLS FIRST) AS run_order,
       config_id, source_type, source_path, primary_key, load_type, target_table
FROM fleet_config WHERE is_active = 'Y'
"""


def config_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every control row, normalised and with the loader's defaults applied."""
    return normalise(read_table(spark, data_dir, "fleet_config")).drop(
        "created_at", "updated_at"
    )


def _defaults_sql(default: str, columns: str) -> str:
    return ", ".join(
        f"{with_default_sql(name, default)} AS {name}" for name in columns.split()
    )


CONFIG_NORMALISED_SQL = f"""
WITH filled AS (
    SELECT * EXCLUDE (created_at, updated_at) REPLACE (
        coalesce(config_id, 0) AS config_id,
        coalesce(nullif(num_partitions, 0), 1) AS num_partitions,
        {_defaults_sql("''", "source_system source_type domain datasource target_table")},
        {_defaults_sql("','", "delimiter")},
        {_defaults_sql("'true'", "header_flag infer_schema")},
        {_defaults_sql("'full'", "load_type")},
        {_defaults_sql("'batch'", "ingestion_type")},
        {_defaults_sql("'local'", "target_catalog")},
        {_defaults_sql("'bronze'", "target_schema")},
        {_defaults_sql("'Y'", "is_active")},
        {_defaults_sql("NULL", "source_schema source_table source_path sheet_name primary_key")},
        {_defaults_sql("NULL", "partition_column incremental_key_1 incremental_value_1")},
        {_defaults_sql("NULL", "incremental_key_2 incremental_value_2")})
    FROM fleet_config)
SELECT * REPLACE (lower(source_type) AS source_type, lower(load_type) AS load_type,
                  lower(ingestion_type) AS ingestion_type),
       target_catalog || '.' || target_schema || '.' || target_table AS target_name,
       coalesce(incremental_key_1 <> '' AND incremental_value_1 <> '', false) AS has_watermark
FROM filled
"""


def config_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each config_id in the audit log matches zero, one or multiple control rows."""
    configs_df = read_table(spark, data_dir, "fleet_config")
    return control.lookup_config_ids(
        configs_df, read_table(spark, data_dir, "ingest_audit")
    )


CONFIG_BY_ID_SQL = """
SELECT a.config_id, count(c.config_id) OVER (PARTITION BY a.config_id) AS matches,
       CASE matches WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS lookup,
       source_type, load_type, target_table
FROM (SELECT DISTINCT config_id FROM ingest_audit) a
LEFT JOIN fleet_config c ON c.config_id = a.config_id
QUALIFY row_number() OVER (PARTITION BY a.config_id ORDER BY
    source_type DESC NULLS LAST, load_type DESC NULLS LAST, target_table DESC NULLS LAST) = 1
"""


def config_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configuration errors in the active control rows before any source data is read."""
    return control.preflight(read_table(spark, data_dir, "fleet_config"))


def _is_unset_sql(column: str) -> str:
    return f"lower(coalesce({column}, '')) IN ('', 'null')"


CONFIG_PREFLIGHT_SQL = f"""
WITH active AS (
    SELECT *, lower(coalesce(source_type, '')) AS reads, {_LOAD_TYPE_EXPR} AS loads,
           count(config_id) OVER (PARTITION BY config_id) AS namesakes
    FROM fleet_config WHERE is_active = 'Y')
SELECT DISTINCT * FROM (
    SELECT config_id, unnest([
        CASE WHEN reads NOT IN ('csv', 'json', 'parquet', 'jdbc', 'api')
             THEN 'unknown_source_type' END,
        CASE WHEN reads IN ('csv', 'json', 'parquet') AND {_is_unset_sql("source_path")}
             THEN 'missing_path' END,
        CASE WHEN loads NOT IN ('full', 'append', 'incremental') THEN 'unknown_load_type' END,
        CASE WHEN loads = 'incremental' AND {_is_unset_sql("primary_key")} THEN 'missing_key' END,
        CASE WHEN loads = 'incremental' AND ({_is_unset_sql("incremental_key_1")}
                  OR {_is_unset_sql("incremental_value_1")}) THEN 'missing_mark' END,
        CASE WHEN {_is_unset_sql("target_table")} THEN 'missing_target' END,
        CASE WHEN config_id IS NULL THEN 'missing_id' END,
        CASE WHEN namesakes > 1 THEN 'repeated_id' END]) AS problem
    FROM active)
WHERE problem IS NOT NULL
"""


def config_target_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets written by more than one active control row."""
    return control.find_target_collisions(read_table(spark, data_dir, "fleet_config"))


CONFIG_TARGET_COLLISIONS_SQL = f"""
SELECT {_CATALOG_EXPR} || '.' || {_SCHEMA_EXPR} || '.' || {_TABLE_EXPR} AS target_name, count(*) AS writers,
       list_sort(list_distinct(list(config_id))) AS config_ids,
       bool_or({_LOAD_TYPE_EXPR} = 'full') AS overwrites
FROM fleet_config WHERE is_active = 'Y' GROUP BY target_name HAVING count(*) > 1
"""


def config_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the control settings as of RESTORE_POINT, with the number of changes rolled back."""
    table = create_warehouse(spark).table(Target("restored_settings", schema="control"))
    table.replace(
        control.get_settings_as_of(
            read_table(spark, data_dir, "config_history"), RESTORE_POINT
        )
    )
    return table.read()


CONFIG_RESTORE_SQL = f"""
SELECT config_id, change_no, primary_key, load_type, incremental_key_1, incremental_value_1,
       is_active,
       (SELECT count(*) FROM config_history later
        WHERE later.config_id = h.config_id AND changed_at > '{RESTORE_POINT}') AS undone_changes
FROM config_history h WHERE config_id IS NOT NULL AND changed_at <= '{RESTORE_POINT}'
QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY changed_at DESC, change_no DESC) = 1
    AND operation <> 'delete'
"""


def config_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lineage between control rows to show the downstream impact of a failed load."""
    return control.lineage(read_table(spark, data_dir, "fleet_config"))


CONFIG_LINEAGE_SQL = f"""
WITH RECURSIVE active AS (
    SELECT config_id, source_path,
           'warehouse/' || {_CATALOG_EXPR} || '.db/' || {_SCHEMA_EXPR} || '/' || {_TABLE_EXPR} AS written
    FROM fleet_config WHERE is_active = 'Y' AND config_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.config_id AS upstream_id, b.config_id AS downstream_id
    FROM active a JOIN active b ON b.source_path = a.written),
chains AS (
    SELECT *, 1 AS hops FROM links
    UNION
    SELECT c.upstream_id, l.downstream_id, hops + 1
    FROM chains c JOIN links l ON l.upstream_id = c.downstream_id
    WHERE hops < (SELECT count(*) FROM links))
SELECT upstream_id, downstream_id, min(hops) AS hops FROM chains GROUP BY upstream_id, downstream_id
"""


def run_settings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the control settings and watermark as of its start time."""
    audit_df = read_table(spark, data_dir, "ingest_audit")
    return control.get_run_settings(
        audit_df, read_table(spark, data_dir, "config_history")
    )


RUN_SETTINGS_AS_OF_SQL = f"""
WITH started AS (
    SELECT run_id, config_id, start_time,
           (SELECT change_no FROM config_history h
            WHERE h.config_id = a.config_id AND changed_at <= start_time
            ORDER BY changed_at DESC, change_no DESC LIMIT 1) AS in_force
    FROM {AUDIT_RECORDS} a WHERE status = 'started')
SELECT run_id, s.config_id, start_time, change_no, primary_key, load_type, incremental_value_1,
       run_id IN (SELECT run_id FROM ingest_audit WHERE status = 'failed') AS failed
FROM started s LEFT JOIN config_history ON change_no = in_force AND operation <> 'delete'
"""
