"""End-to-end batch jobs, driven by the reviewed control rows in ingest_config."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from quayside.config import SourceConfig
from quayside.errors import BatchFailed
from quayside.frames import empty, union_all
from quayside.functions.settings import is_active
from quayside.jobs.common.folders import stage_source_files
from quayside.jobs.common.tables import read_table
from quayside.jobs.common.warehouses import create_warehouse, count_target_rows
from quayside.plans.batch import load_unaudited, run_batch
from quayside.plans.preview import describe_sources, dry_run
from quayside.plans.run import new_batch_id, run_source
from quayside.reports.audit import IS_CLOSING
from quayside.reports.targets import count_nulls
from quayside.sources.registry import Sources
from quayside.storage.control import to_configs
from quayside.storage.warehouse import Warehouse

_NULL_COUNT_SCHEMA = "config_id BIGINT, column_name STRING, target_path STRING, target_rows BIGINT, null_rows BIGINT"


def create_batch_environment(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, list[SourceConfig], Sources]:
    """Bootstrap a warehouse and return it with its active configs and their staged sources."""
    warehouse = _bootstrap_warehouse(spark, data_dir)
    configs = warehouse.control.active()
    return warehouse, configs, stage_source_files(spark, data_dir, configs)


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse twice and return its control rows to demonstrate idempotency."""
    warehouse = _bootstrap_warehouse(spark, data_dir)
    warehouse.bootstrap(read_table(spark, data_dir, "ingest_config"))
    audit_row_count = warehouse.audit.read().agg(count("*")).scalar()
    return warehouse.control.read().withColumn("audit_rows", audit_row_count)


BOOTSTRAP_TABLES_SQL = "SELECT *, 0::BIGINT AS audit_rows FROM ingest_config"


def batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch and return each run's final audit record, including failures.

    BatchFailed is suppressed because the audit records already identify the failed sources.
    """
    warehouse, _, sources = create_batch_environment(spark, data_dir)
    with suppress(BatchFailed):
        run_batch(warehouse, sources)
    return (
        warehouse.audit.read()
        .filter(IS_CLOSING)
        .select(
            "config_id",
            "target_table",
            "load_type",
            "status",
            "validation_status",
            "source_count",
            "records_inserted",
            "rejected_records",
            "error_message",
        )
    )


def single_source_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the source of the transactions target and return its audit records."""
    warehouse = _bootstrap_warehouse(spark, data_dir)
    for config in to_configs(
        warehouse.control.read().filter("target_table = 'transactions'")
    ):
        run_source(
            warehouse, stage_source_files(spark, data_dir, [config]), config.config_id
        )
    return warehouse.audit.read()


def batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch twice on the same files: append targets double, all others stay the same."""
    warehouse, configs, sources = create_batch_environment(spark, data_dir)
    row_counts = []
    for name in ("rows_after_first", "rows_after_second"):
        batch_id = new_batch_id()
        with suppress(BatchFailed):
            run_batch(warehouse, sources, batch_id=batch_id)
        row_counts.append(count_target_rows(warehouse, configs, name))
    watermarks_df = warehouse.control.read().selectExpr(
        "config_id", "incremental_value_1 AS stored_mark"
    )
    return (
        warehouse.audit.read()
        .filter(expr(IS_CLOSING) & (col("batch_id") == batch_id))
        .select("config_id", "status")
        .join(row_counts[0], "config_id", "left")
        .join(row_counts[1], "config_id", "left")
        .join(watermarks_df, "config_id")
    )


def load_and_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load active sources without auditing or watermarks; count target rows and nulls by column."""
    warehouse = create_warehouse(spark)
    configs = _load_active_configs(spark, data_dir)
    loaded_configs = load_unaudited(
        warehouse, stage_source_files(spark, data_dir, configs), configs
    )

    def count_target_nulls(config: SourceConfig) -> DataFrame:
        labels = {
            "config_id": lit(config.config_id),
            "target_path": lit(config.target.path),
        }
        return count_nulls(warehouse.table(config.target)).withColumns(labels)

    return union_all(
        [empty(spark, _NULL_COUNT_SCHEMA), *map(count_target_nulls, loaded_configs)]
    )


def source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns, inferred types and size of every active CSV source."""
    configs = [
        config
        for config in _load_active_configs(spark, data_dir)
        if config.source_type == "csv"
    ]
    return describe_sources(stage_source_files(spark, data_dir, configs), configs)


def batch_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the batch would reject, drop and load from each active CSV source."""
    active_configs = to_configs(
        read_table(spark, data_dir, "ingest_config").filter(is_active())
    )
    configs = [config for config in active_configs if config.source_type == "csv"]
    return dry_run(stage_source_files(spark, data_dir, configs), configs)


def _bootstrap_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    warehouse.bootstrap(read_table(spark, data_dir, "ingest_config"))
    return warehouse


def _load_active_configs(spark: SparkSession, data_dir: str) -> list[SourceConfig]:
    """Load the active configs, restricting each source to the columns of its first file."""
    configs = to_configs(
        read_table(spark, data_dir, "ingest_config").filter(is_active())
    )
    return [replace(config, first_columns_only=True) for config in configs]
