"""Helpers for creating a job's warehouse and reading its target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from quayside.config import SourceConfig, Target
from quayside.frames import as_schema, empty, clone_session, union_all
from quayside.operators.schema import conform_to_schema, align_column_names
from quayside.scratch import new_scratch_dir
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse

MERGE_TRANSACTIONS_CONFIG = SourceConfig(
    Target("transactions"), config_id=1, load_type="incremental", key=("txn_id",)
)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"))


def create_seeded_warehouse(
    seed_df: DataFrame,
    config: SourceConfig = MERGE_TRANSACTIONS_CONFIG,
    *,
    unique: bool = True,
) -> tuple[Warehouse, Table]:
    """Create a warehouse and seed its target table with `seed_df`.

    A config with watermarks is also added to the control table.
    `unique` indicates whether the keys in `seed_df` are unique.
    """
    warehouse = create_warehouse(seed_df.sparkSession)
    if config.marks:
        warehouse.control.add(config)
    table = warehouse.table(config.target)
    if unique and config.load_type == "incremental":
        table.draft().merge(
            seed_df, config.key, partition_by=config.partition_by
        ).publish()
    else:
        table.replace(seed_df, config.partition_by)
    return warehouse, table


def read_target(table: Table, schema: StructType | str) -> DataFrame:
    """Read a target conformed to `schema`, or return an empty DataFrame if it does not exist."""
    if not table.exists():
        return empty(table.spark, schema)
    output_schema = as_schema(schema)
    return conform_to_schema(
        align_column_names(table.read(), output_schema), output_schema
    )


def select_row_labels(table: Table, **labels: int | str) -> DataFrame:
    """Select literal labels for each row, so many targets can be counted in one Spark job."""
    df = table.read() if table.exists() else table.spark.range(0)
    return df.select(*(lit(value).alias(name) for name, value in labels.items()))


def count_target_rows(
    warehouse: Warehouse, configs: list[SourceConfig], count_col: str
) -> DataFrame:
    """Return the current target row count per config_id, omitting empty or missing targets."""
    pushdown_warehouse = Warehouse(
        _get_aggregate_pushdown_session(warehouse.spark), warehouse.root
    )
    count_dfs = [empty(warehouse.spark, "config_id BIGINT, size BIGINT")]
    for config in configs:
        if (table := pushdown_warehouse.table(config.target)).exists():
            # Spark pushes a count down to the scan only if no union or grouping lies between them.
            count_df = select_row_labels(table).agg(count("*").alias("size"))
            count_dfs.append(count_df.withColumn("config_id", lit(config.config_id)))
    return (
        union_all(count_dfs)
        .filter("size > 0")
        .groupBy("config_id")
        .agg(F.sum("size").alias(count_col))
    )


def with_stored_watermark(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `stored_mark`, the current first watermark of the warehouse's only control row."""
    watermark_df = warehouse.control.read().select("incremental_value_1")
    return df.withColumn("stored_mark", watermark_df.scalar())


def _get_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so counts come from Parquet footers."""
    session = clone_session(spark)
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", True)
    return session
