"""Landing folders for the jobs, extracted from the landing_lines archive table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from quayside.config import SourceConfig, Target
from quayside.jobs.common.tables import SECOND_RUN_DATE, read_table
from quayside.paths import SharedPath
from quayside.scratch import new_scratch_dir
from quayside.sources.archive import unpack_archive
from quayside.sources.registry import Sources

# Schemas of the files in the landing folders.
ACCOUNTS_SCHEMA = (
    "account_id BIGINT, customer_id BIGINT, balance DOUBLE, tier STRING, currency STRING,"
    " closed_on DATE"
)
BRANCHES_SCHEMA = (
    "branch_code STRING, branch_name STRING, postcode STRING, opened_on STRING"
)
CUSTOMERS_SCHEMA = "customer_id BIGINT, name STRING, city STRING, signup_date DATE"
PAYMENTS_SCHEMA = (
    "payment_id BIGINT, customer_id BIGINT, amount DOUBLE, paid_on DATE, method STRING"
)
PRODUCTS_SCHEMA = (
    "product_id STRING, product_name STRING, category STRING, price DOUBLE"
)
READINGS_SCHEMA = "_c0 STRING, _c1 TIMESTAMP_NTZ, _c2 DOUBLE, _c3 BIGINT"
TRANSACTIONS_SCHEMA = (
    "txn_id BIGINT, customer_id BIGINT, amount DOUBLE, txn_date DATE, status STRING"
)
APP_LOG_SCHEMA = (
    "event_id BIGINT, customer_id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING,"
    " device STRUCT<os: STRING, version: STRING>, tags ARRAY<STRING>, screen STRING"
)
TICKET_LIST_SCHEMA = (
    "data ARRAY<STRUCT<ticket_id: BIGINT, customer_id: BIGINT, state: STRING,"
    " updated_at: TIMESTAMP_NTZ>>"
)
TICKET_PAGE_SCHEMA = f"page BIGINT, {TICKET_LIST_SCHEMA}"
TICKETS_SCHEMA = "ticket_id BIGINT, customer_id BIGINT, state STRING, updated_at TIMESTAMP_NTZ, page BIGINT"


def build_csv_config(folder: str, **options: Any) -> SourceConfig:
    """Build a config that loads a landing folder of CSV files into a target of the same name."""
    path = f"landing/{folder}"
    return SourceConfig(Target(folder), source_type="csv", source_path=path, **options)


def landing_lines(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Read the archived lines of the given landing folders, or of all folders by default."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return lines_df.filter(col("folder").isin(*folders)) if folders else lines_df


def land(lines_df: DataFrame) -> Sources:
    """Unpack archived lines into a new landing area."""
    root = new_scratch_dir(lines_df.sparkSession, "landing")
    unpack_archive(lines_df, root)
    return Sources(lines_df.sparkSession, str(root))


def stage_source_files(
    spark: SparkSession, data_dir: str, configs: Iterable[SourceConfig]
) -> Sources:
    """Stage the source folders of the given configs in a new landing area."""
    folders = {config.source_path or "" for config in configs}
    return land(landing_lines(spark, data_dir, *folders))


def stage_files_by_area(lines_df: DataFrame, area_col: Column) -> dict[str, Sources]:
    """Stage one landing area per value of `area_col`, keyed and sorted by that value."""
    staged = land(
        lines_df.withColumn("folder", concat_ws("/", F.hex(area_col), "folder"))
    )
    area_dirs = SharedPath(staged.spark, staged.root).children()
    return {
        bytes.fromhex(d.name).decode(): Sources(staged.spark, d.path) for d in area_dirs
    }


def stage_files_by_run(lines_df: DataFrame) -> list[Sources]:
    """Stage two landing areas: one with the first run's files, one with only the later files."""
    run_name = when(col("file_name") < str(SECOND_RUN_DATE), "first").otherwise(
        "second"
    )
    staged = land(lines_df.withColumn("folder", concat_ws("/", run_name, "folder")))
    return [
        Sources(staged.spark, f"{staged.root}/{name}") for name in ("first", "second")
    ]


def stage_files_incrementally(
    spark: SparkSession, data_dir: str, folder: str
) -> Iterator[Sources]:
    """Yield a landing area with a folder's first-run files, then again with later files added."""
    lines_df = landing_lines(spark, data_dir, folder)
    root = new_scratch_dir(spark, "landing")
    is_first_run = col("file_name") < str(SECOND_RUN_DATE)
    for batch_df in (lines_df.filter(is_first_run), lines_df.filter(~is_first_run)):
        unpack_archive(batch_df, root)
        if (root / folder).exists():
            yield Sources(spark, str(root))
