"""Load jobs for Excel workbooks and paginated REST APIs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by

from quayside.config import SourceConfig, Target
from quayside.frames import empty, union_all
from quayside.functions.columns import FILE_COL
from quayside.jobs.common.folders import TICKET_LIST_SCHEMA, TICKETS_SCHEMA
from quayside.jobs.common.tables import read_table
from quayside.jobs.common.warehouses import create_warehouse, read_target
from quayside.operators.schema import conform_to_schema
from quayside.plans.parallel import start_in_order
from quayside.plans.run import new_batch_id, run
from quayside.sources.excel import parse_sheet_records
from quayside.sources.registry import Sources, secret_name
from quayside.sources.text_types import ColumnTypes

ASSETS_SCHEMA = "asset_id BIGINT, description STRING, valuation DOUBLE, valued_on DATE, insured BOOLEAN"
LOAD_ASSETS_CONFIG = SourceConfig(
    Target("assets"),
    source_type="excel",
    source_path="landing/assets",
    sheet_name="Übersicht 1",
    key=("asset_id",),
    declared_schema=ASSETS_SCHEMA,
    quarantine=True,
)


def excel_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the assets table from one sheet per workbook, quarantining unreadable workbooks."""
    config = LOAD_ASSETS_CONFIG
    warehouse = create_warehouse(spark)
    workbooks_df = read_table(spark, data_dir, "landing_workbooks")
    records_df = parse_sheet_records(
        workbooks_df.filter(col("folder") == config.source_path).withColumnRenamed(
            "file_name", FILE_COL
        ),
        sheet_name=config.sheet_name,
        types=ColumnTypes(config.declared_schema),
        set_aside=config.quarantine,
    )
    run(warehouse, records_df, config).raise_unless_empty()
    return read_target(warehouse.table(config.target), ASSETS_SCHEMA)


def rest_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full ticket load per help desk from the API responses recorded for its current token.

    Returns the tickets from successful runs, plus one row for each failed run.
    """
    config_df = read_table(spark, data_dir, "api_config")
    tokens = read_table(spark, data_dir, "api_secrets").groupBy("secret_name")
    tokens = tokens.agg(max_by("secret_value", "secret_no").alias("token"))
    config_rows = config_df.join(
        tokens, expr("secret_name = datasource || '_token'"), "left"
    ).collect()
    token_by_config_id = {row.config_id: row.token for row in config_rows}
    configs = [
        SourceConfig(
            Target(row.target_table),
            config_id=row.config_id,
            source_type="api",
            datasource=row.datasource,
            source_path=row.source_path,
            key=("ticket_id",),
            declared_schema=TICKET_LIST_SCHEMA,
            file_name_column="page",
        )
        for row in sorted(config_rows, key=lambda row: row.config_id)
    ]
    warehouse = create_warehouse(spark)
    batch_id = new_batch_id()
    responses_df = read_table(spark, data_dir, "api_responses")

    def load_tickets(config: SourceConfig) -> DataFrame:
        token = token_by_config_id[config.config_id]
        secrets = (
            {} if token is None else {secret_name(config.datasource, "token"): token}
        )
        sources = Sources(spark, secrets=secrets, recording=responses_df)
        result = run(warehouse, sources, config, batch_id)
        status_columns = {
            "config_id": lit(config.config_id),
            "status": lit(result.status),
        }
        if result.error is not None:
            return spark.range(1).withColumns(status_columns)
        return read_target(warehouse.table(config.target), TICKETS_SCHEMA).withColumns(
            status_columns
        )

    empty_df = empty(spark, f"config_id BIGINT, status STRING, {TICKETS_SCHEMA}")
    futures = start_in_order(
        spark, configs, lambda config: partial(load_tickets, config)
    )
    return union_all(
        [
            empty_df,
            *(
                conform_to_schema(future.result(), empty_df.schema)
                for future in futures
            ),
        ]
    )
