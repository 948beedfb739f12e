"""Jobs that read and inspect landing folders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayside.config import SourceConfig
from quayside.errors import SourceNotFound
from quayside.frames import as_schema, empty
from quayside.functions.columns import FILE_COL
from quayside.jobs.common.folders import (
    ACCOUNTS_SCHEMA,
    BRANCHES_SCHEMA,
    CUSTOMERS_SCHEMA,
    build_csv_config,
    stage_source_files,
    landing_lines,
)
from quayside.jobs.common.sql import csv_records_sql
from quayside.operators.schema import conform_to_schema
from quayside.reports import landing
from quayside.sources.registry import Sources


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer records with their file names, handling quoted, multiline and ragged rows.

    The schema is inferred. If an invalid value changes a column's inferred type, the folder is
    reread with the declared schema, which parses that value as null.
    """
    config = build_csv_config("customers")
    sources = stage_source_files(spark, data_dir, [config])
    df = _read_landing_folder(sources, config)
    inferred_types = {
        name: "bigint" if dtype == "int" else dtype for name, dtype in df.dtypes
    }
    if any(
        inferred_types.get(f.name) != f.dataType.simpleString()
        for f in as_schema(CUSTOMERS_SCHEMA)
    ):
        df = _read_landing_folder(
            sources, replace(config, declared_schema=CUSTOMERS_SCHEMA)
        )
    return _with_file_name(df, CUSTOMERS_SCHEMA)


CSV_SCAN_SQL = f"""
SELECT file_name, customer_id, name, city, signup_date
FROM {csv_records_sql("landing/customers", CUSTOMERS_SCHEMA)}
"""


def csv_scan_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pipe-delimited branch files without type inference so codes keep leading zeros."""
    config = build_csv_config("branches", delimiter="|", infer_types=False)
    return conform_to_schema(
        _read_landing_folder(stage_source_files(spark, data_dir, [config]), config),
        as_schema(BRANCHES_SCHEMA),
    )


CSV_SCAN_AS_TEXT_SQL = f"""
SELECT branch_code, branch_name, postcode, opened_on
FROM {csv_records_sql("landing/branches", BRANCHES_SCHEMA, "|")}
"""


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read account files by header name to handle added, dropped and reordered columns."""
    config = build_csv_config("accounts", declared_schema=ACCOUNTS_SCHEMA)
    return _with_file_name(
        _read_landing_folder(stage_source_files(spark, data_dir, [config]), config),
        ACCOUNTS_SCHEMA,
    )


CSV_SCAN_BY_HEADER_SQL = f"""
SELECT file_name, account_id, customer_id, balance, tier, currency, closed_on
FROM {csv_records_sql("landing/accounts", ACCOUNTS_SCHEMA)}
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, removed and reordered CSV columns relative to each folder's first file."""
    return landing.find_header_drift(landing_lines(spark, data_dir))


CSV_HEADER_DRIFT_SQL = r"""
WITH first_lines AS (
    SELECT folder, file_name, regexp_replace(arg_min(line_text, line_no), '\r$', '') AS line,
           regexp_split_to_array(line, '[,|]') AS n
    FROM landing_lines WHERE ends_with(file_name, '.csv') GROUP BY folder, file_name),
headers AS (
    SELECT folder, file_name, list_filter(n, lambda x, i: list_position(n, x) = i) AS names
    FROM first_lines),
compared AS (
    SELECT *, first(names) OVER (PARTITION BY folder ORDER BY file_name) AS baseline FROM headers)
SELECT folder, file_name,
       list_sort(list_filter(names, lambda x: NOT list_contains(baseline, x))) AS added,
       list_sort(list_filter(baseline, lambda x: NOT list_contains(names, x))) AS removed,
       list_filter(names, lambda x: list_contains(baseline, x))
           <> list_filter(baseline, lambda x: list_contains(names, x)) AS reordered
FROM compared
"""


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landing files with their sizes and identify duplicate files."""
    return landing.build_file_inventory(landing_lines(spark, data_dir))


LANDING_FILE_INVENTORY_SQL = """
WITH files AS (
    SELECT folder, file_name, count(*) AS line_count,
           string_agg(line_text || chr(10), '' ORDER BY line_no) AS text
    FROM landing_lines GROUP BY folder, file_name)
SELECT folder, file_name, line_count, strlen(text) AS byte_count,
       nullif(min(file_name) OVER (PARTITION BY folder, text), file_name) AS copy_of
FROM files
"""


def _read_landing_folder(sources: Sources, config: SourceConfig) -> DataFrame:
    """Read a landing folder, returning an empty DataFrame if it has no files."""
    try:
        return sources.read(config)
    except SourceNotFound:
        return empty(sources.spark, f"{FILE_COL} STRING")


def _with_file_name(df: DataFrame, schema: str) -> DataFrame:
    output_schema = as_schema(f"{FILE_COL} STRING, {schema}")
    return conform_to_schema(df, output_schema).withColumnRenamed(FILE_COL, "file_name")
