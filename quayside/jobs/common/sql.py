"""DuckDB subqueries shared by the SQL equivalents of the jobs."""

from __future__ import annotations

from quayside.jobs.common.tables import TRANSACTION_COLUMNS

TRANSACTION_SELECT_LIST = ", ".join(TRANSACTION_COLUMNS)

AUDIT_RECORDS = "(SELECT DISTINCT * FROM ingest_audit)"
AUDIT_RUNS = """(
    SELECT run_id, min(config_id) AS config_id, min(start_time) AS start_time,
           CASE WHEN bool_or(status = 'failed') THEN 'failed'
                WHEN bool_or(status = 'success') THEN 'success' ELSE 'unfinished' END AS outcome
    FROM ingest_audit GROUP BY run_id)"""
ACTIVE_IDS = """(
    SELECT DISTINCT config_id FROM fleet_config WHERE is_active = 'Y' AND config_id IS NOT NULL)"""
IS_MALFORMED_PAYMENT = """(
    len(fields) <> 5 OR list_count(fields) <> list_count(
        [payment_id::VARCHAR, customer_id::VARCHAR, amount::VARCHAR, paid_on::VARCHAR, method]))"""

# Regex that a CSV field must match to be cast to each type.
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def deduplicate_sql(
    relation: str, key: str, order_by: str = "landed_on DESC, arrival_no DESC"
) -> str:
    """Build a subquery that keeps the first row per key by `order_by`, dropping keys with a null."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(","))
    return f"""(
        SELECT * FROM {relation} WHERE {key_not_null}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


LATEST_TRANSACTIONS = deduplicate_sql("txn_feed", "txn_id")
NEWEST_FIRST = "updated_at DESC NULLS LAST, landed_on DESC, arrival_no DESC"


def upsert_batch_sql(batch: str) -> str:
    """Build a subquery for the result of upserting a batch into bronze_txn."""
    return f"""(
        SELECT {TRANSACTION_SELECT_LIST} FROM {batch}
        UNION ALL
        SELECT {TRANSACTION_SELECT_LIST} FROM bronze_txn ANTI JOIN {batch} USING (txn_id))"""


def with_default_sql(column: str, default: str = "NULL") -> str:
    return f"CASE WHEN lower({column}) <> 'null' THEN {column} ELSE {default} END"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def csv_records_sql(
    folder: str, schema: str, delimiter: str = ",", header: bool = True
) -> str:
    """Build a subquery that parses the CSV files in a landing folder.

    The result contains file_name, record_no, header, fields and the typed columns of `schema`.
    """
    select_exprs = []
    for position, column_def in enumerate(schema.split(", "), start=1):
        name, data_type = column_def.removesuffix("_NTZ").split()
        expr = (
            f"fields[list_position(header, '{name}')]"
            if header
            else f"fields[{position}]"
        )
        if data_type in _TYPE_PATTERNS:
            matches_type = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}')"
            expr = f"CASE WHEN {matches_type} THEN TRY_CAST({expr} AS {data_type}) END"
        select_exprs.append(f"{expr} AS {name}")
    field_pattern = rf'("(?:[^"\\]|\\.)*"|[^{delimiter}]*)[{delimiter}]'
    return rf"""(
        WITH counted AS (
            SELECT *, length(regexp_replace(line_text, '\\.|[^"]', '', 'g')) AS quotes
            FROM landing_lines WHERE folder = '{folder}'),
        flagged AS (
            SELECT *, ((sum(quotes) OVER in_file - quotes) & 1) = 0 AS begins
            FROM counted WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)),
        numbered AS (
            SELECT *, sum(begins::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
            FROM flagged),
        texts AS (
            SELECT file_name, record_no, regexp_replace(
                string_agg(line_text, chr(10) ORDER BY line_no), '\r$', '') AS text
            FROM numbered GROUP BY file_name, record_no),
        cut AS (
            SELECT file_name, record_no, list_transform(
                regexp_extract_all(text || '{delimiter}', '{field_pattern}', 1),
                lambda f: CASE WHEN f IN ('', 'null') THEN NULL
                               WHEN starts_with(f, '"') THEN replace(f[2:-2], '\"', '"')
                               ELSE f END) AS fields
            FROM texts WHERE text <> ''),
        headed AS (
            SELECT *, first(fields) OVER in_file AS header
            FROM cut WINDOW in_file AS (PARTITION BY file_name ORDER BY record_no)
            QUALIFY row_number() OVER in_file > {int(header)})
        SELECT *, {", ".join(select_exprs)} FROM headed)"""


def latest_records_sql(relation: str, key: str) -> str:
    """Build a subquery that keeps the latest record per key, by file name and record number."""
    return deduplicate_sql(relation, key, "file_name DESC, record_no DESC")
