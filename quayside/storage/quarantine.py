"""Quarantine table for rejected rows, stored alongside the load's target for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, to_json, when
from pyspark.sql.types import StructType

from quayside.frames import as_schema, empty
from quayside.functions.columns import (
    FILE_COL,
    MALFORMED_COL,
    get_data_schema,
    get_optional_string_column,
    to_struct,
)
from quayside.functions.times import timestamp_ntz_lit, utc_now
from quayside.storage.table import Table

_QUARANTINE_SCHEMA = (
    "file_name STRING, reason STRING, fields STRING, raw_text STRING, rejected_at TIMESTAMP_NTZ,"
    " run_id STRING"
)

# The default JSON formats truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Quarantine:
    """Stores one record per row rejected from a target table.

    `reason` is 'malformed' or 'null_key', `fields` holds the parsed values as JSON, and
    `raw_text` holds the original text of a malformed record. Storing values as strings keeps the
    quarantine independent of the source schema, so schema drift never blocks a write.
    """

    def __init__(self, target: Table):
        self.table = Table(target.spark, f"{target.path}/_quarantine")

    def add(self, rejected_df: DataFrame, run_id: str | None = None) -> None:
        """Append `Validation.rejected` rows, except those already stored from the same file."""
        raw_text = get_optional_string_column(rejected_df, MALFORMED_COL)
        records_df = rejected_df.select(
            get_optional_string_column(rejected_df, FILE_COL).alias("file_name"),
            when(raw_text.isNull(), "null_key").otherwise("malformed").alias("reason"),
            to_json(
                to_struct(get_data_schema(rejected_df).names),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            ).alias("fields"),
            raw_text.alias("raw_text"),
        )
        if self.table.exists():
            existing_df = self.records().filter("file_name IS NOT NULL")
            records_df = records_df.exceptAll(existing_df.select(records_df.columns))
        audit_cols = {
            "rejected_at": timestamp_ntz_lit(utc_now()),
            "run_id": lit(run_id).cast("string"),
        }
        # Rejected rows are usually rare; rebalance to avoid writing one small file per task.
        self.table.append(records_df.withColumns(audit_cols).hint("rebalance"))

    def records(self) -> DataFrame:
        """Return the quarantine records, or an empty DataFrame if nothing has been rejected."""
        return (
            self.table.read()
            if self.table.exists()
            else empty(self.table.spark, _QUARANTINE_SCHEMA)
        )

    def rows(self, schema: StructType | str) -> DataFrame:
        """Parse the rejected rows back into the source schema for repair and reprocessing."""
        fields = from_json("fields", as_schema(schema), _MICROSECOND_TIMESTAMP_OPTIONS)
        return self.records().select(inline(array(fields)))
