"""Normalise hand-edited control table rows into loader settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StringType, StructField

from quayside.functions.columns import quoted
from quayside.functions.settings import is_set
from quayside.schemas import CONTROL_DEFAULTS, CONTROL_SCHEMA

_CASE_INSENSITIVE_COLUMNS = ("source_type", "load_type", "ingestion_type")


def normalise(control_df: DataFrame) -> DataFrame:
    """Apply defaults and add the `target_name` and `has_watermark` columns.

    Missing columns, nulls and the string 'null' (case-insensitive) all take the default. The three
    type columns are lowercased. Whitespace is not trimmed, and the operation is idempotent.
    """
    extra_fields = [
        field for field in control_df.schema if field.name not in CONTROL_SCHEMA.names
    ]
    settings_df = control_df.selectExpr(
        *(
            _setting_expr(field, field.name in control_df.columns)
            for field in [*CONTROL_SCHEMA, *extra_fields]
        )
    )
    return settings_df.withColumns(
        {
            "target_name": concat_ws(
                ".", "target_catalog", "target_schema", "target_table"
            ),
            "has_watermark": is_set("incremental_key_1")
            & is_set("incremental_value_1"),
        }
    )


def _setting_expr(field: StructField, is_present: bool) -> str:
    name = quoted(field.name)
    expr = f"CAST({name if is_present else 'NULL'} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, StringType):
        expr = f"IF(lower({expr}) = 'null', NULL, {expr})"
    if field.name == "num_partitions":
        expr = f"nullif({expr}, 0)"
    if field.name in CONTROL_DEFAULTS:
        expr = f"coalesce({expr}, {CONTROL_DEFAULTS[field.name]!r})"
    if field.name in _CASE_INSENSITIVE_COLUMNS:
        expr = f"lower({expr})"
    return f"{expr} AS {name}"
