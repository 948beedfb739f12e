"""Helpers for quoting column names and for the metadata columns that readers add."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

# Path of the row's source file, relative to the source folder.
FILE_COL = "__file"
# Arrival order of the row; deduplication keeps the highest position per key.
POSITION_COL = "__position"
# Raw text of a record that could not be parsed; null for a well-formed record.
MALFORMED_COL = "__malformed"

METADATA_COLUMNS = (FILE_COL, POSITION_COL, MALFORMED_COL)


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier; source headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quoted(name))


def to_struct(columns: Sequence[str]) -> Column:
    """Combine columns into a struct. Structs compare field by field, with nulls first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def build_sort_key(columns: Sequence[str]) -> Column:
    """Build a non-null sort key from the given columns, as required by `max_by`."""
    # POSITION_COL is never null, and wrapping it in a struct would only slow down comparisons.
    return col(POSITION_COL) if list(columns) == [POSITION_COL] else to_struct(columns)


def get_optional_string_column(df: DataFrame, name: str) -> Column:
    """Return a string column that only some readers add, or a null literal if it is missing."""
    return col(name) if name in df.columns else lit(None).cast("string")


def get_data_schema(df: DataFrame) -> StructType:
    """Return the source schema, excluding metadata columns."""
    return StructType(
        [field for field in df.schema if field.name not in METADATA_COLUMNS]
    )


def with_arrival_order(df: DataFrame, *columns: str) -> DataFrame:
    """Set the arrival order of a non-file source from `columns`, which must not contain nulls."""
    return df.withColumn(
        POSITION_COL, to_struct(columns) if len(columns) > 1 else named(columns[0])
    )
