"""Watermarks for incremental loads, stored as strings and compared in their column's data type."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.config import Mark
from quayside.errors import ConfigError
from quayside.functions.columns import named
from quayside.functions.parsing import try_parse
from quayside.operators.schema import find_field

_CALENDAR_TYPES = (DateType, TimestampType, TimestampNTZType)


def filter_after_watermarks(
    df: DataFrame, watermarks: Sequence[Mark], look_back_days: int = 0
) -> DataFrame:
    """Return rows that are strictly after at least one watermark.

    A watermark that is unset or cannot be parsed as its column's type matches every row. Date and
    timestamp watermarks are moved back by `look_back_days` to include late-arriving data. The
    predicate constant-folds to simple comparisons, which Spark pushes down to Parquet and JDBC.
    """
    lower_bounds = (
        (watermark, watermark_lower_bound(df.schema, watermark, look_back_days))
        for watermark in watermarks
    )
    conditions = [
        bound.isNull() | (named(watermark.column) > bound)
        for watermark, bound in lower_bounds
    ]
    return df.filter(reduce(or_, conditions)) if conditions else df


def watermark_lower_bound(
    schema: StructType, watermark: Mark, look_back_days: int = 0
) -> Column:
    """Return the exclusive lower bound for a read, or null if the watermark is unset or invalid."""
    value = _watermark_value(schema, watermark)
    if look_back_days and isinstance(
        _watermark_type(schema, watermark), _CALENDAR_TYPES
    ):
        return value - expr(f"INTERVAL '{look_back_days:d}' DAY")
    return value


def next_watermark(schema: StructType, watermark: Mark, condition: Column) -> Column:
    """Build an aggregate expression for the next watermark, as a string.

    This is the greater of the current value and the column's maximum where `condition` holds.
    """
    max_value = F.max(when(condition, named(watermark.column)))
    return greatest(max_value, _watermark_value(schema, watermark)).cast("string")


def _watermark_value(schema: StructType, watermark: Mark) -> Column:
    return try_parse(
        lit(watermark.value).cast("string"), _watermark_type(schema, watermark)
    )


def _watermark_type(schema: StructType, watermark: Mark) -> DataType:
    field = find_field(schema, watermark.column)
    if field is None:
        raise ConfigError(
            f"the source has no column {watermark.column!r} to hold the mark against"
        )
    return field.dataType
