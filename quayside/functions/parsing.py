"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ' 7' as a number and '2024' as a date. To avoid silent
coercion, a string is cast only if it exactly matches its type's format, and is null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
FLOAT_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity"
DATE = r"\d{4}-\d\d-\d\d"
DATETIME_PATTERN = rf"{DATE} \d\d:\d\d:\d\d"
ISO_TIMESTAMP_PATTERN = (
    rf"{DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?"
)


def try_parse(
    text: Column, data_type: DataType, *, plain_numbers: bool = False
) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values.

    With `plain_numbers`, fractional types reject exponents, NaN and Infinity.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    elif isinstance(data_type, FractionalType):
        pattern = DECIMAL_PATTERN if plain_numbers else FLOAT_PATTERN
    elif isinstance(data_type, DateType):
        pattern = DATE
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        pattern = ISO_TIMESTAMP_PATTERN
    else:
        return text.try_cast(data_type)
    return when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))
