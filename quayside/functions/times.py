"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from quayside.functions.columns import quoted


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the control and audit tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal; `lit` would interpret the value in the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def truncate_to_hour(name: str) -> Column:
    """Truncate a timestamp column to the hour; `date_trunc` would use the session time zone."""
    ts = quoted(name)
    return expr(
        f"CAST(to_date({ts}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts}))"
    )


def ten_minute_bucket(name: str) -> Column:
    """Return the ten-minute bucket index of a timestamp column, counted from the Unix epoch."""
    ts = quoted(name)
    return expr(
        f"unix_date(to_date({ts})) * 144L + hour({ts}) * 6 + minute({ts}) DIV 10"
    )
