"""Read a database table over JDBC, in parallel range partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from quayside.config import Mark
from quayside.errors import ConfigError
from quayside.operators.marks import watermark_lower_bound
from quayside.operators.schema import column_named, find_field

_DEFAULT_PROPERTIES = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_TRUE_PREDICATE = "1 = 1"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int = 1,
    upper_bounds: Sequence[int | datetime] = (),
    marks: Sequence[Mark] = (),
    look_back_days: int = 0,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every row exactly once. Filters on the result, such as watermarks, are pushed down.

    The value range of `partition_column` is split into `num_partitions` equal-width partitions. For
    skewed keys, pass `upper_bounds` from `reports.estimates.estimate_partition_bounds` instead. In
    both cases the first partition includes nulls, and the first and last are open-ended.

    Pass the watermarks that the result will be filtered by as `marks`. The bounds then come from
    the rows past them, so a small incremental load is still spread across all partitions.
    """
    options = {**_DEFAULT_PROPERTIES, **(properties or {})}
    if partition_column is None or (num_partitions <= 1 and not upper_bounds):
        return spark.read.jdbc(url, table, properties=options)

    table_df = spark.read.jdbc(url, table, properties=options)
    field = find_field(table_df.schema, partition_column)
    if field is None:
        raise ConfigError(
            f"{table} has no column {partition_column!r} to split the read by"
        )
    column = _quote_identifier(url, field.name)

    if not upper_bounds:
        predicate = (
            " OR ".join(
                _watermark_predicate(url, table_df, mark, look_back_days)
                for mark in marks
            )
            or _TRUE_PREDICATE
        )
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table} WHERE {predicate}) span"
        low, high = spark.read.jdbc(url, bounds_query, properties=options).first()
        if low is None:
            return table_df
        if field.dataType != TimestampNTZType():
            reader = spark.read.format("jdbc").options(
                **options, url=url, dbtable=table
            )
            reader = reader.options(
                partitionColumn=field.name, numPartitions=num_partitions
            )
            return reader.load(lowerBound=str(low), upperBound=str(high))
        # Spark cannot partition a JDBC read on a TIMESTAMP_NTZ column, so compute the bounds here.
        upper_bounds = [
            low + (high - low) * n / num_partitions for n in range(1, num_partitions)
        ]
    return spark.read.jdbc(
        url,
        table,
        predicates=_build_range_predicates(column, upper_bounds),
        properties=options,
    )


def _watermark_predicate(
    url: str, df: DataFrame, mark: Mark, look_back_days: int
) -> str:
    """Build a watermark predicate in portable JDBC escape syntax. Always true for string values."""
    bound_expr = watermark_lower_bound(df.schema, mark, look_back_days)
    (lower_bound,) = df.sparkSession.range(1).select(bound_expr).first()
    column = _quote_identifier(url, column_named(df, mark.column))
    match lower_bound:
        case datetime():
            return f"{column} > {{ts '{lower_bound}'}}"
        case date():
            return f"{column} > {{d '{lower_bound}'}}"
        case int() | Decimal():
            return f"{column} > {lower_bound}"
    return _TRUE_PREDICATE


def _quote_identifier(url: str, name: str) -> str:
    quote = "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
    return quote + name.replace(quote, quote * 2) + quote


def _build_range_predicates(
    column: str, upper_bounds: Sequence[int | datetime]
) -> list[str]:
    bounds = [
        f"'{b}'" if isinstance(b, datetime) else int(b)
        for b in sorted(set(upper_bounds))
    ]
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *(f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)),
        f"{column} > {bounds[-1]}",
    ]
