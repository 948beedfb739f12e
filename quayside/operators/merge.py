"""Compute the result of upserting a batch into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, when
from pyspark.sql.types import DateType, IntegralType, StringType

from quayside.errors import ConfigError
from quayside.frames import wait_for
from quayside.functions.columns import named, quoted
from quayside.operators.schema import conform_to_schema, find_field, widen_schema
from quayside.operators.skew import SALT, add_join_salt

_RANGE_PRUNABLE_TYPES = (IntegralType, StringType, DateType)


def merge_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    order_by: Sequence[str] = (),
    nulls_match: bool = False,
    stored_is_unique: bool = False,
) -> DataFrame:
    """Upsert `batch` into `stored` by key, widening the schema as needed.

    The batch must have one row per key; stored rows may have duplicate or null keys. A matched
    row takes every batch column, including nulls, and retains columns missing from the batch.
    With `order_by`, a stored row that is strictly newer is left unchanged.

    If `stored_is_unique`, there is no key skew and a full outer join reads each side once. That
    join cannot be salted, so otherwise updates use a salted left join and inserts an anti join.
    """
    join_condition = key_join_condition(key, nulls_match)
    schema = widen_schema(stored.schema, batch.schema)
    old_df = conform_to_schema(stored, schema).withColumn("__stored", lit(True))
    new_df = conform_to_schema(batch, schema).withColumn("__matched", lit(True))

    update_condition = "new.__matched"
    if order_by:
        update_condition += (
            f" AND {_struct_expr('new', order_by)} >= {_struct_expr('old', order_by)}"
        )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        if find_field(batch.schema, name) is None:
            return f"old.{column}"
        return f"IF({update_condition} OR old.__stored IS NULL, new.{column}, old.{column}) AS {column}"

    merge_exprs = [build_merge_expr(name) for name in schema.names]
    if stored_is_unique:
        return (
            new_df.alias("new")
            .join(old_df.alias("old"), join_condition, "full")
            .selectExpr(*merge_exprs)
        )

    salted_df, replicated_df = add_join_salt(old_df, new_df, key)
    updated_df = salted_df.alias("old").join(
        replicated_df.alias("new"), join_condition & key_join_condition([SALT]), "left"
    )
    stored_keys_df = old_df.select(*map(quoted, key)).distinct()
    inserted_df = new_df.alias("new").join(
        stored_keys_df.alias("old"), join_condition, "left_anti"
    )
    return updated_df.selectExpr(*merge_exprs).union(inserted_df.drop("__matched"))


def merge_in_ranges(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    num_partitions: int,
    *,
    order_by: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Upsert like `merge_rows`, range-partitioning by key. Keys must be unique on each side.

    A join would need a hash shuffle followed by a range shuffle. Here both sides are shuffled
    once, by range, and sorted so that a key's two versions are adjacent, with the latest last.
    """
    schema = widen_schema(stored.schema, batch.schema)
    key_cols = [*map(named, key)]
    is_new = col("__is_new")
    old_df = conform_to_schema(stored, schema).withColumn("__is_new", lit(False))
    new_df = conform_to_schema(batch, schema).withColumn("__is_new", lit(True))
    version_window = Window.partitionBy(*key_cols).orderBy(
        *map(named, order_by), is_new
    )
    can_match = (
        expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key)) | nulls_match
    )

    def build_merge_expr(name: str) -> Column:
        if find_field(batch.schema, name):
            return named(name)
        previous_value = lag(named(name)).over(version_window)
        return (
            when(is_new & can_match, previous_value).otherwise(named(name)).alias(name)
        )

    is_superseded = (can_match & lead(is_new).over(version_window).isNotNull()).alias(
        "__loses"
    )
    partitioned_df = old_df.union(new_df).repartitionByRange(num_partitions, *key_cols)
    return (
        partitioned_df.select(*map(build_merge_expr, schema.names), is_superseded)
        .filter("NOT __loses")
        .drop("__loses")
    )


def key_join_condition(key: Sequence[str], nulls_match: bool = False) -> Column:
    """Build the join condition on `key` for two DataFrames aliased `old` and `new`."""
    if not key:
        raise ConfigError("a merge needs a key")
    equality_op = "<=>" if nulls_match else "="
    return expr(
        " AND ".join(
            f"old.{name} {equality_op} new.{name}" for name in map(quoted, key)
        )
    )


def observe_key_range(
    batch: DataFrame, column: str, observation: Observation
) -> DataFrame:
    """Attach an observation that records the min and max of `column` when the batch is written.

    `filter_to_key_range` uses these bounds. Types without range pruning support are not observed.
    """
    is_prunable = isinstance(
        find_field(batch.schema, column).dataType, _RANGE_PRUNABLE_TYPES
    )
    return (
        batch.observe(observation, *_key_range_aggregates(column))
        if is_prunable
        else batch
    )


def filter_to_key_range(
    stored: DataFrame,
    batch: DataFrame,
    column: str,
    observation: Observation | None = None,
) -> DataFrame:
    """Filter out stored rows whose key `column` is outside the batch's min/max range.

    Parquet keeps min/max statistics per row group, so Spark skips most such rows without reading
    them. The batch is scanned only if `observation` has no result from `observe_key_range`.
    """
    data_type = find_field(batch.schema, column).dataType
    if not isinstance(data_type, _RANGE_PRUNABLE_TYPES):
        return stored
    bounds = (observation and wait_for(observation)) or batch.agg(
        *_key_range_aggregates(column)
    ).first()
    low, high = (lit(bounds[name]).cast(data_type) for name in ("low", "high"))
    key = named(column)
    return stored.filter(key.isNull() | key.between(low, high))


def _key_range_aggregates(column: str) -> list[Column]:
    """Build min and max aggregates, as strings to avoid time zone shifts when collecting dates."""
    key = named(column)
    return [
        F.min(key).cast("string").alias("low"),
        F.max(key).cast("string").alias("high"),
    ]


def _struct_expr(alias: str, columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'{alias}.{quoted(name)}' for name in columns)})"
