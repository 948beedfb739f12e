"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from quayside.functions.columns import named, quoted

SALT = "__salt"

# A key is hot if it accounts for at least this fraction of the rows.
_HOT_KEY_FRACTION = 0.005
# The smallest fraction that the sketch must resolve, which bounds its size.
_MIN_KEY_FRACTION = 1 / 20_000
_MIN_SALTS = 64


def frequent_values(column: str, min_fraction: float) -> Column:
    """Build an aggregate of (item, count) for values in at least `min_fraction` of the rows.

    Null counts as a value. The frequent-items sketch uses fixed memory and does not shuffle values.
    Counts are approximate, with an error below `min_fraction` / 10 of the total row count.
    """
    max_items = ceil(1 / min_fraction)
    top_k_expr = f"approx_top_k({quoted(column)}, {2 * max_items}, {40 * max_items})"
    return expr(
        f"filter({top_k_expr}, value -> value.count >= {min_fraction} * count(*))"
    )


def hot_key_condition(
    df: DataFrame, key: Sequence[str], many_rows: int = 1_000_000
) -> Column | None:
    """Return a predicate matching the hot keys in `df`, or None if there are none.

    In a large table even a small fraction can cause a straggler, so a key with at least `many_rows`
    rows is hot once it would fill an average shuffle partition. This eagerly scans the key columns
    once and collects at most 40,000 key hashes.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, key))})"
    hashes_df = df.selectExpr(f"{hash_expr} AS hash")
    min_fraction = min(
        _HOT_KEY_FRACTION, max(1 / _get_shuffle_partitions(df), _MIN_KEY_FRACTION)
    )
    frequent_items, total_rows = hashes_df.agg(
        frequent_values("hash", min_fraction), F.count("*")
    ).first()
    hot_hashes = [
        item
        for item, count in frequent_items
        if count >= min(_HOT_KEY_FRACTION * total_rows, many_rows)
    ]
    return (
        expr(f"{hash_expr} IN ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else None
    )


def add_join_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a SALT column to both sides of a join, to be used as a join key along with `key`.

    Rows with a hot key are distributed over at least as many salts as there are shuffle partitions,
    and only hot keys in `lookup_df` are replicated for each salt. Hot keys are detected in `df`, or
    in `like` if given as a cheaper DataFrame to scan. The salt is derived from the partition ID
    rather than randomly, so a retried task sends each row to the same shuffle partition.
    """
    left_types, right_types = (
        [data_type for _, data_type in side.select(*map(quoted, key)).dtypes]
        for side in (df, lookup_df)
    )
    if left_types != right_types:
        raise TypeError(
            f"the key {', '.join(key)} is {left_types} on one side and {right_types} on the other"
        )

    is_hot = hot_key_condition(df if like is None else like, key)
    if is_hot is None:
        return df.withColumn(SALT, lit(0)), lookup_df.withColumn(SALT, lit(0))
    num_salts = max(_MIN_SALTS, _get_shuffle_partitions(df))
    row_salt = when(is_hot, pmod(spark_partition_id(), lit(num_salts))).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return df.withColumn(SALT, row_salt), lookup_df.withColumn(SALT, exploded_salts)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, like: DataFrame | None = None
) -> DataFrame:
    """Perform a null-safe, salted left join to `lookup_df`, which must have one row per `key`."""
    salted_df, replicated_df = add_join_salt(df, lookup_df, [key], like=like)
    replicated_df = replicated_df.withColumnsRenamed({key: "__key", SALT: "__copy"})
    join_condition = named(key).eqNullSafe(col("__key")) & (col(SALT) == col("__copy"))
    return salted_df.join(replicated_df, join_condition, "left").drop(
        SALT, "__copy", "__key"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
