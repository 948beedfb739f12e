"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, max_by

from quayside.functions.columns import build_sort_key, to_struct, quoted


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    copies: str | None = None,
    drop: Collection[str] = (),
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key.

    Nulls sort lowest, and null is a valid key. `copies` names an optional column holding the
    key's input row count. Columns in `drop` are excluded.

    This uses an aggregate rather than a window to handle skew: partial aggregation keeps one
    candidate per key before the shuffle, so even a hot key shuffles only one row per task. Spark
    sorts by the key to aggregate, which is fastest with the most selective key column first.
    """
    value_cols = [name for name in df.columns if name not in key and name not in drop]
    latest_row = max_by(to_struct(value_cols), build_sort_key(order_by)).alias(
        "__winner"
    )
    # Keep the key outside the struct so that a downstream join on it can reuse this shuffle.
    select_exprs = [
        quoted(name) if name in key else f"__winner.{quoted(name)}"
        for name in df.columns
        if name not in drop
    ]
    grouped_df = df.groupBy(*map(quoted, key)).agg(
        latest_row, count("*").alias("__rows")
    )
    return grouped_df.selectExpr(
        *select_exprs, *([f"__rows AS {quoted(copies)}"] if copies else [])
    )


def collapse_duplicates(
    df: DataFrame, first_seen: str, copies: str = "copies"
) -> DataFrame:
    """Deduplicate rows that differ only in `first_seen`, keeping its earliest value.

    `copies` holds the row count. Existing counts are summed, so repeated calls preserve totals.
    """
    group_cols = [name for name in df.columns if name not in (first_seen, copies)]
    weight = coalesce(quoted(copies), lit(1)) if copies in df.columns else lit(1)
    return (
        df.groupBy(*map(quoted, group_cols))
        .agg(F.min(quoted(first_seen)).alias(first_seen), F.sum(weight).alias(copies))
        .select(*map(quoted, dict.fromkeys([*df.columns, copies])))
    )
