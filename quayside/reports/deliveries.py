"""Reports on how daily deliveries affect a target, computed in one pass without replaying loads.

Throughout this module, `day_col` is the date column that identifies a delivery. Unpartitioned
windows are only applied to results with one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    greatest,
    lag,
    lit,
    sort_array,
)

from quayside.functions.columns import POSITION_COL, to_struct
from quayside.operators.compare import compare_rows
from quayside.operators.dedupe import keep_last
from quayside.operators.validation import validate


def find_full_load_changes(
    feed: DataFrame, day_col: str, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys added, removed or changed between consecutive full snapshots.

    A snapshot with no non-null keys would fail to load, so it is skipped.
    """
    validation = validate(
        feed.select(day_col, key, *value_cols, POSITION_COL), [key, day_col]
    )
    days = validation.accepted().agg(sort_array(collect_set(day_col))).scalar()
    snapshots = validation.kept().withColumn("__days", days)
    next_day = expr(f"get(__days, CAST(array_position(__days, {day_col}) AS INT))")
    previous = snapshots.withColumn(day_col, next_day).filter(col(day_col).isNotNull())
    current = snapshots.filter(col(day_col) > get("__days", 0))
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in value_cols
        for side in ("old", "new")
    )
    return (
        compare_rows(previous, current, [key, day_col], value_cols)
        .filter("change <> 'same'")
        .selectExpr(day_col, key, "change", *value_exprs)
    )


def compute_merge_counts(
    target: DataFrame,
    feed: DataFrame,
    day_col: str,
    key: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the rows that each delivery's merge inserts, updates and leaves unchanged.

    After deduplication a key has at most one row per delivery, so the lag window stays small even
    for hot keys. Existing target rows have a null delivery date and therefore sort first.
    """
    content = to_struct(compare_cols).alias("content")
    deduped = keep_last(
        feed.select(day_col, key, content, POSITION_COL), [key, day_col], [POSITION_COL]
    )
    versions = deduped.drop(POSITION_COL).unionByName(
        target.select(key, content), allowMissingColumns=True
    )
    previous_content = lag("content").over(Window.partitionBy(key).orderBy(day_col))
    effect_sql = f"""
        CASE WHEN {key} IS NULL THEN NULL WHEN stored IS NULL THEN 'inserted'
             WHEN stored = content THEN 'unchanged' ELSE 'updated' END"""
    effects = ("inserted", "updated", "unchanged")
    return (
        versions.withColumn("stored", previous_content)
        .select(day_col, expr(effect_sql).alias("effect"))
        .groupBy(day_col)
        .agg(
            count("effect").alias("attempted"),
            *(count_if(col("effect") == effect).alias(effect) for effect in effects),
        )
        .withColumn("target_rows", F.sum("inserted").over(Window.orderBy(day_col)))
        .filter(col(day_col).isNotNull())
    )


def compute_lateness(
    feed: DataFrame, day_col: str, key: str, watermark_col: str, initial_watermark: date
) -> DataFrame:
    """Count late-arriving rows by the number of days they lag their delivery's date watermark.

    `covered_share` is the fraction of late rows that a lookback of that many days would capture.
    """
    df = feed.select(day_col, key, watermark_col).dropna()
    preceding_window = Window.orderBy(day_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        df.groupBy(day_col)
        .agg(F.max(watermark_col).alias("highest"))
        .select(
            day_col,
            greatest(
                F.max("highest").over(preceding_window), lit(initial_watermark)
            ).alias("mark"),
        )
    )
    cumulative_window = Window.orderBy("days_behind")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        # Safe to broadcast: there is one row per calendar day, regardless of feed size.
        df.join(broadcast(watermarks), day_col)
        .withColumn("days_behind", datediff("mark", watermark_col))
        .filter("days_behind >= 0")
        .groupBy("days_behind")
        .agg(count("*").alias("late_rows"), count_distinct(key).alias("late_keys"))
        .withColumn(
            "covered_share",
            F.sum("late_rows").over(cumulative_window)
            / F.sum("late_rows").over(total_window),
        )
    )
