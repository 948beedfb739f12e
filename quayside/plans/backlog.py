"""Backfill a backlog of daily deliveries in a single write.

Loading ten deliveries sequentially reads the feed ten times and, for a merge, rewrites the
target ten times. These plans produce the same target with a single write. In both, `delivery_col`
is the date column that identifies each delivery, and the feed must include its arrival order.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)
from pyspark.sql.types import DateType

from quayside.config import Mark, SourceConfig
from quayside.errors import ConfigError
from quayside.frames import from_records
from quayside.functions.columns import (
    POSITION_COL,
    with_arrival_order,
    named,
    build_sort_key,
    quoted,
)
from quayside.operators.validation import validate
from quayside.plans.run import run
from quayside.storage.table import Table
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_IS_NEW = "__is_new"


def append_backlog(
    feed_df: DataFrame, table: Table, config: SourceConfig, delivery_col: str
) -> DataFrame:
    """Validate and append each delivery as a separate version; return the validation summary."""
    key_cols = (*config.key, delivery_col) if config.key else ()
    versions = table.append_days(
        validate(feed_df, key_cols, order_by=config.order_by).kept(), delivery_col
    )
    log.info("appended %d deliveries to %s", len(versions), config.target)
    return validate(feed_df, config.key).summary(by=[delivery_col])


def merge_backlog(
    warehouse: Warehouse, feed_df: DataFrame, config: SourceConfig, delivery_col: str
) -> DataFrame:
    """Merge each delivery's rows that are newer than the previous delivery's date watermark.

    The final watermark is saved after the data. Returns one row per delivery: the watermark before
    and after it, its source, skipped, rejected and merged counts, and the resulting number of keys
    in the target.
    """
    watermark = _get_date_watermark(feed_df, config)
    watermarks = _compute_delivery_watermarks(feed_df, config, watermark, delivery_col)
    schema = f"{quoted(delivery_col)} DATE, mark_before DATE, mark_after DATE"
    watermarks_df = from_records(feed_df.sparkSession, watermarks, schema)
    is_new = coalesce(named(watermark.column) > col("mark_before"), lit(False))
    # Safe to broadcast: at most one row per calendar day, regardless of the feed's size.
    flagged_df = feed_df.join(broadcast(watermarks_df), delivery_col).withColumn(
        _IS_NEW, is_new
    )

    table = warehouse.table(config.target)
    existing_df = table.read() if table.exists() else feed_df.limit(0)
    batch_df = with_arrival_order(
        flagged_df.filter(_IS_NEW).select(*map(quoted, feed_df.columns)),
        delivery_col,
        POSITION_COL,
    )
    merge_config = replace(config, marks=(), filter_by_mark=False)
    if run(warehouse, batch_df, merge_config).raise_unless_empty().error is None:
        warehouse.control.store_marks(
            config.config_id, {watermark.slot: str(watermarks[-1]["mark_after"])}
        )
    return _compute_delivery_counts(flagged_df, existing_df, config.key, delivery_col)


def _get_date_watermark(feed_df: DataFrame, config: SourceConfig) -> Mark:
    if len(config.marks) != 1 or not config.marks[0].value:
        raise ConfigError(
            "a backlog needs exactly one mark, with a value to start from"
        )
    (watermark,) = config.marks
    if feed_df.schema[watermark.column].dataType != DateType():
        raise ConfigError(
            f"a backlog needs a date mark, and {watermark.column} is no date"
        )
    if config.order_by and not config.newer_wins:
        raise ConfigError(
            "a backlog applies order_by across deliveries, so it needs newer_wins"
        )
    return watermark


def _compute_delivery_watermarks(
    feed_df: DataFrame, config: SourceConfig, watermark: Mark, delivery_col: str
) -> list[dict]:
    """Compute the watermark before and after each delivery.

    Each watermark depends on the previous one: filtering out a key's last row lets an earlier row
    survive deduplication. A row survives when the watermark is at or above its `lower_bound` (the
    maximum date among later rows with the same key) and below its own date. Only the minimum lower
    bound per delivery and date is therefore needed, so the size of the collected summary depends
    on the number of dates rather than the number of rows.
    """
    current = date.fromisoformat(watermark.value)
    key_cols = [quoted(name) for name in config.key]
    is_candidate = _has_key(config.key) & (named(watermark.column) > lit(current))
    latest_first = Window.partitionBy(*key_cols, delivery_col).orderBy(desc("__last"))
    lower_bound = F.max("__date").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = (
        feed_df.groupBy(
            *key_cols,
            delivery_col,
            when(is_candidate, named(watermark.column)).alias("__date"),
        )
        .agg(F.max(build_sort_key([*config.order_by, POSITION_COL])).alias("__last"))
        .select(
            delivery_col, "__date", coalesce(lower_bound, lit(current)).alias("__floor")
        )
        .groupBy(delivery_col, "__date")
        .agg(F.min("__floor"))
    )
    bounds_by_delivery: dict[date, dict[date | None, date]] = defaultdict(dict)
    for delivery_date, row_date, min_bound in summary_df.collect():
        bounds_by_delivery[delivery_date][row_date] = min_bound

    watermarks = []
    for delivery_date, bounds in sorted(bounds_by_delivery.items()):
        retained_dates = [
            row_date
            for row_date, bound in bounds.items()
            if row_date and bound <= current
        ]
        previous, current = current, max([current, *retained_dates])
        watermarks.append(
            {
                delivery_col: delivery_date,
                "mark_before": previous,
                "mark_after": current,
            }
        )
    return watermarks


def _compute_delivery_counts(
    flagged_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    delivery_col: str,
) -> DataFrame:
    quoted_keys = [quoted(name) for name in key_cols]
    is_new = col(_IS_NEW)
    has_key = _has_key(key_cols)
    counts_df = flagged_df.groupBy(delivery_col, "mark_before", "mark_after").agg(
        count("*").alias("source_count"),
        count_if(~is_new).alias("skipped"),
        count_if(is_new & ~has_key).alias("rejected"),
        count_distinct(*(when(is_new, col(name)) for name in quoted_keys)).alias(
            "merged"
        ),
    )
    # Count each key on the day it is first inserted; a sentinel date sorts existing keys first.
    added_df = (
        flagged_df.filter(is_new & has_key)
        .select(*quoted_keys, delivery_col)
        .union(existing_df.select(*quoted_keys, expr("DATE'0001-01-01'")))
        .groupBy(*quoted_keys)
        .agg(F.min(delivery_col).alias(delivery_col))
        .groupBy(delivery_col)
        .agg(count("*").alias("added"))
    )
    running_total = coalesce(F.sum("added").over(Window.orderBy(delivery_col)), lit(0))
    return (
        counts_df.join(added_df, delivery_col, "full")
        .withColumn("target_rows", running_total)
        .filter("source_count IS NOT NULL")
        .drop("added")
    )


def _has_key(key_cols: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols))
