"""Sketch-based estimates that use a single scan and fixed memory, without shuffling raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from quayside.functions.columns import named, quoted
from quayside.operators.skew import frequent_values
from quayside.reports.audit import HAS_FINITE_DURATION, records

# 2**15 registers: at most 32 kB per sketch, with a standard error of about 0.6%.
_KEY_SKETCH_BITS = 15
# Gives a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def build_key_sketches(feed: DataFrame, day_col: str, key: str) -> DataFrame:
    """Return one row per delivery with exact row counts and a mergeable HLL sketch of its keys."""
    return feed.groupBy(day_col).agg(
        count("*").alias("source_count"),
        count_if(named(key).isNull()).alias("rejected_count"),
        hll_sketch_agg(named(key), _KEY_SKETCH_BITS).alias("sketch"),
    )


def estimate_key_counts(sketches: DataFrame, day_col: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct keys. Filter `sketches` for a date range."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(day_col))
    return sketches.withColumns(
        {
            "delivery_keys": hll_sketch_estimate("sketch"),
            "keys_so_far": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def estimate_duration_percentiles(audit: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 run duration per source system and load type."""
    group_cols = ("source_system", "load_type")
    return (
        records(
            audit,
            f"status = 'success' AND {HAS_FINITE_DURATION}",
            *group_cols,
            "execution_seconds",
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("runs"),
            percentile_approx("execution_seconds", [0.5, 0.95, 0.99], 2000).alias(
                "found"
            ),
        )
        .selectExpr(
            *group_cols, "runs", "found[0] AS p50", "found[1] AS p95", "found[2] AS p99"
        )
    )


def estimate_partition_bounds(
    df: DataFrame, columns: Sequence[str], ranges: int
) -> DataFrame:
    """Estimate bounds that split each integer column into `ranges` partitions of similar size.

    The KLL sketch stores 64-bit integers exactly, so every bound is a value present in the data.
    """
    fractions = ", ".join(f"{i / ranges}D" for i in range(1, ranges))

    def build_bounds_sql(column: str) -> str:
        sketch = f"kll_sketch_agg_bigint({column}, {_QUANTILE_SKETCH_SIZE})"
        quantiles = f"kll_sketch_get_quantile_bigint({sketch}, array({fractions}))"
        return f"IF(count({column}) > 0, {quantiles}, NULL) AS {column}"

    return (
        df.selectExpr(*(build_bounds_sql(quoted(name)) for name in columns))
        .unpivot([], None, "column_name", "bounds")
        .selectExpr("column_name", "posexplode(bounds) AS (place, upper_bound)")
        .selectExpr("column_name", "place + 1 AS bound_no", "upper_bound")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.005
) -> DataFrame:
    """Find all values with a relative frequency of at least `threshold`, and none below half that."""
    result_type = "array<struct<key_value: string, estimated_rows: bigint>>"
    return (
        df.agg(
            *(
                frequent_values(c, 0.75 * threshold).cast(result_type).alias(c)
                for c in columns
            )
        )
        .unpivot([], None, "column_name", "found")
        .selectExpr("column_name", "inline(found)")
        .filter("key_value IS NOT NULL")
    )
