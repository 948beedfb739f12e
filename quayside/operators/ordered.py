"""Skew-resistant window operations over ordered groups.

A standard window sorts each key in a single task, which becomes a straggler when one source has
written a third of the log. Hot keys are therefore split into `slices` that increase with the sort
order, such as time buckets. Each slice is aggregated to one row, these partial aggregates are
carried forward, and the window then runs within each slice. A task processes either one slice of
a hot key or a few rows per slice.

`slices` is null for unsplit keys, or None if no key is split, in which case one window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, coalesce, col, desc, lag, lead, lit, when

from quayside.functions.columns import named, to_struct
from quayside.functions.times import ten_minute_bucket
from quayside.operators.skew import hot_key_condition, salted_left_join

# An aggregate function (F.sum, F.min or F.max) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]

_SLICE = "__slice"
_IS_ROW = "__is_row"


def slice_hot_keys(df: DataFrame, key: Sequence[str], slices: Column) -> Column | None:
    """Apply `slices` only to the hot keys in `df`, which should be cheap to scan."""
    is_hot = hot_key_condition(df, key)
    return None if is_hot is None else when(is_hot, slices)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slices: Column | None,
    aggregates: Mapping[str, RunningAggregate],
    *,
    backwards: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows of the same key.

    The result is null when there are no values to aggregate. With `backwards`, the strictly
    following rows are aggregated instead.
    """
    direction = desc if backwards else asc
    sort_cols = [direction(name) for name in order_by]
    values_df = df.withColumns({name: value for name, (_, value) in aggregates.items()})

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    if slices is None:
        return values_df.withColumns(
            aggregate_over(Window.partitionBy(*key).orderBy(*sort_cols))
        )

    sliced_df = values_df.withColumns({_SLICE: slices, _IS_ROW: lit(True)})
    seed_df = (
        sliced_df.filter(col(_SLICE).isNotNull())
        .groupBy(*key, _SLICE)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            aggregate_over(Window.partitionBy(*key).orderBy(direction(_SLICE)))
        )
    )
    # A seed row aggregating all earlier slices sorts first in each slice and is dropped afterwards.
    slice_window = Window.partitionBy(*key, _SLICE).orderBy(_IS_ROW, *sort_cols)
    combined_df = sliced_df.unionByName(seed_df, allowMissingColumns=True)
    return (
        combined_df.withColumns(aggregate_over(slice_window))
        .filter(_IS_ROW)
        .drop(_SLICE, _IS_ROW)
    )


def with_trailing_values(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slices: Column | None,
    *,
    value: str,
    count: int,
    name: str,
) -> DataFrame:
    """Add an array column `name` with `value` from the previous `count` rows, newest first.

    The array is padded with nulls if there are fewer rows. Most rows need only their own slice.
    The first rows of each slice are recomputed over the boundary rows of all slices.
    """

    def build_lag_array(window: WindowSpec) -> Column:
        return array(
            *(lag(value, offset).over(window) for offset in range(1, count + 1))
        )

    key_window = Window.partitionBy(*key).orderBy(*order_by)
    if slices is None:
        return df.withColumn(name, build_lag_array(key_window))

    slice_window = Window.partitionBy(*key, _SLICE).orderBy(*order_by)
    is_sliced = col(_SLICE).isNotNull()
    sliced_df = df.withColumn(_SLICE, slices).withColumns(
        {
            name: build_lag_array(slice_window),
            "__is_first": is_sliced & lag(lit(False), count, True).over(slice_window),
            "__is_last": is_sliced & lead(lit(False), count, True).over(slice_window),
        }
    )
    boundary_df = sliced_df.filter("__is_first OR __is_last").withColumn(
        name, build_lag_array(key_window)
    )
    combined_df = sliced_df.filter("NOT __is_first").unionByName(
        boundary_df.filter("__is_first")
    )
    return combined_df.drop(_SLICE, "__is_first", "__is_last")


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    *,
    at: str,
    version_order: Sequence[str],
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column `name` with the key's latest version at or before `at`, if any.

    `version_order` must start with the version timestamp column and break all ties. `like` is an
    optional DataFrame that has the same hot keys as `df` but is cheaper to scan.
    """
    version_cols = [
        *version_order,
        *(c for c in versions_df.columns if c not in (key, *version_order)),
    ]
    timeline_df = df.withColumns({"__at": named(at), "__asks": lit(True)}).unionByName(
        versions_df.select(
            key,
            named(version_order[0]).alias("__at"),
            to_struct(version_cols).alias(name),
        ),
        allowMissingColumns=True,
    )
    keys_df = (df if like is None else like).select(key).union(versions_df.select(key))
    slices = slice_hot_keys(keys_df, [key], ten_minute_bucket("__at"))
    filled_df = with_running_aggregates(
        timeline_df, [key], ["__at", "__asks"], slices, {name: (F.max, col(name))}
    )
    return filled_df.filter("__asks").drop("__at", "__asks")


def with_rank(df: DataFrame, column: str, name: str, slices: int = 256) -> DataFrame:
    """Add the global rank by numeric `column`: 1 plus the number of rows with a smaller value.

    Nulls rank first. Rows are counted per value, then split into even slices by quantile.
    """
    value = named(column).cast("double")
    probabilities = [i / slices for i in range(1, slices)]
    quantiles = df.select(value.alias("value")).approxQuantile(
        "value", probabilities, 0.25 / slices
    )
    splits = sorted({-inf, 0.0, *quantiles, inf})
    counts_df = df.groupBy(named(column)).agg(F.count("*").alias("__rows"))
    bucketed_df = Bucketizer(
        splits=splits, inputCol="__value", outputCol="__place"
    ).transform(counts_df.withColumn("__value", value))
    bucket = coalesce("__place", lit(-1))
    cumulative_df = with_running_aggregates(
        bucketed_df, [], [column], bucket, {name: (F.sum, col("__rows"))}
    )
    ranks_df = cumulative_df.select(column, (coalesce(name, lit(0)) + 1).alias(name))
    return salted_left_join(df, ranks_df, column)
