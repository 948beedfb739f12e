"""Data quality reports that profile a source and preview validation and merge results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    translate,
    trim,
)

from quayside.frames import empty, union_all
from quayside.functions.columns import named, quoted
from quayside.operators.compare import compare_rows
from quayside.operators.schema import find_drift
from quayside.operators.skew import salted_left_join

_DRIFT_COLUMNS = "column_name STRING, change STRING, source_type STRING, target_type STRING, filled_rows BIGINT"


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's nulls, exact distinct values and rows lost if it were used as the key.

    All columns are profiled in one scan. Each value is unpivoted into a narrow row with one column
    per data type, and equal values are partially aggregated in each task before the shuffle.
    """
    data_types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))
    stack_args = ", ".join(
        f"{i}, "
        + ", ".join(
            quoted(name) if data_type == col_type else "NULL"
            for data_type in data_types
        )
        for i, (name, col_type) in enumerate(df.dtypes)
    )
    value_cols = [f"slot_{i}" for i in range(len(data_types))]
    has_value = " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols)
    column_stats = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (number, {', '.join(value_cols)})"
        )
        .groupBy("number", *value_cols)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            expr(f"sum(IF({has_value}, 0, count)) AS null_count"),
            expr(f"count_if({has_value}) AS distinct_count"),
        )
    )
    # Left join from the column list so that every column is reported even for an empty table.
    column_names = posexplode(lit(df.columns)).alias("number", "column_name")
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(column_stats, "number", "left")
        .drop("number")
        .fillna(0)
        .withColumn("lost_as_key", expr("row_count - distinct_count"))
        .withColumn("usable_as_key", expr("lost_as_key = 0"))
    )


def report_schema_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Report added, removed and retyped columns, with the number of non-null values affected."""
    drift = find_drift(source.schema, target.schema)
    source_changes = dict.fromkeys(drift.added, "added") | dict.fromkeys(
        drift.retyped, "retyped"
    )

    def summarise_changes(df: DataFrame, changes: Mapping[str, str]) -> DataFrame:
        entries = (
            struct(
                lit(name).alias("column_name"),
                lit(change).alias("change"),
                lit(dict(source.dtypes).get(name)).cast("string").alias("source_type"),
                lit(dict(target.dtypes).get(name)).cast("string").alias("target_type"),
                count(named(name)).alias("filled_rows"),
            )
            for name, change in changes.items()
        )
        return df.agg(array(*entries).alias("lines")).select(inline("lines"))

    sides = (
        (source, source_changes),
        (target, dict.fromkeys(drift.removed, "removed")),
    )
    summaries = [summarise_changes(df, changes) for df, changes in sides if changes]
    return (
        union_all(summaries)
        if summaries
        else empty(source.sparkSession, _DRIFT_COLUMNS)
    )


def find_duplicate_conflicts(
    df: DataFrame, key_cols: Sequence[str], arrival_col: str, changed_at_col: str
) -> DataFrame:
    """Report each duplicate key's row count, distinct version count and retained row, and whether
    deduplication drops a row that was changed more recently than the retained one."""
    content_cols = [quoted(name) for name in df.columns if name != arrival_col]
    versions = (
        df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols))
        .groupBy(*content_cols)
        .agg(count("*").alias("__copies"), F.max(named(arrival_col)).alias("__arrival"))
    )
    latest_ts = F.max(named(changed_at_col))
    retained_ts = max_by(named(changed_at_col), "__arrival")
    return (
        versions.groupBy(*map(quoted, key_cols))
        .agg(
            F.sum("__copies").alias("copies"),
            count("*").alias("versions"),
            F.max("__arrival").alias(f"kept_{arrival_col}"),
            (~latest_ts.eqNullSafe(retained_ts)).alias("drops_newer"),
        )
        .filter("copies > 1")
    )


def find_key_collisions(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Find string keys that differ only in ASCII case or in leading and trailing spaces.

    `tables` maps each output count column to the DataFrame whose rows it counts.
    """
    all_keys = union_all(
        [
            df.select(named(key), lit(name).alias("__table"))
            for name, df in tables.items()
        ]
    )
    normalised_key = translate(trim(named(key)), ascii_uppercase, ascii_lowercase)
    return (
        all_keys.filter(named(key).isNotNull())
        .groupBy(named(key))
        .agg(*(count_if(col("__table") == name).alias(name) for name in tables))
        .withColumn("folded_key", normalised_key)
        .withColumn("spellings", count("*").over(Window.partitionBy("folded_key")))
        .filter("spellings > 1")
        .select(named(key), "folded_key", "spellings", *tables)
    )


def find_orphans(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], like: DataFrame | None = None
) -> DataFrame:
    """Return fact rows whose foreign key is missing from a dimension. Null keys are not orphans.

    `dimensions` maps each output flag to a single-column DataFrame whose column name matches the
    foreign key. `like` is used for skew detection: it should have the same hot keys as `facts`
    but be cheaper to scan.
    """
    like = facts if like is None else like
    for flag_col, dimension in dimensions.items():
        (join_key,) = dimension.columns
        joined = salted_left_join(
            facts,
            dimension.distinct().withColumn(flag_col, lit(False)),
            join_key,
            like=like,
        )
        facts = joined.withColumn(
            flag_col, coalesce(flag_col, named(join_key).isNotNull())
        )
    return facts.filter(" OR ".join(dimensions))


def reconcile(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    *,
    by: str,
    amount: str,
    compared: Sequence[str] = (),
) -> DataFrame:
    """Count source-only, target-only, matching and differing keys per `by` group, and sum `amount`
    before and after a merge. A key is assigned to the group of its source row, if it has one.
    """

    def merged_value_sql(name: str) -> str:
        return f"IF(new IS NULL, old.{quoted(name)}, new.{quoted(name)})"

    return (
        compare_rows(
            target, source, key_cols, list(dict.fromkeys([by, amount, *compared]))
        )
        .groupBy(expr(merged_value_sql(by)).alias(by))
        .agg(
            expr("count_if(change = 'added') AS source_only"),
            expr("count_if(change = 'removed') AS target_only"),
            expr("count_if(change = 'same') AS same_rows"),
            expr("count_if(change = 'changed') AS different_rows"),
            expr(f"coalesce(sum(old.{quoted(amount)}), 0) AS amount_before"),
            expr(f"coalesce(sum({merged_value_sql(amount)}), 0) AS amount_after"),
        )
    )
