"""Reports on stored target tables: version diffs, null counts and rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from quayside.functions.columns import named, quoted
from quayside.operators.compare import compare_rows
from quayside.operators.schema import conform_to_schema, widen_schema
from quayside.storage.quarantine import Quarantine
from quayside.storage.table import Table


def diff_versions(
    table: Table, key_cols: Sequence[str], since: int, until: int | None = None
) -> DataFrame:
    """Return the keys that differ between versions `since` and `until` (default: current).

    `change` is 'added', 'removed' or 'changed', and `changed_columns` lists the columns that
    differ, treating a missing row as all null. The key must be unique in both versions. Parts
    shared by both versions are not read, so the cost scales with the loads between them.
    """
    old_df, new_df = table.read_unshared(since, until or table.version().number)
    schema = widen_schema(old_df.schema, new_df.schema)
    value_cols = [name for name in schema.names if name not in key_cols]
    diff_exprs = (
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in value_cols
    )
    changed_columns = array_compact(array(*diff_exprs)).alias("changed_columns")
    return (
        compare_rows(
            conform_to_schema(old_df, schema),
            conform_to_schema(new_df, schema),
            key_cols,
            value_cols,
        )
        .filter("change <> 'same'")
        .select(*map(quoted, key_cols), "change", changed_columns)
    )


def count_nulls(table: Table) -> DataFrame:
    """Return the null count of each stored column, along with the table's total row count."""
    df = table.read()
    null_counts = array(*(count_if(named(name).isNull()) for name in df.columns))
    totals = df.agg(count("*").alias("target_rows"), null_counts.alias("nulls"))
    nulls_by_column = explode(map_from_arrays(lit(df.columns), "nulls"))
    return totals.select(
        nulls_by_column.alias("column_name", "null_rows"), "target_rows"
    )


def rejections(table: Table) -> DataFrame:
    """Summarise quarantined records by file and reason: count, last rejection and an example."""
    rejected = Quarantine(table).records()
    return rejected.groupBy("file_name", "reason").agg(
        count("*").alias("records"),
        F.max("rejected_at").alias("last_rejected_at"),
        F.min(coalesce("raw_text", "fields")).alias("example"),
    )
