"""Compare two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions.columns import to_struct, quoted


def compare_rows(
    old: DataFrame,
    new: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key in either input, with the key, `old` and `new` structs, and `change`.

    Both inputs must have one row per key. `change` is 'added', 'removed', 'changed' or 'same'.
    Value comparison is null-safe, and strings must match exactly.
    """
    before = old.select(
        *map(quoted, key_columns), to_struct(value_columns).alias("old")
    )
    after = new.select(*map(quoted, key_columns), to_struct(value_columns).alias("new"))
    change_type = expr("""
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
             WHEN old = new THEN 'same' ELSE 'changed' END""")
    return before.join(after, list(key_columns), "full").withColumn(
        "change", change_type
    )
