"""Find overlapping time intervals without comparing every pair within a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr

from quayside.scratch import materialise

# Cell size grows by a factor of 2**_GRID_STEP from one grid level to the next.
_GRID_STEP = 5


def find_overlapping_pairs(
    df: DataFrame, key: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return overlapping interval pairs per key as `key`, `first`, `second`, `overlap_seconds`.

    `first` and `second` are values of the unique `id_col`, ordered by start time and then by ID.
    Adjacent intervals do not overlap. Zero-length intervals and null keys are ignored.

    Two intervals overlap when the later one starts within the earlier. Each interval is binned on
    the finest grid whose cells are longer than it, so it covers one or two cells, and each start
    time is looked up on every grid in use. Joining on (key, grid, cell) distributes a hot key
    across cells, so cost scales with actual overlaps rather than quadratically with rows per key.
    """
    select_exprs = (
        key,
        f"{id_col} AS name",
        f"{_to_micros(start_col)} AS start",
        f"{_to_micros(end_col)} AS end",
    )
    # Materialise once, since both join sides and the list of grid levels read these rows.
    intervals_df = materialise(
        df.filter(col(end_col) > col(start_col)).selectExpr(*select_exprs)
    )
    grid_level = expr(
        f"CAST(ceil(log2(end - start + 1) / {_GRID_STEP}) * {_GRID_STEP} AS INT)"
    )
    cells = expr("explode(sequence(shiftright(start, grid), shiftright(end, grid)))")
    binned_df = intervals_df.withColumn("grid", grid_level).withColumn("cell", cells)
    starts_df = (
        intervals_df.withColumn(
            "grids", intervals_df.agg(collect_set(grid_level)).scalar()
        )
        .withColumn("grid", explode("grids"))
        .withColumn("cell", expr("shiftright(start, grid)"))
    )
    return (
        binned_df.alias("a")
        .join(starts_df.alias("b"), ["cell", "grid", key])
        .filter("b.start < a.end AND (a.start, a.name) < (b.start, b.name)")
        .selectExpr(
            key,
            "a.name AS first",
            "b.name AS second",
            "(least(a.end, b.end) - b.start) / 1e6 AS overlap_seconds",
        )
    )


def _to_micros(timestamp_col: str) -> str:
    seconds = f"CAST({timestamp_col} - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(18, 6))"
    return f"CAST({seconds} * 1000000 AS BIGINT)"
