"""Validate a source batch before it is written to its target.

Malformed records and rows with null keys are rejected, the last row per key is kept, and new
columns are reported. Invalid rows never block valid ones: a batch fails only if no rows remain.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from quayside.config import Mark
from quayside.frames import wait_for
from quayside.functions.columns import (
    METADATA_COLUMNS,
    FILE_COL,
    MALFORMED_COL,
    POSITION_COL,
    get_data_schema,
    quoted,
)
from quayside.operators.dedupe import keep_last
from quayside.operators.marks import next_watermark
from quayside.operators.schema import SchemaDrift, column_named, find_drift

_REJECTED = "__rejected"
_COPIES = "__copies"


@dataclass(frozen=True)
class ValidationMetrics:
    """Validation results for a batch. `marks` maps each watermark slot to its next value."""

    source_count: int = 0
    rejected_count: int = 0
    duplicate_count: int = 0
    final_count: int = 0
    status: str = "passed"
    marks: Mapping[int, str] = field(default_factory=dict)
    drift: SchemaDrift = SchemaDrift()

    def __str__(self) -> str:
        counts = (
            f"{self.status}: {self.source_count} read, {self.rejected_count} rejected,"
            f" {self.duplicate_count} duplicates, {self.final_count} kept"
        )
        drift = (
            f"{kind} {', '.join(names)}"
            for kind, names in vars(self.drift).items()
            if names
        )
        return "; ".join([counts, *drift])


@dataclass(frozen=True)
class BatchValidation:
    """Lazy validation of a batch. Nothing is computed until a result is requested."""

    source: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    marks: tuple[Mark, ...]
    drift: SchemaDrift
    drops_repeats: bool

    def kept(self) -> DataFrame:
        """Return the valid rows to write, deduplicated if `drops_repeats` is set."""
        if not self.drops_repeats:
            return self.accepted().drop(*METADATA_COLUMNS)
        return keep_last(self.accepted(), self.key, self.order, drop=METADATA_COLUMNS)

    def accepted(self) -> DataFrame:
        """Return well-formed rows with non-null keys, including duplicates."""
        return self.source.filter(f"NOT ({self._is_rejected})")

    def rejected(self) -> DataFrame:
        """Return malformed records and rows with a null in any key column."""
        return self.source.filter(self._is_rejected)

    def with_verdict(self, status_col: str) -> DataFrame:
        """Return all rows, with `status_col` set to 'accepted' or 'rejected'."""
        status = expr(f"IF({self._is_rejected}, 'rejected', 'accepted')")
        return self.source.withColumn(status_col, status).drop(*METADATA_COLUMNS)

    def is_empty(self) -> bool:
        """Return whether the batch has no valid rows and so fails. Stops at the first valid row."""
        # `isEmpty` would open every input split, whereas `take` starts with one.
        return not self.accepted().select().take(1)

    def summary(self, by: Sequence[str] = ()) -> DataFrame:
        """Return counts and status as one row, or one per independently validated `by` group."""
        required_cols = {
            *by,
            *self.key,
            *self.order,
            *(watermark.column for watermark in self.marks),
            MALFORMED_COL,
        }
        projected_df = self.source.select(
            *(quoted(c) for c in self.source.columns if c in required_cols)
        )
        return (
            self._tally(projected_df, by)
            .groupBy(*map(quoted, by))
            .agg(*self._aggregates())
        )

    def measure(self) -> ValidationMetrics:
        """Compute metrics in a separate pass that reads only the columns needed for validation."""
        return self._metrics(self.summary().first().asDict())

    def kept_and_counted(self) -> tuple[DataFrame, Callable[[], ValidationMetrics]]:
        """Return the rows to write and a callable that returns the metrics after the write.

        Metrics are observed during the write, so the source is read once. Do not shuffle again
        before writing: Spark avoids double-counting retried tasks only in a job's final stage.
        """
        observation = Observation()
        valid_df = (
            self._tally(self.source)
            .observe(observation, *self._aggregates())
            .filter(f"NOT {_REJECTED}")
            .drop(_REJECTED, _COPIES, *METADATA_COLUMNS)
        )

        def get_metrics() -> ValidationMetrics:
            values = wait_for(observation)
            return self._metrics(values) if values else self.measure()

        return valid_df, get_metrics

    @property
    def _is_rejected(self) -> str:
        conditions = [f"{quoted(name)} IS NULL" for name in self.key]
        if MALFORMED_COL in self.source.columns:
            conditions.append(f"{MALFORMED_COL} IS NOT NULL")
        return " OR ".join(conditions) or "false"

    def _tally(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Deduplicate if enabled, adding a rejection flag and a source row count to each row."""
        if not self.drops_repeats:
            return df.withColumns({_REJECTED: expr(self._is_rejected), _COPIES: lit(1)})
        # Null out the keys of rejected rows so that they aggregate into a single row.
        masked_keys = {
            c: expr(f"IF({self._is_rejected}, NULL, {quoted(c)})") for c in self.key
        }
        deduped_df = keep_last(
            df.withColumns(masked_keys),
            [*by, *masked_keys],
            self.order,
            copies=_COPIES,
            drop=METADATA_COLUMNS,
        )
        return deduped_df.withColumn(_REJECTED, isnull(quoted(self.key[0])))

    def _aggregates(self) -> list[Column]:
        source_count = f"coalesce(sum({_COPIES}), 0)"
        rejected_count = f"coalesce(sum(IF({_REJECTED}, {_COPIES}, 0)), 0)"
        final_count = f"count(IF({_REJECTED}, NULL, 1))"
        status = f"""
            CASE WHEN {final_count} = 0 THEN 'failed'
                 WHEN {rejected_count} > 0 OR {bool(self.drift.added)} THEN 'warning'
                 ELSE 'passed' END"""
        return [
            expr(f"{source_count} AS source_count"),
            expr(f"{rejected_count} AS rejected_count"),
            expr(
                f"{source_count} - {rejected_count} - {final_count} AS duplicate_count"
            ),
            expr(f"{final_count} AS final_count"),
            expr(f"{status} AS status"),
            *(
                next_watermark(self.source.schema, watermark, ~col(_REJECTED)).alias(
                    f"mark_{watermark.slot}"
                )
                for watermark in self.marks
            ),
        ]

    def _metrics(self, values: Mapping) -> ValidationMetrics:
        values = dict(values)
        watermarks = {
            watermark.slot: values.pop(f"mark_{watermark.slot}")
            for watermark in self.marks
        }
        return ValidationMetrics(
            **values, marks={s: v for s, v in watermarks.items() if v}, drift=self.drift
        )


def validate(
    df: DataFrame,
    key: Sequence[str] = (),
    *,
    keep_repeats: bool = False,
    order_by: Sequence[str] = (),
    marks: Sequence[Mark] = (),
    stored_schema: StructType | None = None,
) -> BatchValidation:
    """Set up validation for a batch. Without a `key`, only malformed records are rejected.

    Deduplication keeps the row with the greatest `order_by` per key, breaking ties by latest
    arrival. Without an explicit arrival order, the DataFrame's row order is used. For each
    watermark in `marks`, the metrics report the greater of its current value and the maximum over
    the kept rows. With `keep_repeats`, null keys are still rejected but duplicates are retained.
    """
    resolve_column = partial(column_named, df)
    if POSITION_COL not in df.columns:
        row_id = monotonically_increasing_id()
        df = df.withColumn(
            POSITION_COL, struct(FILE_COL, row_id) if FILE_COL in df.columns else row_id
        )
    return BatchValidation(
        source=df,
        key=tuple(map(resolve_column, key)),
        order=(*map(resolve_column, order_by), POSITION_COL),
        marks=tuple(
            Mark(resolve_column(watermark.column), watermark.value, watermark.slot)
            for watermark in marks
        ),
        drift=find_drift(get_data_schema(df), stored_schema),
        drops_repeats=bool(key) and not keep_repeats,
    )
