"""Validate a source and write it by load type, without auditing or saving watermarks."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from quayside.config import Mark, SourceConfig
from quayside.errors import NoNewData, NoValidRows, SchemaConflict
from quayside.functions.columns import (
    FILE_COL,
    get_data_schema,
    get_optional_string_column,
)
from quayside.operators.marks import filter_after_watermarks
from quayside.operators.schema import (
    column_named,
    find_drift,
    find_field,
    retype_empty_columns,
    align_column_names,
)
from quayside.operators.validation import ValidationMetrics, BatchValidation, validate
from quayside.storage.draft import TableTransaction
from quayside.storage.quarantine import Quarantine
from quayside.storage.table import Table
from quayside.storage.versions import Version

log = logging.getLogger(__name__)


def load(df: DataFrame, table: Table, config: SourceConfig) -> ValidationMetrics:
    """Validate and write the rows. Errors leave the target unchanged; see `validate_and_stage`."""
    txn = table.draft()
    metrics = validate_and_stage(df, table, txn, config)
    txn.publish()
    return metrics


def validate_and_stage(
    df: DataFrame,
    table: Table,
    txn: TableTransaction,
    config: SourceConfig,
    run_id: str | None = None,
) -> ValidationMetrics:
    """Validate the rows and stage them in the transaction; they become visible on commit.

    Raises NoValidRows before writing to the target if the batch has no valid rows, or its
    subclass NoNewData if the watermarks filter out every source row. Raises SchemaConflict if
    the source schema is incompatible with the target.
    """
    config.check()
    if not get_data_schema(df).names:
        raise NoValidRows("the source's files hold no record")
    target_schema = txn.version.schema
    if config.load_type != "full":
        df = align_column_names(df, target_schema)
    if config.block_lost_columns:
        _check_no_missing_columns(df, config, target_schema)

    validation = validate_source(
        retype_empty_columns(df, target_schema), config, target_schema
    )
    if validation.is_empty():
        if config.filter_by_mark and validation.source.isEmpty() and not df.isEmpty():
            raise NoNewData("no row lies beyond the mark")
        if config.quarantine:
            Quarantine(table).add(validation.rejected(), run_id)
        raise NoValidRows("no row passed validation")

    metrics = _write_and_count(validation, txn, config)
    if config.quarantine and metrics.rejected_count:
        Quarantine(table).add(validation.rejected(), run_id)
    level = logging.INFO if metrics.status == "passed" else logging.WARNING
    log.log(level, "wrote %s, %s", config.target, metrics)
    return metrics


def validate_source(
    df: DataFrame, config: SourceConfig, target_schema: StructType | None = None
) -> BatchValidation:
    """Validate the rows against the config, first applying its watermark filter if enabled."""
    if config.file_name_column:
        df = df.withColumn(
            config.file_name_column, get_optional_string_column(df, FILE_COL)
        )
    if config.filter_by_mark:
        df = filter_after_watermarks(df, config.marks, config.look_back_days)
    for field in filter(None, (find_field(df.schema, name) for name in config.key)):
        if field.dataType == DoubleType():
            log.warning(
                "the key %s of %s is a double, so keys of over 15 digits may be taken for one;"
                " set wide_types or a type hint",
                field.name,
                config.target,
            )
    return validate(
        df,
        config.key,
        keep_repeats=config.keep_repeats,
        order_by=config.order_by,
        marks=_get_watermarks_to_advance(df.schema, config),
        stored_schema=target_schema,
    )


def write(df: DataFrame, table: Table, config: SourceConfig) -> Version:
    """Write validated rows: overwrite the target, append to it, or merge into it by key."""
    config.check()
    txn = table.draft()
    if config.load_type != "full":
        df = align_column_names(df, txn.version.schema)
    return _add(df, txn, config).publish()


def _add(
    df: DataFrame, txn: TableTransaction, config: SourceConfig
) -> TableTransaction:
    partition_by = config.partition_by and column_named(df, config.partition_by)
    key_cols = [column_named(df, name) for name in config.key]
    if config.load_type == "full":
        return txn.replace(df, partition_by, unique_key=key_cols)
    if config.load_type == "append":
        return txn.append(df, partition_by)
    order_by = config.order_by if config.newer_wins else ()
    return txn.merge(df, key_cols, order_by=order_by, partition_by=partition_by)


def _write_and_count(
    validation: BatchValidation, txn: TableTransaction, config: SourceConfig
) -> ValidationMetrics:
    """Stage valid rows, counting during the write if exact, or else in a pass over the key columns."""
    if (
        config.partition_by or txn.version.partition_by
    ) and config.load_type != "incremental":
        # The write reshuffles by date, and a task retried before that shuffle would double-count.
        _add(validation.kept(), txn, config)
        return validation.measure()
    valid_df, get_metrics = validation.kept_and_counted()
    _add(valid_df, txn, config)
    return get_metrics()


def _check_no_missing_columns(
    df: DataFrame, config: SourceConfig, target_schema: StructType | None
) -> None:
    removed_cols = find_drift(get_data_schema(df), target_schema).removed
    if missing_cols := [
        name for name in removed_cols if name != config.file_name_column
    ]:
        raise SchemaConflict(f"the source lost the columns {', '.join(missing_cols)}")


def _get_watermarks_to_advance(schema: StructType, config: SourceConfig) -> list[Mark]:
    """Return the watermarks to update after a successful load, each with its lower bound.

    A watermark used for filtering initialises automatically and never decreases. Any other is
    informational and tracked only once it has an initial value: it records the maximum of the
    latest incremental load, even if that is lower, and a missing column does not fail the load.
    """
    if config.filter_by_mark:
        return list(config.marks)
    watermarks = []
    for watermark in config.marks:
        if config.load_type != "incremental" or watermark.value is None:
            continue
        if find_field(schema, watermark.column):
            watermarks.append(replace(watermark, value=None))
        else:
            log.warning(
                "%s has no column %r, so that mark stays",
                config.target,
                watermark.column,
            )
    return watermarks
