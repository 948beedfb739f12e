"""Schemas for the control table and the audit log."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_COUNT = LongType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CONTROL_SCHEMA = _schema(
    config_id=LongType(),
    source_system=_TEXT,
    source_type=_TEXT,
    domain=_TEXT,
    datasource=_TEXT,
    source_schema=_TEXT,
    source_table=_TEXT,
    source_path=_TEXT,
    delimiter=_TEXT,
    header_flag=_TEXT,
    infer_schema=_TEXT,
    sheet_name=_TEXT,
    primary_key=_TEXT,
    load_type=_TEXT,
    ingestion_type=_TEXT,
    partition_column=_TEXT,
    num_partitions=IntegerType(),
    incremental_key_1=_TEXT,
    incremental_value_1=_TEXT,
    incremental_key_2=_TEXT,
    incremental_value_2=_TEXT,
    target_catalog=_TEXT,
    target_schema=_TEXT,
    target_table=_TEXT,
    is_active=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
)

# Defaults applied when a control value is null, the string 'null' or missing.
CONTROL_DEFAULTS = {
    "config_id": 0,
    "source_system": "",
    "source_type": "",
    "domain": "",
    "datasource": "",
    "delimiter": ",",
    "header_flag": "true",
    "infer_schema": "true",
    "load_type": "full",
    "ingestion_type": "batch",
    "num_partitions": 1,
    "target_catalog": "local",
    "target_schema": "bronze",
    "target_table": "",
    "is_active": "Y",
}

AUDIT_SCHEMA = _schema(
    audit_id=LongType(),
    run_id=_TEXT,
    batch_id=_TEXT,
    config_id=LongType(),
    source_system=_TEXT,
    source_table=_TEXT,
    target_table=_TEXT,
    status=_TEXT,
    load_type=_TEXT,
    source_count=_COUNT,
    records_inserted=_COUNT,
    rejected_records=_COUNT,
    validation_status=_TEXT,
    error_message=_TEXT,
    start_time=_TIME,
    end_time=_TIME,
    execution_seconds=DoubleType(),
    batch_date=DateType(),
)
