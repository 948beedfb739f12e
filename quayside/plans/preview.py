"""Preview source schemas and validation results without loading any data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame

from quayside.config import SourceConfig
from quayside.frames import from_records
from quayside.functions.columns import get_data_schema
from quayside.plans.load import validate_source
from quayside.plans.parallel import map_valid_configs
from quayside.sources.registry import Sources


def describe_sources(sources: Sources, configs: Sequence[SourceConfig]) -> DataFrame:
    """Return one row per column of each readable source, with its type and the record count."""

    def describe_source(config: SourceConfig) -> list[dict]:
        source_df = sources.read(config)
        record_count = source_df.count()
        return [
            {
                "config_id": config.config_id,
                "position": position,
                "column_name": field.name,
                "data_type": field.dataType.simpleString().removesuffix("_ntz"),
                "record_count": record_count,
            }
            for position, field in enumerate(get_data_schema(source_df), start=1)
        ]

    return from_records(
        sources.spark,
        chain.from_iterable(map_valid_configs(sources.spark, configs, describe_source)),
        "config_id BIGINT, position INT, column_name STRING, data_type STRING, record_count BIGINT",
    )


def dry_run(sources: Sources, configs: Sequence[SourceConfig]) -> DataFrame:
    """Return the validation counts and status of each readable source. Nothing is written."""

    def compute_metrics(config: SourceConfig) -> dict:
        validation = replace(validate_source(sources.read(config), config), marks=())
        return {"config_id": config.config_id, **validation.summary().first().asDict()}

    return from_records(
        sources.spark,
        map_valid_configs(sources.spark, configs, compute_metrics),
        "config_id BIGINT, source_count BIGINT, rejected_count BIGINT, duplicate_count BIGINT,"
        " final_count BIGINT, status STRING",
    )
