"""Registry that maps a control row's source type to its reader."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.config import SourceConfig
from quayside.errors import ConfigError
from quayside.sources.csv import read_csv
from quayside.sources.excel import read_excel
from quayside.sources.files import FileNames
from quayside.sources.jdbc import read_jdbc
from quayside.sources.json import read_json_lines, read_json_pages
from quayside.sources.parquet import read_parquet
from quayside.sources.rest import (
    Fetch,
    parse_api_records,
    fetch_responses,
    http_get,
    read_recorded_responses,
)
from quayside.sources.text_types import ColumnTypes

Reader = Callable[["Sources", SourceConfig, StructType | None], DataFrame]

READERS: dict[str, Reader] = {}


def reader(source_type: str) -> Callable[[Reader], Reader]:
    """Register the decorated function as a source type's reader. No other change is needed."""

    def register(function: Reader) -> Reader:
        READERS[source_type] = function
        return function

    return register


@dataclass(frozen=True)
class Sources:
    """Reads sources, resolving relative paths against `root` and credentials from `secrets`.

    `fetch` requests API pages, unless a `recording` of the responses is given to replay instead.
    `files` restricts every folder to the named files.
    """

    spark: SparkSession
    root: str | None = None
    secrets: Mapping[str, str] = field(default_factory=lambda: os.environ, repr=False)
    fetch: Fetch = http_get
    recording: DataFrame | None = None
    files: FileNames = None

    def read(
        self, config: SourceConfig, stored_schema: StructType | None = None
    ) -> DataFrame:
        """Read a source into a DataFrame.

        Type inference prefers the target's `stored_schema` wherever the values are compatible,
        unless the load overwrites the target.
        """
        config.check_flags()
        if config.source_type not in READERS:
            supported_types = ", ".join(sorted(READERS))
            raise ConfigError(
                f"source type {config.source_type!r} is not one of {supported_types}"
            )
        target_schema = None if config.load_type == "full" else stored_schema
        return READERS[config.source_type](self, config, target_schema)

    def path(self, config: SourceConfig) -> str:
        """Resolve the source path against `root`, unless it is absolute or a URI."""
        path = _get_required_setting(config, "source_path")
        is_absolute = re.match(r"/|[A-Za-z][\w+.-]*:/", path)
        return (
            path
            if is_absolute or self.root is None
            else f"{self.root.rstrip('/')}/{path}"
        )

    def secret(
        self, config: SourceConfig, name: str, required: bool = False
    ) -> str | None:
        """Look up a secret for the control row's datasource."""
        key = secret_name(config.datasource, name)
        if required and key not in self.secrets:
            raise ConfigError(f"the secret {key} is not set")
        return self.secrets.get(key)


def secret_name(datasource: str, name: str) -> str:
    """Build a secret's key, e.g. CRM_DB_URL for datasource `crm_db` and secret `url`."""
    return re.sub(r"\W", "_", f"{datasource}_{name}").upper()


@reader("csv")
def _read_csv_source(
    sources: Sources, config: SourceConfig, stored_schema: StructType | None
) -> DataFrame:
    return read_csv(
        sources.spark,
        sources.path(config),
        delimiter=config.delimiter,
        header=config.header,
        by_position=config.match_by_position,
        first_columns_only=config.first_columns_only,
        types=_build_column_types(config, stored_schema),
        strict=config.quarantine and config.declared_schema is not None,
        files=sources.files,
    )


@reader("json")
def _read_json_source(
    sources: Sources, config: SourceConfig, _: StructType | None
) -> DataFrame:
    path = sources.path(config)
    schema = config.declared_schema
    if config.records_field:
        return read_json_pages(
            sources.spark, path, config.records_field, schema, sources.files
        )
    return read_json_lines(sources.spark, path, schema, sources.files)


@reader("parquet")
def _read_parquet_source(
    sources: Sources, config: SourceConfig, _: StructType | None
) -> DataFrame:
    return read_parquet(
        sources.spark, sources.path(config), config.declared_schema, sources.files
    )


@reader("excel")
def _read_excel_source(
    sources: Sources, config: SourceConfig, stored_schema: StructType | None
) -> DataFrame:
    return read_excel(
        sources.spark,
        sources.path(config),
        sheet_name=config.sheet_name,
        set_aside=config.quarantine,
        header=config.header,
        types=_build_column_types(config, stored_schema),
        files=sources.files,
    )


@reader("jdbc")
def _read_jdbc_source(
    sources: Sources, config: SourceConfig, _: StructType | None
) -> DataFrame:
    credentials = {name: sources.secret(config, name) for name in ("user", "password")}
    return read_jdbc(
        sources.spark,
        sources.secret(config, "url", required=True),
        ".".join(
            filter(
                None,
                (config.source_schema, _get_required_setting(config, "source_table")),
            )
        ),
        partition_column=config.partition_column,
        num_partitions=config.num_partitions,
        marks=config.marks if config.filter_by_mark else (),
        look_back_days=config.look_back_days,
        properties={
            name: value for name, value in credentials.items() if value is not None
        },
    )


@reader("api")
def _read_api_source(
    sources: Sources, config: SourceConfig, _: StructType | None
) -> DataFrame:
    path = _get_required_setting(config, "source_path")
    records_field = config.records_field or "data"
    token = sources.secret(config, "token", required=sources.recording is not None)
    if sources.recording is not None:
        responses = read_recorded_responses(sources.recording, path, token)
    else:
        responses = fetch_responses(
            sources.spark,
            f"{sources.secret(config, 'url', required=True).rstrip('/')}/{path.lstrip('/')}",
            token=token,
            records_field=records_field,
            connections=max(config.num_partitions, 1),
            fetch=sources.fetch,
        )
    return parse_api_records(responses, records_field, config.declared_schema)


def _build_column_types(
    config: SourceConfig, stored_schema: StructType | None
) -> ColumnTypes:
    explicit_types = (config.declared_schema, config.type_hints)
    return ColumnTypes(
        *explicit_types, config.infer_types, stored_schema, config.wide_types
    )


def _get_required_setting(config: SourceConfig, setting: str) -> str:
    if not getattr(config, setting):
        raise ConfigError(f"a {config.source_type} source needs a {setting}")
    return getattr(config, setting)
