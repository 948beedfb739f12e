"""Helpers for creating, combining and observing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from threading import Thread
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OBSERVATION_TIMEOUT_SECONDS = 60


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_arrow_table(
    records: Iterable[Mapping[str, Any]], schema: StructType
) -> pa.Table:
    """Convert a small set of records to an Arrow table. Missing fields become null."""
    return pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow to avoid starting Python workers."""
    schema = as_schema(schema)
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return from_records(spark, [], schema)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, using a balanced tree to keep planning cheap for many inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the caller's configuration."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def wait_for(observation: Observation) -> dict:
    """Wait for the observed metrics, returning an empty dict on timeout or if there are none.

    Metrics arrive as a listener event, which Spark may drop under heavy load. A plan that Spark
    optimises to an empty relation reports no metrics at all.
    """
    metrics: dict = {}

    def fetch_metrics() -> None:
        with suppress(Py4JJavaError):
            metrics.update(observation.get)

    thread = Thread(target=fetch_metrics, daemon=True)
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return metrics
