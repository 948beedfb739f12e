from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from quayside import Sources, Table, Warehouse
from quayside.frames import as_schema, from_records
from tests import odd_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test queries are too short to amortize the cost of the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with task retries and a non-UTC time zone that exposes timestamp shifts."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def given_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("none"), empty=True)


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the provided, edge-case and empty input datasets."""
    if request.param == "given":
        return str(request.getfixturevalue("given_data") / "sf0.001")
    return request.getfixturevalue("odd_data" if request.param == "odd" else "no_data")


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """`frame(ddl, *rows)` creates a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, *rows: tuple) -> DataFrame:
        column_names = as_schema(ddl).names
        return from_records(spark, (dict(zip(column_names, row)) for row in rows), ddl)

    return create_df


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """`set_conf(name, value)` overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def land(tmp_path) -> Callable[..., str]:
    """`land(folder, {file_name: content})` writes landing files and returns the folder path."""

    def write_files(folder: str, files: dict[str, str | bytes]) -> str:
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        for name, content in files.items():
            path = tmp_path / folder / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / folder)

    return write_files


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    return Sources(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))
