"""Tests for the JDBC source, using an in-memory Derby database in the Spark JVM."""

from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id

from quayside import Mark, SourceConfig, Sources, Target, run_source
from quayside.errors import ConfigError
from quayside.operators.marks import filter_after_watermarks
from quayside.reports.estimates import estimate_partition_bounds
from quayside.sources.jdbc import read_jdbc
from tests.compare import get_query_plan, collect_sorted_tuples

SOURCE_SCHEMA = "id BIGINT, part BIGINT, changed TIMESTAMP_NTZ"
SOURCE_ROWS = [
    (index, part, datetime(2024, 3, 31, index))
    for index, part in enumerate([None, -5, 0, 1, 2, 3, 4, 5, 6, 7, 1000])
]
JDBC_CONFIG = SourceConfig(
    Target("copy"),
    source_type="jdbc",
    datasource="core-db",
    source_table="items",
    partition_column="part",
    num_partitions=3,
    load_type="incremental",
    key=("id",),
    marks=(Mark("changed", "2024-03-31 07:00:00"),),
    filter_by_mark=True,
)


@pytest.fixture(scope="module")
def url(spark, frame) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    frame(SOURCE_SCHEMA, *SOURCE_ROWS).coalesce(1).write.jdbc(jdbc_url, "items")
    frame(SOURCE_SCHEMA).write.jdbc(jdbc_url, "nothing")
    return jdbc_url


@pytest.mark.parametrize(("column", "ranges"), [(None, 1), ("PART", 4), ("changed", 3)])
def test_reads_each_row_once_regardless_of_partitioning(spark, url, column, ranges):
    df = read_jdbc(spark, url, "items", partition_column=column, num_partitions=ranges)
    assert df.rdd.getNumPartitions() == ranges
    assert collect_sorted_tuples(df) == SOURCE_ROWS


def test_estimated_bounds_balance_partitions_for_skewed_keys(spark, url, frame):
    bounds = [
        row.upper_bound
        for row in estimate_partition_bounds(
            frame(SOURCE_SCHEMA, *SOURCE_ROWS), ["part"], 3
        ).collect()
    ]
    df = read_jdbc(spark, url, "items", partition_column="part", upper_bounds=bounds)
    assert collect_sorted_tuples(df) == SOURCE_ROWS
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect()) <= 5
    )


def test_partitioned_read_of_empty_table_returns_no_rows(spark, url):
    assert read_jdbc(
        spark, url, "nothing", partition_column="part", num_partitions=4
    ).isEmpty()


def test_watermark_filter_is_pushed_down(spark, url):
    df = filter_after_watermarks(read_jdbc(spark, url, "items"), JDBC_CONFIG.marks)
    assert "*GreaterThan(changed,2024-03-31T07:00)" in get_query_plan(df)


def test_small_incremental_read_uses_all_partitions(spark, url):
    watermarks = [Mark("changed", "2024-03-31 04:00:00")]
    df = read_jdbc(
        spark, url, "items", partition_column="id", num_partitions=3, marks=watermarks
    )
    assert collect_sorted_tuples(df) == SOURCE_ROWS
    assert (
        filter_after_watermarks(df, watermarks)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 3
    )


def test_run_source_loads_new_rows_and_stores_watermark(spark, url, warehouse):
    warehouse.control.add(JDBC_CONFIG)
    result = run_source(
        warehouse, Sources(spark, secrets={"CORE_DB_URL": url}), JDBC_CONFIG.config_id
    )
    assert result.metrics.source_count == 3
    assert (
        collect_sorted_tuples(warehouse.table(JDBC_CONFIG.target).read())
        == SOURCE_ROWS[8:]
    )
    assert warehouse.control.get(JDBC_CONFIG.config_id).marks == (
        Mark("changed", "2024-03-31 10:00:00"),
    )


def test_missing_secret_error_includes_secret_name(spark):
    with pytest.raises(ConfigError, match="CORE_DB_URL"):
        Sources(spark, secrets={}).read(JDBC_CONFIG)
