"""Scalability tests: scan and shuffle counts, pushdown, skew handling and shared storage."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from quayside import Mark, SourceConfig, Target, load, validate
from quayside.errors import ConfigError
from quayside.jobs import audit, control, quality, watermarks
from quayside.jobs.common.warehouses import count_target_rows
from quayside.operators.merge import (
    filter_to_key_range,
    merge_in_ranges,
    merge_rows,
    observe_key_range,
)
from quayside.operators.ordered import slice_hot_keys
from quayside.operators.skew import SALT, hot_key_condition, add_join_salt
from quayside.paths import SharedPath
from quayside.scratch import new_scratch_dir, staged
from tests.compare import get_query_plan, collect_sorted_tuples

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    df = spark.range(ROW_COUNT, numPartitions=24)
    return df.selectExpr("id", f"IF(id < {ROW_COUNT // 3}, 0, id) AS key")


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}$", get_query_plan(df), re.MULTILINE))


def get_max_group_size(df, *columns) -> int:
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("load_type", ["full", "append", "incremental"])
def test_load_scans_source_once(spark, table, skewed, load_type):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    config = SourceConfig(
        Target("t"), load_type=load_type, key=("key",), marks=(Mark("id", "0"),)
    )
    load(skewed, table, config)
    metrics = load(skewed.mapInArrow(count_rows, skewed.schema), table, config)
    # The only read beyond the full scan is the emptiness check, which stops at the first valid row.
    assert metrics.source_count == ROW_COUNT <= rows_read.value < 1.1 * ROW_COUNT


@pytest.mark.parametrize(
    ("has_key", "is_empty", "splits"),
    [("true", False, 1), ("id = 79", False, 8), ("id < 0", True, 8)],
)
def test_is_empty_scans_partitions_only_as_needed(spark, has_key, is_empty, splits):
    partitions_read = spark.sparkContext.accumulator(0)

    def count_partitions(batches):
        partitions_read.add(1)
        yield from batches

    df = spark.range(80, numPartitions=8).selectExpr(f"IF({has_key}, id, NULL) AS key")
    # Sorting consumes each opened partition fully; Python only reports the accumulator at the end.
    df = df.mapInArrow(count_partitions, "key BIGINT").sortWithinPartitions("key")
    assert (validate(df, ["key"]).is_empty(), partitions_read.value) == (
        is_empty,
        splits,
    )


@pytest.mark.parametrize(
    ("key", "kept"), [((), ROW_COUNT), (("key",), 2 * ROW_COUNT // 3 + 1)]
)
def test_retried_tasks_count_and_write_rows_exactly_once(table, skewed, key, kept):
    def fail_after_last_batch(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() in (5, 20) and task.attemptNumber() == 0:
            raise OSError("lost for the test")

    df = skewed.mapInArrow(fail_after_last_batch, skewed.schema)
    metrics = load(df, table, SourceConfig(Target("t"), key=key))
    assert (metrics.source_count, metrics.final_count, table.read().count()) == (
        ROW_COUNT,
        kept,
        kept,
    )


def test_merge_reuses_deduplication_shuffle(spark, skewed):
    target_df = spark.range(ROW_COUNT).selectExpr("id", "-id AS key")
    merged_df = merge_rows(
        target_df, validate(skewed, ["key"]).kept(), ["key"], stored_is_unique=True
    )
    assert count_plan_nodes(merged_df, "Exchange") == 2
    assert "partial_max_by" in get_query_plan(merged_df)


def test_range_partitioned_merge_shuffles_once(spark):
    target_df = spark.range(ROW_COUNT).withColumn("own", -col("id"))
    batch_df = spark.range(0, 2 * ROW_COUNT, 2)
    merged_df = merge_in_ranges(target_df, batch_df, ["id"], 4)
    assert (
        count_plan_nodes(merged_df, "Exchange")
        == count_plan_nodes(merged_df, "Sort")
        == 1
    )
    key_ranges = sorted(
        merged_df.groupBy(spark_partition_id()).agg(F.min("id"), F.max("id")).collect()
    )
    bounds = [bound for _, *key_range in key_ranges for bound in key_range]
    assert len(key_ranges) == 4 and bounds == sorted(set(bounds))


@pytest.mark.parametrize("is_reported", [True, False])
def test_batch_key_range_filter_is_pushed_down(spark, table, monkeypatch, is_reported):
    if not is_reported:
        monkeypatch.setattr("quayside.operators.merge.wait_for", lambda _: {})
    table.replace(spark.range(100))
    observation = Observation()
    with staged(observe_key_range(spark.range(9, 21), "id", observation)) as batch_df:
        filtered_df = filter_to_key_range(table.read(), batch_df, "id", observation)
    assert "And(GreaterThanOrEqual(id,9),LessThanOrEqual(id,20))" in get_query_plan(
        filtered_df
    )


def test_salting_spreads_hot_key_and_replicates_only_its_matching_row(skewed):
    keys_df = skewed.select("key").distinct()
    salted_df, replicated_df = add_join_salt(skewed, keys_df, ["key"])
    assert get_max_group_size(salted_df, "key", SALT) <= ROW_COUNT / 24
    assert replicated_df.filter("key <> 0").count() == keys_df.count() - 1


def test_only_hot_keys_are_sliced(skewed):
    slice_col = slice_hot_keys(skewed, ["key"], expr("id DIV 500"))
    assert get_max_group_size(skewed, "key", slice_col) == 500
    assert skewed.filter(slice_col.isNotNull()).count() == ROW_COUNT // 3
    assert slice_hot_keys(skewed, ["id"], expr("id DIV 500")) is None


@pytest.mark.parametrize("partitions", [1000, 100_000])
def test_hot_key_is_detected_by_row_count_despite_small_share(
    spark, set_conf, partitions
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    df = spark.range(ROW_COUNT, numPartitions=4).selectExpr("IF(id < 90, 0, id) AS key")
    assert hot_key_condition(df, ["key"]) is None
    assert df.filter(hot_key_condition(df, ["key"], many_rows=60)).count() == 90
    assert hot_key_condition(df.filter("key < 0"), ["key"]) is None


def test_watermark_filter_is_pushed_down(spark, given_data):
    plan = get_query_plan(
        watermarks.watermark_filter(spark, str(given_data / "sf0.001"))
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(txn_date,2024-03-31\)", plan)


def test_validation_metrics_read_only_key_columns(spark, odd_data):
    plan = get_query_plan(quality.validation_metrics(spark, odd_data))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<landed_on:date,txn_id:bigint>"
    ]


def test_target_row_counts_use_parquet_footers(spark, warehouse):
    config = SourceConfig(Target("t"), config_id=1)
    original_conf = spark.conf.getAll
    warehouse.table(config.target).replace(spark.range(ROW_COUNT))
    counts_df = count_target_rows(warehouse, [config], "n")
    assert "PushedAggregation: [COUNT(*)]" in get_query_plan(counts_df)
    assert (
        collect_sorted_tuples(counts_df) == [(1, ROW_COUNT)]
        and spark.conf.getAll == original_conf
    )


def test_target_row_counts_use_one_version_and_include_nulls_and_duplicates(
    warehouse, frame
):
    targets = [(1, "dated"), (2, "empty"), (3, "absent"), (4, "plain"), (4, "dated")]
    configs = [
        SourceConfig(Target(name), config_id=config_id) for config_id, name in targets
    ]
    df = frame("id INT, day DATE", (None, None), *[(1, date(2024, 4, 1))] * 2)
    partitioned = warehouse.table(Target("dated"))
    unpartitioned = warehouse.table(Target("plain"))
    warehouse.table(Target("empty")).replace(df.limit(0))
    partitioned.replace(df, "day")
    unpartitioned.replace(df)
    before_df = count_target_rows(warehouse, configs, "before")
    partitioned.append(frame("id BIGINT, day DATE", (2**40, None)))
    unpartitioned.replace(df.limit(1))
    unpartitioned.append(df.limit(0))
    counts_df = before_df.join(
        count_target_rows(warehouse, configs, "after"), "config_id", "full"
    )
    assert collect_sorted_tuples(counts_df) == [(1, 3, 4), (4, 6, 5)]


@pytest.mark.parametrize(
    "job",
    [
        audit.overlapping_runs,
        audit.audit_failed,
        control.run_settings_as_of,
        quality.orphan_references,
    ],
)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, odd_data, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_query_plan(job(spark, odd_data))
    )


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with staged(spark.range(1, numPartitions=1)) as staged_df:
        (file,) = staged_df.inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file
    assert not SharedPath(spark, file).exists()


def test_cluster_without_checkpoint_dir_raises_config_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "rows")
