"""Tests for versioned tables: writes are atomic and earlier versions remain readable."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, lit

from quayside import SourceConfig, Table, Target, load
from quayside.errors import ConcurrentWrite, ConfigError, SchemaConflict
from quayside.functions.times import utc_now
from quayside.reports.targets import diff_versions
from quayside.storage.data_files import RANGE_COL
from tests.compare import get_query_plan, collect_sorted_tuples

ID_TEXT_SCHEMA = "id BIGINT, text STRING"
ID_DAY_SCHEMA = "id BIGINT, day DATE"
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
FRIDAY = date(2024, 4, 5)


def get_data_files(table: Table, condition: str = "true") -> set[str]:
    return {
        uri
        for (uri,) in table.read().filter(condition).select(input_file_name()).collect()
    }


def test_missing_table_has_no_history_and_cannot_be_read_or_restored(table):
    assert not table.exists() and table.history() == []
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(LookupError):
        table.restore(3)


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(table, frame):
    table.replace(frame(ID_TEXT_SCHEMA, (1, "old")))
    snapshot_df = table.read()
    table.replace(frame("other DOUBLE", (2.5,)))
    assert table.read().columns == ["other"]
    assert (
        collect_sorted_tuples(snapshot_df)
        == collect_sorted_tuples(table.read(1))
        == [(1, "old")]
    )


def test_failed_or_uncommitted_write_is_not_visible(table, frame, spark):
    table.replace(frame(ID_TEXT_SCHEMA, (1, "old")))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).selectExpr(
                "id", "IF(id = 7, raise_error('lost'), '') AS text"
            )
        )
    table.draft().replace(frame(ID_TEXT_SCHEMA, (2, "never published")))
    assert collect_sorted_tuples(table.read()) == [(1, "old")]


def test_second_concurrent_writer_fails_and_leaves_no_orphan_files(table, frame):
    first_txn, second_txn = (
        table.draft().append(frame(ID_TEXT_SCHEMA, (id_, ""))) for id_ in (1, 2)
    )
    first_txn.publish()
    with pytest.raises(ConcurrentWrite):
        second_txn.publish()
    assert collect_sorted_tuples(table.read(), "id") == [(1,)]
    assert table.unused_folders(keep=1) == []


def test_append_widens_types_without_rewriting_existing_files(table, frame):
    narrow_schema = (
        "n INT, x INT, at DATE, price DECIMAL(3, 1), s STRUCT<a: INT>, gone STRING"
    )
    wide_schema = "N BIGINT, x DOUBLE, at TIMESTAMP_NTZ, price DECIMAL(20, 2), s STRUCT<b: INT, a: INT>"
    noon = datetime(2024, 4, 1, 12)
    table.append(frame(narrow_schema, (1, 2, MONDAY, Decimal("1.5"), {"a": 3}, "g")))
    files_before = get_data_files(table)
    table.append(
        frame(wide_schema, (2**40, 0.5, noon, Decimal("0.25"), {"b": 4, "a": 5}))
    )
    assert files_before < get_data_files(table)
    assert collect_sorted_tuples(table.read()) == [
        (1, 2.0, datetime(2024, 4, 1), Decimal("1.50"), (3, None), "g"),
        (2**40, 0.5, noon, Decimal("0.25"), (5, 4), None),
    ]


def test_filters_on_widened_columns_match_existing_rows(table, frame):
    table.append(frame("n INT, x INT", (7, 7)))
    table.append(frame("n BIGINT, x DOUBLE", (2**40, 9.5)))
    assert collect_sorted_tuples(
        table.read().filter(f"n < {2**32 + 1} AND x < 7.5")
    ) == [(7, 7.0)]


def test_incompatible_type_change_raises_schema_conflict(table, frame):
    table.append(frame(ID_TEXT_SCHEMA, (1, "a")))
    with pytest.raises(
        SchemaConflict, match="id is stored as bigint but came as string"
    ):
        table.append(frame("id STRING", ("x",)))


def test_merge_is_idempotent(table, frame):
    table.merge(
        frame("id BIGINT, text STRING, own INT", (1, "a", 1), (2, "b", 2)), ["id"]
    )
    for _ in range(2):
        table.merge(
            frame("id BIGINT, text STRING, new INT", (2, None, 7), (3, "c", 8)), ["id"]
        )
        assert collect_sorted_tuples(table.read()) == [
            (1, "a", 1, None),
            (2, None, 2, 7),
            (3, "c", None, 8),
        ]


def test_merge_updates_all_duplicates_of_matched_key(table, frame):
    for _ in range(2):
        table.append(frame(ID_TEXT_SCHEMA, (None, "a"), (1, "a")))
    table.merge(frame(ID_TEXT_SCHEMA, (1, "b"), (2, "b")), ["id"])
    assert collect_sorted_tuples(table.read()) == [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (2, "b"),
    ]


def test_upserting_highest_keys_rewrites_at_most_ten_percent_of_files(table, spark):
    config = SourceConfig(Target("t"), load_type="incremental", key=("id",))
    load(spark.range(200_000).withColumn("text", lit("old")), table, config)
    for text in ("new", "newer"):
        files_before = get_data_files(table)
        load(spark.range(199_800, 200_001).withColumn("text", lit(text)), table, config)
        assert len(files_before & get_data_files(table)) >= 0.9 * len(files_before)
    assert collect_sorted_tuples(table.read().groupBy("text").count()) == [
        ("newer", 201),
        ("old", 199_800),
    ]
    changes_df = diff_versions(table, ["id"], since=1).groupBy("change").count()
    assert collect_sorted_tuples(changes_df) == [("added", 1), ("changed", 200)]


@pytest.mark.parametrize(
    "key_type, keys",
    [
        ("BIGINT", [-(2**63), 2**53 + 1, 2**63 - 1]),
        ("STRING", ["", " a", "\U0001f600"]),
        ("DATE", [date(1, 1, 1), MONDAY, date(9999, 12, 31)]),
        ("DOUBLE", [-0.5, 0.1, float("inf")]),
    ],
)
def test_merge_matches_min_and_max_keys_without_extra_aggregation(
    table, frame, monkeypatch, key_type, keys
):
    schema, (min_key, mid_key, max_key) = f"id {key_type}, text STRING", keys
    table.merge(frame(schema, *((key, "old") for key in [None, *keys])), ["id"])
    batch_df = frame(schema, (None, "new"), (min_key, "new"), (max_key, "new"))
    monkeypatch.setattr(
        type(batch_df), "agg", lambda *_: pytest.fail("the batch was aggregated")
    )
    table.merge(batch_df, ["id"])
    expected = [
        (None, "new"),
        (None, "old"),
        (min_key, "new"),
        (mid_key, "old"),
        (max_key, "new"),
    ]
    assert collect_sorted_tuples(table.read()) == expected


@pytest.mark.parametrize("rows", [[], [(None, "new")]])
def test_merging_empty_or_null_key_batch_rewrites_no_files(table, frame, rows):
    table.merge(frame(ID_TEXT_SCHEMA, (None, "old"), (1, "old")), ["id"])
    files_before = get_data_files(table)
    table.merge(frame(ID_TEXT_SCHEMA, *rows), ["id"])
    assert collect_sorted_tuples(table.read()) == [*rows, (None, "old"), (1, "old")]
    assert files_before <= get_data_files(table)


def test_merge_moves_rows_between_partitions_without_rewriting_others(table, frame):
    table.replace(
        frame(ID_DAY_SCHEMA, (1, MONDAY), (2, TUESDAY), (3, None)), "day", ["id"]
    )
    unaffected_files = get_data_files(table, "id = 2")
    table.merge(frame(ID_DAY_SCHEMA, (1, FRIDAY), (4, None)), ["id"])
    assert collect_sorted_tuples(table.read()) == [
        (1, FRIDAY),
        (2, TUESDAY),
        (3, None),
        (4, None),
    ]
    assert get_data_files(table, "id = 2") == unaffected_files
    monday_df = table.read().filter(col("day") == MONDAY)
    assert monday_df.isEmpty() and "PartitionFilters" in get_query_plan(monday_df)


def test_partitioning_requires_date_column_and_merge_requires_key(table, frame):
    with pytest.raises(ConfigError, match="only a date"):
        table.replace(frame(ID_TEXT_SCHEMA, (1, "a")), partition_by="text")
    with pytest.raises(ConfigError, match="needs a key"):
        table.merge(frame(ID_TEXT_SCHEMA, (1, "a")), [])


def test_append_days_creates_one_version_per_day(table, frame):
    versions = table.append_days(
        frame(ID_DAY_SCHEMA, (2, TUESDAY), (1, MONDAY), (3, TUESDAY)), "day"
    )
    assert [table.read(version.number).count() for version in versions] == [1, 3]


def test_writes_after_restore_build_on_restored_version(table, frame):
    for id_ in (1, 2):
        table.append(frame(ID_TEXT_SCHEMA, (id_, "")))
    table.restore(1)
    table.append(frame(ID_TEXT_SCHEMA, (3, "")))
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (3,)]
    assert [v.operation for v in table.history()] == [
        "append",
        "append",
        "restore 1",
        "append",
    ]


def test_resolves_version_as_of_timestamp(table, frame):
    timestamps = [utc_now()]
    for _ in range(2):
        table.append(frame(ID_TEXT_SCHEMA))
        timestamps.append(utc_now())
    assert [table.number_at(timestamp) for timestamp in timestamps] == [0, 1, 2]


def test_compaction_combines_files_and_leaves_old_directories_unreferenced(
    table, spark
):
    for _ in range(2):
        table.append(spark.range(40, numPartitions=4))
    table.compact()
    assert len(get_data_files(table)) == 1 and table.read().count() == 80
    assert table.unused_folders(keep=2) == []
    unused_dirs = table.unused_folders(keep=1)
    assert len(unused_dirs) == 2 and not any(
        Path(d).name in min(get_data_files(table)) for d in unused_dirs
    )


def test_replace_supports_custom_range_partitioning(table, spark):
    table.replace(
        spark.range(40).selectExpr("id", f"id DIV 10 AS {RANGE_COL}"), unique_key=["id"]
    )
    assert len(table.version().parts) == 4
    assert collect_sorted_tuples(table.read()) == [(id_,) for id_ in range(40)]


def test_supports_paths_with_spaces_and_glob_characters(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "odd [name] {1}* %20"))
    table.append(frame(ID_TEXT_SCHEMA, (1, "a"), (2, "b")))
    table.merge(frame(ID_TEXT_SCHEMA, (2, "c")), ["id"])
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "c")]
