"""Tests for audit log partition pruning and compaction of closed daily partitions."""

from datetime import date

import pytest

from quayside import SourceConfig, Target
from quayside.frames import from_records
from quayside.jobs.audit import audit_compaction
from quayside.reports.audit import summarise_daily_storage
from quayside.schemas import AUDIT_SCHEMA
from tests.compare import assert_same_rows, run_duckdb_query, collect_sorted_tuples

DAYS = [date(2024, 4, day) for day in (1, 2, 3)]


@pytest.fixture
def log(warehouse):
    """Return an audit log with three identical records per day, each in its own file."""
    for day in DAYS:
        for name in "abc":
            warehouse.audit.records.put(
                day, name, [{"batch_id": "old", "batch_date": day}]
            )
    return warehouse.audit


def get_partition_sizes(audit_log) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_tuples(
            summarise_daily_storage(audit_log.read()), "batch_date", "records", "files"
        )
    ]


def test_batch_read_prunes_unrelated_partitions(log):
    log.started(SourceConfig(Target("t")), "tonight")
    assert len(log.read("tonight").inputFiles()) == log.read("tonight").count() == 1
    assert log.read("old").count() == 9


def test_compaction_preserves_records_and_is_idempotent(log):
    pre_compaction_df = log.read()
    assert log.fold() == ["2024-04-01", "2024-04-02"]
    files = set(log.read().inputFiles())
    assert (
        get_partition_sizes(log) == [(3, 1), (3, 1), (3, 3)]
        and pre_compaction_df.count() == 9
    )
    assert log.fold() == [] and set(log.read().inputFiles()) == files


def test_late_records_in_compacted_partition_are_preserved(spark, log):
    log.fold()
    log.records.append(
        from_records(spark, ({"batch_date": d} for d in DAYS[1:]), AUDIT_SCHEMA)
    )
    log.records.put(DAYS[1], "late", [{"batch_date": DAYS[1]}])
    assert get_partition_sizes(log) == [(3, 1), (5, 3), (4, 4)]
    assert log.fold() == ["2024-04-02"] and get_partition_sizes(log) == [
        (3, 1),
        (5, 1),
        (4, 4),
    ]


def test_compaction_job_preserves_daily_totals(spark, data_dir):
    actual_df = audit_compaction(spark, data_dir)
    expected_sql = """
        SELECT batch_date, batch_date < max(batch_date) OVER () AS closed, count(*) AS records,
               count(DISTINCT run_id) AS runs,
               coalesce(sum(records_inserted), 0)::BIGINT AS rows_written, true AS is_folded
        FROM ingest_audit GROUP BY batch_date"""
    is_compacted_expr = "files_after = IF(closed, 1, files_before) AS is_folded"
    actual_df = actual_df.selectExpr(
        "* EXCEPT (files_before, files_after)", is_compacted_expr
    )
    assert_same_rows(actual_df, run_duckdb_query(expected_sql, data_dir))
