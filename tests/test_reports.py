"""Tests for reports on small inputs, using settings that differ from those of the jobs."""

from datetime import datetime, timedelta

import pytest

from quayside import SourceConfig, Target
from quayside.frames import from_records
from quayside.reports import audit, control, landing
from quayside.schemas import AUDIT_SCHEMA, CONTROL_SCHEMA
from tests.compare import collect_sorted_tuples


def night(day_offset: int) -> datetime:
    return datetime(2024, 3, 29, 2, 30) + timedelta(days=day_offset)


@pytest.fixture
def nightly(spark):
    """Return a builder for one source's audit log: one nightly run per count, None for a failure."""

    def build_audit_log(*counts: int | None):
        records = [
            {
                "run_id": f"run {index}",
                "batch_id": f"batch {index}",
                "config_id": 1,
                "status": "failed" if count is None else "success",
                "source_count": count,
                "start_time": night(index),
                "end_time": night(index),
            }
            for index, count in enumerate(counts)
        ]
        return from_records(spark, records * 2, AUDIT_SCHEMA)

    return build_audit_log


def control_rows(spark, *configs: SourceConfig):
    return from_records(spark, (config.to_row() for config in configs), CONTROL_SCHEMA)


def test_failure_streak_ends_at_next_success(nightly):
    assert collect_sorted_tuples(
        audit.find_failure_streaks(nightly(None, None, 5, None))
    ) == [
        ("run 0", 1, 2, night(0), night(1), night(2)),
        ("run 3", 1, 1, night(3), night(3), None),
    ]


def test_volume_anomalies_use_trailing_median(nightly):
    anomalies_df = audit.find_volume_anomalies(
        nightly(1, 10, 10, 20, None, 21, 9), history=3, factor=2
    )
    assert collect_sorted_tuples(
        anomalies_df, "source_count", "usual_count", "direction"
    ) == [
        (9, 20, "low"),
        (21, 10, "high"),
    ]
    with pytest.raises(ValueError, match="odd"):
        audit.find_volume_anomalies(nightly(), history=4)


@pytest.mark.parametrize(("stale_hours", "stale"), [(47, True), (48, False)])
def test_freshness_uses_elapsed_hours_across_dst_change(
    spark, nightly, stale_hours, stale
):
    control_df = control_rows(
        spark, *(SourceConfig(Target("t"), config_id=id_) for id_ in (1, 2))
    )
    freshness_df = audit.compute_source_freshness(
        nightly(5, 5, None, None), control_df, stale_hours
    )
    assert collect_sorted_tuples(freshness_df, "config_id", "age_hours", "stale") == [
        (1, 48, stale),
        (2, None, True),
    ]


@pytest.mark.parametrize(
    ("batch_id", "run_id"), [(None, "run 1"), ("batch 0", "run 0")]
)
def test_batch_records_are_deduplicated(nightly, batch_id, run_id):
    assert collect_sorted_tuples(
        audit.get_batch_records(nightly(5, 5), batch_id), "run_id"
    ) == [(run_id,)]


def test_preflight_accepts_custom_source_types(spark):
    control_df = control_rows(
        spark, SourceConfig(Target("t"), source_type="orc", source_path="in")
    )
    assert collect_sorted_tuples(control.preflight(control_df)) == [
        (0, "unknown_source_type")
    ]
    assert control.preflight(control_df, ["orc"]).isEmpty()


def test_lineage_follows_targets_that_are_read_as_sources(spark):
    configs = (
        SourceConfig(
            Target(target), config_id=id_, source_path=f"/lake/{Target(source).path}"
        )
        for id_, (source, target) in enumerate(["ab", "bc", "cd"])
    )
    lineage_df = control.lineage(control_rows(spark, *configs), "/lake")
    assert collect_sorted_tuples(lineage_df) == [(0, 1, 1), (0, 2, 2), (1, 2, 1)]


def test_duplicate_files_match_on_content_and_order_ignoring_line_numbers(frame):
    files = {
        "1": {1: "a", 2: "b", 3: "b", 4: "a"},
        "2": {5: "a", 6: "b", 70_000: "b", 70_002: "a"},
        "3": {1: "b", 2: "a", 3: "a", 4: "b"},
        "4": {1: "c", 2: "c", 3: "c", 4: "c"},
    }
    rows = (
        ("in", name, *line) for name, lines in files.items() for line in lines.items()
    )
    archive_df = frame(
        "folder STRING, file_name STRING, line_no BIGINT, line_text STRING", *rows
    )
    duplicates_df = landing.build_file_inventory(archive_df).filter(
        "copy_of IS NOT NULL"
    )
    assert collect_sorted_tuples(duplicates_df) == [("in", "2", 4, 8, "1")]
