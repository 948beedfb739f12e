"""End-to-end tests for audited runs and batches. The malformed rows are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from threading import Barrier

import pytest

from quayside import (
    BatchFailed,
    Mark,
    Quarantine,
    SourceConfig,
    Target,
    restore_target,
    resume_batch,
    run,
    run_batch,
    run_source,
    validate,
    write,
)
from quayside.errors import ConfigError, NoValidRows, SchemaConflict
from quayside.functions.columns import with_arrival_order
from quayside.plans.backlog import append_backlog, merge_backlog
from quayside.reports.audit import summarise_run_findings, find_unfinished_runs
from quayside.reports.targets import rejections
from quayside.sources.registry import READERS
from tests.compare import collect_sorted_tuples

FULL_LOAD_CONFIG = SourceConfig(
    Target("items"), config_id=1, source_type="csv", source_path="in", key=("id",)
)
APPEND_CONFIG = replace(FULL_LOAD_CONFIG, load_type="append")
MERGE_CONFIG = replace(FULL_LOAD_CONFIG, load_type="incremental")
WATERMARK_MERGE_CONFIG = replace(
    MERGE_CONFIG, marks=(Mark("n", "0"),), filter_by_mark=True
)


class SimulatedCrash(BaseException):
    """Simulated process termination that bypasses a run's error handling."""


def stop(*_):
    raise SimulatedCrash


def stored(warehouse, config: SourceConfig = FULL_LOAD_CONFIG) -> list[tuple]:
    return collect_sorted_tuples(warehouse.table(config.target).read())


def get_watermark(warehouse) -> str | None:
    return warehouse.control.get(1).marks[0].value


@pytest.mark.parametrize(
    ("config", "expected"),
    [
        (FULL_LOAD_CONFIG, [(2, "new"), (3, "new")]),
        (
            APPEND_CONFIG,
            [(1, 11, None), (2, None, "new"), (2, 20, None), (3, None, "new")],
        ),
        (MERGE_CONFIG, [(1, 11, None), (2, 20, "new"), (3, None, "new")]),
    ],
    ids=["full", "append", "incremental"],
)
def test_second_load_handles_schema_drift(warehouse, sources, land, config, expected):
    land("in", {"f.csv": "id,n\n1,10\n2,20\n1,11"})
    assert run(warehouse, sources, config).metrics.status == "passed"
    land("in", {"f.csv": "id,note\n2,new\n3,new"})
    assert run(warehouse, sources, config).metrics.status == "warning"
    assert stored(warehouse) == expected


def test_read_validate_and_write_work_standalone(sources, land, table):
    land("in", {"f.csv": "id,n\n1,10\n,0\n1,11"})
    write(
        validate(sources.read(MERGE_CONFIG), MERGE_CONFIG.key).kept(),
        table,
        MERGE_CONFIG,
    )
    assert collect_sorted_tuples(table.read()) == [(1, 11)]


@pytest.mark.parametrize("content", ["", "id,n", "id,n\n,1"])
def test_source_without_valid_rows_leaves_target_unchanged(
    warehouse, sources, land, frame, content
):
    warehouse.table(FULL_LOAD_CONFIG.target).replace(frame("id INT", (1,)))
    land("in", {"f.csv": content})
    assert isinstance(run(warehouse, sources, FULL_LOAD_CONFIG).error, NoValidRows)
    assert stored(warehouse) == [(1,)]


@pytest.mark.parametrize(
    "settings",
    [
        {"load_type": "snapshot"},
        {"load_type": "incremental", "key": ()},
        {"source_type": "tape"},
        {"source_path": None},
        {"key": ("absent",)},
        {"partition_by": "absent"},
        {"newer_wins": True},
        {"keep_repeats": True},
        {"filter_by_mark": True},
        {"new_files_only": True},
        {"look_back": "a while"},
        {"load_type": "append", "filter_by_mark": True, "look_back": "1 day"},
        {"target": Target("../outside")},
    ],
    ids=str,
)
def test_invalid_config_fails_run(warehouse, sources, land, settings):
    land("in", {"f.csv": "id\n1"})
    assert isinstance(
        run(warehouse, sources, replace(FULL_LOAD_CONFIG, **settings)).error,
        ConfigError,
    )
    assert not warehouse.table(FULL_LOAD_CONFIG.target).exists()


def test_all_null_column_does_not_change_target_type(warehouse, sources, land):
    config = replace(MERGE_CONFIG, source_type="json")
    daily_loads = [
        ('{"id": 1, "n": 5, "note": null}', "success"),
        ('{"id": 1, "n": null, "note": 7}', "success"),
        ('{"id": 1, "n": "many"}', "failed"),
    ]
    for line, expected_status in daily_loads:
        land("in", {"f.json": line})
        assert run(warehouse, sources, config).status == expected_status
    assert stored(warehouse) == [(1, None, "7")]


def test_missing_column_blocks_load_when_configured(warehouse, frame):
    config = replace(MERGE_CONFIG, block_lost_columns=True)
    run(warehouse, frame("id INT, n INT", (1, 1)), config)
    assert isinstance(
        run(warehouse, frame("id INT", (2,)), config).error, SchemaConflict
    )
    assert stored(warehouse) == [(1, 1)]


def test_rejected_rows_are_quarantined_with_reason(warehouse, sources, land):
    schema = "id INT, day DATE"
    config = replace(
        FULL_LOAD_CONFIG,
        declared_schema=schema,
        quarantine=True,
        file_name_column="origin",
    )
    land("in", {"f.csv": "id,day\n1,2024-04-01\n1,soon\n,2024-04-02"})
    assert run(warehouse, sources, config).metrics.rejected_count == 2
    assert stored(warehouse) == [(1, date(2024, 4, 1), "f.csv")]

    quarantine = Quarantine(warehouse.table(config.target))
    assert collect_sorted_tuples(
        quarantine.records(), "file_name", "reason", "raw_text"
    ) == [
        ("f.csv", "malformed", "1,soon"),
        ("f.csv", "null_key", None),
    ]
    assert collect_sorted_tuples(quarantine.rows(schema)) == [
        (None, date(2024, 4, 2)),
        (1, None),
    ]


def test_rerun_does_not_duplicate_quarantined_records(warehouse, sources, land):
    config = replace(FULL_LOAD_CONFIG, quarantine=True)
    land("in", {"f.csv": "id,n\n1,1\n,2\n,2"})
    first_run, _ = (run(warehouse, sources, config) for _ in range(2))
    table = warehouse.table(config.target)
    assert collect_sorted_tuples(rejections(table), "file_name", "records") == [
        ("f.csv", 2)
    ]
    assert (
        collect_sorted_tuples(Quarantine(table).records(), "run_id")
        == [(first_run.run_id,)] * 2
    )


def test_column_differing_in_case_is_added_and_reported_as_drift(
    warehouse, sources, land
):
    for batch_no, content in enumerate(
        ["id,tier\n1,a", "id,Tier\n1,b\n1,c", "Tier,tier,id\nd,e,2"]
    ):
        land("in", {"f.csv": content})
        run(warehouse, sources, MERGE_CONFIG, batch_id=str(batch_no))
    assert stored(warehouse) == [(1, "a", "c"), (2, "e", "d")]
    findings_df = summarise_run_findings(
        warehouse.audit.read(), warehouse.audit.findings.read()
    )
    columns = ("batch_id", "validation_status", "duplicate_records", "drift_columns")
    assert collect_sorted_tuples(findings_df, *columns) == [
        ("0", "passed", 0, []),
        ("1", "warning", 1, ["Tier"]),
        ("2", "passed", 0, []),
    ]


@pytest.mark.parametrize("flag", ["header_flag", "infer_schema", "quarantine"])
def test_invalid_boolean_flag_fails_run(warehouse, sources, land, frame, flag):
    land("in", {"f.csv": "id\n1"})
    warehouse.control.add(FULL_LOAD_CONFIG)
    warehouse.control.upsert(frame(f"config_id BIGINT, {flag} STRING", (1, "N")))
    assert flag in str(run_source(warehouse, sources, 1).error)


def test_large_keys_warn_of_precision_loss_and_stay_exact_with_wide_types(
    warehouse, sources, land, caplog
):
    keys = [5 * 10**19 + 1, 5 * 10**19 + 2]
    land(
        "in",
        {"f.csv": f"id,ok,at\n{keys[0]},TRUE,2024-03-31T02:30:00.5\n{keys[1]},false,"},
    )
    run(warehouse, sources, FULL_LOAD_CONFIG)
    assert "the key id of local.bronze.items is a double" in caplog.text

    run(warehouse, sources, replace(FULL_LOAD_CONFIG, wide_types=True))
    land("in", {"f.csv": "id,ok\n7,"})
    run(warehouse, sources, replace(MERGE_CONFIG, wide_types=True))
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 500_000)
    assert stored(warehouse) == [
        (7, None, None),
        (keys[0], True, timestamp),
        (keys[1], False, None),
    ]
    types = [
        data_type
        for _, data_type in warehouse.table(FULL_LOAD_CONFIG.target).read().dtypes
    ]
    assert types == ["decimal(20,0)", "boolean", "timestamp_ntz"]


def test_non_filtering_watermark_tracks_latest_load(warehouse, sources, land):
    warehouse.control.add(replace(MERGE_CONFIG, marks=(Mark("n", "50"),)))
    for content, expected_watermark in (
        ("id,n\n1,9", "9"),
        ("id,n\n2,", "9"),
        ("id\n3", "9"),
    ):
        land("in", {"f.csv": content})
        assert run_source(warehouse, sources, 1).status == "success"
        assert get_watermark(warehouse) == expected_watermark


def test_filtering_watermark_is_initialised_and_empty_increment_succeeds(
    warehouse, sources, land
):
    warehouse.control.add(replace(WATERMARK_MERGE_CONFIG, marks=(Mark("n"),)))
    outcomes = []
    for content in ("id,n\n1,9", "id,n\n1,8\n2,10", "id,n\n1,8\n2,10"):
        land("in", {"f.csv": content})
        result = run_source(warehouse, sources, 1)
        outcomes.append(
            (result.status, result.metrics.final_count, get_watermark(warehouse))
        )
    assert outcomes == [("success", 1, "9"), ("success", 1, "10"), ("success", 0, "10")]
    assert stored(warehouse) == [(1, 9), (2, 10)]


def test_restore_rolls_back_watermark_so_reverted_rows_reload(warehouse, sources, land):
    warehouse.control.add(WATERMARK_MERGE_CONFIG)
    for content in ("id,n\n1,5", "id,n\n2,9999"):
        land("in", {"f.csv": content})
        run_source(warehouse, sources, 1)
    restore_target(warehouse, WATERMARK_MERGE_CONFIG.target, 1)
    assert (stored(warehouse), get_watermark(warehouse)) == ([(1, 5)], "5")

    land("in", {"f.csv": "id,n\n2,6"})
    run_source(warehouse, sources, 1)
    assert stored(warehouse) == [(1, 5), (2, 6)]


@pytest.mark.parametrize("name", ["{}.csv", "day={}/export.csv"])
def test_new_files_only_reads_each_file_once_including_late_arrivals(
    warehouse, sources, land, name
):
    config = replace(APPEND_CONFIG, new_files_only=True)
    for id_ in (2, 3, 3, 1, 1):
        land("in", {name.format(id_): f"id\n{id_}"})
        assert run(warehouse, sources, config).status == "success"
    assert [row[0] for row in stored(warehouse)] == [1, 2, 3]


def test_batch_continues_after_failed_run_and_raises_at_end(
    warehouse, sources, land, monkeypatch
):
    def failing_reader(*_):
        raise RuntimeError("x" * 900)

    monkeypatch.setitem(READERS, "broken", failing_reader)
    land("in", {"f.csv": "id\n1"})
    warehouse.control.add(
        replace(FULL_LOAD_CONFIG, config_id=2),
        replace(FULL_LOAD_CONFIG, source_type="broken"),
    )
    with pytest.raises(BatchFailed) as exc_info:
        run_batch(warehouse, sources)

    assert exc_info.value.failed_ids == [1] and stored(warehouse) == [(1,)]
    records = warehouse.audit.read().orderBy("start_time", "end_time").collect()
    assert [r.status for r in records] == ["started", "failed", "started", "success"]
    assert {record.batch_id for record in records} == {exc_info.value.batch_id}
    assert len(records[1].error_message) == 500


def test_audit_error_fails_only_the_affected_run(warehouse, sources, land, monkeypatch):
    original_started = warehouse.audit.started

    def fail_first_audit(config, batch_id):
        if config.config_id == 1:
            raise OSError("the disk is full")
        return original_started(config, batch_id)

    monkeypatch.setattr(warehouse.audit, "started", fail_first_audit)
    land("in", {"f.csv": "id\n1"})
    warehouse.control.add(APPEND_CONFIG, replace(APPEND_CONFIG, config_id=2))
    with pytest.raises(BatchFailed, match=r"\[1\]"):
        run_batch(warehouse, sources)
    assert stored(warehouse) == [(1,)]


def test_batch_without_active_configs_is_noop(warehouse, sources):
    warehouse.bootstrap()
    assert run_batch(warehouse, sources) == []
    assert warehouse.audit.read().isEmpty()


def test_independent_loads_run_concurrently(warehouse, sources, frame, monkeypatch):
    read_barrier = Barrier(2, timeout=60)

    def blocking_reader(*_):
        read_barrier.wait()
        return frame("id INT", (1,))

    monkeypatch.setitem(READERS, "waiting", blocking_reader)
    warehouse.control.add(
        *(SourceConfig(Target(name), source_type="waiting") for name in "ab")
    )
    assert [result.status for result in run_batch(warehouse, sources)] == [
        "success"
    ] * 2


def test_dependent_load_waits_for_upstream_load(warehouse, sources, land):
    land("in", {"f.csv": "id\n1"})
    path = warehouse.table(FULL_LOAD_CONFIG.target).path
    downstream_config = SourceConfig(
        Target("copy"), config_id=2, source_type="parquet", source_path=path
    )
    warehouse.control.add(FULL_LOAD_CONFIG, downstream_config)
    run_batch(warehouse, sources)
    assert stored(warehouse, downstream_config) == [(1,)]


def test_resume_recovers_from_crash_between_write_and_watermark_update(
    warehouse, sources, land, monkeypatch
):
    land("in", {"f.csv": "id,n\n1,5"})
    warehouse.control.add(replace(WATERMARK_MERGE_CONFIG, load_type="append"))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(warehouse.control, "store_marks", stop)
        run(warehouse, sources, warehouse.control.get(1), "night")
    assert (
        get_watermark(warehouse) == "0"
        and find_unfinished_runs(warehouse.audit.read()).count() == 1
    )

    (result,) = resume_batch(warehouse, sources, "night")
    assert (
        result.metrics.final_count,
        stored(warehouse),
        get_watermark(warehouse),
    ) == (1, [(1, 5)], "5")
    assert resume_batch(warehouse, sources, "night") == []


def test_crash_before_watermark_update_causes_no_duplicates_in_next_batch(
    warehouse, sources, land, monkeypatch
):
    land("in", {"f.csv": "id,n\n1,5"})
    warehouse.control.add(replace(WATERMARK_MERGE_CONFIG, load_type="append"))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(warehouse.control, "store_marks", stop)
        run_source(warehouse, sources, 1)

    land("in", {"g.csv": "id,n\n2,6"})
    run_batch(warehouse, sources)
    assert (stored(warehouse), get_watermark(warehouse)) == ([(1, 5), (2, 6)], "6")


def test_unknown_config_or_batch_id_raises(warehouse, sources):
    warehouse.bootstrap()
    with pytest.raises(ConfigError, match="no config_id 7"):
        run_source(warehouse, sources, 7)
    with pytest.raises(LookupError, match="no batch night"):
        resume_batch(warehouse, sources, "night")


@pytest.fixture
def deliveries(frame):
    rows = [
        (1, 1, 4),
        (1, 1, 2),
        (1, None, 9),
        (2, 1, 3),
        (2, 1, 2),
        (2, 2, 1),
        (3, 3, 3),
    ]
    dated_rows = [
        (arrival, date(2024, 4, day), id_, date(2024, 4, booked))
        for arrival, (day, id_, booked) in enumerate(rows)
    ]
    return with_arrival_order(
        frame("arrival INT, day DATE, id INT, booked DATE", *dated_rows), "arrival"
    )


def test_merge_backlog_matches_sequential_runs(warehouse, deliveries):
    backlog_config = replace(
        WATERMARK_MERGE_CONFIG, marks=(Mark("booked", "2024-03-31"),)
    )
    sequential_config = replace(
        backlog_config, config_id=2, target=Target("one_by_one")
    )
    warehouse.control.add(backlog_config, sequential_config)
    merge_backlog(warehouse, deliveries, backlog_config, "day")
    for day in (1, 2, 3):
        run(warehouse, deliveries.filter(f"day(day) = {day}"), warehouse.control.get(2))
    assert stored(warehouse) == stored(warehouse, sequential_config)
    assert (
        get_watermark(warehouse)
        == warehouse.control.get(2).marks[0].value
        == "2024-04-03"
    )


def test_append_backlog_validates_and_versions_each_delivery(table, deliveries):
    results = (
        append_backlog(deliveries, table, APPEND_CONFIG, "day").orderBy("day").collect()
    )
    assert [result.status for result in results] == ["warning", "passed", "passed"]
    assert [table.read(version).count() for version in (1, 2, 3)] == [1, 3, 4]
