"""Tests comparing multi-run jobs with reference implementations in plain Python."""

from datetime import date
from itertools import groupby

from quayside.functions.times import utc_now
from quayside.jobs import batches, drift, recovery, watermarks
from tests.by_hand import (
    ReferenceSource,
    load_active_sources,
    parse_csv_records,
    read_landing_files,
    try_cast,
)
from tests.compare import assert_same_rows, collect_dicts, read_table_rows


def closing_record(source: ReferenceSource) -> dict:
    succeeds = source.succeeds
    return {
        "config_id": source.config_id,
        "target_table": ".".join(source.target),
        "load_type": source.load_type,
        "status": "success" if succeeds else "failed",
        "validation_status": verdict(source) if succeeds else "failed",
        "source_count": len(source.rows) if succeeds else 0,
        "records_inserted": len(source.kept) if succeeds else 0,
        "rejected_records": source.rejected if succeeds else 0,
    }


def verdict(source: ReferenceSource) -> str:
    return "failed" if not source.kept else "warning" if source.rejected else "passed"


def read_sorted_feed(data_dir: str) -> list[dict]:
    return sorted(
        read_table_rows(data_dir, "txn_feed"),
        key=lambda r: (r["landed_on"], r["arrival_no"]),
    )


def test_batch_run(spark, data_dir):
    actual = collect_dicts(batches.batch_run(spark, data_dir))
    for record in actual:
        message = record.pop("error_message")
        assert (
            message is None
            if record["status"] == "success"
            else 1 <= len(message) <= 500
        )
    assert_same_rows(actual, map(closing_record, load_active_sources(data_dir)))


def test_single_source_run(spark, data_dir):
    (source,) = (
        s for s in load_active_sources(data_dir) if s.target[2] == "transactions"
    )
    records = collect_dicts(batches.single_source_run(spark, data_dir))
    end_record, start_record = sorted(
        records, key=lambda record: record["status"] == "started"
    )

    assert closing_record(source).items() <= end_record.items()
    assert (start_record["status"], start_record["validation_status"]) == (
        "started",
        "pending",
    )
    assert start_record["source_count"] == start_record["records_inserted"] == 0
    assert (
        start_record["end_time"]
        is start_record["execution_seconds"]
        is start_record["error_message"]
        is None
    )
    for name in (
        "audit_id",
        "run_id",
        "batch_id",
        "start_time",
        "source_system",
        "source_table",
    ):
        assert start_record[name] == end_record[name] is not None
    duration = end_record["end_time"] - end_record["start_time"]
    assert end_record["execution_seconds"] == duration.total_seconds() >= 0


def test_batch_rerun(spark, data_dir):
    expected = []
    for source in load_active_sources(data_dir):
        row_count = len(source.kept) if source.succeeds else None
        watermark, column = source.stored["incremental_value_1"], source.setting(
            "incremental_key_1"
        )
        if row_count and source.load_type == "incremental" and column and watermark:
            watermark = str(
                max(
                    (r[column] for r in source.kept if r[column] is not None),
                    default=watermark,
                )
            )
        expected.append(
            {
                "config_id": source.config_id,
                "status": "success" if row_count else "failed",
                "rows_after_first": row_count,
                "rows_after_second": (
                    2 * row_count
                    if row_count and source.load_type == "append"
                    else row_count
                ),
                "stored_mark": watermark,
            }
        )
    assert_same_rows(batches.batch_rerun(spark, data_dir), expected)


def test_load_and_read_back(spark, data_dir):
    expected = [
        {
            "config_id": source.config_id,
            "column_name": name,
            "target_path": "{}.db/{}/{}".format(*source.target),
            "target_rows": len(source.kept),
            "null_rows": sum(row[name] is None for row in source.kept),
        }
        for source in load_active_sources(data_dir)
        if source.succeeds
        for name in source.types
    ]
    assert_same_rows(batches.load_and_read_back(spark, data_dir), expected)


def test_source_schemas(spark, data_dir):
    expected = [
        {
            "config_id": source.config_id,
            "position": position,
            "column_name": name,
            "data_type": data_type,
            "record_count": len(source.rows),
        }
        for source in load_active_sources(data_dir)
        for position, (name, data_type) in enumerate(source.types.items(), start=1)
    ]
    assert_same_rows(batches.source_schemas(spark, data_dir), expected)


def test_batch_dry_run(spark, data_dir):
    expected = [
        {
            "config_id": source.config_id,
            "source_count": len(source.rows),
            "rejected_count": source.rejected,
            "duplicate_count": len(source.rows) - source.rejected - len(source.kept),
            "final_count": len(source.kept),
            "status": verdict(source),
        }
        for source in load_active_sources(data_dir)
        if source.is_readable
    ]
    assert_same_rows(batches.batch_dry_run(spark, data_dir), expected)


def test_failed_load_keeps_target(spark, data_dir):
    expected, target_count = [], 0
    for run_no, suffix in enumerate(("", "_unkeyed", "_empty", "_missing"), start=1):
        folder = f"landing/customers{suffix}"
        file_contents = read_landing_files(data_dir, folder).values()
        keys = {
            try_cast(record[0], "bigint")
            for text in file_contents
            for record in parse_csv_records(text)[1:]
        }
        valid_count = len(keys - {None})
        target_count = valid_count or target_count
        validation_status = (
            "failed" if not valid_count else "warning" if None in keys else "passed"
        )
        expected.append(
            {
                "run_no": run_no,
                "folder": folder,
                "status": "success" if valid_count else "failed",
                "validation_status": validation_status,
                "records_inserted": valid_count,
                "target_rows": target_count,
            }
        )
    assert_same_rows(recovery.failed_load_keeps_target(spark, data_dir), expected)


def test_breaking_drift_gate(spark, data_dir):
    files = read_landing_files(data_dir, "landing/accounts")
    expected = []
    target_columns = set()
    target_keys = set()
    for delivery, file_names in groupby(files, key=lambda name: name[:10]):
        columns, keys = set(), set()
        for header, *records in (parse_csv_records(files[name]) for name in file_names):
            columns |= set(header)
            keys |= {
                try_cast(dict(zip(header, r)).get("account_id"), "bigint")
                for r in records
            }
        new_columns = columns - (target_columns or columns)
        missing_columns = target_columns - columns
        if missing_columns or not keys - {None}:
            status = "blocked" if missing_columns else "failed"
        else:
            status = "warning" if new_columns or None in keys else "passed"
            target_columns = columns
            target_keys = target_keys | keys - {None}
        expected.append(
            {
                "delivery": delivery,
                "status": status,
                "new_columns": sorted(new_columns),
                "missing_columns": sorted(missing_columns),
                "target_rows": len(target_keys),
            }
        )
    assert_same_rows(drift.breaking_drift_gate(spark, data_dir), expected)


def test_watermark_replay(spark, data_dir):
    target_keys = {row["txn_id"] for row in read_table_rows(data_dir, "bronze_txn")}
    expected, watermark = [], date(2024, 3, 31)
    for day, rows in groupby(
        read_sorted_feed(data_dir), key=lambda row: row["landed_on"]
    ):
        rows = list(rows)
        new_rows = [
            row
            for row in rows
            if row["txn_date"] is not None and row["txn_date"] > watermark
        ]
        dates_by_id = {
            row["txn_id"]: row["txn_date"]
            for row in new_rows
            if row["txn_id"] is not None
        }
        previous_watermark, watermark, target_keys = (
            watermark,
            max(dates_by_id.values(), default=watermark),
            target_keys | dates_by_id.keys(),
        )
        expected.append(
            {
                "landed_on": day,
                "mark_before": previous_watermark,
                "mark_after": watermark,
                "source_count": len(rows),
                "skipped": len(rows) - len(new_rows),
                "rejected": sum(row["txn_id"] is None for row in new_rows),
                "merged": len(dates_by_id),
                "target_rows": len(target_keys),
            }
        )
    assert_same_rows(watermarks.watermark_replay(spark, data_dir), expected)


def test_watermark_advance(spark, data_dir):
    dates_by_id = {
        r["txn_id"]: r["txn_date"]
        for r in read_sorted_feed(data_dir)
        if r["txn_id"] is not None
    }
    max_date = max(filter(None, dates_by_id.values()), default=None)
    start_time = utc_now()
    result_df = watermarks.watermark_advance(spark, data_dir)
    updated_configs = {row["config_id"]: row for row in collect_dicts(result_df)}

    original_configs = read_table_rows(data_dir, "ingest_config")
    assert len(updated_configs) == len(original_configs)
    for before in original_configs:
        source = ReferenceSource(before, {}, [])
        after = updated_configs[before["config_id"]]
        tracks_date = (source.load_type, before["incremental_key_1"]) == (
            "incremental",
            "txn_date",
        )
        should_advance = bool(
            max_date and tracks_date and source.setting("incremental_value_1")
        )
        assert after.pop("advanced") is should_advance
        if should_advance:
            assert after.pop("incremental_value_1") == str(max_date)
            assert start_time <= after.pop("updated_at") <= utc_now()
        assert after.items() <= before.items()


def test_audit_run_findings(spark, data_dir):
    deliveries = {}
    target_columns = set()
    expected = []
    for name, text in read_landing_files(data_dir, "landing/accounts").items():
        header, *records = parse_csv_records(text, ",")
        columns, keys = deliveries.setdefault(name[:10], (set(), []))
        columns.update(header)
        keys += [
            try_cast(dict(zip(header, row)).get("account_id"), "bigint")
            for row in records
        ]
    for delivery, (columns, keys) in sorted(deliveries.items()):
        valid_count = len(set(keys) - {None})
        rejected_count = keys.count(None)
        new_columns = sorted(columns - target_columns) if target_columns else []
        status = "warning" if rejected_count or new_columns else "passed"
        counts = (len(keys), rejected_count)
        findings = (
            status,
            *counts,
            len(keys) - rejected_count - valid_count,
            valid_count,
            new_columns,
        )
        expected.append(
            (delivery, *(findings if valid_count else ("failed", 0, 0, 0, 0, [])))
        )
        target_columns |= columns if valid_count else set()
    assert (
        sorted(drift.audit_run_findings(spark, data_dir).drop("run_id").collect())
        == expected
    )
