"""Tests that compare approximations with exact results and evaluate models on holdout runs."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite, log
from statistics import fmean

import pytest

from quayside.frames import from_records
from quayside.jobs import estimates
from quayside.jobs.estimates import TRAINING_CUTOFF
from quayside.reports.forecasts import predict_durations, predict_failures
from quayside.schemas import AUDIT_SCHEMA
from tests.compare import collect_dicts, read_table_rows


def is_quantile(value, probability: float, sorted_values: list) -> bool:
    min_rank = bisect_left(sorted_values, value)
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank < max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def read_distinct_records(data_dir: str, *statuses: str) -> list[dict]:
    records = {
        (r["run_id"], r["status"]): r for r in read_table_rows(data_dir, "ingest_audit")
    }
    return [record for record in records.values() if record["status"] in statuses]


def read_timed_loads(data_dir: str) -> list[dict]:
    return [
        record
        for record in read_distinct_records(data_dir, "success")
        if record["source_count"] is not None
        and record["source_count"] >= 0
        and 0 < (record["execution_seconds"] or 0) < float("inf")
    ]


def test_key_counts_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in read_table_rows(data_dir, "txn_feed"):
        keys_by_day[row["landed_on"]].append(row["txn_id"])
    actual = {
        row["landed_on"]: row
        for row in collect_dicts(estimates.approx_key_counts(spark, data_dir))
    }

    assert actual.keys() == keys_by_day.keys()
    cumulative_keys = set()
    for day, keys in sorted(keys_by_day.items()):
        row, distinct_keys = actual[day], set(keys) - {None}
        cumulative_keys |= distinct_keys
        assert (row["source_count"], row["rejected_count"]) == (
            len(keys),
            keys.count(None),
        )
        assert row["delivery_keys"] == pytest.approx(len(distinct_keys), rel=0.05)
        assert row["keys_so_far"] == pytest.approx(len(cumulative_keys), rel=0.05)


def test_duration_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for record in read_distinct_records(data_dir, "success"):
        if record["execution_seconds"] is not None and isfinite(
            record["execution_seconds"]
        ):
            groups[record["source_system"], record["load_type"]].append(
                record["execution_seconds"]
            )
    actual = collect_dicts(estimates.approx_run_durations(spark, data_dir))

    assert len(actual) == len(groups)
    for row in actual:
        durations = sorted(groups[row["source_system"], row["load_type"]])
        assert row["runs"] == len(durations)
        assert all(is_quantile(row[f"p{p}"], p / 100, durations) for p in (50, 95, 99))


def test_read_bounds_exist_in_data_and_partition_it_evenly(spark, data_dir):
    actual = collect_dicts(estimates.approx_read_bounds(spark, data_dir))
    for column in ("txn_id", "customer_id"):
        values = sorted(
            r[column]
            for r in read_table_rows(data_dir, "txn_feed")
            if r[column] is not None
        )
        bounds = {
            r["bound_no"]: r["upper_bound"]
            for r in actual
            if r["column_name"] == column
        }
        assert sorted(bounds) == (list(range(1, 16)) if values else [])
        assert all(
            is_quantile(bound, bound_no / 16, values)
            for bound_no, bound in bounds.items()
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    rows = read_table_rows(data_dir, "txn_feed")
    columns = ("txn_id", "customer_id", "product_id")
    counts = Counter(
        (c, str(row[c])) for row in rows for c in columns if row[c] is not None
    )
    actual = {
        (c, value): n
        for c, value, n in estimates.approx_hot_keys(spark, data_dir).collect()
    }

    assert {
        key for key, count in counts.items() if count >= 0.005 * len(rows)
    } <= actual.keys()
    for key, estimate in actual.items():
        assert counts[key] >= 0.0025 * len(rows) >= abs(estimate - counts[key])


def test_duration_model_scores_every_holdout_load(spark, data_dir):
    holdout_loads = [
        r for r in read_timed_loads(data_dir) if r["start_time"] >= TRAINING_CUTOFF
    ]
    predictions = collect_dicts(estimates.run_duration_model(spark, data_dir))
    assert sorted((r["run_id"], r["actual_seconds"]) for r in predictions) == sorted(
        (r["run_id"], r["execution_seconds"]) for r in holdout_loads
    )
    assert all(0 < row["predicted_seconds"] < float("inf") for row in predictions)


def test_failure_model_scores_every_holdout_run(spark, data_dir):
    records_by_run = defaultdict(list)
    for record in read_table_rows(data_dir, "ingest_audit"):
        records_by_run[record["run_id"]].append(record)
    expected = [
        (run_id, min(r["config_id"] for r in records), start, "failed" in statuses)
        for run_id, records in records_by_run.items()
        if (statuses := {r["status"] for r in records}) != {"started"}
        and (start := min(r["start_time"] for r in records)) >= TRAINING_CUTOFF
    ]
    predictions = estimates.run_failure_model(spark, data_dir).collect()
    assert sorted(tuple(row)[:4] for row in predictions) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_duration_model_beats_geometric_mean_baseline_on_holdout(spark, given_data):
    data_dir = str(given_data / "sf0.01")
    training_loads = [
        r for r in read_timed_loads(data_dir) if r["start_time"] < TRAINING_CUTOFF
    ]
    log_baseline = fmean(log(record["execution_seconds"]) for record in training_loads)
    predictions = collect_dicts(estimates.run_duration_model(spark, data_dir))

    log_mae = fmean(
        abs(log(row["predicted_seconds"] / row["actual_seconds"]))
        for row in predictions
    )
    assert log_mae < 0.25 * fmean(
        abs(log_baseline - log(row["actual_seconds"])) for row in predictions
    )


def test_failure_model_auc_exceeds_threshold_on_holdout(spark, given_data):
    predictions = collect_dicts(
        estimates.run_failure_model(spark, str(given_data / "sf0.01"))
    )
    failure_scores, success_scores = (
        [r["risk"] for r in predictions if r["failed"] is label]
        for label in (True, False)
    )
    assert (
        fmean((a > b) + (a == b) / 2 for a in failure_scores for b in success_scores)
        > 0.7
    )


@pytest.mark.parametrize(
    "earlier_statuses", [[], ["success"], ["failed"] * 3, ["success"] * 3]
)
def test_models_handle_minimal_training_data(spark, earlier_statuses):
    def make_record(days_before: int, status: str) -> dict:
        start = TRAINING_CUTOFF - timedelta(days=days_before)
        timing = {"start_time": start, "end_time": start, "execution_seconds": 5.0}
        return {
            "run_id": str(days_before),
            "config_id": 1,
            "status": status,
            "source_count": 10,
        } | timing

    records = [
        make_record(n, status)
        for n, status in enumerate(["success", *earlier_statuses])
    ]
    audit_df = from_records(spark, records, AUDIT_SCHEMA)
    assert (
        0 < predict_durations(audit_df, TRAINING_CUTOFF).first().predicted_seconds < 100
    )
    assert 0 <= predict_failures(audit_df, TRAINING_CUTOFF).first().risk <= 1


def test_run_outcome_does_not_leak_into_its_risk_score(spark, given_data):
    records = read_distinct_records(str(given_data / "sf0.001"), "success", "failed")
    latest_run = max(records, key=lambda record: record["start_time"])
    risks = []
    for status in ("success", "failed"):
        latest_run.update(
            status=status, end_time=latest_run["start_time"] - timedelta(hours=1)
        )
        predictions_df = predict_failures(
            from_records(spark, records, AUDIT_SCHEMA), TRAINING_CUTOFF
        )
        risks.append(
            predictions_df.filter(predictions_df.run_id == latest_run["run_id"])
            .first()
            .risk
        )
    assert risks[0] == pytest.approx(risks[1])
