"""Tests for streaming queries across restarts and micro-batch replays."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from quayside import SourceConfig, Target, watch_source
from quayside.errors import ConfigError
from quayside.storage.draft import TableTransaction
from quayside.streaming.loads import append_new_events
from quayside.streaming.monitors import count_arrivals, watch_runs
from quayside.streaming.sources import create_stateful_session
from tests.compare import collect_sorted_tuples

NOON = datetime(2024, 4, 1, 12)
STREAM_CONFIG = SourceConfig(
    Target("items"),
    source_type="csv",
    source_path="in",
    declared_schema="id INT, text STRING",
    load_type="append",
    key=("id",),
)


@pytest.fixture
def deliver(spark, frame, table, tmp_path):
    """Return a helper that writes input rows and runs a streaming job until it has processed them."""

    def run_job(job, schema: str, *rows: tuple, **job_kwargs):
        input_dir = str(tmp_path / "in")
        if rows:
            frame(schema, *rows).coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        query = job(stream_df, str(tmp_path / "progress"), table, **job_kwargs)
        query.awaitTermination()
        return query

    return run_job


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Commit the next table write, then fail the stream before Spark can checkpoint the batch."""
    original_publish = TableTransaction.publish

    def publish_and_fail(transaction, receipts):
        monkeypatch.setattr(TableTransaction, "publish", original_publish)
        original_publish(transaction, receipts)
        raise OSError("stopped for the test")

    monkeypatch.setattr(TableTransaction, "publish", publish_and_fail)


def test_file_stream_is_merged_in_file_order_and_audited(warehouse, sources, land):
    config = replace(STREAM_CONFIG, load_type="incremental")
    land("in", {"1.csv": "id,text\n1,a", "2.csv": "id,text\n2,long text\n1,b\n1,c"})
    watch_source(warehouse, sources, config).awaitTermination()
    land("in", {"3.csv": "id,text\n2,d"})
    watch_source(warehouse, sources, config).awaitTermination()

    assert collect_sorted_tuples(warehouse.table(config.target).read()) == [
        (1, "c"),
        (2, "d"),
    ]
    successful_runs_df = warehouse.audit.read().filter("status = 'success'")
    assert collect_sorted_tuples(
        successful_runs_df, "source_count", "records_inserted"
    ) == [(1, 1), (4, 2)]


@pytest.mark.usefixtures("stop_after_next_write")
def test_file_stream_append_is_idempotent_on_batch_replay(warehouse, sources, land):
    land("in", {"1.csv": "id,text\n1,a"})
    with pytest.raises(StreamingQueryException):
        watch_source(warehouse, sources, STREAM_CONFIG).awaitTermination()
    watch_source(warehouse, sources, STREAM_CONFIG).awaitTermination()
    assert collect_sorted_tuples(warehouse.table(STREAM_CONFIG.target).read()) == [
        (1, "a")
    ]


def test_file_stream_maps_columns_by_header(warehouse, sources, land):
    land("in", {"1.csv": "text,id\n7,1"})
    watch_source(warehouse, sources, STREAM_CONFIG).awaitTermination()
    assert collect_sorted_tuples(warehouse.table(STREAM_CONFIG.target).read()) == [
        (1, "7")
    ]


@pytest.mark.parametrize(
    "settings", [{"source_type": "jdbc"}, {"load_type": "full"}], ids=str
)
def test_watch_source_rejects_unsupported_configs(warehouse, sources, settings):
    with pytest.raises(ConfigError):
        watch_source(warehouse, sources, replace(STREAM_CONFIG, **settings))


@pytest.mark.usefixtures("stop_after_next_write")
def test_keyed_rows_are_appended_once_and_null_keys_counted_as_rejected(
    warehouse, sources, land
):
    config = replace(STREAM_CONFIG, keep_repeats=True)
    land("in", {"1.csv": "id,text\n1,a\n1,a"})
    with pytest.raises(StreamingQueryException):
        watch_source(warehouse, sources, config).awaitTermination()
    land("in", {"2.csv": "id,text\n2,b\n,c"})
    watch_source(warehouse, sources, config).awaitTermination()
    assert collect_sorted_tuples(warehouse.table(config.target).read(), "id") == [
        (1,),
        (1,),
        (2,),
    ]
    successful_runs_df = warehouse.audit.read().filter("status = 'success'")
    assert collect_sorted_tuples(
        successful_runs_df, "records_inserted", "rejected_records"
    ) == [(1, 1), (2, 0)]


def test_redelivered_events_are_deduplicated_without_scanning_other_partitions(
    deliver, table
):
    schema = "id INT, at TIMESTAMP_NTZ, kind STRING"
    old_time = NOON - timedelta(days=400)
    first_batch = [
        (1, None, None),
        (1, None, None),
        (2, old_time, "a"),
        (9, NOON, "a"),
        (None, NOON, "a"),
    ]
    deliver(append_new_events, schema, *first_batch, key="id", time="at")

    (pruned_file,) = Path(table.path).glob(f"_data/*/*={NOON.date()}/*.parquet")
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_bytes(b"made unreadable for the test")
    deliver(
        append_new_events, schema, *first_batch[1:3], (1, None, ""), key="id", time="at"
    )
    pruned_file.write_bytes(original_bytes)
    assert collect_sorted_tuples(table.read(), "id", "kind") == [
        (1, None),
        (1, ""),
        (2, "a"),
        (9, "a"),
    ]


@pytest.mark.usefixtures("stop_after_next_write")
def test_late_event_is_counted_in_its_event_time_hour(deliver, table):
    schema = "event_id INT, landed_on DATE, event_time TIMESTAMP_NTZ, event_type STRING"
    with pytest.raises(StreamingQueryException):
        deliver(count_arrivals, schema, (1, NOON.date(), NOON, None))
    deliver(
        count_arrivals,
        schema,
        (None, date(2030, 1, 1), NOON + timedelta(minutes=59), None),
    )
    assert collect_sorted_tuples(table.read()) == [(NOON, None, 2, 1, 1)]


def test_hung_run_alert_clears_when_completion_record_arrives(deliver, table):
    schema = "run_id STRING, config_id INT, status STRING, start_time TIMESTAMP_NTZ,"
    schema += " end_time TIMESTAMP_NTZ"
    records_and_alerts = [
        (("a", 1, "started", NOON, None), []),
        (("b", 2, "started", NOON + timedelta(hours=2), None), [("a", "hung")]),
        (("a", 1, "success", NOON, NOON + timedelta(seconds=600)), []),
    ]
    for record, expected_alerts in records_and_alerts:
        deliver(watch_runs, schema, record)
        assert (
            collect_sorted_tuples(
                table.read().filter("alert IS NOT NULL"), "run_id", "alert"
            )
            == expected_alerts
        )


def test_stateful_session_overrides_only_state_store_and_shuffle_partitions(
    spark, set_conf
):
    partitions_key = "spark.sql.shuffle.partitions"
    set_conf(partitions_key, 5000)
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    parallelism = str(spark.sparkContext.defaultParallelism)
    overrides = dict(
        create_stateful_session(spark).conf.getAll.items() - spark.conf.getAll.items()
    )
    assert overrides.pop(partitions_key) == parallelism and all(
        ".stateStore." in name for name in overrides
    )
    assert "RocksDB" in overrides["spark.sql.streaming.stateStore.providerClass"]
    assert spark.conf.get(partitions_key) == "5000"
    assert SparkSession.active().conf.get(partitions_key) == "5000"
