"""Tests for the control table and the source configs built from its rows."""

from concurrent.futures import ThreadPoolExecutor

from quayside import Mark, SourceConfig, Target, Warehouse
from quayside.operators.control import normalise
from quayside.storage.control import to_configs
from tests.compare import collect_sorted_tuples


def test_all_config_fields_round_trip(warehouse):
    config = SourceConfig(
        Target("t", "s", "c"),
        config_id=3,
        load_type="incremental",
        key=("a", "b"),
        order_by=("changed",),
        newer_wins=True,
        marks=(Mark("day", "2024-04-01"), Mark("changed", slot=2)),
        filter_by_mark=True,
        look_back="2 days",
        new_files_only=True,
        block_lost_columns=True,
        quarantine=True,
        partition_by="day",
        file_name_column="origin",
        source_type="csv",
        source_path="in",
        declared_schema="a INT",
        type_hints="b INT",
        infer_types=False,
        header=False,
        delimiter="\t",
        records_field="items",
        sheet_name="Rows",
        source_system="shop",
        datasource="shop_db",
        source_schema="sales",
        source_table="orders",
        partition_column="a",
        num_partitions=4,
    )
    warehouse.control.add(config)
    assert warehouse.control.get(3) == config


def test_hand_edited_values_normalise_to_defaults(frame):
    schema = (
        "source_type STRING, load_type STRING, primary_key STRING, num_partitions INT"
    )
    control_df = frame(
        f"{schema}, target_schema STRING", ("CSV", "Null", "", 0, "NULL")
    )
    assert to_configs(control_df) == [SourceConfig(Target(""), source_type="csv")]
    assert collect_sorted_tuples(
        normalise(normalise(control_df))
    ) == collect_sorted_tuples(normalise(control_df))


def test_active_configs_require_exact_y_and_are_sorted_by_id(warehouse, frame):
    rows = [(9, "Y"), (1, "y"), (2, None), (3, "Y"), (4, "Y ")]
    warehouse.bootstrap(frame("config_id INT, is_active STRING", *rows))
    assert [config.config_id for config in warehouse.control.active()] == [3, 9]
    assert warehouse.control.get(1).config_id == 1


def test_bootstrap_seeds_table_only_when_empty(warehouse, frame):
    warehouse.bootstrap()
    for config_id in (1, 2):
        warehouse.bootstrap(frame("config_id INT", (config_id,)))
    assert collect_sorted_tuples(warehouse.control.read(), "config_id") == [(1,)]


def test_upsert_updates_only_given_columns_and_can_be_rolled_back(warehouse, frame):
    control = warehouse.control
    control.add(SourceConfig(Target("t"), config_id=1))
    control.upsert(
        frame("config_id STRING, quarantine STRING", ("1", "true"), ("2", None))
    )
    assert control.get(1) == SourceConfig(Target("t"), config_id=1, quarantine=True)
    assert control.read().filter("created_at <= updated_at").count() == 2

    control.table.restore(1)
    assert control.active() == [SourceConfig(Target("t"), config_id=1)]


def test_concurrent_watermark_updates_are_not_lost(warehouse, spark):
    def store_watermark(config_id: int) -> None:
        Warehouse(spark, warehouse.root).control.store_marks(
            config_id, {1: f"mark {config_id}"}
        )

    warehouse.control.add(*(SourceConfig(Target("t"), config_id=n) for n in range(3)))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(store_watermark, range(3)))
    actual = collect_sorted_tuples(
        warehouse.control.read(), "config_id", "incremental_value_1"
    )
    assert actual == [(n, f"mark {n}") for n in range(3)]
