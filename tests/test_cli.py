"""Tests for the CLI, using landing folders with a small retail dataset."""

import json
from itertools import count

import pyarrow.parquet as pq
import pytest

from quayside.cli import REPORTS, main

LANDING_FILES = {
    "members/2025-01-06.csv": "member_id,name\n1,Ada\n2,Bo\n1,Ada\n3,Cy\n4,Di",
    "orders/2025-01-06.csv": "order_id,total,ordered_on\n1,9.5,2025-01-05\n2,4,2025-01-06\n,1,",
}
COMMON_SETTINGS = {"source_type": "csv", "is_active": "Y"}
CONTROL_ROWS = [
    {
        "config_id": 1,
        "source_path": "members",
        "target_table": "members",
        "primary_key": "member_id",
    },
    {
        "config_id": 2,
        "source_path": "orders",
        "target_table": "orders",
        "primary_key": "order_id",
        "load_type": "incremental",
        "incremental_key_1": "ordered_on",
        "incremental_value_1": "2024-12-31",
        "quarantine": True,
    },
]


class WarehouseFixture:
    """A bootstrapped warehouse with no data loaded yet."""

    def __init__(self, folder):
        self.folder, self._numbers = folder, count()
        for name, text in LANDING_FILES.items():
            self.land(name, text)
        assert (
            self.call(
                "bootstrap",
                self.control_file(*(COMMON_SETTINGS | r for r in CONTROL_ROWS)),
            )
            == 0
        )

    def land(self, relative_path: str, text: str) -> str:
        path = self.folder / relative_path
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
        return str(path)

    def control_file(self, *rows: dict) -> str:
        return self.land("control.json", json.dumps(rows))

    def call(self, *args: str) -> int:
        return main(
            [f"--warehouse={self.folder}/lake", f"--landing={self.folder}", *args]
        )

    def column(self, column_name: str, *args: str) -> list:
        """Run a command and return the sorted values of one output column."""
        output_path = self.folder / f"output-{next(self._numbers)}"
        assert self.call(*args, f"--output={output_path}") == 0
        return sorted(pq.read_table(output_path)[column_name].to_pylist())


@pytest.fixture
def shop(spark, tmp_path) -> WarehouseFixture:
    return WarehouseFixture(tmp_path)


@pytest.fixture(scope="module")
def loaded_shop(spark, tmp_path_factory) -> WarehouseFixture:
    shop = WarehouseFixture(tmp_path_factory.mktemp("shop"))
    assert shop.call("run") == 0
    return shop


def test_inspection_commands_do_not_load_data(shop):
    assert shop.column("data_type", "describe") == [
        "date",
        "double",
        "int",
        "int",
        "string",
    ]
    assert shop.column("final_count", "dry-run") == [2, 4]
    assert shop.column("lost_as_key", "profile", "--config-id=1") == [1, 1]
    assert shop.call("read", "--config-id=1") == 1


def test_batch_loads_targets_and_stores_watermark(loaded_shop, capsys):
    assert loaded_shop.column("member_id", "read", "--config-id=1") == [1, 2, 3, 4]
    assert loaded_shop.column("reason", "rejections", "--config-id=2") == ["null_key"]
    assert loaded_shop.column("succeeded", "report", "batches") == [2]
    assert loaded_shop.call("read") == 0
    assert "2025-01-06" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_real_audit_log(loaded_shop, name):
    assert loaded_shop.call("report", name) == 0


def test_failed_batch_resumes_after_restoring_control_table(shop):
    shop.call(
        "configure", shop.control_file({"config_id": 2, "source_path": "nowhere"})
    )
    assert shop.call("run") == 1
    assert shop.column("config_id", "report", "retry") == [2]

    assert shop.call("restore", "1") == 0
    assert shop.call("resume", *shop.column("batch_id", "report", "batches")) == 0
    assert shop.column("outcome", "report", "runs") == ["failed", "success", "success"]


def test_bad_load_can_be_inspected_and_rolled_back(shop, capsys):
    members_arg = "--config-id=1"
    shop.call("run", members_arg)
    shop.land("members/2025-01-07.csv", "member_id,nickname\n2,B")
    assert shop.column("column_name", "drift", members_arg) == ["nickname"]
    shop.call("run", members_arg)
    assert shop.column("changed_columns", "changes", members_arg, "1") == [
        ["name", "nickname"]
    ]

    for command in (["restore", "1"], ["compact"], ["history"], ["unused", "--keep=1"]):
        assert shop.call(*command, members_arg) == 0
    assert shop.column("name", "read", members_arg) == ["Ada", "Bo", "Cy", "Di"]
    stdout = capsys.readouterr().out
    assert "restore 1" in stdout and stdout.count("members/_data/") == 2


def test_watch_ingests_available_files_and_exits(shop):
    schema = "order_id INT, total DOUBLE, ordered_on DATE"
    shop.call(
        "configure", shop.land("edit.csv", f'config_id,declared_schema\n2,"{schema}"')
    )
    assert shop.call("watch", "--config-id=2") == 0
    assert shop.column("total", "read", "--config-id=2") == [4.0, 9.5]
