"""Small input tables of edge-case rows. All data, including the malformed files, is synthetic.

Values are sampled from small pools, so ties, duplicates, nulls and hot keys are common. Some
timestamps fall in Berlin's DST gap on 2024-03-31.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.frames import to_arrow_table
from quayside.schemas import AUDIT_SCHEMA, CONTROL_SCHEMA

LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
DAY, TIME = pa.date32(), pa.timestamp("us")

DAYS = [date(2024, 4, day) for day in (1, 2, 5, 6, 9)]
DATES = [
    None,
    date(2024, 3, 1),
    date(2024, 3, 31),
    *DAYS,
    date(2024, 4, 3),
    date(2024, 4, 20),
]
TIMESTAMPS = [
    datetime(2024, 3, 31, 1, 59, 59, 999_999),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 31, 2, 30, 0, 1),
    datetime(2024, 3, 31, 3, 10),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 30),
    datetime(2024, 4, 5, 12),
    datetime(2024, 4, 5, 13),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    "null",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "🌿",
    "\uffff",
    "two\nlines",
]
PRODUCT_IDS = [None, "", " ", "p1", "P1", " p1 ", "p1\t", "É", "é", "p2"]

_CUSTOMERS_HEADER = "customer_id,name,city,signup_date"
_TRANSACTIONS_HEADER = "txn_id,customer_id,amount,txn_date,status"
_EARLY_READING = "t1\t2024-03-31 02:30:00\t1.5\t7"
_BLANK_READING = "\tnull\t\t"
_LATE_READING = "t1\t2024-04-01 00:00:00\t2\t8"
LANDING_FILES = {
    "products/2024-04-01.csv": (
        'product_id,product_name,category,price\np1,"A, \\"b\\"",x,1.5\n"",blank,NULL,2\n'
        "P1,upper,,null\np1 ,padded\n,keyless,x,1\np2,long,x,3,spare\np2,again,,"
    ),
    "products/2024-04-08 a+b%.csv": "product_id,product_name,category,price\np1,later,null,.5",
    "customers/2024-04-01.csv": (
        f'{_CUSTOMERS_HEADER}\n1,"two\n\nlines",Ärm,2020-01-31\n\n01, padded ,"",2020-02-29\n'
        f"null,none,x,\n3000000000,{'long ' * 3000},x,2021-01-01\n2,first,x,2020-01-01"
    ),
    "customers/2024-04-07.csv": f"{_CUSTOMERS_HEADER}\r\n2,,,2021-02-30\r\n4,🌿,x,2020-1-5\r",
    "customers_empty/2024-04-10.csv": _CUSTOMERS_HEADER,
    "customers_unkeyed/2024-04-10.csv": f"{_CUSTOMERS_HEADER}\n,a,b,2020-01-01\nnull,c",
    "transactions/2024-04-01.csv": (
        f"{_TRANSACTIONS_HEADER}\n1,7,1.5,2024-05-01,open\n2,7,-2,2024-04-09,open\n,7,1,2024-12-01,x"
    ),
    "transactions/2024-04-05.csv": f"{_TRANSACTIONS_HEADER}\n1,,,2024-04-02\n0,1,1,,NULL\n0,1,1,,NULL",
    "transactions/2024-04-06.csv": f'{_TRANSACTIONS_HEADER}\n2,8,3,2024-03-01,""\n3,8,3,2024-03-02,a,b',
    "branches/2024-04-01.csv": (
        'branch_code|branch_name|postcode|opened_on\r\n007|"a | b"|00100|2020-01-01\r\n'
        "7|c, d|null\r\n|e|NULL|x|spare\r"
    ),
    "readings/2024-04-01.tsv": f"{_EARLY_READING}\n{_BLANK_READING}\n{_LATE_READING}",
    "readings/2024-04-06.tsv": f"{_EARLY_READING}\n{_BLANK_READING}\n{_LATE_READING}",
    "readings/2024-04-07.tsv": f"{_BLANK_READING}\n{_EARLY_READING}\n{_LATE_READING}",
    "accounts/2024-03-29.csv": "note\nno key column",
    "accounts/2024-03-30.csv": "account_id,note\n,only keyless",
    "accounts/2024-04-01_a.csv": "account_id,balance,tier\n1,10,a\n2,20,b\n,1,c",
    "accounts/2024-04-01_b.csv": "customer_id,account_id\n9,2",
    "accounts/2024-04-02.csv": (
        "tier,currency,account_id,balance,customer_id\nx,007,1,1.5,\ny,E,3,?,4"
    ),
    "accounts/2024-04-03.csv": "account_id,balance,customer_id,currency\n1,,5,F\n4,4,4,G",
    "accounts/2024-04-04.csv": "account_id,balance,tier,customer_id,currency,extra",
    "accounts/2024-04-05.csv": "balance\n1",
    "payments/2024-04-03.csv": (
        'payment_id,customer_id,amount,paid_on,method\n1,2,+3.,2024-02-29,""\n2,,null,,\n'
        '3,2,"1,250.00",2024-04-01,a\n4,2,1e3,2024-04-01,a\n5,2,1,2023-02-29,a\n6,2,1,2024-04-01\n'
        "7,2,1,2024-04-01,a,\n9223372036854775808,NULL,1,2024-04-01,a\n 8,2,1,2024-4-1,a\nalone"
    ),
    "app_log/2024-04-01.json": (
        '{"event_id":1,"event_time":"2024-03-31T02:30:00","device":{"os":"a"},'
        '"tags":["x",null,"x"]}\n'
        '\n{"event_id":2,"customer_id":[1],"event_type":"\\u00e9\\n","tags":[],"other":1}\n'
        '{"event_id":3,"event_type":"cut\n{"event_id":4} trailing\n[{"event_id":5}]\n'
        '{"Event_Id":6}\n{"event_id":7,"event_time":"soon","screen":"s"}\n'
        '{"event_id":8,"screen":"old"}'
    ),
    "app_log/2024-04-07.json": '{"event_id":8,"device":null}\n{"event_id":1,"screen":"cut"',
    "tickets/2024-04-01.json": (
        '{"page": 1,\n"data": [{"ticket_id": 1, "state": "a"},\n{"ticket_id": null},\n'
        '{"ticket_id": 2, "updated_at": "2024-03-31T02:30:00"}, {"ticket_id": 1, "state": "b"}]}'
    ),
    "tickets/2024-04-02.json": '{"page": 2, "data": [{"ticket_id": 2, "state": "lost"},\n{"tick',
    "tickets/2024-04-06.json": '{"page": 3, "data": [{"ticket_id": 3, "customer_id": 4}]}',
    "tickets/2024-04-07.json": '{"page": 4, "data": []}',
}


def write(output_dir: Path, empty: bool = False) -> str:
    """Write all tables as Parquet. With `empty`, only `ingest_config` keeps its rows."""
    for name, table in _generate_tables(Random(7)).items():
        output_table = table.slice(0, 0) if empty and name != "ingest_config" else table
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: Random) -> dict[str, pa.Table]:
    def generate_table(num_rows: int, **column_specs: tuple) -> pa.Table:
        """Generate each column from a (type, value pool) pair. A None pool gives unique ints."""
        return pa.table(
            {
                name: pa.array(
                    (
                        rng.choices(pool, k=num_rows)
                        if pool
                        else rng.sample(range(num_rows), num_rows)
                    ),
                    data_type,
                )
                for name, (data_type, pool) in column_specs.items()
            }
        )

    arrival_specs = {"arrival_no": (LONG, None), "landed_on": (DAY, DAYS)}
    customer_id_spec = (LONG, [None, 7, 7, 7, 1, 2, 3, 4, 2**62 + 1])
    transaction_specs = {
        "customer_id": customer_id_spec,
        "product_id": (TEXT, PRODUCT_IDS),
        "amount": (REAL, [None, 0.0, -0.0, 1.5, -2.25]),
        "txn_date": (DAY, DATES),
        "status": (TEXT, [None, "open", "Open"]),
        "updated_at": (TIME, [None, *TIMESTAMPS]),
    }
    device_type = pa.struct([("os", TEXT), ("version", TEXT)])
    watermarks = [
        None,
        "",
        "NULL",
        "9999",
        "10002",
        "010002",
        "9" * 19,
        "2024-04-01",
        "7\n",
    ]
    return {
        "txn_feed": generate_table(
            160,
            **arrival_specs,
            txn_id=(LONG, [None] * 6 + [0] * 20 + [*range(-1, 35)]),
            **transaction_specs,
            fee_micros=(LONG, [None, 2**40]),
            channel=(TEXT, [None, "web"]),
            memo=(TEXT, EDGE_CASE_STRINGS),
        ),
        "bronze_txn": generate_table(
            25,
            txn_id=(LONG, None),
            **transaction_specs,
            fee_micros=(INT, [None, 2**31 - 1]),
            branch_code=(TEXT, EDGE_CASE_STRINGS),
        ),
        "customer_feed": generate_table(
            40,
            **arrival_specs,
            customer_id=customer_id_spec,
            name=(TEXT, [None, "", "é", "e\u0301"]),
            city=(TEXT, [None, None, "x"]),
            signup_date=(DAY, [None, None, DAYS[0]]),
        ),
        "product_feed": generate_table(
            25,
            **arrival_specs,
            product_id=(TEXT, PRODUCT_IDS),
            product_name=(TEXT, EDGE_CASE_STRINGS),
            category=(TEXT, EDGE_CASE_STRINGS),
            price=(REAL, [None, 1.0]),
        ),
        "event_feed": generate_table(
            200,
            event_id=(LONG, [None, 1, 2]),
            landed_on=(DAY, DAYS),
            customer_id=(LONG, [None, 7]),
            event_time=(TIME, [None, TIMESTAMPS[1], TIMESTAMPS[3], TIMESTAMPS[-1]]),
            event_type=(TEXT, [None, "a", "A"]),
            device=(device_type, [None, {}, {"os": "x"}]),
            tags=(pa.list_(TEXT), [None, [], [None], ["a", "b"], ["b", "a"]]),
        ),
        "config_history": generate_table(
            120,
            change_no=(LONG, None),
            config_id=(LONG, [None, 1, 1, 1, 2, 3, 4, 5]),
            changed_at=(TIME, TIMESTAMPS[1:]),
            operation=(TEXT, ["insert", "update", "update", "delete"]),
            primary_key=(TEXT, EDGE_CASE_STRINGS),
            load_type=(TEXT, EDGE_CASE_STRINGS),
            incremental_key_1=(TEXT, [None, "k", "k", "k", "K"]),
            incremental_value_1=(TEXT, watermarks),
            is_active=(TEXT, EDGE_CASE_STRINGS),
        ),
        "lineitem": generate_table(
            60,
            l_orderkey=(LONG, [1, 2, 3]),
            l_linenumber=(INT, [None, 1, 2]),
            l_shipdate=(TIME, [None, *TIMESTAMPS[:2]]),
            l_partkey=(LONG, [None, 1, 2]),
            l_suppkey=(LONG, [None, 1, 2]),
            l_quantity=(REAL, [None, 1.0, float("nan")]),
            l_extendedprice=(REAL, [None, 1.0]),
        ),
        "landing_lines": pa.Table.from_pylist(_generate_landing_lines(rng)),
        "ingest_config": to_arrow_table(_build_reviewed_control_rows(), CONTROL_SCHEMA),
        "fleet_config": to_arrow_table(
            _generate_fleet_control_rows(rng), CONTROL_SCHEMA
        ),
        "ingest_audit": to_arrow_table(_generate_audit_records(rng), AUDIT_SCHEMA),
    }


def _generate_landing_lines(rng: Random) -> list[dict]:
    lines = []
    for path, text in LANDING_FILES.items():
        folder, file_name = f"landing/{path}".rsplit("/", 1)
        line_no = rng.randrange(-5, 5)
        for line in text.split("\n"):
            line_no += rng.choice([1, 2, 100_000])
            location = {"folder": folder, "file_name": file_name, "line_no": line_no}
            lines.append({**location, "line_text": line})
    return rng.sample(lines, len(lines))


def _build_reviewed_control_rows() -> list[dict]:
    date_watermark = {
        "incremental_key_1": "txn_date",
        "incremental_value_1": "2024-04-05",
    }
    rows = [
        ("products", "product_id", None, {}),
        ("customers", "customer_id", "Append", {"target_schema": "NULL"}),
        ("transactions", "txn_id", "INCREMENTAL", date_watermark),
        (
            "branches",
            "branch_code",
            "full",
            {"delimiter": "|", "infer_schema": "false"},
        ),
        ("readings", "null", "append", {"delimiter": "\t", "header_flag": "false"}),
        ("accounts", "", "append", {"target_table": "account_notes"}),
        ("customers_empty", "", "append", {}),
        ("customers_unkeyed", "customer_id", "full", {}),
        ("payments", "no_such_column", "full", {}),
        ("nowhere", "id", "full", {}),
        ("products", "product_id", "snapshot", {"target_table": "archive"}),
        (
            "products",
            "product_id",
            "full",
            {"target_table": "taped", "source_type": "tape"},
        ),
        ("accounts", "account_id", "full", {"is_active": "y"}),
    ]
    return [
        {
            "config_id": 100 - index,
            "source_type": "CSV",
            "source_path": f"landing/{folder}",
            "primary_key": primary_key,
            "load_type": load_type,
            "target_table": folder,
            "is_active": "Y",
            "updated_at": TIMESTAMPS[1],
            **overrides,
        }
        for index, (folder, primary_key, load_type, overrides) in enumerate(rows)
    ]


def _generate_fleet_control_rows(rng: Random) -> list[dict]:
    table_names = [None, "", "Null", *"abcdef"]
    pools = {name: EDGE_CASE_STRINGS for name in CONTROL_SCHEMA.names} | {
        "config_id": [
            None,
            0,
            1,
            1,
            1,
            1,
            *range(2, 12),
            -(2**63),
            2**63 - 1,
            2**63 - 2,
        ],
        "source_type": [None, "", "csv", "JSON", "jdbc", "Api", "csv ", "tape"],
        "source_path": [
            None,
            "null",
            *(f"warehouse/local.db/bronze/{t}" for t in ["", *"abcd"]),
        ],
        "load_type": [None, "", "NULL", "Full", "full ", "append", "INCREMENTAL"],
        "num_partitions": [None, 0, -1, 4],
        "target_catalog": [None, "null", "local", "local", "Local"],
        "target_schema": [None, "bronze"],
        "target_table": table_names,
        "is_active": [None, "y", "Y ", "null", *"YYYYYY"],
        "created_at": [None],
        "updated_at": TIMESTAMPS,
    }
    rows = [{name: rng.choice(pool) for name, pool in pools.items()} for _ in range(45)]
    dependency_cycle_rows = [
        {
            "config_id": 100 + step,
            "source_path": f"warehouse/local.db/bronze/step{step}",
            "target_table": f"step{step + 1 if step < 10 else 0}",
            "is_active": "Y",
        }
        for step in range(11)
    ]
    return [*rows, *rows[:5], *dependency_cycle_rows]


def _generate_audit_records(rng: Random) -> list[dict]:
    status_sequences = [
        ["started"],
        ["success"],
        ["failed"],
        ["started", "failed", "success"],
    ]
    status_sequences += [["started", "failed"]] * 2 + [["started", "success"]] * 6
    records = []
    for run_no in range(150):
        run_fields = {}
        for status in rng.choice(status_sequences):
            # Occasionally generate inconsistent values across records of the same run.
            if not run_fields or rng.random() < 0.15:
                run_fields = {
                    "batch_id": rng.choice(["b1", "B2", "🌿", "\uffff"]),
                    "config_id": rng.choice([1, 1, 1, 2, 3, 4, 50]),
                    "start_time": rng.choice(TIMESTAMPS),
                }
            duration_seconds = rng.choice([-5, 0, 1e-6, 30, 600, 600.000001, 3600, 9e7])
            end_time = run_fields["start_time"] + timedelta(seconds=duration_seconds)
            has_end_time = status != "started" and rng.random() < 0.9
            records.append(
                {
                    "audit_id": rng.randrange(5),
                    "run_id": f"run{run_no}",
                    "status": status,
                    **run_fields,
                    "source_system": rng.choice([None, "s", "S"]),
                    "target_table": rng.choice([None, "t", "T"]),
                    "load_type": rng.choice([None, "full", "append"]),
                    "source_count": rng.choice([None, 0, 1, 9, 10, 10, 30, 31, 100]),
                    "records_inserted": rng.choice([None, 0, 5]),
                    "rejected_records": rng.choice([None, 0, 1]),
                    "error_message": rng.choice(
                        [
                            None,
                            "",
                            "\nx",
                            "no 'a1' or 'b' in it's 12.5\nmore",
                            "🌿" * 600,
                            "٣ 7",
                        ]
                    ),
                    "end_time": end_time if has_end_time else None,
                    "execution_seconds": rng.choice(
                        [None, -1.0, 0.0, 2.0, 2.0, 64.5, 64.5]
                    ),
                    "batch_date": rng.choice(DAYS[:2]),
                }
            )
    for record, value in zip(records[::40], (float("nan"), float("inf"))):
        record["execution_seconds"] = value
    return [*records, *rng.choices(records, k=40), *[records[-1]] * 100]
