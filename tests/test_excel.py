"""Tests for reading a sheet from every Excel workbook in a directory."""

from datetime import date, datetime

import pytest
from pyspark.errors import PythonException

from quayside.functions.columns import FILE_COL, MALFORMED_COL, get_data_schema
from quayside.sources.excel import read_excel, parse_sheet_records
from tests.compare import collect_in_arrival_order, collect_sorted_tuples
from tests.workbooks import workbook


def test_reads_named_sheet_using_each_workbook_header(spark, land):
    day = date(2024, 2, 29)
    timestamp = datetime(2024, 3, 31, 2, 30)
    first_sheet = [
        ["id", "name", "day", "at"],
        [1, " Ä & <b> ", day, timestamp],
        [None],
        [2, None, day],
    ]
    second_sheet = [["price", "id"], [1.5, 3]]
    files = {
        "1.xlsx": workbook({"Cover": [["ignored"]], "Rows": first_sheet}),
        "2.xlsx": workbook({"Rows": second_sheet}),
        "~$2.xlsx": b"the lock file of an open workbook",
    }
    df = read_excel(spark, land("in", files), sheet_name="Rows")
    assert get_data_schema(df).names == ["id", "name", "day", "at", "price"]
    assert collect_in_arrival_order(df) == [
        (1, " Ä & <b> ", day, timestamp, None),
        (2, None, day, None, None),
        (3, None, None, None, 1.5),
    ]


def test_maps_cells_by_position_without_header(spark, land):
    wide_row = ["a", *[None] * 26, 7]
    df = read_excel(
        spark, land("in", {"1.xlsx": workbook({"Any": [wide_row]})}), header=False
    )
    assert collect_in_arrival_order(df) == [tuple(wide_row)]


def test_workbooks_in_one_partition_are_parsed_by_multiple_tasks(frame):
    files = [(f"{n}.xlsx", workbook({"Rows": [["id"], [n]]})) for n in range(9)]
    df = parse_sheet_records(
        frame(f"{FILE_COL} STRING, content BINARY", *files).coalesce(1)
    )
    assert len(df.inputFiles()) > 2
    assert collect_in_arrival_order(df) == [(n,) for n in range(9)]


def test_missing_sheet_raises(spark, land):
    path = land("in", {"1.xlsx": workbook({"Rows": [["id"], [1]]})})
    with pytest.raises(PythonException, match="no sheet named 'Other'"):
        read_excel(spark, path, sheet_name="Other")


def test_unreadable_workbooks_can_be_flagged_as_malformed(spark, land):
    valid_workbook = workbook({"Rows": [["id"], [1]]})
    files = {
        "1.xlsx": valid_workbook,
        "2.xlsx": valid_workbook[:99],
        "3.xlsx": workbook({"Other": [["id"], [3]]}),
    }
    df = read_excel(spark, land("in", files), sheet_name="Rows", set_aside=True)
    assert collect_in_arrival_order(df.filter(f"{MALFORMED_COL} IS NULL")) == [(1,)]
    assert collect_sorted_tuples(
        df.filter(f"{MALFORMED_COL} IS NOT NULL"), FILE_COL
    ) == [("2.xlsx",), ("3.xlsx",)]
