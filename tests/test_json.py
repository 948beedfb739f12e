"""Tests for reading JSON Lines and saved JSON pages. The malformed documents are synthetic."""

from datetime import date, datetime

import pytest

from quayside.errors import NoValidRows
from quayside.functions.columns import (
    FILE_COL,
    MALFORMED_COL,
    POSITION_COL,
    get_data_schema,
)
from quayside.sources.json import read_json_lines, read_json_pages
from tests.compare import collect_in_arrival_order, collect_sorted_tuples


def test_line_must_contain_exactly_one_complete_object(spark, land):
    malformed_lines = [
        '{"id": 2, "x"',
        '{"id": 3} tail',
        '{"id": 4}{"id": 5}',
        '[{"id": 6}]',
        "7",
    ]
    malformed_lines += ["{'id': 8}", '{"id": 9}}', '{"id": 10, "inner": {"x": 1}']
    malformed_lines += [
        '{"id": 11},"tags":["a"]',
        '{"id": 12},0',
        '{"id": 13}]',
        '{"id": 14},0]',
    ]
    path = land(
        "in", {"f.json": "\n".join([' {"id": 1}\r', "", "  ", *malformed_lines])}
    )
    actual = read_json_lines(spark, path, "id BIGINT").orderBy(POSITION_COL).collect()
    assert [(row.id, row[MALFORMED_COL]) for row in actual] == [
        (1, None),
        *((None, line) for line in malformed_lines),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark, land):
    path = land(
        "in", {"f.json": '{"n": "many", "device": 5, "tags": {}, "ID": 2, "id": 1}'}
    )
    schema = "id BIGINT, n BIGINT, device STRUCT<os: STRING>, tags ARRAY<STRING>"
    assert collect_in_arrival_order(read_json_lines(spark, path, schema)) == [
        (1, None, None, None)
    ]


def test_string_fields_accept_only_json_strings(spark, land):
    path = land(
        "in", {"f.json": '{"a": {"x": 1}, "b": [1], "c": 7, "d": "{}", "e": ["x", {}]}'}
    )
    df = read_json_lines(
        spark, path, "a STRING, b STRING, c STRING, d STRING, e ARRAY<STRING>"
    )
    assert collect_in_arrival_order(df) == [(None, None, None, "{}", ["x", None])]


def test_ignores_timezone_offsets_and_parses_dates_strictly(spark, land):
    lines = [
        '{"at": "2024-03-31T02:30:00Z", "inner": [{"day": "2024-02-29"}]}',
        '{"at": "2024-03-31T02:30:00.5+02:00", "inner": [{"day": "7"}, null]}',
        '{"at": "2024"}',
    ]
    path = land("in", {"f.json": "\n".join(lines)})
    df = read_json_lines(
        spark, path, "at TIMESTAMP_NTZ, inner ARRAY<STRUCT<day: DATE>>"
    )
    assert collect_in_arrival_order(df) == [
        (datetime(2024, 3, 31, 2, 30), [(date(2024, 2, 29),)]),
        (datetime(2024, 3, 31, 2, 30, 0, 500_000), [(None,), None]),
        (None, None),
    ]


def test_inferred_schema_includes_fields_from_all_valid_lines(spark, land):
    path = land(
        "in", {"1.json": '{"id": 1}\n{"cut": ', "2.json": '{"id": 2, "tags": ["a"]}'}
    )
    df = read_json_lines(spark, path)
    assert get_data_schema(df).simpleString() == "struct<id:bigint,tags:array<string>>"
    assert collect_in_arrival_order(df) == [(1, None), (None, None), (2, ["a"])]


def test_discovers_partition_columns(spark, land):
    path = land("in", {"site=b/f.json": '{"id": 1}', "site=a/f.json": '{"id": 2}'})
    assert collect_in_arrival_order(read_json_lines(spark, path)) == [
        (2, "a"),
        (1, "b"),
    ]


def test_reads_page_records_in_order_and_flags_truncated_pages(spark, land):
    pages = {
        "1.json": '{"page": 1,\n "data": [{"id": 2},\n {"id": 1}]}',
        "2.json": '{"page": 2, "data": [{"id": 3}, {"i',
        "3.json": '{"page": 3, "data": []}',
        "4.json": '{"page": 4}',
        "5.json": '{"data": [{"id": 4}]}',
    }
    df = read_json_pages(spark, land("in", pages), "data")
    assert collect_in_arrival_order(df.filter(f"{MALFORMED_COL} IS NULL")) == [
        (2, 1),
        (1, 1),
        (4, None),
    ]
    assert collect_sorted_tuples(
        df.filter(f"{MALFORMED_COL} IS NOT NULL"), FILE_COL
    ) == [("2.json",)]


def test_invalid_elements_are_flagged_individually_and_trailing_text_invalidates_page(
    spark, land
):
    pages = {
        "1.json": '{"data": [{"id": 1}, 7, null, "{\\"id\\": 9}", [], {"id": 2}]}',
        "2.json": '{"data": [{"id": 3}]},"x":1',
    }
    df = read_json_pages(
        spark, land("in", pages), "data", "data ARRAY<STRUCT<id: INT>>"
    )
    assert [
        (row.id, row[MALFORMED_COL]) for row in df.orderBy(POSITION_COL).collect()
    ] == [
        (1, None),
        *((None, text) for text in ("7", "null", '{"id": 9}', "[]")),
        (2, None),
        (None, pages["2.json"]),
    ]


def test_missing_records_array_raises(spark, land):
    with pytest.raises(NoValidRows, match="items"):
        read_json_pages(spark, land("in", {"1.json": '{"data": [{"id": 1}]}'}), "items")
