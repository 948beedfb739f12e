"""Tests comparing the REST API and Excel loads with reference implementations in plain Python."""

import json
from contextlib import suppress
from datetime import datetime
from zipfile import BadZipFile

import pyarrow.parquet as pq
import pytest

from quayside.jobs.other_sources import (
    LOAD_ASSETS_CONFIG,
    excel_sheet_load,
    rest_api_load,
)
from quayside.sources.workbook import read_sheet_rows


@pytest.fixture
def folder(given_data) -> str:
    return str(given_data / "sf0.01")


def read_sorted_rows(folder: str, table_name: str, sort_column: str) -> list[dict]:
    return (
        pq.read_table(f"{folder}/{table_name}.parquet").sort_by(sort_column).to_pylist()
    )


def parse_response_records(response: dict, token: str | None) -> list | None:
    with suppress(ValueError):
        match response["token"] == token, response["http_status"], json.loads(
            response["body"]
        ):
            case True, 200, {"data": list(elements)}:
                return elements
    return None


def parse_ticket(record: dict) -> tuple:
    def get_field(name: str, expected_type: type):
        return record[name] if type(record.get(name)) is expected_type else None

    try:
        updated_at = datetime.fromisoformat(get_field("updated_at", str)).replace(
            tzinfo=None
        )
    except (TypeError, ValueError):
        updated_at = None
    return (
        get_field("ticket_id", int),
        get_field("customer_id", int),
        get_field("state", str),
        updated_at,
    )


def test_rest_api_load(spark, folder):
    secrets = read_sorted_rows(folder, "api_secrets", "secret_no")
    tokens = {row["secret_name"]: row["secret_value"] for row in secrets}
    expected = set()
    for config in read_sorted_rows(folder, "api_config", "config_id"):
        token, pages = tokens.get(f"{config['datasource']}_token"), {}
        for response in read_sorted_rows(folder, "api_responses", "response_no"):
            if response["source_path"] == config["source_path"]:
                if pages.get(response["page"]) is None:
                    pages[response["page"]] = parse_response_records(response, token)
        page_records = [
            (page, record)
            for page in sorted(pages)
            for record in pages[page] or []
            if isinstance(record, dict)
        ]
        tickets_by_id = {
            parse_ticket(record)[0]: (*parse_ticket(record), page)
            for page, record in page_records
        }
        tickets_by_id.pop(None, None)
        if None in pages.values() or not tickets_by_id:
            expected.add((config["config_id"], "failed", *[None] * 5))
        else:
            expected |= {
                (config["config_id"], "success", *row) for row in tickets_by_id.values()
            }
    actual = rest_api_load(spark, folder).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_excel_sheet_load(spark, folder):
    expected = {}
    for file in read_sorted_rows(folder, "landing_workbooks", "file_name"):
        with suppress(BadZipFile, KeyError):
            header, *rows = read_sheet_rows(
                file["content"], LOAD_ASSETS_CONFIG.sheet_name
            )
            for record in (dict(zip(header, row)) for row in rows):
                if (record.get("asset_id") or "").isdigit():
                    expected[int(record["asset_id"])] = record.get("description")
    assert (
        dict(excel_sheet_load(spark, folder)["asset_id", "description"].collect())
        == expected
    )
