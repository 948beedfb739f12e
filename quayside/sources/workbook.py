"""Read the cells of an .xlsx worksheet as strings. This runs on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Built-in Excel number format IDs: date-only formats, and formats that include a time.
_DATE_FORMAT_IDS = range(14, 18)
_TIME_FORMAT_IDS = (*range(18, 23), 45, 46, 47)


def read_sheet_rows(
    workbook: bytes, sheet_name: str | None
) -> Iterator[list[str | None]]:
    """Yield the non-empty rows of a sheet (the first by default), formatting dates as in CSV."""
    with ZipFile(BytesIO(workbook)) as archive:
        workbook_xml = _read_xml_part(archive, "workbook.xml")
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook_xml.iterfind("{*}workbookPr")
        )
        cell_reader = _CellReader(
            strings=[
                _extract_rich_text(item)
                for item in _read_xml_part(archive, "sharedStrings.xml")
            ],
            shows_time=_parse_date_styles(_read_xml_part(archive, "styles.xml")),
            day_zero=(
                datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
            ),
        )
        with archive.open(
            _resolve_sheet_path(archive, workbook_xml, sheet_name)
        ) as sheet:
            for _, element in iterparse(sheet):
                if element.tag.endswith("}row"):
                    values = cell_reader.of_row(element)
                    element.clear()
                    if any(value is not None for value in values):
                        yield values


@dataclass(frozen=True)
class _CellReader:
    """Converts cells to strings using the workbook's shared strings, date styles and epoch."""

    strings: list[str]
    # Maps each date style index to whether its format includes a time.
    shows_time: dict[int, bool]
    day_zero: datetime

    def of_row(self, row: Element) -> list[str | None]:
        values: list[str | None] = []
        for cell in row.iterfind("{*}c"):
            values += [None] * (
                _parse_column_number(cell.get("r", "")) - len(values) - 1
            )
            values.append(self._text(cell))
        return values

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        style_index = int(cell.get("s", 0))
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return _extract_rich_text(cell.find("{*}is"))
        if not value or cell_type == "e":
            return None
        if cell_type == "n" and style_index in self.shows_time:
            timestamp = str(
                self.day_zero + timedelta(milliseconds=round(float(value) * 86_400_000))
            )
            return (
                timestamp
                if self.shows_time[style_index]
                else timestamp.removesuffix(" 00:00:00")
            )
        if cell_type == "b":
            return str(value == "1").lower()
        return self.strings[int(value)] if cell_type == "s" else value


def _read_xml_part(archive: ZipFile, name: str) -> Element:
    exists = f"xl/{name}" in archive.namelist()
    return fromstring(archive.read(f"xl/{name}")) if exists else Element("absent")


def _resolve_sheet_path(
    archive: ZipFile, workbook_xml: Element, sheet_name: str | None
) -> str:
    sheets = [
        s
        for s in workbook_xml.iterfind(".//{*}sheet")
        if sheet_name in (None, s.get("name"))
    ]
    if not sheets:
        raise KeyError(f"a workbook has no sheet named {sheet_name!r}")
    relationship_id = next(
        value for name, value in sheets[0].items() if name.endswith("}id")
    )
    targets = {
        r.get("Id"): r.get("Target")
        for r in _read_xml_part(archive, "_rels/workbook.xml.rels")
    }
    return "xl/" + targets[relationship_id].removeprefix("/xl/")


def _extract_rich_text(item: Element) -> str:
    return "".join(
        t.text or "" for t in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )


def _parse_date_styles(styles: Element) -> dict[int, bool]:
    shows_time = dict.fromkeys(_DATE_FORMAT_IDS, False) | dict.fromkeys(
        _TIME_FORMAT_IDS, True
    )
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode")
        ).lower()
        if re.search("[ydhs]", format_code):
            shows_time[int(custom_format.get("numFmtId"))] = bool(
                re.search("[hs]", format_code)
            )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        style_index: shows_time[id_]
        for style_index, id_ in enumerate(format_ids)
        if id_ in shows_time
    }


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 1 for A1 and 27 for AA7."""
    return reduce(
        lambda acc, letter: acc * 26 + ord(letter) - 64,
        cell_ref.rstrip("0123456789"),
        0,
    )
