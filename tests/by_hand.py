"""Pure-Python, row-by-row reference implementation of CSV loads for verifying Spark's results."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime

from tests.compare import read_table_rows


def read_landing_files(data_dir: str, folder: str) -> dict[str, str]:
    """Return the contents of each file in a landing folder, ordered by file name."""
    files: dict[str, str] = defaultdict(str)
    lines = (
        row
        for row in read_table_rows(data_dir, "landing_lines")
        if row["folder"] == folder
    )
    for line in sorted(lines, key=lambda row: (row["file_name"], row["line_no"])):
        files[line["file_name"]] += line["line_text"] + "\n"
    return dict(files)


def parse_csv_records(text: str, delimiter: str = ",") -> list[list[str | None]]:
    field_pattern = re.compile(
        rf'(?:"((?:[^"\\]|\\.)*)"|(.*?))({re.escape(delimiter)}|\r?\n)', re.DOTALL
    )
    records, record = [], []
    for match in field_pattern.finditer(text):
        quoted, unquoted, terminator = match.groups()
        if unquoted == "" and terminator != delimiter and not record:
            continue
        value = (unquoted or None) if quoted is None else quoted.replace('\\"', '"')
        record.append(None if value == "null" else value)
        if terminator != delimiter:
            records.append(record)
            record = []
    return records


def _make_int_parser(bits: int):
    def parse_int(text: str) -> int:
        if not -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1):
            raise ValueError(text)
        return int(text)

    return parse_int


_TYPE_PARSERS = {
    "int": (r"[+-]?[0-9]+", _make_int_parser(32)),
    "bigint": (r"[+-]?[0-9]+", _make_int_parser(64)),
    "double": (r"[+-]?[0-9.]+([eE][+-]?[0-9]+)?", float),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "timestamp": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
    "string": (r"(?s).*", str),
}


def try_cast(text: str | None, data_type: str):
    pattern, parse = _TYPE_PARSERS[data_type]
    try:
        return parse(text) if text is not None and re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def infer_type(raw_values: list[str | None]) -> str:
    values = [text for text in raw_values if text is not None]
    candidates = (
        name
        for name in _TYPE_PARSERS
        if all(try_cast(v, name) is not None for v in values)
    )
    return next(candidates) if values else "string"


@dataclass
class ReferenceSource:
    """An active control row with its parsed source data and expected load results."""

    stored: dict
    types: dict[str, str]
    rows: list[dict]

    def setting(self, name: str, default: str | None = None) -> str | None:
        value = self.stored[name]
        return default if value is None or value.lower() == "null" else value

    @property
    def config_id(self) -> int:
        return self.stored["config_id"]

    @property
    def key(self) -> str | None:
        return self.setting("primary_key") or None

    @property
    def load_type(self) -> str:
        return self.setting("load_type", "full").lower()

    @property
    def target(self) -> tuple[str, str, str]:
        catalog = self.setting("target_catalog", "local")
        return (
            catalog,
            self.setting("target_schema", "bronze"),
            self.stored["target_table"],
        )

    @property
    def is_readable(self) -> bool:
        return bool(self.types) and (self.key is None or self.key in self.types)

    @property
    def rejected(self) -> int:
        return sum(row[self.key] is None for row in self.rows) if self.key else 0

    @property
    def kept(self) -> list[dict]:
        if self.key is None:
            return self.rows
        return list(
            {r[self.key]: r for r in self.rows if r[self.key] is not None}.values()
        )

    @property
    def succeeds(self) -> bool:
        can_write = self.load_type in (
            "full",
            "append",
            *(["incremental"] if self.key else []),
        )
        return self.is_readable and can_write and bool(self.kept)


def load_active_sources(data_dir: str) -> list[ReferenceSource]:
    sources = []
    for control_row in sorted(
        read_table_rows(data_dir, "ingest_config"), key=lambda r: r["config_id"]
    ):
        if control_row["is_active"] != "Y":
            continue
        source = ReferenceSource(control_row, {}, [])
        sources.append(source)
        files = read_landing_files(data_dir, control_row["source_path"])
        if not files or source.setting("source_type", "").lower() != "csv":
            continue
        parsed = [
            parse_csv_records(text, source.setting("delimiter", ","))
            for text in files.values()
        ]
        has_header = source.setting("header_flag") != "false"
        columns = (
            parsed[0][0] if has_header else [f"_c{n}" for n in range(len(parsed[0][0]))]
        )
        raw_rows = [
            dict(zip(file_records[0] if has_header else columns, record))
            for file_records in parsed
            for record in file_records[has_header:]
        ]
        infer_schema = source.setting("infer_schema") != "false"
        for name in columns:
            source.types[name] = (
                infer_type([r.get(name) for r in raw_rows])
                if infer_schema
                else "string"
            )
        source.rows = [
            {c: try_cast(r.get(c), source.types[c]) for c in columns} for r in raw_rows
        ]
    return sources
