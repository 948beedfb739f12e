"""Build minimal .xlsx workbooks for testing the Excel reader."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from io import BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm:ss"/>'
    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>'
    "</styleSheet>"
)


def workbook(sheets: Mapping[str, Iterable[Sequence]]) -> bytes:
    """Serialize a mapping of sheet names to rows as an .xlsx workbook.

    Text is stored as shared strings and dates as formatted serial numbers. Null cells are omitted.
    """
    shared_strings: dict[str, int] = {}

    def render_cell(column: int, row: int, value) -> str:
        high, low = divmod(column, 26)
        ref_attr = f'r="{chr(64 + high) * bool(high)}{chr(65 + low)}{row}"'
        if isinstance(value, str):
            return f'<c {ref_attr} t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        if isinstance(value, datetime):
            serial_date = (value - datetime(1899, 12, 30)).total_seconds() / 86_400
            return f'<c {ref_attr} s="2"><v>{serial_date}</v></c>'
        if isinstance(value, date):
            return f'<c {ref_attr} s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return "" if value is None else f"<c {ref_attr}><v>{value}</v></c>"

    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        sheet_entries_xml = relationships_xml = ""
        for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
            rows_xml = "".join(
                f'<row r="{r}">{"".join(render_cell(c, r, value) for c, value in enumerate(values))}</row>'
                for r, values in enumerate(rows, start=1)
            )
            sheet_path = f"worksheets/sheet{sheet_id}.xml"
            sheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/{sheet_path}", sheet_xml)
            sheet_entries_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            relationships_xml += f'<Relationship Id="rId{sheet_id}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{sheet_path}"/>'
        shared_strings_xml = "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        )
        workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheet_entries_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>"
        )
        archive.writestr("xl/styles.xml", _STYLES_XML)
    return buffer.getvalue()
