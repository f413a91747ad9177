"""Helpers for building small XLSX workbooks in tests."""

import datetime
import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell styles: 0 is general, 1 a built-in date, 2 a custom date, and 3 a number format containing the literal "days".
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="YYYY\\-MM\\-DD"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """Raw XML for a cell, from its attributes through its content, inserted without escaping."""


def _render_cell(address: str, value: object) -> str:
    if isinstance(value, RawCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, datetime.date):
        return f'<c r="{address}" s="1"><v>{(value - datetime.date(1899, 12, 30)).days}</v></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _render_row(row_number: int, values: Sequence) -> str:
    cells = "".join(
        _render_cell(f"{chr(ord('A') + column)}{row_number}", value)
        for column, value in enumerate(values)
    )
    return f'<row r="{row_number}">{cells}</row>'


def _render_relationships(*relationships: tuple[str, str]) -> str:
    items = (
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(items)}</Relationships>"


def build_workbook(
    rows: Sequence[Sequence],
    shared_strings: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build a workbook with `rows` in its first tab, stored after an empty sheet to simulate reordered tabs."""
    sheet_xml = "".join(
        _render_row(row_number, row) for row_number, row in enumerate(rows, start=1)
    )
    parts = {
        "_rels/.rels": _render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Plan" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
