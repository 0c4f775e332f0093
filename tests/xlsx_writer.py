"""Minimal XLSX writer for generating test uploads."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows: list[list], shared_strings: bool = True) -> bytes:
    """Build a workbook with the given rows in its first sheet. Cells may be strings, numbers, datetimes or None."""
    shared_string_items, xml_rows = [], []
    for row_no, row in enumerate(rows, start=1):
        cells = []
        for col_no, value in enumerate(row):
            address = (
                (chr(64 + col_no // 26) if col_no >= 26 else "")
                + chr(65 + col_no % 26)
                + str(row_no)
            )
            if isinstance(value, datetime):
                serial_date = (value - datetime(1899, 12, 30)).total_seconds() / 86_400
                cells.append(f'<c r="{address}" s="1"><v>{serial_date!r}</v></c>')
            elif isinstance(value, str) and shared_strings:
                cells.append(
                    f'<c r="{address}" t="s"><v>{len(shared_string_items)}</v></c>'
                )
                shared_string_items.append(
                    f'<si><t xml:space="preserve">{escape(value)}</t></si>'
                )
            elif isinstance(value, str):
                cells.append(
                    f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{address}"><v>{value}</v></c>')
        if cells:
            xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return build_xlsx_package("".join(xml_rows), "".join(shared_string_items))


def build_xlsx_package(
    sheet_data: str,
    shared_strings_xml: str = "",
    custom_formats: tuple[str, ...] = (),
    options: str = "",
) -> bytes:
    """Build a workbook from raw XML. Style 1 is a date, custom formats follow it, and the first sheet is sheet2.xml."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = [
            f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    def build_worksheet_xml(rows: str) -> str:
        return (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )

    indexed_formats = list(enumerate(custom_formats, start=164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in indexed_formats
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 22, *dict(indexed_formats))
    )
    style_tables_xml = (
        f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>"
    )
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{options}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet_xml("<row><c><v>7</v></c></row>"),
        "xl/worksheets/sheet2.xml": build_worksheet_xml(sheet_data),
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NS}">{style_tables_xml}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>',
    }
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return zip_buffer.getvalue()
