"""Parse cell values from an XLSX file's first sheet. Runs on executors; headers and casting are left to Spark."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

from riskweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Exceptions raised when parsing a truncated, malformed or encrypted workbook.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = ("14", "15", "16", "17", "22")
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


def iter_first_sheet_rows(
    content: bytes,
) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
    """Yield (row number, values, types) for each non-empty row. Both lists are indexed by column."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        namespace = workbook.tag.removesuffix("workbook")
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        shared_strings = [
            _text(item, namespace)
            for item in _iter_elements(
                archive, parts.get("sharedStrings"), namespace + "si"
            )
        ]
        date_styles = _read_date_styles(archive, parts.get("styles"))
        uses_1904_dates = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.findall("{*}workbookPr")
        )
        epoch = datetime(1904, 1, 1) if uses_1904_dates else datetime(1899, 12, 30)

        def parse_cell(cell: ElementTree.Element) -> tuple[str | None, str]:
            raw_value = cell.findtext(namespace + "v")
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr":
                return (
                    "".join(
                        _text(inline, namespace)
                        for inline in cell.findall(namespace + "is")
                    ),
                    "text",
                )
            if cell_type != "n" or not raw_value:
                return (
                    shared_strings[int(raw_value)]
                    if cell_type == "s" and raw_value
                    else raw_value
                ), "text"
            date = (
                _parse_serial_date(raw_value, epoch)
                if cell.get("s", "0") in date_styles
                else None
            )
            return (date, "date") if date else (raw_value, "number")

        row_no = -1
        for row in _iter_elements(archive, parts[sheet_attrs["id"]], namespace + "row"):
            row_no, col_no, row_cells = int(row.get("r", row_no + 2)) - 1, -1, {}
            for cell in row.findall(namespace + "c"):
                row_no, col_no = (
                    _parse_cell_reference(cell.get("r"))
                    if cell.get("r")
                    else (row_no, col_no + 1)
                )
                value, cell_type = parse_cell(cell)
                if value:
                    row_cells[col_no] = value, cell_type
            if row_cells:
                if not (
                    0 <= row_no < _MAX_ROWS
                    and 0 <= min(row_cells) <= max(row_cells) < _MAX_COLUMNS
                ):
                    raise ValueError("A cell lies outside the sheet")
                values, cell_types = zip(
                    *[
                        row_cells.get(column, (None, None))
                        for column in range(max(row_cells) + 1)
                    ]
                )
                yield row_no, list(values), list(cell_types)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag without loading the whole part into memory."""
    if part is not None:
        with archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _text(item: ElementTree.Element, namespace: str) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic hints."""
    return "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    if part is None:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        tokens = set(
            re.sub(
                r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].',
                "",
                custom_format.get("formatCode", "").lower(),
            )
        )
        # Alongside hours or seconds, "m" means minutes rather than months.
        is_date_format[custom_format.get("numFmtId")] = bool(
            tokens & set("dy")
        ) or tokens & set("hms") == {"m"}
    cell_formats = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_formats
        if is_date_format.get(style.get("numFmtId"))
    }


def _parse_serial_date(serial: str, epoch: datetime) -> str | None:
    try:
        return (
            epoch + timedelta(seconds=math.floor(float(serial) * 86_400 + 0.5))
        ).isoformat(" ")
    except (OverflowError, ValueError):
        return None


def _parse_cell_reference(reference: str) -> tuple[int, int]:
    """Convert an A1-style reference to a zero-based (row, column) pair, e.g. ``'B3'`` to (2, 1)."""
    letters = reference.rstrip("0123456789")
    column = 0
    for letter in letters.upper():
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(reference[len(letters) :]) - 1, column - 1
