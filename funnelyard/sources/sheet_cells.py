"""Unzip XLSX files and extract their cells, the part of workbook loading that Spark cannot do natively."""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = (
    "file_path string, sheet_row int, cells array<struct<kind: string, value: string>>"
)
LISTED_ROW_SCHEMA = "file_path string, header array<string>, cells array<struct<kind: string, value: string>>"
ROWS_PER_BATCH = 10_000

_CELL = pa.struct([("kind", pa.string()), ("value", pa.string())])
_ROW = pa.schema(
    [("file_path", pa.string()), ("sheet_row", pa.int32()), ("cells", pa.list_(_CELL))]
)
_LISTED_ROW = pa.schema(
    [
        ("file_path", pa.string()),
        ("header", pa.list_(pa.string())),
        ("cells", pa.list_(_CELL)),
    ]
)
# Raised by a corrupt archive, invalid XML or a missing part. MemoryError is excluded: it does not imply corruption.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    AttributeError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    TypeError,
    ValueError,
)
# IDs of the built-in ECMA-376 number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}


def read_sheets(
    files: Iterator[pa.RecordBatch], columns: list[str], sheet: int
) -> Iterator[pa.RecordBatch]:
    """Parse batches of `file_path` and `file_bytes` into sheet rows containing the cells of `columns`."""

    def parse_file(path: str, content: bytes) -> Iterator[dict]:
        try:
            yield from (
                {"sheet_row": row_number, "cells": cells}
                for row_number, cells in _select_sheet_columns(content, columns, sheet)
            )
        except Exception as error:
            raise ValueError(f"unreadable workbook {path}: {error!r}") from error

    return _to_record_batches(files, parse_file, _ROW)


def list_sheets(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each workbook's first sheet into a `header`-only row, followed by data rows with `header` and `cells`.

    If a file is corrupt, its output ends with a row in which both are null.
    """

    def parse_file(path: str, content: bytes) -> Iterator[dict]:
        try:
            rows = _iter_non_empty_rows(zipfile.ZipFile(io.BytesIO(content)), 0)
            row_number, header_cells = next(rows, (0, {}))
            header = [name for _, name in header_cells.values() if row_number == 1]
            yield {"header": header}
            yield from (
                {
                    "header": header,
                    "cells": [
                        cells.get(column_number) for column_number in header_cells
                    ],
                }
                for _, cells in rows
            )
        except _CORRUPT_FILE_ERRORS:
            yield {}

    return _to_record_batches(files, parse_file, _LISTED_ROW)


def _to_record_batches(
    files: Iterator[pa.RecordBatch],
    parse_file: Callable[[str, bytes], Iterator[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    contents = (
        pair
        for batch in files
        for pair in zip(batch["file_path"].to_pylist(), batch["file_bytes"])
    )
    rows = (
        {"file_path": path, **row}
        for path, content in contents
        for row in parse_file(path, content.as_py())
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _select_sheet_columns(
    content: bytes, columns: list[str], sheet: int
) -> Iterator[tuple[int, list]]:
    rows = _iter_non_empty_rows(zipfile.ZipFile(io.BytesIO(content)), sheet)
    row_number, header = next(rows, (0, {}))
    column_numbers = (
        {name: column_number for column_number, (_, name) in reversed(header.items())}
        if row_number == 1
        else {}
    )
    if missing := [name for name in columns if name not in column_numbers]:
        raise ValueError(f"row 1 lacks the columns {missing}")
    for row_number, cells in rows:
        yield row_number, [cells.get(column_numbers[name]) for name in columns]


def _iter_non_empty_rows(
    archive: zipfile.ZipFile, sheet: int
) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Yield each non-empty row's number and its cells as a mapping from column number to `(kind, value)`."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)

    def find_all(part: str | None, pattern: str) -> list[ElementTree.Element]:
        return (
            ElementTree.fromstring(archive.read(part)).findall(pattern) if part else []
        )

    sheet_element = find_all(workbook_part, "{*}sheets/{*}sheet")[sheet]
    (relationship_id,) = (
        value for name, value in sheet_element.items() if name.endswith("}id")
    )
    uses_1904_epoch = any(
        properties.get("date1904") in ("1", "true")
        for properties in find_all(workbook_part, "{*}workbookPr")
    )
    shared_strings = [
        _extract_text(item) for item in find_all(parts.get("sharedStrings"), "{*}si")
    ]
    date_format_ids = _DATE_FORMAT_IDS | {
        int(custom_format.get("numFmtId"))
        for custom_format in find_all(parts.get("styles"), "{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            re.sub(
                r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode").lower()
            ),
        )
    }
    date_styles = {
        str(index): "days_1904" if uses_1904_epoch else "days_1900"
        for index, style in enumerate(find_all(parts.get("styles"), "{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_format_ids
    }

    row_number = 0
    for _, row in ElementTree.iterparse(archive.open(parts[relationship_id])):
        if row.tag.rpartition("}")[2] != "row":
            continue
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            kind, value = _parse_cell(cell, shared_strings, date_styles)
            if value:
                cells[column_number] = kind, value
        row.clear()
        if cells:
            yield row_number, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        targets[relationship.get("Id")] = targets[
            posixpath.basename(relationship.get("Type"))
        ] = target
    return targets


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str], date_styles: dict[str, str]
) -> tuple[str, str]:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "n":
        return date_styles.get(cell.get("s", "0"), "number"), value
    if cell_type == "s" and value:
        return "text", shared_strings[int(value)]
    if cell_type == "inlineStr":
        return "text", "".join(map(_extract_text, cell.iterfind("{*}is")))
    if cell_type == "b" and value:
        return "text", "TRUE" if value == "1" else "FALSE"
    return "text", value.partition("T")[0] if cell_type == "d" else value


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain or rich text runs and decode escapes such as _x000D_."""
    text = "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
