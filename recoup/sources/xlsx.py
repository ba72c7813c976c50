"""Parse ``.xlsx`` files into rows of cells inside a Spark task.

Spark has no built-in reader for this format. This module only handles parsing: file and sheet
selection and cell interpretation are defined by Spark expressions. It imports nothing from this
package, so it can be pickled by value and sent to the executors with the task.
"""

import io
import posixpath
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

Cell = tuple[str, str] | None

_SHEET_TYPE = pa.struct(
    [
        ("sheet_index", pa.int32()),
        ("sheet_name", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("row_count", pa.int64()),
    ]
)
ROW_TYPE = pa.struct(
    [
        ("file_path", pa.string()),
        ("saved_at", pa.timestamp("us")),
        ("sheet_index", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("headers", pa.list_(pa.string())),
        ("cells", pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))),
        ("sheets", pa.list_(_SHEET_TYPE)),
        ("error", pa.string()),
    ]
)

_CELLS_PER_BATCH = 100_000
_MAX_COLUMNS = 16_384
# Built-in date and time format IDs, including the East Asian ones (ECMA-376).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
# Matches literal text and colour specifiers in a format code, but not elapsed time such as [h].
_FORMAT_LITERALS = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file_path, saved_at, content, wanted) into batches of ``ROW_TYPE``."""
    buffer, cell_count = [], 0
    for batch in batches:
        for file_record in zip(*batch.columns):
            for row in _parse_workbook(*(field.as_py() for field in file_record)):
                buffer.append(row)
                cell_count += len(row.get("headers", ())) + 1
                if cell_count >= _CELLS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, ROW_TYPE))
                    buffer, cell_count = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, ROW_TYPE))


def _parse_workbook(
    path: str, saved_at: datetime, content: bytes | None, selectors: list[dict]
) -> list[dict]:
    """Return the selected sheets' rows and a row listing all ``sheets``, or a single error row.

    Unselected sheets are parsed too, so all jobs agree on whether a file is readable.
    """
    file_meta = {"file_path": path, "saved_at": saved_at}
    if content is None:
        return [{**file_meta, "error": "the file could not be opened"}]
    try:
        workbook, rows, sheets = _Workbook(content), [], []
        for index, (name, part) in enumerate(workbook.sheets):
            headers, cells_by_row = workbook.read_sheet(part)
            sheet_meta = {"sheet_index": index, "sheet_name": name, "headers": headers}
            sheets.append({**sheet_meta, "row_count": len(cells_by_row)})
            if any(
                _is_sheet_selected(index, name, **selector) for selector in selectors
            ):
                rows += [
                    {**file_meta, **sheet_meta, "row_no": n, "cells": cells_by_row[n]}
                    for n in cells_by_row
                ]
        return [*rows, {**file_meta, "sheets": sheets}]
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can make the ZIP and XML readers raise almost any exception.
        return [{**file_meta, "error": f"{type(error).__name__}: {error}"}]


def _is_sheet_selected(
    index: int, name: str, first: bool, names: list[str], tokens: list[str]
) -> bool:
    return (
        (first and index == 0)
        or name in names
        or any(token in name for token in tokens)
    )


class _Workbook:
    """An open ``.xlsx`` archive with the lookup tables shared by its sheets."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        relationships = self._links(main_part)
        parts = dict(relationships.values())
        root = self._xml(main_part)
        self._namespace = root.tag[: root.tag.find("}") + 1]
        self.sheets = [
            (sheet.attrib["name"], relationships[_relationship_id(sheet)][1])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        uses_1904_epoch = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        shared_strings = (
            self._xml(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self._strings = dict(enumerate(map(self._text, shared_strings)))
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else ()
        )

    def read_sheet(self, part: str) -> tuple[list[str], dict[int, list[Cell]]]:
        """Return the headers from row 1 and the non-blank data rows, keyed by row number."""
        cells_by_row = {}
        row_no = 0
        row_tag = self._namespace + "row"
        with self._archive.open(part) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag == row_tag:
                    row_no = int(element.get("r", row_no + 1))
                    if not 0 < row_no < 2**63:
                        raise ValueError(f"invalid row number {row_no}")
                    if cells := self._cells(element):
                        cells_by_row[row_no] = cells
                    element.clear()
        return (
            _parse_headers(
                cells_by_row.pop(1, []), max(map(len, cells_by_row.values()), default=0)
            ),
            cells_by_row,
        )

    def _cells(self, row: Element) -> list[Cell]:
        cells_by_column, column = {}, -1
        for element in row.findall(self._namespace + "c"):
            address = element.get("r")
            column = _column_index(address) if address else column + 1
            if cell := self._cell(element):
                cells_by_column[column] = cell
        return [
            cells_by_column.get(column)
            for column in range(max(cells_by_column, default=-1) + 1)
        ]

    def _cell(self, element: Element) -> Cell:
        cell_type = element.get("t", "n")
        value = element.findtext(self._namespace + "v")
        if cell_type == "inlineStr":
            value = "".join(map(self._text, element.findall(self._namespace + "is")))
        elif cell_type == "s" and value:
            value = self._strings[int(value)]
        if not value or cell_type == "e":
            return None
        if cell_type == "b":
            return "bool", "true" if value in ("1", "true") else "false"
        if cell_type == "d":
            return _datetime_cell(datetime.fromisoformat(value).replace(tzinfo=None))
        if cell_type != "n":
            return "text", value
        if element.get("s", "0") in self._date_styles:
            try:
                return _datetime_cell(self._epoch + timedelta(days=float(value)))
            except (OverflowError, ValueError):
                return "number", value
        return "number", value

    def _text(self, item: Element) -> str:
        """Return plain text or concatenated rich text runs, excluding phonetic guides."""
        runs = [item, *item.findall(self._namespace + "r")]
        text = "".join(run.findtext(self._namespace + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path in the archive."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))


def _relationship_id(sheet: Element) -> str:
    return {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that have a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            letter in code for letter in "ymdhs"
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _datetime_cell(timestamp: datetime) -> Cell:
    return "datetime", (timestamp + timedelta(milliseconds=500)).isoformat(
        " ", "seconds"
    )


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"invalid cell address {address!r}")
    return number - 1


def _parse_headers(first_row: list[Cell], num_columns: int) -> list[str]:
    headers, seen = [], Counter()
    for column, cell in enumerate(first_row + [None] * (num_columns - len(first_row))):
        header = cell[1] if cell else f"Unnamed: {column}"
        headers.append(f"{header}.{seen[header]}" if seen[header] else header)
        seen[header] += 1
    return headers
