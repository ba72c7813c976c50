"""Builders for ``.xlsx`` test files, and a minimal reference reader to cross-check the parser."""

import io
import json
import re
import zipfile
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx_archive(
    sheets: dict[str, str],
    strings_xml: str = "",
    formats: tuple = (0, 22),
    from_1904: bool = False,
) -> bytes:
    """Build a workbook from each sheet's row XML, numbering sheet parts in reverse tab order.

    Style n uses ``formats[n]``, which is either a built-in format ID or a custom format code.
    """
    parts = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>' for name, part in parts.items()
    )
    format_ids = [
        code if isinstance(code, int) else 164 + i for i, code in enumerate(formats)
    ]
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    files = {
        "_rels/.rels": _links([("officeDocument", "/xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(
            [("worksheet", part) for part in parts.values()]
            + [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/workbook.xml": _part_xml(
            "workbook",
            f'<workbookPr date1904="{int(from_1904)}"/><sheets>{tabs}</sheets>',
        ),
        "xl/styles.xml": _part_xml(
            "styleSheet",
            f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>",
        ),
        "xl/sharedStrings.xml": _part_xml("sst", strings_xml),
    }
    for name, rows_xml in sheets.items():
        files[f"xl/{parts[name]}"] = _part_xml(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook from rows of Python values. The first row of each sheet is its header."""
    return build_xlsx_archive(
        {
            name: "".join(f"<row>{''.join(map(_cell_xml, row))}</row>" for row in rows)
            for name, rows in sheets.items()
        }
    )


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    """Write files under ``root``, creating parent directories as needed."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def _cell_xml(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, date):
        elapsed = datetime.fromisoformat(value.isoformat()) - datetime(1899, 12, 30)
        return f'<c s="1"><v>{elapsed / timedelta(1)}</v></c>'
    return f"<c><v>{value}</v></c>"


def _part_xml(tag: str, body: str) -> str:
    return (
        f'<{tag} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{body}</{tag}>'
    )


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="{target}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets
    )
    return f"<Relationships>{relationships}</Relationships>"


def read_cells(content: bytes, first_row: int = 2) -> list[tuple]:
    """Read the non-empty cells of a well-formed workbook.

    Each cell is a (sheet_index, sheet_name, row_no, col_no, header, kind, value) tuple.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_nodes(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def build_lookup(part: str, tag: str, key: str, value: str) -> dict[str, str]:
        return {
            node.getAttribute(key): node.getAttribute(value)
            for node in find_nodes(part, tag)
        }

    strings = [_text(item, "t") for item in find_nodes("sharedStrings.xml", "si")]
    codes = {"14": "d", "22": "d"} | build_lookup(
        "styles.xml", "numFmt", "numFmtId", "formatCode"
    )
    is_date_style = [
        "d"
        in re.sub(r'".*?"|\[.*?\]', "", codes.get(style.getAttribute("numFmtId"), ""))
        for style in find_nodes("styles.xml", "cellXfs")[0].childNodes
    ]
    from_1904 = (
        find_nodes("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    targets = build_lookup("_rels/workbook.xml.rels", "Relationship", "Id", "Target")

    cells = []
    for index, sheet in enumerate(find_nodes("workbook.xml", "sheet")):
        grid = {}
        for node in find_nodes(targets[sheet.getAttribute("r:id")], "c"):
            kind, value = _parse_cell(node, strings, is_date_style, epoch)
            if value:
                address = node.getAttribute("r")
                grid[int(address[1:]), ord(address[0]) - ord("A")] = kind, value
        headers = [
            grid.get((1, column), ("", f"Unnamed: {column}"))[1] for column in range(26)
        ]
        for (row_no, column), cell in grid.items():
            duplicate_count = headers[:column].count(headers[column])
            header = (
                f"{headers[column]}.{duplicate_count}"
                if duplicate_count
                else headers[column]
            )
            if row_no >= first_row:
                cells.append(
                    (index, sheet.getAttribute("name"), row_no, column, header, *cell)
                )
    return cells


def read_sheets(content: bytes) -> dict[str, list[list]]:
    """Parse a workbook into rows of Python values per sheet. The inverse of ``workbook``."""
    parsers = {"text": str, "number": json.loads, "bool": json.loads}
    sheets = {}
    for name, cells in groupby(
        read_cells(content, first_row=1), key=lambda cell: cell[1]
    ):
        grid = {
            (row_no, column): parsers.get(kind, datetime.fromisoformat)(value)
            for _, _, row_no, column, _, kind, value in cells
        }
        max_row, max_column = map(max, zip(*grid))
        sheets[name] = [
            [grid.get((row_no, column)) for column in range(max_column + 1)]
            for row_no in range(1, max_row + 1)
        ]
    return sheets


def _parse_cell(
    node, strings: list[str], is_date_style: list[bool], epoch: datetime
) -> tuple:
    raw_value = _text(node, "v")
    match node.getAttribute("t"):
        case "s":
            return "text", strings[int(raw_value)]
        case "inlineStr":
            return "text", _text(node, "t")
        case "b":
            return "bool", "true" if raw_value == "1" else "false"
        case "e":
            return None, None
    if raw_value and is_date_style[int(node.getAttribute("s") or 0)]:
        return "datetime", str(
            epoch + timedelta(seconds=round(float(raw_value) * 86400))
        )
    return "number", raw_value


def _text(node, tag: str) -> str:
    elements = node.getElementsByTagName(tag)
    return "".join(child.data for element in elements for child in element.childNodes)
