"""Helpers for building test input tables and writing them as Parquet."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recoup.sources.schemas import CELL_TYPE, INPUT_COLUMNS
from tests.support.workbooks import read_sheets

FILE_MODIFIED_AT = datetime(2019, 3, 11, 8)

_CELL_TYPE = pa.struct([("kind", pa.string()), ("value", pa.string())])
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(28,8)": pa.decimal128(28, 8),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    CELL_TYPE: _CELL_TYPE,
    f"array<{CELL_TYPE}>": pa.list_(_CELL_TYPE),
}
_SHEET_TABLE_PATHS = {
    "deal_rows": "deals/[^/]*",
    "roster_rows": "roster/[^/]*",
    "upgrade_supplement": "supplement/[^/]*",
    "ad_history": "daily/[^/]*流量[^/]*",
    "topup_rows": "daily/[^/]*(派单|回本)[^/]*",
}


def cell(value) -> dict | None:
    """Convert a Python value to a cell struct. Dicts and None are returned unchanged."""
    if value is None or isinstance(value, dict):
        return value
    if isinstance(value, bool):
        return {"kind": "bool", "value": str(value).lower()}
    if isinstance(value, date):
        return {"kind": "datetime", "value": f"{value:%Y-%m-%d %H:%M:%S}"}
    return {"kind": "text" if isinstance(value, str) else "number", "value": str(value)}


def append_parquet_file(data_dir, table: str, rows: list) -> None:
    """Append a Parquet file to a table. Rows are dicts, or tuples in schema column order."""
    columns = INPUT_COLUMNS[table]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_no}.parquet"
    )


def write_tables(data_dir, tables: dict[str, list]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for table in INPUT_COLUMNS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_tables(data_dir) -> dict[str, list]:
    """Read the rows of every input table in ``data_dir``."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_COLUMNS
    }


def build_sheet_tables(workbooks: dict[str, dict[str, list[list]]]) -> dict[str, list]:
    """Build the sheet tables from workbooks keyed by file path."""
    return {
        table: [
            row
            for path, sheets in sorted(workbooks.items())
            if re.fullmatch(pattern, path)
            for row in sheet_rows(path.partition("/")[2], sheets)
        ]
        for table, pattern in _SHEET_TABLE_PATHS.items()
    }


def unpack_workbooks(source_dir, target_dir) -> str:
    """Copy a portfolio to ``target_dir``, rebuilding its sheet tables from its raw workbooks."""
    tables = read_tables(source_dir)
    files = tables["workbook_files"]
    tables |= build_sheet_tables(
        {row["file_path"]: read_sheets(row["content"]) for row in files}
    )
    for row_no, row in enumerate(tables["upgrade_supplement"]):
        row["row_no"] = row_no
    return write_tables(target_dir, tables)


def sheet_rows(
    file_name: str, sheets: dict[str, list[list]], saved_at=FILE_MODIFIED_AT
) -> list[dict]:
    """Flatten sheets (a header row, then data rows) into records that fit any sheet table."""
    rows = []
    for sheet_index, (sheet_name, (headers, *data_rows)) in enumerate(sheets.items()):
        headers = [
            f"{name}.1" if name in headers[:i] else name
            for i, name in enumerate(headers)
        ]
        for row_no, values in enumerate(data_rows, start=2):
            get_value = dict(zip(headers, values)).get
            rows.append(
                {
                    "file_name": file_name,
                    "sheet_name": sheet_name,
                    "sheet_index": sheet_index,
                    "row_no": row_no,
                    "saved_at": saved_at,
                    "headers": headers,
                    "cells": [cell(value) for value in values],
                    "originid": get_value("原始id"),
                    "account_name": get_value("账号"),
                    "account_id": get_value("ID"),
                    "label_cell": cell(get_value("类型")),
                    "date_cell": cell(get_value("日期")),
                    "issue_cell": cell(get_value("发号日期")),
                    "amount_first": _number_or_none(get_value("金额")),
                    "amount_second": _number_or_none(get_value("金额.1")),
                    "order_no": get_value("单号"),
                    "advertiser": get_value("客户"),
                    "placement": get_value("位置"),
                    "new_followers": _number_or_none(get_value("新增用户")),
                    "total_income": _number_or_none(get_value("收入合计")),
                }
            )
    return rows


def _number_or_none(value):
    return value if type(value) in (int, float) else None
