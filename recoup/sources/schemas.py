"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame

CELL_TYPE = "struct<kind:string,value:string>"

INPUT_COLUMNS = {
    "accounts": {
        "originid": "string",
        "nick_name": "string",
        "alias": "string",
        "service_type_info": "int",
        "flowmaster_enable": "int",
    },
    "follower_daily": {
        "originid": "string",
        "ref_date": "date",
        "cumulate_user": "bigint",
        "new_user": "bigint",
        "cancel_user": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "ad_slot_daily": {
        "originid": "string",
        "ref_date": "date",
        "pos_type": "int",
        "view_count": "bigint",
        "click_count": "bigint",
        "income": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "notifications": {
        "notice_id": "bigint",
        "originid": "string",
        "title": "string",
        "update_time": "timestamp_ntz",
    },
    "deal_rows": {
        "file_name": "string",
        "sheet_index": "int",
        "row_no": "bigint",
        "saved_at": "timestamp_ntz",
        "headers": "array<string>",
        "account_name": "string",
        "account_id": "string",
        "date_cell": CELL_TYPE,
        "issue_cell": CELL_TYPE,
        "amount_first": "double",
        "amount_second": "double",
        "order_no": "string",
        "advertiser": "string",
        "placement": "string",
    },
    "topup_rows": {
        "file_name": "string",
        "sheet_name": "string",
        "sheet_index": "int",
        "row_no": "bigint",
        "saved_at": "timestamp_ntz",
        "headers": "array<string>",
        "cells": f"array<{CELL_TYPE}>",
    },
    "roster_rows": {
        "file_name": "string",
        "sheet_name": "string",
        "sheet_index": "int",
        "row_no": "bigint",
        "saved_at": "timestamp_ntz",
        "label_cell": CELL_TYPE,
        "account_id": "string",
    },
    "upgrade_supplement": {
        "row_no": "bigint",
        "account_name": "string",
        "account_id": "string",
        "date_cell": CELL_TYPE,
    },
    "ad_history": {
        "file_name": "string",
        "row_no": "bigint",
        "originid": "string",
        "nick_name": "string",
        "date_cell": CELL_TYPE,
        "new_followers": "bigint",
        "lost_followers": "bigint",
        "total_followers": "bigint",
        "bottom_views": "bigint",
        "bottom_clicks": "bigint",
        "bottom_income": "double",
        "inline_views": "bigint",
        "inline_clicks": "bigint",
        "inline_income": "double",
        "total_income": "double",
    },
    "line_spend": {"line": "string", "spend": "decimal(28,8)"},
    "workbook_files": {
        "file_path": "string",
        "saved_at": "timestamp_ntz",
        "content": "binary",
    },
}
DATABASE_TABLES = ("accounts", "follower_daily", "ad_slot_daily", "notifications")
SHEET_TABLES = (
    "deal_rows",
    "topup_rows",
    "roster_rows",
    "upgrade_supplement",
    "ad_history",
)

# Other tools may write the same values with these types, so they are accepted and cast.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double", "decimal")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _NUMERIC_TYPES,
    "decimal(28,8)": _NUMERIC_TYPES,
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_COLUMNS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns from ``df`` and cast them to their declared types.

    Raises a single ``SchemaError`` listing every missing or incompatible column.
    """
    expected = INPUT_COLUMNS[table]
    actual = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if name not in actual or not _is_compatible_type(actual[name], dtype)
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *[
            name if actual[name] == dtype else f"CAST({name} AS {dtype})"
            for name, dtype in expected.items()
        ]
    )


def _is_compatible_type(actual: str, expected: str) -> bool:
    return actual == expected or actual.partition("(")[0] in _COMPATIBLE_TYPES.get(
        expected, ()
    )
