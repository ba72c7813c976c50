"""Helpers for comparing Spark results with SQL definitions run in DuckDB."""

import math
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame

from recoup.definitions import build_sql_definition
from recoup.sources.schemas import INPUT_COLUMNS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "MAP(VARCHAR, VARCHAR)": "map<string,string>",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_COLUMNS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(table)
    return connection


def run_sql_definition(name: str, data_dir) -> list:
    """Run a SQL definition in DuckDB and return its rows with columns as attributes."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(build_sql_definition(name))
        return [
            SimpleNamespace(**dict(zip(result.columns, row)))
            for row in result.fetchall()
        ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot reorder them."""

    def to_sort_key(value):
        return value is not None, (
            sorted(value.items()) if isinstance(value, dict) else value
        )

    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    column_order = (
        sorted(range(len(rows[0])), key=lambda i: i in float_indices) if rows else []
    )
    return sorted(rows, key=lambda row: [to_sort_key(row[i]) for i in column_order])


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets: doubles to nine digits, all other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert ``df`` has the same schema and rows as ``sql`` run on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
