"""Reference SQL definitions for the queries.

Most queries have a ``<name>.sql`` file next to their code that computes the same result in DuckDB,
favoring simplicity over scalability. Tests compare the Spark output against it. A definition
declares its dependencies on the first line, e.g. ``-- uses: deal_ledger, upgrade_backfill``, and
may use macros: ``{cell_date(x)}`` expands to ``functions/cell_date.sql`` applied to ``x``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")
_MACRO_PATTERN = re.compile(r"\{(\w+)\(([^{}]*)\)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a query over views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    clauses = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = _files()[name].read_text(encoding="utf-8")
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match[1].split(", "):
            _collect_ctes(dependency, ctes)
    ctes[name] = _MACRO_PATTERN.sub(_expand_macro, _USES_PATTERN.sub("", sql)).strip()


def _expand_macro(call: re.Match) -> str:
    template = _files()[call[1]].read_text(encoding="utf-8").strip()
    return f"({template.replace('$1', f'({call[2]})')})"
