"""Column expressions for parsing spreadsheet cells.

Manually maintained columns mix numbers, dates and text, so a cell is ``struct<kind, value>`` with
kind ``number``, ``datetime``, ``text`` or ``bool``. A null cell, kind or value is treated as blank.
Each row stores its sheet's ``headers`` and its own ``cells`` as parallel arrays, so a single query
plan can read sheets of any layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_position, get, when

from recoup.functions.columns import as_column
from recoup.functions.dates import timestamp_text_to_date, serial_to_date
from recoup.functions.money import money


def has_header(header: str) -> Column:
    """Return whether the row's sheet has the given header."""
    return array_contains("headers", header).eqNullSafe(True)


def first_header_containing(token: str) -> Column:
    """Return the sheet's leftmost header containing ``token``, or null if none matches."""
    return get(F.filter("headers", lambda header: header.contains(token)), 0)


def cell_by_header(header: Column | str) -> Column:
    """Return the cell under the leftmost header equal to ``header``, or null if none matches."""
    return get("cells", array_position("headers", header).cast("int") - 1)


def cell_text(cell: Column | str) -> Column:
    """Return the cell's raw value, regardless of its kind."""
    cell = as_column(cell)
    return when(cell["kind"].isNotNull(), cell["value"])


def typed_text(cell: Column | str) -> Column:
    """Return the value of a text cell, or null for other kinds."""
    cell = as_column(cell)
    return when(cell["kind"] == "text", cell["value"])


def cell_amount(cell: Column | str) -> Column:
    """Cast a number cell to ``MONEY``. Text cells return null, even if they look numeric."""
    cell = as_column(cell)
    return when(cell["kind"] == "number", money(cell["value"]))


def cell_date(cell: Column | str) -> Column:
    """Convert a datetime or serial number cell to a date. Text cells always return null."""
    cell = as_column(cell)
    kind, value = cell["kind"], cell["value"]
    return when(kind == "datetime", timestamp_text_to_date(value)).when(
        kind == "number", serial_to_date(value)
    )
