"""Date expressions. All use local dates and times and are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    lit,
    month,
    translate,
    trim,
    trunc,
    when,
    year,
)

from recoup.functions.columns import as_column

SERIAL_EPOCH = date(1899, 12, 30)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_TEXT_DATE_PATTERN = (
    r"\A[0-9]{4}(?:([-/.])[0-9]{1,2}\1[0-9]{1,2}|年[0-9]{1,2}月[0-9]{1,2}日)\z"
)


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, or null outside the years 1 to 9999."""
    days = serial.try_cast("double").try_cast("int")
    in_range = days.between(
        (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
    )
    return when(
        in_range & serial.rlike(_DECIMAL_PATTERN), date_add(lit(SERIAL_EPOCH), days)
    )


def timestamp_text_to_date(text: Column) -> Column:
    """The day of a text like ``2019-03-10 08:30:00``; null if the text is malformed."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz").cast("date")
    )


def written_date(text: Column | str) -> Column:
    """Parse a date entered as 2019-3-1, 2019/3/1, 2019.3.1 or 2019年3月1日, else return null."""
    trimmed = trim(text)
    parsed_date = translate(trimmed, "/.年月日", "----").try_cast("date")
    return when(
        trimmed.rlike(_TEXT_DATE_PATTERN) & ~trimmed.startswith("0000"), parsed_date
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Cast a timestamp without time zone to a date."""
    return as_column(timestamp).cast("date")
