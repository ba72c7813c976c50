"""Read and write options and helpers for the output file formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit
from pyspark.sql.types import DecimalType

CSV_DATE_FORMAT = "yyyy/MM/dd"
# Multiline CSV is not splittable, so a single task has to read each file in full.
CSV_ROWS_PER_FILE = 100_000

# Use spreadsheet-compatible quoting. Preserve line breaks and leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": CSV_DATE_FORMAT,
    "timestampNTZFormat": f"{CSV_DATE_FORMAT} HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": str(CSV_ROWS_PER_FILE)},
}
# Blank fields always read as null. A null sentinel that never occurs keeps "" as an empty string.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": chr(0xFFFF)},
}


def format_decimal(number: Column, most_places: int, least_places: int = 0) -> Column:
    """Format a decimal, rounded half up, without exponent, grouping or extra trailing zeros."""
    pattern = f"0.{'0' * least_places}{'#' * (most_places - least_places)}".rstrip(".")
    return call_function("format_number", F.round(number, most_places), lit(pattern))


def save(rows: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write ``rows`` to a new folder. CSV decimals use plain notation: 0, not 0E-8."""
    if file_format == "csv":
        columns = [
            (
                format_decimal(rows[i], dtype.scale)
                if isinstance(dtype, DecimalType)
                else rows[i]
            )
            for i, dtype in enumerate(field.dataType for field in rows.schema)
        ]
        rows = rows.select(*columns).toDF(*rows.columns)
    rows.write.save(path, file_format, **WRITE_OPTIONS[file_format] | options)
