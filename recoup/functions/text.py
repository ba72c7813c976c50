"""String expressions for account handles and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lower, substring_index, translate, trim

_FULL_WIDTH = chr(0x3000) + "".join(map(chr, range(0xFF01, 0xFF5F)))
_ASCII = "".join(map(chr, range(0x20, 0x7F)))


def handle(text: Column | str) -> Column:
    """Lowercase an account handle for joins and comparisons. Whitespace is not trimmed."""
    return lower(text)


def tidy_handle(text: Column | str) -> Column:
    """Remove input method artifacts by converting full-width characters to ASCII and trimming."""
    return trim(translate(text, _FULL_WIDTH, _ASCII))


def extract_file_name(path: Column | str) -> Column:
    """Return the file name after the last slash in a path."""
    return substring_index(path, "/", -1)


def extract_folder(path: Column | str) -> Column:
    """Return the parent folder of a path, or an empty string if the path has no slash."""
    return left(path, length(path) - length(extract_file_name(path)) - 1)
