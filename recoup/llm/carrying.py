"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from recoup.functions.columns import as_column


def stash_columns(
    df: DataFrame, /, without: str = "", **working_columns: Column | str
) -> DataFrame:
    """Give the columns of ``df`` temporary names to avoid collisions, and add ``working_columns``.

    ``without`` names a column to drop because the operator consumes it.
    """
    combined = df.select("*", *working_columns.values()).drop(without)
    stashed_names = map(
        _stashed_column_name, range(len(combined.columns) - len(working_columns))
    )
    return combined.toDF(*stashed_names, *working_columns)


def restore_columns(
    transformed: DataFrame, original: DataFrame, /, **added: Column | str
) -> DataFrame:
    """Restore the columns stashed from ``original`` and append the ``added`` columns.

    An added column replaces an original column of the same name, regardless of the original's case.
    """
    columns = {
        name.lower(): col(_stashed_column_name(position)).alias(name)
        for position, name in enumerate(original.columns)
    }
    columns |= {name: as_column(value).alias(name) for name, value in added.items()}
    return transformed.select(*columns.values())


def _stashed_column_name(position: int) -> str:
    return f"_carried_{position}"
