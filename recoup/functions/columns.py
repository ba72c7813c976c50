"""Generic column helpers with no business logic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
    when,
)


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count with zero."""
    return coalesce(count, lit(0))


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum counts, optionally filtered by ``where``, returning zero if there are none."""
    return count_or_zero(
        F.sum(as_column(count) if where is None else when(where, as_column(count)))
    )


def deterministic_sum(value: Column | str) -> Column:
    """Sum doubles as decimals with scale 12 so the result does not depend on row order."""
    return F.sum(as_column(value).cast("decimal(28,12)")).cast("double")


def matching_tags(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the tags whose condition is true, in the given order."""
    return array_compact(array(*[when(cond, tag) for tag, cond in conditions.items()]))


def first_matching_tag(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first tag whose condition is true, falling back to ``otherwise``."""
    return coalesce(
        *[when(cond, tag) for tag, cond in conditions.items()], lit(otherwise)
    )


def lookup_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small static mapping, returning null if it is not found."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), as_column(key))
