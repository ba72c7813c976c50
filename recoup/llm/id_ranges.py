"""Balanced range partitioning for processing documents in id order.

A range boundary may fall between rows with the same id, so a heavily skewed id, including null, is
spread across as many ranges as it needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

_SAMPLES_PER_RANGE = 100


def order_key(content: Column | str, tiebreaker: Column) -> Column:
    """Build an array sort key that orders rows by ``doc_id`` (nulls first), then by content hash.

    ``tiebreaker`` is a number that distinguishes exact duplicates. It must be stable across reads.
    """
    doc_id = col("doc_id")
    parts = doc_id.isNotNull(), coalesce(doc_id, lit(0)), xxhash64(content), tiebreaker
    return array(*[part.cast("long") for part in parts])


class RangePartitioner:
    """Splits an ``order_key`` column into at most ``max_ranges`` contiguous ranges of similar size.

    Boundaries come from a sample of about 100 keys per range. Sampling affects only the balance,
    never the order.

    Attributes:
        count: The number of ranges. All are non-empty, except the single range of an empty table.
        number: Each row's zero-based range index, found by binary search.
        is_first: Whether a row is the first of its range.
    """

    def __init__(self, rows: DataFrame, key: str, max_ranges: int):
        starts = _starts(rows, key, max_ranges)
        bounds = expr(_array_literal(starts))
        strides = [1 << power for power in reversed(range(len(starts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(bounds, index + stride) <= col(key)
            return when(can_advance, index + stride).otherwise(index)

        self.count = len(starts)
        self.number = aggregate(lit(strides), lit(0), advance)
        self.is_first = get(bounds, self.number) == col(key)


def lookup_by_range(values: list[int], range_index: Column | str) -> Column:
    """Return the element of ``values`` at each row's range index."""
    return get(expr(_array_literal(values)), range_index)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured shuffle partition count, assumed to be tuned for the data volume."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _starts(rows: DataFrame, key: str, max_ranges: int) -> list[tuple[int, ...]]:
    n_rows, min_key = rows.agg(count("*"), F.min(key)).first()
    if not n_rows:
        return [(0,)]
    sampled = rows.sample(
        min(_SAMPLES_PER_RANGE * max_ranges / n_rows, 1.0), seed=0
    ).select(key)
    keys = sorted([min_key, *(row[key] for row in sampled.collect())])
    return sorted({tuple(keys[len(keys) * i // max_ranges]) for i in range(max_ranges)})


def _array_literal(values: list | tuple) -> str:
    """Render nested integers as a SQL array literal. ``F.lit`` would call the JVM per element."""
    items = (
        f"{value}L" if isinstance(value, int) else _array_literal(value)
        for value in values
    )
    return f"array({', '.join(items)})"
