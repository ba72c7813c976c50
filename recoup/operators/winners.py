"""Deduplication to one row per key.

These functions use aggregations instead of windows. Partial aggregation runs before the shuffle,
so even a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    top_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_winner")
    )
    return top_rows.select(*keys, "_winner.*").select(*rows.columns)


def earliest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key in ascending ``order``, with nulls last.

    The ``summed`` columns hold totals over all rows of the key, not the selected row's values.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order, *summed)]
    nulls_last_order = [
        expr
        for name in order
        for expr in (isnull(name).alias(f"_lacks_{name}"), col(name))
    ]
    earliest_rows = rows.groupBy(*keys).agg(
        F.min(struct(*nulls_last_order, *other_cols)).alias("_winner"),
        *[F.sum(name).alias(name) for name in summed],
    )
    return earliest_rows.select(*keys, "_winner.*", *summed).select(*rows.columns)
