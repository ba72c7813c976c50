"""Running totals and lagged values over groups of any size.

A plain window sorts each group in one task. This module splits groups into consecutive blocks
instead. Per-block aggregates give the values carried over into each block from earlier ones, so
the blocks can be scanned in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from recoup.operators.frames import union_by_name
from recoup.workspace import stage

BLOCK = "block"


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ascending ``order`` into similarly sized blocks and add a ``block`` id.

    Range bounds are sampled, so the result is staged to give every consumer the same blocks. As in
    ``frames.shuffle_and_sort``, shuffling first avoids computing the input twice.
    """
    partitioned = df.hint("rebalance").repartitionByRange(*order)
    return stage(partitioned.withColumn(BLOCK, spark_partition_id()), "blocks")


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lagged values per group of ``keys``, in ascending ``order``.

    Args:
        df: Must have a ``block`` column that is non-decreasing in each group's sort order, either
            from ``assign_range_blocks`` or derived from the sort key, such as a timestamp's date.
        keys: Grouping columns. Leave empty for a running total over all rows.
        order: Sort columns that uniquely identify a row within its group.
        totals: Maps each output column name to a value to sum up to and including the current row.
        previous: Maps each output column name to a value to take from the preceding row.
    """
    totals, previous = dict(totals or {}), dict(previous or {})
    df = df.withColumns({**totals, **previous, "_is_row": lit(True)})

    block_summaries = df.groupBy(*keys, BLOCK).agg(
        *[F.sum(name).alias(name) for name in totals],
        *[max_by(name, struct(*order)).alias(name) for name in previous],
    )
    # This window processes only one row per block, regardless of group size.
    summary_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_rows = block_summaries.withColumns(
        {
            **{name: F.sum(name).over(preceding_window) for name in totals},
            **{name: lag(name).over(summary_window) for name in previous},
            "_is_row": lit(False),
            "_inherits": row_number().over(summary_window) > 1,
        }
    )

    # Prepend the carried-over values to each block as one synthetic row.
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("_is_row", *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = union_by_name(
        df, carry_rows.filter("_inherits").drop("_inherits")
    ).withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in totals},
            **{name: lag(name).over(block_window) for name in previous},
        }
    )
    return scanned.filter("_is_row").drop("_is_row")
