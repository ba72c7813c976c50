"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct, when

from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join, has_hot_key
from recoup.operators.running import add_running_columns, assign_range_blocks
from recoup.workspace import stage


def exact_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles and any extra aggregates for each group.

    Spark's exact percentile holds all distinct values of a group in one task's memory. This instead
    derives each value's rank range from a cumulative count, then selects the target ranks with a
    plain aggregation. Skewed groups are ranked in blocks across many tasks. The other groups are
    ranked and aggregated with a single shuffle.

    Args:
        value_counts: One row per group and distinct value, with its number of occurrences.
        keys: Grouping columns. Null is a valid key.
        value_col: Column to compute quantiles of.
        count_col: Column holding the number of occurrences.
        quantiles: Maps each output column name to a fraction from 0 to 1.
        extra_aggs: Additional aggregates over the rows of ``value_counts``.
    """
    value_counts = stage(value_counts, "counted-values")
    is_hot_key = has_hot_key(value_counts, keys)
    regular = _rank_within_groups(
        value_counts.filter(~is_hot_key), keys, value_col, count_col
    )
    skewed = _rank_in_blocks(
        value_counts.filter(is_hot_key), keys, value_col, count_col
    )

    def covers_rank(rank: Column) -> Column:
        return rank.between(col("_through") - col(count_col), col("_through") - 1)

    def compute_quantile(fraction: float) -> Column:
        rank = (col("_size") - 1) * fraction
        lower = F.max(when(covers_rank(floor(rank)), col(value_col))).cast("double")
        upper = F.max(when(covers_rank(ceil(rank)), col(value_col))).cast("double")
        return lower + (upper - lower) * F.max(rank - floor(rank))

    quantile_aggs = [
        compute_quantile(fraction).alias(name) for name, fraction in quantiles.items()
    ]
    return union_by_name(
        *[
            df.groupBy(*keys).agg(*quantile_aggs, *extra_aggs)
            for df in (regular, skewed)
        ]
    )


def _rank_within_groups(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each group's total count as ``_size`` and its cumulative count as ``_through``."""
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return value_counts.withColumns(
        {
            "_through": F.sum(count_col).over(running_window),
            "_size": F.sum(count_col).over(full_window),
        }
    )


def _rank_in_blocks(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Rank like ``_rank_within_groups``, without sorting an entire group in one task."""
    blocks = assign_range_blocks(value_counts, [*keys, value_col]).withColumn(
        "_group", struct(*keys)
    )
    # Stage for accurate size statistics, so the few groups are joined without shuffling the blocks.
    group_sizes = stage(
        blocks.groupBy("_group").agg(F.sum(count_col).alias("_size")), "group-sizes"
    )
    with_sizes = skew_join(blocks, group_sizes, ["_group"], spread_by=[value_col]).drop(
        "_group"
    )
    return add_running_columns(
        with_sizes, keys, [value_col], totals={"_through": col(count_col)}
    )
