"""DataFrame utilities, including spines that supply report rows when data is missing."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, inline, lit, struct
from pyspark.sql.types import StructType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns at once, so a column can take another column's old name."""
    return df.toDF(*[mapping.get(column, column) for column in df.columns])


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that filters and joins do not recompute them.

    Spark pushes down a predicate on a computed column by inlining the column's expression into
    every comparison. For a parsed cell, this prunes no data and repeats the parsing. Predicates on
    a generator's output cannot be pushed down. The data is unchanged.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(*df.columns)


def shuffle_and_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a DataFrame that is expensive to compute.

    A sort first samples its input for range bounds. Shuffling beforehand lets it sample the
    shuffle files instead of computing the input twice.
    """
    return df.hint("rebalance").orderBy(*order)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def values_to_df(spark: SparkSession, col_name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame from a small collection of literals."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(values))).alias(col_name))


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``date`` row per day in the inclusive range, or no rows if it is reversed."""
    offsets = spark.range(0, (end_date - start_date).days + 1, 1, 1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )
