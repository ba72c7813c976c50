"""Reconcile the roster with its upgrade records as a data quality check for the deal report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from recoup.functions.columns import sum_counts
from recoup.operators.frames import union_by_name


def reconcile(roster: DataFrame, stages: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the roster with each stage's records, by row count and by handle.

    A missing handle and an extra one cancel out in the row count, so only ``reconciled`` confirms
    that a stage has exactly one record per roster handle.
    """
    stage_dfs = [
        df.select("account_id", lit(stage).alias("stage"))
        for stage, df in stages.items()
    ]
    per_handle = (
        union_by_name(roster, *stage_dfs)
        .groupBy("account_id")
        .agg(
            bool_or(col("stage").isNull()).alias("in_roster"),
            *[count_if(col("stage") == stage).alias(stage) for stage in stages],
        )
    )
    counts = per_handle.agg(array(*map(_stage_counts, stages)).alias("stages"))
    count_diff = col("record_count") - col("roster_size")
    mismatch_count = col("missing_keys") + col("extra_keys") + col("duplicate_keys")
    return counts.select(inline("stages")).select(
        "stage",
        "roster_size",
        "record_count",
        when(count_diff < 0, "short")
        .when(count_diff > 0, "excess")
        .otherwise("equal")
        .alias("status"),
        "missing_keys",
        "extra_keys",
        "duplicate_keys",
        (mismatch_count == 0).alias("reconciled"),
    )


def _stage_counts(stage: str) -> Column:
    record_count = col(stage)
    in_roster = col("in_roster")
    has_handle = isnotnull("account_id")
    return struct(
        lit(stage).alias("stage"),
        count_if(in_roster).alias("roster_size"),
        sum_counts(record_count).alias("record_count"),
        count_if(in_roster & (record_count == 0)).alias("missing_keys"),
        count_if(has_handle & ~in_roster & (record_count > 0)).alias("extra_keys"),
        count_if(has_handle & (record_count > 1)).alias("duplicate_keys"),
    )


def find_unmatched_handles(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Return the roster handles that have no matching record."""
    return roster.join(records, "account_id", "left_anti")
