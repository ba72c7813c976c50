"""Daily audience metrics for the whole portfolio."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from recoup.functions.columns import sum_counts
from recoup.functions.money import safe_divide
from recoup.operators.frames import build_date_spine, union_by_name


def calculate_daily_audience(
    current_followers: DataFrame, start_date: date, end_date: date, max_fill_days: int
) -> DataFrame:
    """Aggregate daily followers, gains and losses, forward-filling account totals over short gaps.

    Totals are pre-aggregated by date and fill length, so only a small number of rows has to be
    exploded across the date range.
    """
    has_total = col("total_followers").isNotNull()
    date_desc_window = Window.partitionBy("origin_id").orderBy(desc("date"))
    next_total_date = F.min(when(has_total, col("date"))).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_days = least(datediff(next_total_date, "date") - 1, lit(max_fill_days))
    pre_aggregated = (
        current_followers.filter(
            col("date").between(start_date - timedelta(max_fill_days), end_date)
        )
        .withColumn("carried_for", fill_days)
        .groupBy("date", "carried_for")
        .agg(
            count("total_followers").alias("accounts"),
            *[
                F.sum(name).alias(name)
                for name in ("total_followers", "new_followers", "lost_followers")
            ],
        )
    )
    filled = pre_aggregated.withColumn(
        "age", explode(sequence(lit(0), "carried_for"))
    ).withColumn("date", date_add("date", "age"))
    is_observed = col("age") == 0
    return (
        union_by_name(
            filled,
            build_date_spine(current_followers.sparkSession, start_date, end_date),
        )
        .filter(col("date").between(start_date, end_date))
        .groupBy("date")
        .agg(
            sum_counts("accounts").alias("account_count"),
            sum_counts("accounts", where=~is_observed).alias("carried_accounts"),
            sum_counts("total_followers").alias("total_followers"),
            sum_counts("new_followers", where=is_observed).alias("new_followers"),
            sum_counts("lost_followers", where=is_observed).alias("lost_followers"),
        )
        .withColumn("churn_rate", safe_divide("lost_followers", "total_followers"))
    )
