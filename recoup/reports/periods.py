"""Period metrics shared by all summaries: total, daily, monthly and average daily revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, dayofmonth, explode, lit, month, when

from recoup.functions.columns import sum_counts
from recoup.functions.money import safe_divide, sum_money
from recoup.ledgers.topups import in_first_batch, in_second_batch
from recoup.operators.frames import values_to_df, union_by_name
from recoup.settings import STANDARD_RULES, Rules

PERIOD_SUM_COLUMNS = ["total_revenue", "day_revenue", "month_revenue"]


def period_sums(as_of: date, rules: Rules = STANDARD_RULES) -> list[Column]:
    """Return aggregates of ``amount`` per period. The total includes undated and future rows."""
    date_col = col("date")
    if rules.month_to_date:
        in_month = date_col.between(as_of.replace(day=1), as_of)
    else:
        in_month = month(date_col) == as_of.month
    return [
        sum_money("amount").alias("total_revenue"),
        sum_money("amount", where=date_col == as_of).alias("day_revenue"),
        sum_money("amount", where=in_month).alias("month_revenue"),
    ]


def merge_period_sums() -> list[Column]:
    """Return aggregates that combine pre-aggregated period sums."""
    return [sum_money(name).alias(name) for name in PERIOD_SUM_COLUMNS]


def daily_average(as_of: Column) -> Column:
    """Divide monthly revenue by the days elapsed in the month, including days with no data."""
    return safe_divide("month_revenue", dayofmonth(as_of)).alias("avg_daily_revenue")


def summarize_periods(
    ledger: DataFrame,
    as_of: date,
    keys: Sequence[str] = (),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute period metrics for any ledger with ``date`` and ``amount``, overall or per key."""
    sums = ledger.groupBy(*keys).agg(*period_sums(as_of, rules))
    return sums.select("*", daily_average(lit(as_of)))


def summarize_deals(deals: DataFrame, as_of: date) -> DataFrame:
    """Compute period metrics per handle, plus a total row that is present even for empty input."""
    per_handle = deals.groupBy("account_id").agg(*period_sums(as_of))
    scoped_df = union_by_name(
        per_handle.withColumn("scope", explode(lit(["account", "all"]))),
        values_to_df(deals.sparkSession, "scope", ["all"]),
    )
    account_id = when(col("scope") == "account", col("account_id")).alias("account_id")
    return (
        scoped_df.groupBy("scope", account_id)
        .agg(*merge_period_sums())
        .select(
            "scope",
            "account_id",
            "total_revenue",
            "month_revenue",
            daily_average(lit(as_of)),
            "day_revenue",
        )
    )


def summarize_batch_overlap(novel: DataFrame, as_of: date) -> DataFrame:
    """Summarize novel revenue by batch membership: first only, second only, both or neither."""
    segment = (
        when(in_first_batch() & in_second_batch(), "both")
        .when(in_first_batch(), "first_only")
        .when(in_second_batch(), "second_only")
        .otherwise("neither")
    )
    per_tag = novel.groupBy("source_tag").agg(
        count("*").alias("row_count"), *period_sums(as_of)
    )
    segments = ["both", "first_only", "second_only", "neither"]
    return (
        union_by_name(
            per_tag.withColumn("segment", segment),
            values_to_df(novel.sparkSession, "segment", segments),
        )
        .groupBy("segment")
        .agg(
            sum_counts("row_count").alias("row_count"),
            count("source_tag").alias("tag_count"),
            *merge_period_sums(),
        )
    )
