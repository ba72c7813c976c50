"""Impact of the service account upgrade on revenue and audience."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    sequence,
)

from recoup.functions.columns import count_or_zero, sum_counts
from recoup.functions.dates import month_start, months_apart
from recoup.functions.money import money_or_zero, safe_divide, sum_money
from recoup.ledgers.books import Books
from recoup.ledgers.deals import filter_deal_days_since_upgrade
from recoup.ledgers.readings import DAY_KEY
from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join
from recoup.settings import PORTFOLIO_START


def compare_pre_post_upgrade(books: Books, as_of: date, period_days: int) -> DataFrame:
    """Compare deal revenue, ad income and follower growth over equal pre- and post-upgrade periods.

    The post-upgrade period includes the upgrade date.
    """
    has_full_period = col("upgrade_date") <= as_of - timedelta(period_days - 1)
    upgraded = books.upgrades.filter(has_full_period).select(
        "account_id", "upgrade_date"
    )
    accounts = skew_join(
        books.directory, upgraded, ["account_id"], spread_by=["origin_id"]
    )
    growth = col("new_followers") - col("lost_followers")
    account_days = union_by_name(
        books.reported_slots.select(*DAY_KEY, col("income").alias("ads")),
        books.current_followers.select(*DAY_KEY, growth.alias("growth")),
    )
    deal_days = books.deal_days.select(
        "account_id", "date", col("amount").alias("deals")
    )
    daily = union_by_name(
        upgraded,
        deal_days.join(upgraded, "account_id"),
        account_days.join(accounts, "origin_id"),
    )

    day_offset = datediff("date", "upgrade_date")
    periods = {
        "before": day_offset.between(-period_days, -1),
        "after": day_offset.between(0, period_days - 1),
    }
    return daily.groupBy("account_id", "upgrade_date").agg(
        *[
            agg_fn(metric, where=in_period).alias(f"{metric}_{period}")
            for metric, agg_fn in (
                ("deals", sum_money),
                ("ads", sum_money),
                ("growth", sum_counts),
            )
            for period, in_period in periods.items()
        ]
    )


def build_cohort_curves(
    upgrades: DataFrame, deal_days: DataFrame, as_of: date
) -> DataFrame:
    """Return deal revenue and cumulative revenue per account, by upgrade month and cohort age."""
    cohort_accounts = upgrades.filter(
        col("upgrade_date").between(PORTFOLIO_START, as_of)
    )
    cohort_month = month_start("upgrade_date").alias("cohort_month")
    month_offsets = sequence(lit(0), months_apart(lit(as_of), "cohort_month"))
    cohort_spine = (
        cohort_accounts.groupBy(cohort_month)
        .agg(count("*").alias("cohort_size"))
        .select(
            "cohort_month", explode(month_offsets).alias("months_since"), "cohort_size"
        )
    )
    join_keys = ["cohort_month", "months_since"]
    cohort_revenue = (
        filter_deal_days_since_upgrade(deal_days, cohort_accounts, as_of)
        .groupBy(
            cohort_month, months_apart("date", "upgrade_date").alias("months_since")
        )
        .agg(
            F.sum("deal_count").alias("deal_count"),
            count_distinct("account_id").alias("earning_accounts"),
            sum_money("amount").alias("revenue"),
        )
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        cohort_spine.join(cohort_revenue, join_keys, "left")
        .select(
            *cohort_spine.columns,
            count_or_zero("deal_count").alias("deal_count"),
            count_or_zero("earning_accounts").alias("earning_accounts"),
            money_or_zero("revenue").alias("revenue"),
        )
        .withColumn("cumulative_per_account", safe_divide(running_total, "cohort_size"))
    )
