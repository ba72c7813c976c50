"""Audits of the platform's ad and follower feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from recoup.functions.columns import first_matching_tag, sum_counts
from recoup.functions.dates import timestamp_to_date, month_start
from recoup.functions.money import from_cents, money, safe_divide, sum_money
from recoup.ledgers.readings import DAY_KEY, SLOT_KEY, in_reported_slot
from recoup.operators.frames import union_by_name
from recoup.settings import STANDARD_RULES, Rules
from recoup.vocabulary import REPORTED_SLOTS


def calculate_income_restatements(slot_readings: DataFrame) -> DataFrame:
    """Compare each day's ad income as of the end of the next day with its final value."""
    reading = struct("loaded_at", "cents")
    is_on_time = datediff(timestamp_to_date("loaded_at"), "date") <= 1
    per_key = (
        slot_readings.filter(in_reported_slot())
        .groupBy(*SLOT_KEY)
        .agg(
            F.max(reading).alias("final"),
            F.max(when(is_on_time, reading)).alias("reported"),
        )
    )
    is_late = col("reported").isNull()
    has_changed = ~col("reported.cents").eqNullSafe(col("final.cents"))
    daily = per_key.groupBy("date").agg(
        count("*").alias("key_count"),
        count_if(is_late).alias("late_keys"),
        count_if(~is_late & has_changed).alias("corrected_keys"),
        from_cents(sum_counts("reported.cents")).alias("reported_income"),
        from_cents(sum_counts("final.cents")).alias("final_income"),
    )
    return daily.withColumn(
        "change", money(col("final_income") - col("reported_income"))
    )


def summarize_income_leakage(
    current_slots: DataFrame,
    followers: DataFrame,
    directory: DataFrame,
    roster_accounts: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Aggregate monthly ad income by first reason for exclusion from the payback report, if any."""
    daily = current_slots.groupBy(
        *DAY_KEY, in_reported_slot().alias("reported_slot")
    ).agg(
        count("*").alias("row_count"),
        count("income").alias("priced_slots"),
        sum_money("income").alias("income"),
    )
    accounts = directory.select("origin_id", lit(True).alias("known")).join(
        roster_accounts.select("origin_id", lit(True).alias("in_roster")),
        "origin_id",
        "left",
    )
    follower_days = (
        followers.select(*DAY_KEY).distinct().withColumn("followed", lit(True))
    )
    cause = first_matching_tag(
        {
            "other_slot": ~col("reported_slot"),
            "unknown_account": isnull("known"),
            "not_in_roster": isnull("in_roster"),
            "before_start": col("date") < rules.ad_start,
            "no_follower_row": isnull("followed"),
            "one_sided": col("priced_slots") < len(REPORTED_SLOTS),
        },
        otherwise="reported",
    )
    income_by_cause = (
        daily.join(follower_days, DAY_KEY, "left")
        .join(accounts, "origin_id", "left")
        .groupBy(month_start("date").alias("month"), cause.alias("cause"))
        .agg(
            sum_counts("row_count").alias("row_count"),
            sum_money("income").alias("income"),
        )
    )
    month_income = F.sum("income").over(Window.partitionBy("month"))
    return income_by_cause.withColumn("share", safe_divide("income", month_income))


def find_unbalanced_follower_days(current_followers: DataFrame) -> DataFrame:
    """Find days whose follower total differs from the previous day's plus gains minus losses."""
    account_window = Window.partitionBy("origin_id").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(account_window)) == 1
    previous_total = when(is_consecutive, lag("total_followers").over(account_window))
    expected = previous_total + col("new_followers") - col("lost_followers")
    return (
        current_followers.select(
            *DAY_KEY, "total_followers", expected.alias("expected_total")
        )
        .withColumn("difference", col("total_followers") - col("expected_total"))
        .filter(col("difference") != 0)
    )


def find_feed_gaps(followers: DataFrame, reported_slots: DataFrame) -> DataFrame:
    """Find date gaps in each account's follower feed, with the ad income earned during them.

    Ad and follower dates are unioned into one timeline per account, then grouped by the latest
    preceding follower date. Each group holds one gap and the follower date that closes it.
    """
    timeline = (
        union_by_name(
            followers.select(*DAY_KEY, lit(True).alias("present")),
            reported_slots.select(*DAY_KEY, lit(False).alias("present"), "income"),
        )
        .groupBy(*DAY_KEY)
        .agg(bool_or("present").alias("present"), sum_money("income").alias("income"))
    )
    in_feed = col("present")
    feed_date = when(in_feed, col("date"))
    account_window = Window.partitionBy("origin_id").orderBy("date")
    previous_feed_date = F.max(feed_date).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        timeline.withColumn("gap_start", date_add(previous_feed_date, 1))
        .filter(~in_feed | (col("gap_start") < col("date")))
        .groupBy("origin_id", "gap_start")
        .agg(
            date_sub(F.max(feed_date), 1).alias("gap_end"),
            datediff(F.max(feed_date), "gap_start").alias("gap_days"),
            count_if(~in_feed).alias("ad_days"),
            sum_money("income", where=~in_feed).alias("ad_income"),
        )
    )
    return gaps.filter(col("gap_days") > 0)
