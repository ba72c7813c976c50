"""Audit upgrade records and quantify the deal revenue affected."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    translate,
    when,
)

from recoup.functions.columns import count_or_zero, sum_counts
from recoup.functions.dates import timestamp_to_date
from recoup.functions.money import money_or_zero, sum_money
from recoup.operators.frames import union_by_name
from recoup.settings import STANDARD_RULES, Rules
from recoup.vocabulary import ACCOUNT_SPELLINGS


def find_handles_without_notice(
    roster: DataFrame,
    notices: DataFrame,
    directory: DataFrame,
    manual_upgrades: DataFrame,
    deals: DataFrame,
) -> DataFrame:
    """Return roster handles that have no upgrade notice, with the reason and their deal totals."""
    sources_by_flag = {
        "in_roster": roster,
        "has_notice": notices,
        "has_account": directory,
        "in_supplement": manual_upgrades,
    }
    tagged_handles = [
        df.select("account_id", lit(flag).alias("list"))
        for flag, df in sources_by_flag.items()
    ]
    without_notice = (
        union_by_name(*tagged_handles)
        .groupBy("account_id")
        .agg(*[bool_or(col("list") == flag).alias(flag) for flag in sources_by_flag])
        .filter(col("in_roster") & ~col("has_notice"))
    )
    deal_totals = deals.groupBy("account_id").agg(
        count("*").alias("deal_count"), sum_money("amount").alias("deal_amount")
    )
    return without_notice.join(deal_totals, "account_id", "left").select(
        "account_id",
        when(col("has_account"), "no_notice").otherwise("no_account").alias("reason"),
        "in_supplement",
        count_or_zero("deal_count").alias("deal_count"),
        money_or_zero("deal_amount").alias("deal_amount"),
    )


def find_conflicting_upgrade_dates(
    notices: DataFrame,
    directory: DataFrame,
    manual_upgrades: DataFrame,
    daily_deals: DataFrame,
) -> DataFrame:
    """Find handles with multiple upgrade dates and sum deals between the earliest and latest."""
    notice_dates = notices.select(
        "origin_id", timestamp_to_date("upgraded_at").alias("upgrade_date")
    )
    candidate_dates = union_by_name(
        notice_dates.distinct()
        .join(directory, "origin_id")
        .withColumn("by_notice", lit(True)),
        manual_upgrades.withColumn("by_notice", lit(False)),
    ).dropna(subset=["account_id", "upgrade_date"])
    sources = (
        when(bool_and("by_notice"), "notice")
        .when(bool_or("by_notice"), "both")
        .otherwise("supplement")
    )
    conflicts = (
        candidate_dates.groupBy("account_id")
        .agg(
            count_distinct("upgrade_date").alias("day_count"),
            F.min("upgrade_date").alias("earliest_day"),
            F.max("upgrade_date").alias("latest_day"),
            sources.alias("sources"),
        )
        .filter(col("day_count") > 1)
    )
    is_disputed = (col("date") >= col("earliest_day")) & (
        col("date") < col("latest_day")
    )
    return (
        conflicts.join(daily_deals, "account_id", "left")
        .groupBy(*conflicts.columns)
        .agg(
            sum_counts("deal_count", where=is_disputed).alias("disputed_deals"),
            sum_money("amount", where=is_disputed).alias("disputed_amount"),
        )
    )


def find_first_near_match_notices(
    notifications: DataFrame, roster_accounts: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find the earliest notice that nearly matches the upgrade title per handle and mismatch type."""

    def normalize_spelling(title: Column) -> Column:
        return translate(title, *ACCOUNT_SPELLINGS)

    title = normalize_spelling(col("title"))
    expected = normalize_spelling(lit(rules.upgrade_title))
    mismatch_type = (
        when(title == expected, "spelling").otherwise("added_text").alias("difference")
    )
    return (
        notifications.filter(
            (col("title") != rules.upgrade_title) & title.contains(expected)
        )
        .filter(col("update_time").isNotNull())
        .groupBy(col("originid").alias("origin_id"), mismatch_type)
        .agg(F.min(timestamp_to_date("update_time")).alias("notice_date"))
        .join(roster_accounts, "origin_id")
        .groupBy("account_id", "difference")
        .agg(F.min("notice_date").alias("notice_date"))
    )


def find_deals_before_recorded_upgrade(
    near_matches: DataFrame, upgrades: DataFrame, daily_deals: DataFrame, as_of: date
) -> DataFrame:
    """Find near-match notices that imply an earlier upgrade date and sum the deals they would add."""

    def is_before_upgrade(date_col: str) -> Column:
        return isnull("upgrade_date") | (col(date_col) < col("upgrade_date"))

    upgrade_dates = upgrades.select("account_id", "upgrade_date")
    earlier_notices = near_matches.join(upgrade_dates, "account_id", "left").filter(
        is_before_upgrade("notice_date")
    )
    is_missed = col("date").between(col("notice_date"), as_of) & is_before_upgrade(
        "date"
    )
    return (
        earlier_notices.join(daily_deals, "account_id", "left")
        .groupBy(*earlier_notices.columns)
        .agg(
            sum_counts("deal_count", where=is_missed).alias("missed_deals"),
            sum_money("amount", where=is_missed).alias("missed_amount"),
        )
    )
