"""Quantify double-counted ad income in the payback report by cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    when,
)

from recoup.functions.dates import month_start
from recoup.functions.money import money, money_or_zero, sum_money
from recoup.ledgers.ads import aggregate_daily_ad_totals
from recoup.ledgers.books import Books
from recoup.ledgers.readings import DAY_KEY
from recoup.vocabulary import REPORTED_SLOTS


def calculate_monthly_overcount(books: Books) -> DataFrame:
    """Reconcile reported and deduplicated ad income by month.

    ``reported`` sums to the ads line of the payback report, and subtracting four kinds of double
    counting gives ``counted_once``. An archived day overlaps only if the database also has income
    for it. Archived rows with a null account or date match no other row, so each counts once.
    Undated rows are grouped under a null month.
    """

    def sum_difference(left_col: str, right_col: str) -> Column:
        return sum_money(col(left_col) - col(right_col))

    database_income = nullif("current", lit(0))
    return (
        _aggregate_database_income(books)
        .join(_aggregate_archived_income(books.archived_ads), DAY_KEY, "full")
        .unionByName(
            _select_null_key_income(books.archived_ads), allowMissingColumns=True
        )
        .groupBy(month_start("date").alias("month"))
        .agg(
            money(sum_money("in_ledger") + sum_money("archived")).alias("reported"),
            sum_difference("in_ledger", "paired").alias("repeated_follower_rows"),
            sum_difference("paired", "current").alias("superseded_readings"),
            sum_difference("archived", "last_archived").alias("repeated_history_rows"),
            sum_money("last_archived", where=isnotnull(database_income)).alias(
                "history_overlap"
            ),
            sum_money(coalesce(database_income, "last_archived")).alias("counted_once"),
        )
    )


def _aggregate_database_income(books: Books) -> DataFrame:
    """Return daily income from the ledger, per follower row, and from the latest readings."""
    totals = aggregate_daily_ad_totals(
        books.roster_accounts, books.follower_readings, books.slot_readings, books.rules
    )
    has_all_slots = count("income") == len(REPORTED_SLOTS)
    current_income = books.reported_slots.groupBy(*DAY_KEY).agg(
        when(has_all_slots, F.sum("income")).alias("current")
    )
    return totals.join(current_income, DAY_KEY, "left").select(
        *DAY_KEY,
        col("amount").alias("in_ledger"),
        money(col("amount") / col("follower_rows")).alias("paired"),
        money_or_zero("current").alias("current"),
    )


def _aggregate_archived_income(archived_ads: DataFrame) -> DataFrame:
    return (
        archived_ads.dropna(subset=DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(
            sum_money("total_income").alias("archived"),
            money_or_zero(max_by("total_income", "row_no")).alias("last_archived"),
        )
    )


def _select_null_key_income(archived_ads: DataFrame) -> DataFrame:
    income = col("total_income")
    null_key_rows = archived_ads.filter(isnull("origin_id") | isnull("date"))
    return null_key_rows.select(
        "date", income.alias("archived"), income.alias("last_archived")
    )
