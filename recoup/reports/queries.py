"""Queries that summarize a directory of input tables by business line and period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recoup.ledgers.books import Books
from recoup.ledgers.deals import filter_deal_days_since_upgrade
from recoup.operators.frames import values_to_df, union_by_name
from recoup.reports import payback, periods, trends
from recoup.reports.lines import (
    EARNING_LINES,
    aggregate_daily_revenue,
    build_revenue_entries,
)
from recoup.reports.reconciliation import reconcile
from recoup.reports.roll_forward import roll_forward
from recoup.settings import (
    AS_OF,
    CORRECTED_RULES,
    REPORTING_START,
    STANDARD_RULES,
    Rules,
)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster against notices, notices plus supplement, and backfilled records."""
    books = Books.open(spark, data_dir)
    books.stage_roster()
    stages = {
        "notices": books.noticed_upgrades,
        "appended": union_by_name(books.noticed_upgrades, books.hand_kept_upgrades),
        "backfilled": books.upgrades,
    }
    return reconcile(books.roster, stages)


def period_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return total, daily, monthly and average daily revenue for each of the four ledgers."""
    books = Books.open(spark, data_dir, rules)
    deals = filter_deal_days_since_upgrade(books.deal_days, books.upgrades, as_of)
    entries = union_by_name(
        build_revenue_entries(books).select(
            col("line").alias("ledger"), "date", "amount"
        ),
        deals.select(lit("post_upgrade_deals").alias("ledger"), "date", "amount"),
        values_to_df(spark, "ledger", [*EARNING_LINES, "post_upgrade_deals"]),
    )
    return periods.summarize_periods(entries, as_of, ["ledger"], rules)


def deal_period_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return total, daily, monthly and average daily deal revenue, per handle and overall."""
    return periods.summarize_deals(Books.open(spark, data_dir).deals, as_of)


def novel_batch_overlap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down novel revenue by batch membership.

    Rows in both batches or in neither explain why the batch totals do not sum to the novel total.
    """
    return periods.summarize_batch_overlap(Books.open(spark, data_dir).novel, as_of)


def daily_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three revenue ledgers by business line and date."""
    return aggregate_daily_revenue(build_revenue_entries(Books.open(spark, data_dir)))


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month and line, with subtotals, shares and month-over-month change."""
    return trends.monthly_rollup(daily_line_revenue(spark, data_dir))


def revenue_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORTING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return gap-filled daily revenue per line with weekly average, MTD total and payback curve."""
    books = Books.open(spark, data_dir)
    daily = aggregate_daily_revenue(build_revenue_entries(books))
    return trends.payback_curve(daily, books.table("line_spend"), first_day, as_of)


def payback_milestones(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    percents: Sequence[int] = (25, 50, 75, 100),
) -> DataFrame:
    """Return the date each line reached each payback percentage, or the days remaining."""
    books = Books.open(spark, data_dir)
    daily = aggregate_daily_revenue(build_revenue_entries(books))
    return trends.compute_milestones(daily, books.table("line_spend"), as_of, percents)


def payback_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each line's total between runs by cause.

    The causes are on-time, late-arriving, early and undated rows, and handles added to the roster.
    """
    return roll_forward(Books.open(spark, data_dir))


def payback_report_corrected(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: Rules = CORRECTED_RULES,
) -> DataFrame:
    """Build the payback report with corrected rules and compare its totals to the standard ones."""
    standard_books = Books.open(spark, data_dir)
    corrected_books = Books(spark, standard_books.table, rules)
    return payback.with_total_change(
        payback.build_payback_report(corrected_books, as_of),
        payback.build_payback_report(standard_books, as_of),
    )
