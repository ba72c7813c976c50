"""Audit queries that run against a directory of input tables."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from recoup.audits import (
    deals,
    feeds,
    handles,
    layouts,
    overcount,
    sampling,
    topups,
    upgrades,
)
from recoup.ledgers.books import Books
from recoup.ledgers.deals import filter_deals_since_upgrade
from recoup.settings import AS_OF
from recoup.sinks.store import open_output_store


def sheet_layout_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize sheet layouts and missing headers, and write incomplete sheets to the store."""
    books = Books.open(spark, data_dir)
    sheets = layouts.extract_sheet_layouts(
        books.table("deal_rows"), books.table("topup_rows")
    )
    with open_output_store(spark, output_dir).release() as release:
        release.replace("sheets", sheets)
        release.replace(
            "incomplete_sheets",
            layouts.filter_incomplete_sheets(release.read("sheets")),
        )
    return layouts.summarize_layouts(release.read("sheets"))


def deal_row_disposition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Summarize raw deal rows as counted or excluded by reason, and store the unusable rows."""
    books = Books.open(spark, data_dir)
    rows = books.table("deal_rows")
    dispositions = deals.summarize_row_dispositions(
        rows, books.roster, books.upgrades, as_of
    )
    with open_output_store(spark, output_dir).release() as release:
        release.replace("unusable_deal_rows", deals.find_incomplete_rows(rows))
    return dispositions


def duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deal lines within or across files, and the revenue they overstate."""
    return deals.find_duplicate_deals(Books.open(spark, data_dir).deals)


def near_duplicate_deal_files(
    spark: SparkSession, data_dir: str, threshold: Decimal = Decimal("0.8")
) -> DataFrame:
    """Find near-duplicate deal workbooks by content, regardless of file name."""
    return deals.find_similar_files(Books.open(spark, data_dir).deals, threshold)


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines do not sum to the total stated in the sheet."""
    return deals.find_unbalanced_orders(Books.open(spark, data_dir).table("deal_rows"))


def deal_entry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entry delays and completeness over time for each month's deals."""
    return deals.summarize_entry_delays(Books.open(spark, data_dir).table("deal_rows"))


def text_date_recovery(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Suggest dates for deals that are dropped because their date was entered as text."""
    books = Books.open(spark, data_dir)
    return deals.recover_text_dates(books.deals, books.upgrades, as_of)


def deal_audit_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    interval: int = 50_000,
    start: int = 25_000,
) -> DataFrame:
    """Select a deterministic sample of reported deals, weighted by amount."""
    books = Books.open(spark, data_dir)
    reported_deals = filter_deals_since_upgrade(books.deals, books.upgrades, as_of)
    return sampling.sample_monetary_units(reported_deals, interval, start)


def unknown_handle_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest account matches for padded, full-width or mistyped deal handles."""
    books = Books.open(spark, data_dir)
    return handles.suggest_handles(books.deals, books.directory)


def account_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster handles transitively linked to one account by migrations, renames and typos."""
    books = Books.open(spark, data_dir)
    return handles.cluster_handles_by_name(books.directory, books.deals)


def roster_missing_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster handles with no upgrade notice, and the deal revenue relying on the supplement."""
    books = Books.open(spark, data_dir)
    return upgrades.find_handles_without_notice(
        books.roster,
        books.first_notices,
        books.directory,
        books.hand_kept_upgrades,
        books.deals,
    )


def upgrade_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find handles with conflicting upgrade dates, and the revenue affected."""
    books = Books.open(spark, data_dir)
    return upgrades.find_conflicting_upgrade_dates(
        books.upgrade_notices,
        books.directory,
        books.hand_kept_upgrades,
        books.deal_days,
    )


def lookalike_upgrade_notices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find notices that nearly match the upgrade title, and the deals they would add if counted."""
    books = Books.open(spark, data_dir)
    books.stage_roster()
    near_matches = upgrades.find_first_near_match_notices(
        books.table("notifications"), books.roster_accounts
    )
    return upgrades.find_deals_before_recorded_upgrade(
        near_matches, books.upgrades, books.deal_days, as_of
    )


def ad_income_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate daily ad income restatements caused by late-arriving and corrected rows."""
    return feeds.calculate_income_restatements(
        Books.open(spark, data_dir).slot_readings
    )


def ad_income_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ad income missing from the payback report by month and cause."""
    books = Books.open(spark, data_dir)
    return feeds.summarize_income_leakage(
        books.current_slots,
        books.follower_readings,
        books.directory,
        books.roster_accounts,
    )


def ad_income_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize double-counted ad income in the payback report by month and cause."""
    return overcount.calculate_monthly_overcount(Books.open(spark, data_dir))


def follower_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follower totals that differ from the previous day's total plus gains minus losses."""
    return feeds.find_unbalanced_follower_days(
        Books.open(spark, data_dir).current_followers
    )


def follower_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each account's follower feed, and the ad income dropped as a result."""
    books = Books.open(spark, data_dir)
    return feeds.find_feed_gaps(books.follower_readings, books.reported_slots)


def topup_running_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered running totals in novel sheets that do not match the daily top-ups."""
    return topups.find_running_total_mismatches(
        Books.open(spark, data_dir).table("topup_rows")
    )


def topup_row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize novel and dispatch workbook rows as counted or excluded by reason."""
    return topups.row_dispositions(Books.open(spark, data_dir).table("topup_rows"))


def duplicate_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate novel top-ups for a handle and date, and the revenue they overstate."""
    return topups.find_duplicate_topups(Books.open(spark, data_dir).novel)
