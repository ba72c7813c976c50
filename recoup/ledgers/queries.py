"""Queries that build the ledgers from a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from recoup.ledgers.ads import join_slot_readings
from recoup.ledgers.books import Books
from recoup.ledgers.deals import sort_deals_since_upgrade
from recoup.ledgers.roster import get_cohort_members
from recoup.ledgers.topups import ROW_KEY
from recoup.operators.frames import shuffle_and_sort
from recoup.settings import AS_OF


def cohort_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handles in the 2018 cohort, which all reports cover."""
    return Books.open(spark, data_dir).roster


def cohort_membership(
    spark: SparkSession, data_dir: str, cohorts: Sequence[str] = ("17", "18")
) -> DataFrame:
    """Return the handles with any label of each cohort, flagged by roster membership."""
    books = Books.open(spark, data_dir)
    return get_cohort_members(books.table("roster_rows"), books.roster, cohorts)


def upgrade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each roster handle's earliest service account upgrade notice."""
    return Books.open(spark, data_dir).noticed_upgrades


def upgrade_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster's upgrade records, backfilled from the manually maintained supplement."""
    return Books.open(spark, data_dir).upgrades


def deal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize deal sheets of all layouts into one ledger of name, handle, date and amount."""
    return Books.open(spark, data_dir).deals


def post_upgrade_deals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return roster handles' deals on or after their upgrade date, sorted by handle and date."""
    books = Books.open(spark, data_dir)
    return sort_deals_since_upgrade(books.deals, books.upgrades, as_of)


def ad_slots_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bottom and in-article metrics on account and day, keeping days with only one slot."""
    return join_slot_readings(Books.open(spark, data_dir).slot_readings)


def ad_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follower counts and metrics for both ad slots per roster account and day."""
    return Books.open(spark, data_dir).database_ads


def ad_revenue_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ad ledger: the union of the archived export and the database rows."""
    return Books.open(spark, data_dir).ads


def novel_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online-fiction top-ups from all their sheets, handling varying amount headers."""
    return Books.open(spark, data_dir).novel


def dispatch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatched-order top-ups sorted by date (nulls last), preserving extra columns."""
    return shuffle_and_sort(
        Books.open(spark, data_dir).dispatch, asc_nulls_last("date"), *ROW_KEY
    )
