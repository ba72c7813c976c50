"""Deal report job: reconcile the roster, then publish upgrade records and post-upgrade deals."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from recoup.ledgers.books import Books
from recoup.ledgers.deals import sort_deals_since_upgrade
from recoup.operators.frames import rename_columns, union_by_name
from recoup.parallel import run_in_parallel
from recoup.reports.reconciliation import find_unmatched_handles, reconcile
from recoup.sinks.store import Release
from recoup.vocabulary import DEAL_TITLES, TABLE_TITLES

# Table names become directory names, which must be ASCII on a JVM without a UTF-8 locale.
UPGRADES_TABLE = "upgrades"
DEALS_TABLE = "deals"
MISSING_HANDLES_TABLE = "missing_handles"
DEAL_REPORT_INPUTS = (
    "deal_rows",
    "roster_rows",
    "accounts",
    "notifications",
    "upgrade_supplement",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DealReport:
    """The upgrades and deals tables, available for inspection even if they were not published."""

    upgrades: DataFrame
    deals: DataFrame
    published: bool

    def rows(self) -> DataFrame:
        """Union both tables, with a ``dataset`` column identifying the source of each row."""
        return union_by_name(
            self.upgrades.select(lit("upgrades").alias("dataset"), "*"),
            self.deals.select(lit("deals").alias("dataset"), "*"),
        ).withColumn("published", lit(self.published))


def build_report_tables(books: Books, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Return upgrades sorted by handle, and post-upgrade deals sorted by handle and date."""
    upgrade_date = col("upgrade_date").alias("date")
    upgrades = books.upgrades.select("account_name", "account_id", upgrade_date)
    deals = sort_deals_since_upgrade(books.deals, books.upgrades, as_of)
    return upgrades.orderBy("account_id"), deals.select(*DEAL_TITLES)


def publish_deal_report(
    release: Release, books: Books, as_of: date, file_format: str = "parquet"
) -> DealReport:
    """Add the report to a release if the roster reconciles with its upgrade records.

    Deals for a handle without an upgrade record would be silently dropped. If reconciliation fails,
    the release contains the unmatched handles instead of the two report tables.
    """
    upgrade_records = books.upgrades
    result = reconcile(books.roster, {"backfilled": upgrade_records}).first()
    release.notes["reconciliation"] = result.asDict()

    upgrades, deals = build_report_tables(books, as_of)
    if not result.reconciled:
        log.warning(
            "Deal report withheld: %d handles lack an upgrade record",
            result.missing_keys,
        )
        release.replace(
            MISSING_HANDLES_TABLE, find_unmatched_handles(books.roster, upgrade_records)
        )
        release.withdraw(UPGRADES_TABLE)
        release.withdraw(DEALS_TABLE)
        return DealReport(upgrades, deals, published=False)

    run_in_parallel(
        release.spark,
        lambda: release.replace(
            DEALS_TABLE, rename_columns(deals, DEAL_TITLES), file_format
        ),
        lambda: release.replace(
            UPGRADES_TABLE, rename_columns(upgrades, DEAL_TITLES), file_format
        ),
    )
    release.withdraw(MISSING_HANDLES_TABLE)
    release.notes["titles"] = TABLE_TITLES
    return DealReport(
        release.read(UPGRADES_TABLE).toDF(*upgrades.columns),
        release.read(DEALS_TABLE).toDF(*DEAL_TITLES),
        published=True,
    )
