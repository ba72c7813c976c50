"""Entry points for end-to-end jobs that run on a directory of input tables.

Each job publishes to ``output_dir``, which defaults to a new staging directory. Workbook jobs read
the directory tree at ``workbook_dir``, falling back to the ``workbook_files`` table. The report
``file_format`` is ``parquet`` or ``csv``. If ``extract_dir`` is set, database tables are read from
the latest extract published there.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recoup.ledgers.books import Books
from recoup.plans.daily_close import run_daily_close, ingest_workbooks
from recoup.plans.deal_report import DEAL_REPORT_INPUTS, publish_deal_report
from recoup.plans.desk_delivery import REPORTS, deliver_reports
from recoup.plans.export import export_ledgers
from recoup.plans.payback_report import backfill_payback_reports, publish_payback_report
from recoup.settings import (
    AS_OF,
    REPORTING_START,
    RUN_DATE,
    STANDARD_RULES,
    Rules,
    as_of_day,
)
from recoup.sinks.store import Store, open_output_store
from recoup.sources.feeds import DEAL_REPORT_FEEDS, PAYBACK_FEEDS
from recoup.sources.schemas import DATABASE_TABLES, enforce_schema
from recoup.sources.workbooks import workbook_files
from recoup.workspace import new_staging_path


def _load_books(
    spark: SparkSession, data_dir: str, rules: Rules, extract_dir: str | None
) -> Books:
    books = Books.open(spark, data_dir, rules)
    if extract_dir is None:
        return books
    extract = Store(spark, extract_dir).current()
    return books.taking(
        DATABASE_TABLES, lambda name: enforce_schema(extract.read(name), name)
    )


def daily_close_run(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lag: int = 1,
    rules: Rules = STANDARD_RULES,
    file_format: str = "parquet",
    extract_dir: str | None = None,
    decoded_dir: str | None = None,
) -> DataFrame:
    """Publish the deal report and the payback report for one run date; safe to restart.

    If ``decoded_dir`` is set, workbook rows are cached there and only changed files are decoded.
    """
    return run_daily_close(
        _load_books(spark, data_dir, rules, extract_dir),
        workbook_files(spark, data_dir, workbook_dir),
        output_dir or new_staging_path(spark, "output"),
        as_of_day(run_date, lag),
        file_format,
        Store(spark, decoded_dir) if decoded_dir else None,
    )


def desk_report_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lag: int = 1,
    reports: Sequence[str] = REPORTS,
    rules: Rules = STANDARD_RULES,
    workbook_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Deliver one or both reports as CSV at fixed paths, formatted for business users.

    Returns the contents of the written files. If ``workbook_dir`` is set, sheet tables are read
    from its workbooks.
    """
    return deliver_reports(
        _load_books(spark, data_dir, rules, extract_dir),
        output_dir or new_staging_path(spark, "output"),
        as_of_day(run_date, lag),
        reports,
        workbook_files(spark, data_dir, workbook_dir) if workbook_dir else None,
    )


def reconciled_deal_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lag: int = 1,
    rules: Rules = STANDARD_RULES,
    file_format: str = "parquet",
    extract_dir: str | None = None,
) -> DataFrame:
    """Publish upgrades and post-upgrade deals if every roster handle has an upgrade record."""
    books = _load_books(spark, data_dir, rules, extract_dir).require(
        *DEAL_REPORT_INPUTS
    )
    with open_output_store(spark, output_dir).release() as release:
        books.stage_roster()
        return publish_deal_report(
            release, books, as_of_day(run_date, lag), file_format
        ).rows()


def deal_report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lag: int = 1,
    rules: Rules = STANDARD_RULES,
    file_format: str = "parquet",
    extract_dir: str | None = None,
) -> DataFrame:
    """Publish the deal report directly from the deal, roster and supplement workbooks."""
    books = _load_books(spark, data_dir, rules, extract_dir).require(
        "accounts", "notifications"
    )
    files = workbook_files(spark, data_dir, workbook_dir)
    with open_output_store(spark, output_dir).release() as release:
        books = ingest_workbooks(release, books, files, DEAL_REPORT_FEEDS)
        return publish_deal_report(
            release, books, as_of_day(run_date, lag), file_format
        ).rows()


def payback_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lag: int = 1,
    rules: Rules = STANDARD_RULES,
    file_format: str = "parquet",
    extract_dir: str | None = None,
) -> DataFrame:
    """Publish spend, revenue and payback ratio for each business line, with subtotals."""
    books = _load_books(spark, data_dir, rules, extract_dir)
    with open_output_store(spark, output_dir).release() as release:
        return publish_payback_report(
            release, books, as_of_day(run_date, lag), file_format
        )


def payback_report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lag: int = 1,
    rules: Rules = STANDARD_RULES,
    file_format: str = "parquet",
    extract_dir: str | None = None,
) -> DataFrame:
    """Publish the payback report directly from the roster and daily workbooks."""
    books = _load_books(spark, data_dir, rules, extract_dir)
    books.require("accounts", "follower_daily", "ad_slot_daily", "line_spend")
    files = workbook_files(spark, data_dir, workbook_dir)
    with open_output_store(spark, output_dir).release() as release:
        books = ingest_workbooks(release, books, files, PAYBACK_FEEDS)
        return publish_payback_report(
            release, books, as_of_day(run_date, lag), file_format
        )


def payback_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = REPORTING_START,
    last_day: date = AS_OF,
    rebuild: bool = False,
    extract_dir: str | None = None,
) -> DataFrame:
    """Backfill the payback report for each as-of date in a range; resumable if interrupted."""
    books = _load_books(spark, data_dir, STANDARD_RULES, extract_dir)
    store = open_output_store(spark, output_dir)
    return backfill_payback_reports(store, books, first_day, last_day, rebuild)


def detail_ledger_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Export the five detail ledgers as CSV and return monthly control totals for verification."""
    books = _load_books(spark, data_dir, STANDARD_RULES, extract_dir)
    return export_ledgers(books, output_dir or new_staging_path(spark, "output"))
