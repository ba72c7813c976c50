"""Daily close: build one as-of date's deal and payback reports from raw workbooks as one release."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from recoup.functions.money import MONEY, sum_money
from recoup.ledgers.books import Books
from recoup.operators.frames import union_by_name
from recoup.parallel import run_in_parallel
from recoup.plans.deal_report import DealReport, publish_deal_report
from recoup.plans.payback_report import publish_payback_report
from recoup.sinks.store import Release, Store
from recoup.sources.feeds import ALL_FEEDS, Feed
from recoup.sources.input_check import INPUT_PROBLEMS_TABLE, filter_problems
from recoup.sources.intake import StagedSheets
from recoup.sources.schemas import DATABASE_TABLES, SHEET_TABLES
from recoup.sources.sync import sync_workbooks
from recoup.sources.workbooks import SCANNED_TABLE, UNREADABLE_TABLE

INCOMPLETE_TABLE = "incomplete_sheets"


def ingest_workbooks(
    release: Release,
    books: Books,
    files: DataFrame,
    required_feeds: Sequence[Feed],
    scanned_df: DataFrame | None = None,
) -> Books:
    """Return ``books`` with sheets loaded from ``files``, recording unusable inputs in the release."""
    sheets = StagedSheets(
        files, required_feeds, books.rules.every_history_file, scanned_df
    )
    books = books.taking(SHEET_TABLES, sheets.table)
    run_in_parallel(
        release.spark,
        books.stage_roster,
        lambda: release.replace(UNREADABLE_TABLE, sheets.unreadable_files()),
        lambda: release.replace(INCOMPLETE_TABLE, sheets.incomplete_sheets()),
        lambda: release.replace(
            INPUT_PROBLEMS_TABLE, filter_problems(sheets.checked_inputs())
        ),
    )
    return books


def run_daily_close(
    books: Books,
    files: DataFrame,
    output_dir: str,
    as_of: date,
    file_format: str = "parquet",
    workbook_cache: Store | None = None,
) -> DataFrame:
    """Publish the day's outputs under ``output_dir/<as_of>`` and return a summary of them.

    Each date has its own store, so a rerun overwrites only that date's outputs. With a
    ``workbook_cache``, only the files that changed since the last close are decoded.
    """
    books.require(*DATABASE_TABLES, "line_spend")
    if workbook_cache:
        sync_workbooks(workbook_cache, files)
    scanned_df = workbook_cache.read(SCANNED_TABLE) if workbook_cache else None
    with Store(books.spark, f"{output_dir}/{as_of}").release() as release:
        books = ingest_workbooks(release, books, files, ALL_FEEDS, scanned_df)
        deal_report, payback = run_in_parallel(
            release.spark,
            lambda: publish_deal_report(release, books, as_of, file_format),
            lambda: publish_payback_report(release, books, as_of, file_format),
        )
    return _summarize_outputs(deal_report, payback, as_of)


def _summarize_outputs(
    deal_report: DealReport, payback: DataFrame, as_of: date
) -> DataFrame:
    grand_total = sum_money("total_revenue", where=col("line") == "grand_total")
    outputs = [
        (
            "upgrades",
            deal_report.upgrades,
            deal_report.published,
            lit(None).cast(MONEY),
        ),
        ("deals", deal_report.deals, deal_report.published, sum_money("amount")),
        ("payback", payback, True, grand_total),
    ]
    return union_by_name(
        *[
            df.filter(lit(is_published)).agg(
                lit(dataset).alias("dataset"),
                lit(as_of).alias("as_of"),
                lit(is_published).alias("published"),
                count("*").alias("row_count"),
                amount.alias("amount"),
            )
            for dataset, df, is_published, amount in outputs
        ]
    )
