"""Deliver both reports to business users as CSV at fixed paths, with display headers and labels."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, try_divide

from recoup import vocabulary as words
from recoup.functions.columns import lookup_value
from recoup.functions.money import money, money_or_zero
from recoup.ledgers.books import Books
from recoup.operators.frames import rename_columns, union_by_name
from recoup.parallel import run_in_parallel
from recoup.plans.deal_report import MISSING_HANDLES_TABLE, build_report_tables
from recoup.plans.payback_report import PAYBACK_TABLE
from recoup.reports.payback import build_payback_report
from recoup.reports.reconciliation import find_unmatched_handles
from recoup.sinks.delivery import Delivery, delivery
from recoup.sinks.formats import format_decimal
from recoup.sources.feeds import ALL_FEEDS, DEAL_REPORT_FEEDS, PAYBACK_FEEDS
from recoup.sources.input_check import INPUT_PROBLEMS_TABLE, filter_problems
from recoup.sources.intake import StagedSheets
from recoup.sources.schemas import SHEET_TABLES

_FEEDS_BY_REPORT = {"deals": DEAL_REPORT_FEEDS, "payback": PAYBACK_FEEDS}
REPORTS = tuple(_FEEDS_BY_REPORT)

_READ_BACK_SCHEMA = "dataset string, is_header boolean, fields array<string>"

log = logging.getLogger(__name__)


def deliver_reports(
    books: Books,
    output_dir: str,
    as_of: date,
    reports: Sequence[str] = REPORTS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the selected reports' datasets in ``output_dir``, leaving other datasets unchanged.

    Returns each delivered dataset's header and rows as string arrays. If workbook ``files`` are
    given, sheet tables are read from them and validation problems are written to ``input_problems``.
    """
    if not reports or set(reports) - set(REPORTS):
        raise ValueError(f"reports must be some of {REPORTS}, got {reports}")
    with delivery(books.spark, output_dir) as folders:
        if files is not None:
            required_feeds = [
                f for f in ALL_FEEDS if any(f in _FEEDS_BY_REPORT[r] for r in reports)
            ]
            staged_sheets = StagedSheets(
                files, required_feeds, books.rules.every_history_file
            )
            books = books.taking(SHEET_TABLES, staged_sheets.table)
            folders.write(
                INPUT_PROBLEMS_TABLE, filter_problems(staged_sheets.checked_inputs())
            )
        books.stage_roster()
        datasets = (
            _prepare_deal_report(folders, books, as_of) if "deals" in reports else {}
        )
        if "payback" in reports:
            datasets[PAYBACK_TABLE] = _format_payback_sheet(
                build_payback_report(books, as_of), as_of
            )
        writes = [
            partial(folders.write, *dataset, emptyValue="")
            for dataset in datasets.items()
        ]
        run_in_parallel(books.spark, *writes)
    outputs = [
        _read_back(folders, name, len(df.columns)) for name, df in datasets.items()
    ]
    return (
        union_by_name(*outputs)
        if outputs
        else books.spark.createDataFrame([], _READ_BACK_SCHEMA)
    )


def _prepare_deal_report(
    folders: Delivery, books: Books, as_of: date
) -> dict[str, DataFrame]:
    """Return both deal report tables with display headers, keyed by title.

    If any handle lacks an upgrade record, write the unmatched handles and return an empty dict.
    """
    unmatched_handles = find_unmatched_handles(books.roster, books.upgrades)
    if count := unmatched_handles.count():
        log.warning("Deal report withheld: %d handles lack an upgrade record", count)
        folders.write(MISSING_HANDLES_TABLE, unmatched_handles)
        return {}
    folders.withdraw(MISSING_HANDLES_TABLE)
    tables = zip(words.TABLE_TITLES.values(), build_report_tables(books, as_of))
    return {title: rename_columns(df, words.DEAL_TITLES) for title, df in tables}


def _format_payback_sheet(report: DataFrame, as_of: date) -> DataFrame:
    """Format the payback report for CSV delivery.

    The daily average and ratio are recomputed as decimals because doubles round some ties down.
    """
    ratio = try_divide(money_or_zero("total_revenue"), "spend")
    decimal_df = report.withColumns(
        {
            "avg_daily_revenue": money(col("month_revenue") / as_of.day),
            "payback_ratio": format_decimal(ratio, most_places=2, least_places=2),
        }
    )
    sorted_df = decimal_df.coalesce(1).sortWithinPartitions("line_no")
    labelled_df = sorted_df.select(
        lookup_value("line", words.LINE_LABELS), *words.PAYBACK_TITLES
    )
    return labelled_df.toDF("", *words.PAYBACK_TITLES.values())


def _read_back(folders: Delivery, dataset: str, num_columns: int) -> DataFrame:
    column_names = [f"field_{index}" for index in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in column_names)
    # Every part file starts with the header, so it does not matter which one is read first.
    header = folders.read(dataset, schema, header="false").limit(1)
    csv_df = union_by_name(
        header.withColumn("is_header", lit(True)), folders.read(dataset, schema)
    )
    return csv_df.select(
        lit(dataset).alias("dataset"),
        isnotnull("is_header").alias("is_header"),
        array(*[coalesce(name, lit("")) for name in column_names]).alias("fields"),
    )
