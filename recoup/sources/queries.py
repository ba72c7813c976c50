"""Queries for routing, validating and scanning workbooks.

Each query reads the folder tree at ``workbook_dir``, falling back to the ``workbook_files`` table.
Any stored output is written to ``output_dir``, which defaults to a new staging folder.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from recoup.sinks.store import open_output_store
from recoup.sources.feeds import ALL_FEEDS
from recoup.sources.input_check import (
    INPUT_PROBLEMS_TABLE,
    MissingInputError,
    check_inputs,
    is_absent,
    filter_problems,
)
from recoup.sources.intake import build_feed_file_filters, route_files
from recoup.sources.workbooks import (
    ALL_SHEETS,
    FIRST_SHEET,
    SheetSelector,
    file_outcomes,
    scan_workbooks,
    explode_cells,
    sheet_rows,
    store_scan,
    workbook_files,
)
from recoup.vocabulary import DISPATCH_SHEET_NAME, NOVEL_SHEET_TOKENS


def workbook_file_routing(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Map each workbook to its feeds, flagging duplicates and files that no job reads."""
    return route_files(workbook_files(spark, data_dir, workbook_dir))


def workbook_input_check(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate files, sheets and headers before a run, and store any problems found.

    With ``strict``, a missing file or sheet raises an error after the problems are stored.
    """
    files_df = workbook_files(spark, data_dir, workbook_dir)
    file_filters = build_feed_file_filters(ALL_FEEDS, files_df)
    scanned_df = scan_workbooks(
        files_df.filter(reduce(or_, file_filters.values())), SheetSelector()
    )
    with open_output_store(spark, output_dir).release() as release:
        release.replace("workbooks", file_outcomes(scanned_df))
        validation_df = check_inputs(release.read("workbooks"), ALL_FEEDS, file_filters)
        release.replace(INPUT_PROBLEMS_TABLE, filter_problems(validation_df))
    if strict and (
        missing_count := release.read(INPUT_PROBLEMS_TABLE).filter(is_absent()).count()
    ):
        (folder,) = release.folders(INPUT_PROBLEMS_TABLE)
        raise MissingInputError(
            f"{missing_count} expected files or sheets are absent; see {folder}"
        )
    return validation_df.drop("problem")


def workbook_sheet_scan(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    sheets: SheetSelector = ALL_SHEETS,
) -> DataFrame:
    """Return every cell with its position and header. Store the rows and a quarantine table."""
    files_df = workbook_files(spark, data_dir, workbook_dir)
    return explode_cells(
        store_scan(open_output_store(spark, output_dir), files_df, sheets)
    )


def scan_first_sheet(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rows of each workbook's first sheet, with its headers."""
    return _scan_sheets(
        workbook_files(spark, data_dir, workbook_dir), FIRST_SHEET, output_dir
    )


def scan_named_sheet(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    name: str = DISPATCH_SHEET_NAME,
) -> DataFrame:
    """Return the rows of the sheet named exactly ``name`` from each workbook that has one."""
    return _scan_sheets(
        workbook_files(spark, data_dir, workbook_dir),
        SheetSelector(names=(name,)),
        output_dir,
    )


def scan_matching_sheets(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
    tokens: Sequence[str] = NOVEL_SHEET_TOKENS,
) -> DataFrame:
    """Return the rows of every sheet whose name contains any of ``tokens``."""
    files_df = workbook_files(spark, data_dir, workbook_dir)
    return _scan_sheets(files_df, SheetSelector(tokens=tuple(tokens)), output_dir)


def _scan_sheets(
    files_df: DataFrame, sheets: SheetSelector, output_dir: str | None
) -> DataFrame:
    """Return sheet rows. With ``output_dir``, also store them and the list of unreadable files."""
    if output_dir is None:
        return sheet_rows(scan_workbooks(files_df, sheets))
    return store_scan(
        open_output_store(files_df.sparkSession, output_dir), files_df, sheets
    )
