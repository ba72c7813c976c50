"""Locations and required headers of the six manually maintained spreadsheet feeds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from recoup import vocabulary as words
from recoup.functions.cells import cell_by_header, first_header_containing, has_header
from recoup.functions.columns import matching_tags
from recoup.functions.text import extract_file_name, extract_folder
from recoup.sources.workbooks import FIRST_SHEET, SheetSelector


@dataclass(frozen=True)
class HeaderMatcher:
    """Matches a header by the first of ``names`` present in a sheet, or by substring ``token``."""

    names: tuple[str, ...] = ()
    token: str | None = None

    def chosen(self) -> Column:
        """Return the matching header in the row's sheet, or null if there is none."""
        if self.token is not None:
            return first_header_containing(self.token)
        return coalesce(*[when(has_header(name), name) for name in self.names])

    def cell(self) -> Column:
        """Return the row's cell under the matching header."""
        return cell_by_header(self.names[0] if len(self.names) == 1 else self.chosen())


def _match_names(*names: str) -> HeaderMatcher:
    return HeaderMatcher(names=names)


@dataclass(frozen=True)
class Feed:
    """The definition of a manually maintained spreadsheet feed.

    Attributes:
        name: Identifier used in audits and file listings.
        folder: Immediate parent folder of the feed's workbooks.
        file_token: Substring that file names must contain; empty matches every file in the folder.
        sheets: Selector for the sheets to read.
        columns: Header matchers for the required columns, keyed by logical name.
    """

    name: str
    folder: str
    file_token: str
    sheets: SheetSelector
    columns: dict[str, HeaderMatcher]

    def owns_file(self) -> Column:
        """Return whether ``file_path`` is one of this feed's workbooks."""
        in_folder = extract_folder("file_path") == self.folder
        return in_folder & extract_file_name("file_path").contains(self.file_token)

    def owns_row(self) -> Column:
        """Return whether a row belongs to this feed, based on its file name and sheet."""
        if not self.file_token:
            return self.sheets.selected()
        return col("file_name").contains(self.file_token) & self.sheets.selected()

    def header(self, column: str) -> Column:
        """Resolve a required column to its header in the row's sheet."""
        return self.columns[column].chosen()

    def cell(self, column: str) -> Column:
        """Return the row's cell for a required column."""
        return self.columns[column].cell()

    def missing_columns(self) -> Column:
        """Return the required columns missing from the row's sheet."""
        return matching_tags(
            {column: self.header(column).isNull() for column in self.columns}
        )


DEALS = Feed(
    name="deals",
    folder=words.DEALS_FOLDER,
    file_token="",
    sheets=FIRST_SHEET,
    columns={
        "date": _match_names(words.ISSUE_DATE_HEADER, words.DATE_HEADER),
        "amount": _match_names(words.SECOND_AMOUNT_HEADER, words.AMOUNT_HEADER),
        "name": _match_names(words.NAME_HEADER),
        "handle": _match_names(words.HANDLE_HEADER),
    },
)
ROSTER = Feed(
    name="roster",
    folder=words.ROSTER_FOLDER,
    file_token="",
    sheets=SheetSelector(tokens=(words.SNAPSHOT_SHEET_TOKEN,)),
    columns={
        "label": _match_names(words.LABEL_HEADER),
        "handle": _match_names(words.HANDLE_HEADER),
    },
)
SUPPLEMENT = Feed(
    name="supplement",
    folder=words.SUPPLEMENT_FOLDER,
    file_token="",
    sheets=FIRST_SHEET,
    columns={
        "date": _match_names(words.DATE_HEADER),
        "name": _match_names(words.NAME_HEADER),
        "handle": _match_names(words.HANDLE_HEADER),
    },
)
HISTORY = Feed(
    name="history",
    folder=words.DAILY_FOLDER,
    file_token=words.HISTORY_FILE_TOKEN,
    sheets=FIRST_SHEET,
    columns={
        "date": _match_names(words.DATE_HEADER),
        "amount": _match_names(words.AD_TITLES["total_income"]),
    },
)
DISPATCH = Feed(
    name="dispatch",
    folder=words.DAILY_FOLDER,
    file_token=words.DISPATCH_FILE_TOKEN,
    sheets=SheetSelector(names=(words.DISPATCH_SHEET_NAME,)),
    columns={
        "date": _match_names(words.DATE_HEADER),
        "amount": _match_names(words.DISPATCH_AMOUNT_HEADER),
    },
)
NOVEL = Feed(
    name="novel",
    folder=words.DAILY_FOLDER,
    file_token=words.NOVEL_FILE_TOKEN,
    sheets=SheetSelector(tokens=words.NOVEL_SHEET_TOKENS),
    columns={
        "date": _match_names(words.DATE_HEADER),
        "amount": HeaderMatcher(token=words.TOPUP_HEADER_TOKEN),
        "name": _match_names(words.NICKNAME_HEADER),
        "handle": _match_names(words.HANDLE_HEADER),
    },
)

DEAL_REPORT_FEEDS = (DEALS, ROSTER, SUPPLEMENT)
PAYBACK_FEEDS = (ROSTER, HISTORY, DISPATCH, NOVEL)
ALL_FEEDS = (DEALS, ROSTER, SUPPLEMENT, HISTORY, DISPATCH, NOVEL)
