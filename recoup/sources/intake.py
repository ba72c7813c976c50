"""Ingest a folder tree of workbooks into the sheet tables that the ledgers are built from."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    inline,
    lit,
    nullif,
    sha2,
    size,
    struct,
    when,
)

from recoup import vocabulary as words
from recoup.functions.cells import cell_amount, cell_text, cell_by_header
from recoup.functions.columns import matching_tags
from recoup.functions.text import extract_file_name, extract_folder
from recoup.operators.joins import skew_join
from recoup.sources import feeds
from recoup.sources.feeds import Feed
from recoup.sources.input_check import check_inputs
from recoup.sources.schemas import INPUT_COLUMNS
from recoup.sources.workbooks import (
    file_outcomes,
    is_lock_file,
    scan_workbooks,
    sheet_rows,
    unreadable_files,
)
from recoup.workspace import stage

_ROW_METADATA_COLUMNS = ["file_name", "sheet_name", "sheet_index", "row_no", "saved_at"]


def build_feed_file_filters(
    required_feeds: Sequence[Feed],
    files_df: DataFrame,
    every_history_file: bool = False,
) -> dict[str, Column]:
    """Build a ``file_path`` predicate for each feed, keyed by feed name.

    By default, only the first archived ad export by path is read. It is resolved eagerly, once.
    """
    file_filters = {
        feed.name: feed.owns_file() & ~is_lock_file() for feed in required_feeds
    }
    if feeds.HISTORY in required_feeds and not every_history_file:
        (first_path,) = (
            files_df.filter(file_filters[feeds.HISTORY.name])
            .agg(F.min("file_path"))
            .first()
        )
        file_filters[feeds.HISTORY.name] = col("file_path").eqNullSafe(first_path)
    return file_filters


def route_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file and role, with its size and the file it duplicates, if any.

    File contents are read once and only their digests are shuffled.
    """
    listing_df = stage(
        files_df.select(
            "file_path",
            col("size").alias("size_bytes"),
            coalesce(sha2("content", 256), "file_path").alias("digest"),
        ),
        "listing",
    )
    file_filters = build_feed_file_filters(feeds.ALL_FEEDS, listing_df)
    is_unused = (
        feeds.HISTORY.owns_file() & ~is_lock_file() & ~file_filters[feeds.HISTORY.name]
    )
    roles = matching_tags(
        {**file_filters, "unused_history": is_unused, "lock": is_lock_file()}
    )
    originals_df = listing_df.groupBy("digest").agg(
        F.min("file_path").alias("original")
    )
    return (
        skew_join(listing_df, originals_df, ["digest"], spread_by=["file_path"])
        .withColumn("role", explode_outer(roles))
        .select(
            "file_path",
            coalesce("role", lit("ignored")).alias("role"),
            "size_bytes",
            nullif("original", "file_path").alias("copy_of"),
        )
    )


def select_deal_columns(df: DataFrame) -> DataFrame:
    """Map sheet rows to the ``deal_rows`` schema."""
    return df.withColumns(
        {
            "account_name": cell_text(cell_by_header(words.NAME_HEADER)),
            "account_id": cell_text(cell_by_header(words.HANDLE_HEADER)),
            "date_cell": cell_by_header(words.DATE_HEADER),
            "issue_cell": cell_by_header(words.ISSUE_DATE_HEADER),
            "amount_first": cell_amount(cell_by_header(words.AMOUNT_HEADER)),
            "amount_second": cell_amount(cell_by_header(words.SECOND_AMOUNT_HEADER)),
            "order_no": cell_text(cell_by_header(words.ORDER_HEADER)),
            "advertiser": cell_text(cell_by_header(words.ADVERTISER_HEADER)),
            "placement": cell_text(cell_by_header(words.PLACEMENT_HEADER)),
        }
    ).drop("cells")


class StagedSheets:
    """The sheets required by a set of feeds, decoded once and staged for all consumers.

    Decoding is skipped if ``scanned_df`` provides a stored scan of every sheet in the files.
    """

    def __init__(
        self,
        files_df: DataFrame,
        required_feeds: Sequence[Feed],
        every_history_file: bool = False,
        scanned_df: DataFrame | None = None,
    ):
        self._needed = required_feeds
        self._reads = build_feed_file_filters(
            required_feeds, files_df, every_history_file
        )
        folder = extract_folder("file_path")
        if scanned_df is None:
            selectors = [
                when(self._reads[feed.name], feed.sheets.literal())
                for feed in required_feeds
            ]
            decoded_df = scan_workbooks(files_df, array_compact(array(*selectors)))
            self._scanned = stage(
                decoded_df.withColumn("folder", folder), "sheet-rows", "folder"
            )
        else:
            is_required = reduce(or_, self._reads.values())
            self._scanned = scanned_df.filter(is_required).withColumn("folder", folder)

    def unreadable_files(self) -> DataFrame:
        """Return the path and error of each required workbook that could not be read."""
        return unreadable_files(self._scanned)

    def checked_inputs(self) -> DataFrame:
        """Validate the required workbooks with ``input_check.check_inputs``."""
        return check_inputs(file_outcomes(self._scanned), self._needed, self._reads)

    def incomplete_sheets(self) -> DataFrame:
        """Return the sheets that lack a required header, listing those columns in ``missing``."""
        sheet_columns = ["file_path", "sheet_index", "sheet_name", "headers"]
        findings = [
            when(
                self._belongs_to(feed),
                struct(
                    lit(feed.name).alias("source"),
                    feed.missing_columns().alias("missing"),
                ),
            )
            for feed in self._needed
        ]
        sheets_df = (
            sheet_rows(self._scanned).select("folder", *sheet_columns).distinct()
        )
        return (
            sheets_df.withColumn("findings", array(*findings))
            .select(*sheet_columns, inline("findings"))
            .filter(size("missing") > 0)
        )

    def table(self, name: str) -> DataFrame:
        """Build one of the sheet tables declared in ``sources.schemas`` from the workbooks."""
        table_builders = {
            "deal_rows": lambda: select_deal_columns(self._rows_of(feeds.DEALS)),
            "topup_rows": lambda: self._rows_of(feeds.NOVEL, feeds.DISPATCH),
            "roster_rows": self._roster_rows,
            "upgrade_supplement": self._upgrade_supplement,
            "ad_history": self._ad_history,
        }
        return table_builders[name]()

    def _roster_rows(self) -> DataFrame:
        return self._rows_of(feeds.ROSTER).select(
            *_ROW_METADATA_COLUMNS,
            feeds.ROSTER.cell("label").alias("label_cell"),
            cell_text(feeds.ROSTER.cell("handle")).alias("account_id"),
        )

    def _upgrade_supplement(self) -> DataFrame:
        return self._rows_of(feeds.SUPPLEMENT).select(
            *_ROW_METADATA_COLUMNS,
            cell_text(feeds.SUPPLEMENT.cell("name")).alias("account_name"),
            cell_text(feeds.SUPPLEMENT.cell("handle")).alias("account_id"),
            feeds.SUPPLEMENT.cell("date").alias("date_cell"),
        )

    def _ad_history(self) -> DataFrame:
        metric_columns = [
            cell_amount(cell_by_header(words.AD_TITLES[name]))
            .try_cast("bigint" if dtype == "bigint" else "decimal(28,8)")
            .alias(name)
            for name, dtype in INPUT_COLUMNS["ad_history"].items()
            if name in words.AD_TITLES
        ]
        return self._rows_of(feeds.HISTORY).select(
            *_ROW_METADATA_COLUMNS,
            cell_text(cell_by_header(words.AD_TITLES["origin_id"])).alias("originid"),
            cell_text(cell_by_header(words.NICKNAME_HEADER)).alias("nick_name"),
            feeds.HISTORY.cell("date").alias("date_cell"),
            *metric_columns,
        )

    def _belongs_to(self, feed: Feed) -> Column:
        if feed.name not in self._reads:
            raise LookupError(f"the {feed.name} workbooks were not taken in")
        return (
            (col("folder") == feed.folder)
            & self._reads[feed.name]
            & feed.sheets.selected()
        )

    def _rows_of(self, *selected_feeds: Feed) -> DataFrame:
        df = sheet_rows(self._scanned).filter(
            reduce(or_, map(self._belongs_to, selected_feeds))
        )
        return df.withColumn("file_name", extract_file_name("file_path")).drop(
            "file_path", "folder"
        )
