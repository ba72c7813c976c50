"""The two top-up ledgers: reader payments for online fiction and through dispatched orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    explode,
    get,
    map_from_entries,
    struct,
    transform,
    when,
)

from recoup.functions.cells import (
    cell_amount,
    cell_date,
    cell_text,
    cell_by_header,
    typed_text,
)
from recoup.functions.text import handle
from recoup.sources.feeds import DISPATCH, NOVEL
from recoup.vocabulary import (
    CHANNEL_HEADER,
    DATE_HEADER,
    DISPATCH_AMOUNT_HEADER,
    FIRST_BATCH_TOKEN,
    SECOND_BATCH_TOKEN,
)

ROW_KEY = ["file_name", "sheet_index", "row_no"]


def novel_topups(topup_rows: DataFrame, *also: Column) -> DataFrame:
    """Build the novel ledger. ``also`` adds columns computed from the sheet row."""
    return topup_rows.filter(_is_novel_row()).select(
        *ROW_KEY,
        cell_date(NOVEL.cell("date")).alias("date"),
        cell_text(NOVEL.cell("name")).alias("account_name"),
        handle(cell_text(NOVEL.cell("handle"))).alias("account_id"),
        cell_amount(NOVEL.cell("amount")).alias("amount"),
        _source_tag().alias("source_tag"),
        *also,
    )


def _is_novel_row() -> Column:
    return NOVEL.owns_row() & NOVEL.header("amount").isNotNull()


def _source_tag() -> Column:
    return concat("file_name", "sheet_name")


def in_first_batch() -> Column:
    """Return a predicate matching first-batch novel rows by file or sheet name."""
    return col("source_tag").contains(FIRST_BATCH_TOKEN)


def in_second_batch() -> Column:
    """Return a predicate matching second-batch rows. A row can be in both batches or neither."""
    return col("source_tag").contains(SECOND_BATCH_TOKEN)


def dispatch_topups(topup_rows: DataFrame, *also: Column) -> DataFrame:
    """Build the dispatch ledger. ``also`` adds columns computed from the sheet row."""
    return topup_rows.filter(DISPATCH.owns_row()).select(
        *ROW_KEY,
        cell_date(DISPATCH.cell("date")).alias("date"),
        typed_text(DISPATCH.cell("date")).alias("date_text"),
        cell_amount(DISPATCH.cell("amount")).alias("amount"),
        _cells_except(DATE_HEADER, DISPATCH_AMOUNT_HEADER).alias("extra"),
        *also,
    )


def _cells_except(*excluded_headers: str) -> Column:
    """Build a map from header to cell text, skipping excluded headers and blank cells."""

    def to_map_entry(header: Column, index: Column) -> Column:
        text = cell_text(get("cells", index))
        is_first_occurrence = array_position("headers", header) == index + 1
        return when(
            is_first_occurrence & ~header.isin(*excluded_headers) & text.isNotNull(),
            struct(header, text),
        )

    return map_from_entries(array_compact(transform("headers", to_map_entry)))


def build_topup_entries(topup_rows: DataFrame) -> DataFrame:
    """Build revenue entries for both ledgers in one pass over batch or streaming sheet rows."""
    revenue_lines = array(
        when(_is_novel_row(), NOVEL.name), when(DISPATCH.owns_row(), DISPATCH.name)
    )
    rows = topup_rows.filter(NOVEL.owns_row() | DISPATCH.owns_row())
    rows = rows.withColumn("line", explode(revenue_lines)).filter(
        col("line").isNotNull()
    )
    is_novel = col("line") == NOVEL.name
    account = handle(cell_text(NOVEL.cell("handle")))
    channel = cell_text(cell_by_header(CHANNEL_HEADER))
    amount_header = when(is_novel, NOVEL.header("amount")).otherwise(
        DISPATCH_AMOUNT_HEADER
    )
    return rows.withColumn("amount_cell", cell_by_header(amount_header)).select(
        "line",
        when(is_novel, account).otherwise(channel).alias("earner"),
        cell_date(cell_by_header(DATE_HEADER)).alias("date"),
        cell_amount("amount_cell").alias("amount"),
        when(is_novel, _source_tag()).alias("source_tag"),
    )
