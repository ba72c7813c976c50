"""The deal ledger: accounts' commercial deals, normalized across sheet layouts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from recoup.functions.cells import cell_date, has_header, typed_text
from recoup.functions.money import money, sum_money
from recoup.functions.text import handle
from recoup.operators.frames import with_pushdown_barrier, shuffle_and_sort
from recoup.operators.joins import skew_join, fits_broadcast
from recoup.sources import feeds
from recoup.vocabulary import ISSUE_DATE_HEADER, SECOND_AMOUNT_HEADER

LINE_KEY = ["file_name", "row_no"]
LINE_COLUMNS = [*LINE_KEY, "account_name", "account_id", "date", "amount"]
# End the sort order with the line key, so a skewed handle and day can be split across tasks.
STATEMENT_ORDER = ["account_id", "date", *LINE_KEY]


def parse_deal_rows(deal_rows: DataFrame) -> DataFrame:
    """Parse the handle, date and amount of each raw row according to its sheet's layout.

    When a sheet has two amount columns, the first is the order total, so a null second amount must
    stay null instead of falling back to it.
    """
    date_cell = when(has_header(ISSUE_DATE_HEADER), col("issue_cell")).otherwise(
        col("date_cell")
    )
    amount = when(has_header(SECOND_AMOUNT_HEADER), col("amount_second")).otherwise(
        col("amount_first")
    )
    return deal_rows.withColumn("date_cell", date_cell).withColumns(
        {
            "account_id": handle("account_id"),
            "date": cell_date("date_cell"),
            "amount": money(amount),
            "date_text": typed_text("date_cell"),
        }
    )


def deal_lines(deal_rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build the deal ledger from first-sheet rows with an account name. Later sheets are drafts.

    ``extra_columns`` adds columns computed from the sheet row.
    """
    valid_rows = deal_rows.filter(
        feeds.DEALS.owns_row() & col("account_name").isNotNull()
    )
    return parse_deal_rows(valid_rows).select(
        *LINE_COLUMNS,
        "date_text",
        "order_no",
        "advertiser",
        "placement",
        *extra_columns
    )


def aggregate_daily_deals(deals: DataFrame) -> DataFrame:
    """Count and sum deals per handle and day. Undated deals form one row per handle.

    Reports that only need totals start from this aggregate, which limits even heavily skewed
    handles to one row per day.
    """
    grouped = with_pushdown_barrier(deals, "date").groupBy("account_id", "date")
    return grouped.agg(
        count("*").alias("deal_count"), sum_money("amount").alias("amount")
    )


def filter_deals_since_upgrade(
    deals: DataFrame, upgrades: DataFrame, as_of: date
) -> DataFrame:
    """Return deals dated between their handle's upgrade date and ``as_of``, inclusive."""
    upgrade_dates = upgrades.select("account_id", "upgrade_date")
    return (
        skew_join(
            with_pushdown_barrier(deals, "date"),
            upgrade_dates,
            ["account_id"],
            spread_by=LINE_KEY,
        )
        .filter(col("date").between(col("upgrade_date"), as_of))
        .select(*LINE_COLUMNS, "upgrade_date")
    )


def sort_deals_since_upgrade(
    deals: DataFrame, upgrades: DataFrame, as_of: date
) -> DataFrame:
    """Return the result of ``filter_deals_since_upgrade`` sorted by ``STATEMENT_ORDER``.

    If the join already shuffled the deals, the sort can sample its output without an extra shuffle.
    """
    filtered_deals = filter_deals_since_upgrade(deals, upgrades, as_of)
    if fits_broadcast(upgrades.select("account_id", "upgrade_date")):
        return shuffle_and_sort(filtered_deals, *STATEMENT_ORDER)
    return filtered_deals.orderBy(*STATEMENT_ORDER)


def filter_deal_days_since_upgrade(
    daily_deals: DataFrame, upgrades: DataFrame, as_of: date
) -> DataFrame:
    """Return ``aggregate_daily_deals`` rows from their handle's upgrade date through ``as_of``."""
    return daily_deals.join(
        upgrades.select("account_id", "upgrade_date"), "account_id"
    ).filter(col("date").between(col("upgrade_date"), as_of))
