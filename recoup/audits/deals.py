"""Audits of the deal workbooks: excluded rows, duplicate lines and mismatched totals."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from recoup.functions.cells import has_header
from recoup.functions.columns import first_matching_tag, sum_counts
from recoup.functions.dates import month_start, months_apart, written_date
from recoup.functions.money import money, safe_divide, sum_money, multiply_money
from recoup.ledgers.deals import LINE_KEY, deal_lines, parse_deal_rows
from recoup.operators.frames import with_pushdown_barrier
from recoup.operators.joins import skew_join
from recoup.operators.similar_sets import find_similar_sets
from recoup.sources.feeds import DEALS
from recoup.vocabulary import SECOND_AMOUNT_HEADER

_DEDUP_KEY = ["account_id", "date", "amount"]


def _filter_complete_lines(deals: DataFrame) -> DataFrame:
    return with_pushdown_barrier(deals, "date", "amount").dropna(subset=_DEDUP_KEY)


def _missing_account_conditions() -> dict[str, Column]:
    return {"no_name": isnull("account_name"), "no_handle": isnull("account_id")}


def _missing_date_conditions() -> dict[str, Column]:
    return {"text_date": isnotnull("date_text"), "no_date": isnull("date")}


def find_incomplete_rows(deal_rows: DataFrame) -> DataFrame:
    """Find first-sheet rows missing a name, handle or date, for the owning team to complete."""
    reason = first_matching_tag(
        {**_missing_account_conditions(), **_missing_date_conditions()}
    )
    parsed = parse_deal_rows(deal_rows.filter(DEALS.owns_row()))
    tagged = with_pushdown_barrier(
        parsed.select(*LINE_KEY, reason.alias("reason")), "reason"
    )
    return tagged.filter(col("reason").isNotNull())


def summarize_row_dispositions(
    deal_rows: DataFrame, roster: DataFrame, upgrades: DataFrame, as_of: date
) -> DataFrame:
    """Total each file's rows and amounts by first reason for deal report exclusion, if any."""
    roster_status = roster.join(upgrades, "account_id", "left").select(
        "account_id", "upgrade_date", lit(True).alias("in_roster")
    )
    disposition = first_matching_tag(
        {
            "other_sheet": ~DEALS.owns_row(),
            **_missing_account_conditions(),
            "not_in_roster": isnull("in_roster"),
            "no_upgrade_date": isnull("upgrade_date"),
            **_missing_date_conditions(),
            "before_upgrade": col("date") < col("upgrade_date"),
            "after_as_of": col("date") > as_of,
        },
        otherwise="counted",
    )
    parsed = parse_deal_rows(deal_rows)
    return (
        skew_join(parsed, roster_status, ["account_id"], "left", spread_by=LINE_KEY)
        .groupBy("file_name", disposition.alias("disposition"))
        .agg(count("*").alias("row_count"), sum_money("amount").alias("amount"))
    )


def find_duplicate_deals(deals: DataFrame) -> DataFrame:
    """Find duplicate deals and the amount by which they overstate revenue."""
    group_keys = [*_DEDUP_KEY, "order_no", "advertiser"]
    per_file = (
        _filter_complete_lines(deals)
        .groupBy(*group_keys, "file_name")
        .agg(count("*").alias("line_count"), F.min("row_no").alias("row_no"))
    )
    per_deal = per_file.groupBy(*group_keys).agg(
        sum_counts("line_count").alias("line_count"),
        count("*").alias("file_count"),
        F.min(struct(*LINE_KEY)).alias("first"),
    )
    return per_deal.filter(col("line_count") > 1).select(
        *group_keys,
        "line_count",
        "file_count",
        col("first.file_name").alias("first_file"),
        col("first.row_no").alias("first_row"),
        multiply_money("amount", col("line_count") - 1).alias("excess_amount"),
    )


def find_unbalanced_orders(deal_rows: DataFrame) -> DataFrame:
    """Find orders whose stated total and line amounts do not reconcile, in sheets with both."""
    lines = deal_rows.filter(
        DEALS.owns_row()
        & has_header(SECOND_AMOUNT_HEADER)
        & col("order_no").isNotNull()
    ).withColumns({"stated": money("amount_first"), "amount": money("amount_second")})
    orders = lines.groupBy("file_name", "order_no").agg(
        count("*").alias("line_count"),
        count_if(isnull("amount")).alias("blank_lines"),
        F.min("stated").alias("least_stated"),
        F.max("stated").alias("stated_total"),
        sum_money("amount").alias("line_sum"),
    )
    problem = first_matching_tag(
        {
            "no_total": isnull("stated_total"),
            "totals_differ": col("least_stated") != col("stated_total"),
            "sum_differs": col("difference") != 0,
        }
    )
    return (
        orders.withColumn("difference", money(col("stated_total") - col("line_sum")))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .drop("least_stated")
    )


def recover_text_dates(deals: DataFrame, upgrades: DataFrame, as_of: date) -> DataFrame:
    """Parse deal dates entered as text and flag the deals that would then be reported."""
    parsed = deals.filter(col("date_text").isNotNull()).select(
        *LINE_KEY,
        "account_id",
        "date_text",
        "amount",
        written_date("date_text").alias("recovered_date"),
    )
    upgraded = upgrades.select("account_id", "upgrade_date")
    in_range = col("recovered_date").between(col("upgrade_date"), as_of)
    return skew_join(
        parsed, upgraded, ["account_id"], "left", spread_by=LINE_KEY
    ).select(*parsed.columns, in_range.eqNullSafe(True).alias("would_count"))


def summarize_entry_delays(deal_rows: DataFrame) -> DataFrame:
    """Aggregate each month's deals by months until their file was saved; negative if booked ahead.

    ``known_share`` is the cumulative share of the month's amount at each delay, which shows how
    long monthly totals take to stabilize. Re-saving a file inflates the delay of its lines.
    """
    lines = with_pushdown_barrier(deal_lines(deal_rows, col("saved_at")), "date")
    months_late = months_apart("saved_at", "date").alias("months_late")
    delays = (
        lines.filter(col("date").isNotNull())
        .groupBy(month_start("date").alias("month"), months_late)
        .agg(count("*").alias("deal_count"), sum_money("amount").alias("amount"))
    )
    month_window = Window.partitionBy("month")
    running_total = F.sum("amount").over(month_window.orderBy("months_late"))
    return delays.withColumn(
        "known_share", safe_divide(running_total, F.sum("amount").over(month_window))
    )


def find_similar_files(deals: DataFrame, threshold: Decimal) -> DataFrame:
    """Find near-duplicate workbook pairs by the overlap of their (handle, date, amount) lines."""
    set_elements = _filter_complete_lines(deals).select(
        col("file_name").alias("set"), concat_ws("|", *_DEDUP_KEY).alias("element")
    )
    return find_similar_sets(set_elements, threshold).toDF(
        "file_a", "file_b", "shared_lines", "similarity"
    )
