"""Audit top-up workbooks for excluded rows, duplicates and running total mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, floor, lit

from recoup.functions.cells import (
    cell_amount,
    cell_date,
    cell_text,
    cell_by_header,
    has_header,
)
from recoup.functions.columns import first_matching_tag
from recoup.functions.money import money, sum_money, multiply_money
from recoup.ledgers.topups import ROW_KEY, novel_topups
from recoup.operators.frames import with_pushdown_barrier, union_by_name
from recoup.operators.running import BLOCK, add_running_columns
from recoup.sources.feeds import DISPATCH, NOVEL, Feed
from recoup.vocabulary import RUNNING_TOPUP_HEADER

_ROWS_PER_BLOCK = 100_000


def find_running_total_mismatches(topup_rows: DataFrame) -> DataFrame:
    """Find running totals that differ from the handle's previous total plus the day's top-ups."""
    has_running_total = has_header(RUNNING_TOPUP_HEADER) & (
        NOVEL.header("amount") != RUNNING_TOPUP_HEADER
    )
    rows = (
        novel_topups(
            topup_rows.filter(has_running_total),
            cell_amount(cell_by_header(RUNNING_TOPUP_HEADER)).alias("stated_total"),
        )
        .filter(col("account_id").isNotNull())
        .select(*ROW_KEY, "account_id", "amount", "stated_total")
    )
    with_previous_total = add_running_columns(
        rows.withColumn(BLOCK, floor(col("row_no") / _ROWS_PER_BLOCK)),
        ["file_name", "sheet_index", "account_id"],
        ["row_no"],
        previous={"carried": col("stated_total")},
    )
    expected_total = money(col("carried") + col("amount"))
    return (
        with_previous_total.select(
            *rows.columns, expected_total.alias("expected_total")
        )
        .withColumn("difference", money(col("stated_total") - col("expected_total")))
        .filter(col("difference") != 0)
    )


def row_dispositions(topup_rows: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by revenue line, file and disposition.

    The disposition is the first reason a row is excluded from the payback report, or ``counted``.
    Totals include amounts entered as text. An ``undated`` row counts toward its revenue line's
    total, but not toward any daily or monthly total.
    """
    return (
        union_by_name(
            _classify_rows(topup_rows, NOVEL), _classify_rows(topup_rows, DISPATCH)
        )
        .groupBy("line", "file_name", "disposition")
        .agg(count("*").alias("row_count"), sum_money("amount").alias("amount"))
    )


def _classify_rows(topup_rows: DataFrame, feed: Feed) -> DataFrame:
    disposition = first_matching_tag(
        {
            "other_sheet": ~feed.sheets.selected(),
            "no_amount_header": feed.header("amount").isNull(),
            "blank_amount": cell_text("amount").isNull(),
            "not_a_number": cell_amount("amount").isNull(),
            "undated": cell_date(feed.cell("date")).isNull(),
        },
        otherwise="counted",
    )
    rows = topup_rows.filter(col("file_name").contains(feed.file_token))
    return rows.withColumn("amount", feed.cell("amount")).select(
        lit(feed.name).alias("line"),
        "file_name",
        disposition.alias("disposition"),
        money(cell_text("amount")).alias("amount"),
    )


def find_duplicate_topups(topups: DataFrame) -> DataFrame:
    """Find duplicate novel top-ups by handle, date and amount, and the revenue they overstate."""
    dedup_key = ["account_id", "date", "amount"]
    return (
        with_pushdown_barrier(topups, *dedup_key)
        .dropna(subset=dedup_key)
        .groupBy(*dedup_key)
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name", "sheet_index").alias("sheet_count"),
        )
        .filter(col("line_count") > 1)
        .withColumn("excess_amount", multiply_money("amount", col("line_count") - 1))
    )
