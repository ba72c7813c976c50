"""Payback report: the share of its spend that each business line has recovered."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, month, when

from recoup.functions.columns import lookup_value
from recoup.functions.money import money, safe_divide, sum_money
from recoup.ledgers.books import Books
from recoup.operators.frames import build_date_spine, rename_columns, union_by_name
from recoup.reports.lines import (
    BASE_LINES,
    LINE_NUMBERS,
    sum_line_amounts,
    spend_by_line,
    spend_with_subtotals,
    with_subtotals,
)
from recoup.reports.periods import PERIOD_SUM_COLUMNS, daily_average, period_sums
from recoup.settings import STANDARD_RULES, Rules
from recoup.vocabulary import LINE_LABELS, PAYBACK_TITLES


def build_payback_lines(
    amounts: DataFrame,
    line_spend: DataFrame,
    as_of: date,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build the eight report rows from ``sum_line_amounts`` output and the recorded spend."""
    line_totals = (
        with_subtotals(union_by_name(amounts, spend_by_line(line_spend)))
        .groupBy("line")
        .agg(sum_money("spend").alias("spend"), *period_sums(as_of, rules))
    )
    return line_totals.select(*_report_columns(lit(as_of)))


def build_payback_report(books: Books, as_of: date) -> DataFrame:
    """Build a portfolio's payback report from the ledgers and rules in ``books``."""
    return build_payback_lines(
        sum_line_amounts(books), books.table("line_spend"), as_of, books.rules
    )


def build_historical_reports(
    amounts: DataFrame, line_spend: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a report for each as-of date in a range, using amounts dated on or before that date.

    The ledgers are scanned once regardless of the range length: the reports are running totals over
    a table with one row per line and date.
    """
    date_spine = build_date_spine(
        amounts.sparkSession, start_date, end_date
    ).withColumn("line", explode(lit(list(BASE_LINES))))
    daily = (
        with_subtotals(union_by_name(amounts, date_spine))
        .filter(col("date") <= end_date)
        .groupBy("line", col("date").alias("as_of"))
        .agg(sum_money("amount").alias("day_revenue"))
    )
    cumulative_window = Window.partitionBy("line").orderBy("as_of")
    month_window = Window.partitionBy("line", month("as_of")).orderBy("as_of")
    running_totals = daily.withColumns(
        {
            "total_revenue": money(F.sum("day_revenue").over(cumulative_window)),
            "month_revenue": money(F.sum("day_revenue").over(month_window)),
        }
    )
    return (
        running_totals.filter(col("as_of") >= start_date)
        .join(spend_with_subtotals(line_spend), "line")
        .select("as_of", *_report_columns(col("as_of")))
    )


def _report_columns(as_of: Column) -> list[Column]:
    """Return the report's output columns.

    Idle accounts incur spend but are not operated, so their revenue is null rather than zero.
    """
    is_active = col("line") != "idle"
    return [
        lookup_value("line", LINE_NUMBERS).alias("line_no"),
        col("line"),
        col("spend"),
        *[when(is_active, col(name)).alias(name) for name in PERIOD_SUM_COLUMNS],
        when(is_active, daily_average(as_of)).alias("avg_daily_revenue"),
        safe_divide("total_revenue", "spend").alias("payback_ratio"),
    ]


def with_total_change(report: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``total_change``, each line's total revenue minus its total in ``baseline``."""
    baseline_totals = baseline.select("line_no", col("total_revenue").alias("before"))
    return report.join(baseline_totals, "line_no").select(
        *report.columns,
        money(col("total_revenue") - col("before")).alias("total_change")
    )


def to_display_format(report: DataFrame) -> DataFrame:
    """Sort the report by line number and apply row labels and display headers."""
    labelled_df = report.select(
        "line_no",
        "line",
        lookup_value("line", LINE_LABELS).alias("label"),
        *PAYBACK_TITLES
    )
    return rename_columns(
        labelled_df.coalesce(1).sortWithinPartitions("line_no"), PAYBACK_TITLES
    )


def from_display_format(display_df: DataFrame) -> DataFrame:
    """Reverse ``to_display_format``: drop the row labels and restore the internal column names."""
    return rename_columns(
        display_df.drop("label"),
        {title: name for name, title in PAYBACK_TITLES.items()},
    )
