"""Revenue trends by business line.

All functions take the output of ``lines.aggregate_daily_revenue``, so their windows operate on one
row per line and day.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lag, lit, unix_date, when

from recoup.functions.dates import month_start
from recoup.functions.money import money, safe_divide, sum_money
from recoup.operators.frames import build_date_spine, union_by_name
from recoup.reports.lines import EARNING_LINES, SUBTOTALS, spend_by_line

_DAYS_PER_WEEK = 7


def monthly_rollup(daily_df: DataFrame) -> DataFrame:
    """Aggregate monthly revenue per line and subtotal, with share and month-over-month change."""
    line_groups = {line: (line,) for line in EARNING_LINES} | SUBTOTALS
    monthly_df = (
        daily_df.groupBy(month_start("date").alias("month"))
        .agg(
            *[
                sum_money("revenue", where=col("line").isin(*lines)).alias(name)
                for name, lines in line_groups.items()
            ]
        )
        .filter(col("month").isNotNull())
        .withColumn("month_total", col("grand_total"))
        .unpivot(["month", "month_total"], list(line_groups), "line", "revenue")
    )
    line_window = Window.partitionBy("line").orderBy("month")
    is_consecutive_month = lag("month").over(line_window) == add_months("month", -1)
    change = col("revenue") - lag("revenue").over(line_window)
    return monthly_df.select(
        "month",
        "line",
        "revenue",
        safe_divide("revenue", "month_total").alias("share"),
        money(when(is_consecutive_month, change)).alias("change"),
    )


def payback_curve(
    daily_df: DataFrame, spend_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Build a gap-free daily series per line with 7-day average, running totals and payback."""
    spine_df = build_date_spine(daily_df.sparkSession, start, end).withColumn(
        "line", explode(lit(list(EARNING_LINES)))
    )
    filled_df = (
        union_by_name(daily_df.select("line", "date", "revenue"), spine_df)
        .filter(col("date") <= end)
        .groupBy("line", "date")
        .agg(sum_money("revenue").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("line").orderBy(unix_date("date"))
    week_window = cumulative_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    mtd_window = Window.partitionBy("line", month_start("date")).orderBy("date")
    series_df = filled_df.select(
        "*",
        safe_divide(F.sum("revenue").over(week_window), lit(_DAYS_PER_WEEK)).alias(
            "avg_7_days"
        ),
        money(F.sum("revenue").over(mtd_window)).alias("month_to_date"),
        money(F.sum("revenue").over(cumulative_window)).alias("cumulative"),
    )
    return (
        series_df.filter(col("date") >= start)
        .join(spend_by_line(spend_df), "line")
        .select(
            *series_df.columns,
            safe_divide("cumulative", "spend").alias("payback_ratio"),
        )
    )


def cumulative_revenue(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Return daily revenue through ``as_of`` with a running total per line."""
    window = Window.partitionBy("line").orderBy("date")
    return daily_df.filter(col("date") <= as_of).select(
        "line",
        "date",
        "revenue",
        money(F.sum("revenue").over(window)).alias("cumulative"),
    )


def compute_milestones(
    daily_df: DataFrame, spend_df: DataFrame, as_of: date, percents: Sequence[int]
) -> DataFrame:
    """Compute when each line first recovered each percentage of its spend, or the days remaining.

    Days remaining are projected from the line's daily run rate in the current month.
    """
    target_ratio = col("target_percent").cast("decimal(5,0)") * lit(Decimal("0.01"))
    targets_df = (
        spend_by_line(spend_df)
        .filter(col("line").isin(*EARNING_LINES))
        .withColumn("target_percent", explode(lit(list(percents))))
        .select(
            "line", "target_percent", money(col("spend") * target_ratio).alias("target")
        )
    )
    progress_df = (
        targets_df.join(cumulative_revenue(daily_df, as_of), "line", "left")
        .groupBy(*targets_df.columns)
        .agg(
            F.min(when(col("cumulative") >= col("target"), col("date"))).alias(
                "reached"
            ),
            sum_money("revenue").alias("earned"),
            sum_money("revenue", where=col("date") >= as_of.replace(day=1)).alias(
                "this_month"
            ),
        )
    )
    run_rate = safe_divide("this_month", lit(as_of.day))
    days_left = when(col("reached").isNotNull(), 0.0).when(
        run_rate > 0, safe_divide(col("target") - col("earned"), run_rate)
    )
    has_target = col("target") > 0
    return progress_df.select(
        *targets_df.columns,
        when(has_target, col("reached")).alias("reached_on"),
        when(has_target, days_left).alias("days_left"),
    )
