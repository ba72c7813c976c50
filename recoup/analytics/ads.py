"""Ad performance metrics, based on the latest readings for the bottom and in-article slots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    percentile_approx,
    stddev_samp,
    unix_date,
)

from recoup.functions.dates import month_start
from recoup.functions.money import safe_divide, sum_money

_BASELINE_DAYS = 28
_MIN_BASELINE_DAYS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def calculate_slot_efficiency(slots: DataFrame) -> DataFrame:
    """Calculate click-through rate and RPM by account, slot and month, plus the portfolio RPM."""
    monthly = (
        slots.dropna(subset=["views", "clicks", "income"])
        .groupBy("origin_id", "pos_type", month_start("date").alias("month"))
        .agg(
            count("*").alias("day_count"),
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            sum_money("income").alias("income"),
        )
    )
    # Safe to broadcast: two rows per calendar month, regardless of the number of accounts.
    portfolio = monthly.groupBy("pos_type", "month").agg(
        safe_divide(sum_money("income") * 1000, F.sum("views")).alias(
            "portfolio_per_mille"
        )
    )
    return monthly.join(broadcast(portfolio), ["pos_type", "month"]).select(
        *monthly.columns,
        safe_divide("clicks", "views").alias("click_rate"),
        safe_divide(col("income") * 1000, "views").alias("income_per_mille"),
        "portfolio_per_mille",
    )


def detect_income_anomalies(slots: DataFrame, z_threshold: float) -> DataFrame:
    """Find days with outlier income, by z-score against the slot's previous four weeks."""
    income = col("income").cast("double")
    baseline_window = (
        Window.partitionBy("origin_id", "pos_type")
        .orderBy(unix_date("date"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    daily = slots.filter(col("income").isNotNull()).select(
        "origin_id",
        "pos_type",
        "date",
        "income",
        count(income).over(baseline_window).alias("baseline_days"),
        avg(income).over(baseline_window).alias("baseline_mean"),
        stddev_samp(income).over(baseline_window).alias("baseline_sd"),
    )
    scored = daily.withColumn(
        "score", safe_divide(income - col("baseline_mean"), "baseline_sd")
    )
    return scored.filter(
        (col("baseline_days") >= _MIN_BASELINE_DAYS) & (F.abs("score") > z_threshold)
    )


def estimate_income_quantiles(slots: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 of daily income by month and slot."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "income", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        slots.filter(col("income").isNotNull())
        .groupBy(month_start("date").alias("month"), "pos_type")
        .agg(
            count("*").alias("row_count"),
            F.min("income").alias("min_income"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("income").alias("max_income"),
        )
    )
