"""Exponential decay curves for each novel account's top-ups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    expm1,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from recoup.functions.money import sum_money
from recoup.operators.frames import with_pushdown_barrier
from recoup.settings import PORTFOLIO_START

_MIN_DAYS = 14
_PROJECTED_DAYS = 90


def fit_decay_curves(novel_topups: DataFrame, as_of: date) -> DataFrame:
    """Fit an exponential curve to each handle's daily top-ups and project the next 90 days' total.

    Growing accounts are projected flat at their last fitted level, as growth is assumed temporary.
    """
    in_range = with_pushdown_barrier(novel_topups, "date").filter(
        col("date").between(PORTFOLIO_START, as_of)
    )
    daily_totals = (
        in_range.filter(col("account_id").isNotNull())
        .groupBy("account_id", "date")
        .agg(sum_money("amount").alias("amount"))
        .filter(col("amount") > 0)
    )
    day_index = datediff("date", lit(PORTFOLIO_START))
    log_amount = log("amount")
    fits = daily_totals.groupBy("account_id").agg(
        count("*").alias("day_count"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        regr_slope(log_amount, day_index).alias("slope"),
        regr_intercept(log_amount, day_index).alias("intercept"),
    )

    slope = col("slope")
    first_level, last_level = (
        exp(col("intercept") + slope * datediff(date_col, lit(PORTFOLIO_START)))
        for date_col in ("first_day", "last_day")
    )
    geometric_sum = exp(slope) * expm1(slope * _PROJECTED_DAYS) / expm1(slope)
    projection_factor = when(slope < 0, geometric_sum).otherwise(_PROJECTED_DAYS)
    return fits.filter(col("day_count") >= _MIN_DAYS).select(
        "account_id",
        "day_count",
        "first_day",
        "last_day",
        first_level.alias("start_level"),
        exp(slope).alias("daily_factor"),
        (last_level * projection_factor).alias("next_90_days"),
    )
