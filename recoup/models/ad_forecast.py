"""Forecast next week's ad income as each account's recent level times portfolio seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    weekday,
)

from recoup.functions.columns import deterministic_sum
from recoup.functions.money import safe_divide, sum_money
from recoup.ledgers.readings import DAY_KEY
from recoup.workspace import stage

HORIZON_DAYS = 7

_HISTORY_DAYS = 28
_MIN_HISTORY_DAYS = 14
_HALF_LIFE_DAYS = 5
# Clip daily income to these multiples of the account's median, so that an outlier such as a viral
# article or a clawback does not dominate next week's level.
_LOWEST_MULTIPLE, _HIGHEST_MULTIPLE = 0.5, 1.6


def forecast_week(slots: DataFrame, cutoff: date) -> DataFrame:
    """Forecast daily income for the week after ``cutoff``, using history through that date.

    Each row also includes the ``actual`` income, if available, and the account's last observed
    income as a naive ``baseline``.
    """
    age_days = datediff(lit(cutoff), "date")
    date_range = (
        cutoff - timedelta(_HISTORY_DAYS - 1),
        cutoff + timedelta(HORIZON_DAYS),
    )
    daily_income = stage(
        slots.filter(col("income").isNotNull() & col("date").between(*date_range))
        .groupBy(*DAY_KEY)
        .agg(sum_money("income").alias("actual")),
        "ad-days",
    )

    median = greatest(
        F.median("actual").over(Window.partitionBy("origin_id")), lit(0.0)
    )
    multiple = coalesce(safe_divide("actual", "median"), lit(1.0))
    history = (
        daily_income.filter(age_days >= 0)
        .withColumns({"median": median, "weekday": weekday("date")})
        .withColumn(
            "multiple",
            least(greatest(multiple, lit(_LOWEST_MULTIPLE)), lit(_HIGHEST_MULTIPLE)),
        )
    )
    seasonality = broadcast(
        history.groupBy("weekday").agg(
            (deterministic_sum("multiple") / count("*")).alias("pattern")
        )
    )

    weight = F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    weighted_sum = deterministic_sum(weight * col("multiple") / col("pattern"))
    levels = (
        history.join(seasonality, "weekday")
        .groupBy("origin_id")
        .agg(
            count("*").alias("known_days"),
            (F.max("median") * weighted_sum / deterministic_sum(weight)).alias("level"),
            max_by("actual", "date").alias("baseline"),
        )
        .filter(col("known_days") >= _MIN_HISTORY_DAYS)
    )
    forecast_dates = sequence(lit(cutoff + timedelta(1)), lit(date_range[1]))
    forecast = col("level") * coalesce("pattern", lit(1.0))
    return (
        levels.withColumn("date", explode(forecast_dates))
        .withColumn("weekday", weekday("date"))
        .join(seasonality, "weekday", "left")
        .join(daily_income.filter(age_days < 0), DAY_KEY, "left")
        .select(*DAY_KEY, "actual", forecast.alias("forecast"), "baseline")
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and the baseline over days that have actuals."""
    return forecasts.agg(
        count("actual").alias("day_count"),
        F.sum(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        F.sum(F.abs(col("baseline") - col("actual")))
        .cast("double")
        .alias("baseline_error"),
    )
