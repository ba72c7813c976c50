"""Estimate ad income per view and per click."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, covar_pop, lit, when

from recoup.functions.dates import month_start
from recoup.functions.money import safe_divide
from recoup.ledgers.readings import DAY_KEY
from recoup.operators.frames import union_by_name
from recoup.workspace import stage

_MIN_REGRESSION_ROWS = 30
# Views and clicks are treated as collinear when 1 - r^2 between them is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def rate_index(slots: DataFrame, passes: int) -> DataFrame:
    """Decompose income into views * account rate * daily price level.

    Each pass alternates between estimating rates and price levels. Rows are repartitioned by
    account once and cached, so a pass only shuffles the price levels, one per calendar day.
    """
    if passes < 1:
        raise ValueError(f"at least one pass is needed, got {passes}")
    valid_slots = slots.filter((col("views") > 0) & (col("income") > 0))
    valid_slots = stage(valid_slots.select(*DAY_KEY, "views", "income"), "ad-readings")
    account_days = (
        valid_slots.repartition(max(valid_slots.rdd.getNumPartitions(), 1), "origin_id")
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("views").cast("double").alias("views"),
            F.sum("income").cast("double").alias("income"),
            count("*").alias("row_count"),
        )
        .sortWithinPartitions("origin_id")
        .persist()
    )
    account_window = Window.partitionBy("origin_id")
    rate = F.sum("income").over(account_window) / F.sum(
        col("views") * col("level")
    ).over(account_window)
    level = F.sum("income") / F.sum(col("views") * col("rate"))

    with_rates = account_days.withColumn("level", lit(1.0)).withColumn("rate", rate)
    for _ in range(passes - 1):
        levels = with_rates.groupBy("date").agg(level.alias("level"))
        with_rates = account_days.join(broadcast(levels), "date").withColumn(
            "rate", rate
        )

    factors = [
        with_rates.groupBy(
            lit(kind).alias("kind"), col(key).cast("string").alias("label")
        ).agg(factor.alias("factor"), F.sum("row_count").alias("row_count"))
        for kind, key, factor in (
            ("account", "origin_id", F.max("rate")),
            ("day", "date", level),
        )
    ]
    try:
        return stage(union_by_name(*factors), "rate-index")
    finally:
        account_days.unpersist()


def fit_income_regression(slots: DataFrame) -> DataFrame:
    """Fit an OLS regression of income on views and clicks per slot and month, in a single pass."""
    income = col("income").cast("double")

    def covariance(x_col: str, y_col: str) -> Column:
        # Merging moments across partitions leaves floating-point error where the true value is 0.
        both_vary = (F.min(x_col) != F.max(x_col)) & (F.min(y_col) != F.max(y_col))
        return when(both_vary, covar_pop(x_col, y_col)).otherwise(0.0)

    moments = (
        slots.dropna(subset=["views", "clicks", "income"])
        .groupBy("pos_type", month_start("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            avg("views").alias("views"),
            avg("clicks").alias("clicks"),
            avg(income).alias("income"),
            covariance("views", "views").alias("vv"),
            covariance("clicks", "clicks").alias("cc"),
            covariance("income", "income").alias("ii"),
            covariance("views", "clicks").alias("vc"),
            covariance("views", "income").alias("vi"),
            covariance("clicks", "income").alias("ci"),
        )
        .filter(col("row_count") >= _MIN_REGRESSION_ROWS)
    )
    vv, cc, ii, vc, vi, ci = map(col, ("vv", "cc", "ii", "vc", "vi", "ci"))
    determinant = vv * cc - vc * vc
    determinant = when(determinant > vv * cc * _COLLINEARITY_TOLERANCE, determinant)
    per_view = (vi * cc - ci * vc) / determinant
    per_click = (ci * vv - vi * vc) / determinant
    intercept = col("income") - per_view * col("views") - per_click * col("clicks")
    return moments.select(
        "pos_type",
        "month",
        "row_count",
        intercept.alias("intercept"),
        per_view.alias("per_view"),
        per_click.alias("per_click"),
        safe_divide(per_view * vi + per_click * ci, ii).alias("r_squared"),
    )
