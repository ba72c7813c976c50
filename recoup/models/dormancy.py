"""Predict the probability that a recently booked handle gets no deals in the next month."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from recoup.functions.columns import count_or_zero, sum_counts
from recoup.functions.dates import month_start

FEATURES = [
    "deals",
    "latest_deals",
    "active_days",
    "idle_days",
    "silent_days",
    "audience",
    "before_feed",
]

_LOOKBACK_MONTHS = 3
_MAX_ITERATIONS = 1000
# Round weights to this many decimals to mask floating-point differences from summation order.
_WEIGHT_DECIMALS = 5


def examples(
    deal_days: DataFrame, followers: DataFrame, directory: DataFrame, end_month: date
) -> DataFrame:
    """Build one labeled example per recently booked handle and month, through ``end_month``.

    Features use only data from before the row's ``month``. The ``went_dormant`` label is true if
    that month had no deals. ``before_feed`` flags months before the follower feed started, when
    missing readings carry no signal.
    """
    before_month = col("date") < col("month")
    in_previous_month = before_month & (col("date") >= add_months("month", -1))
    deal_stats = (
        _explode_lookback_months(
            deal_days.filter(col("account_id").isNotNull()), end_month
        )
        .groupBy("account_id", "month")
        .agg(
            sum_counts("deal_count", where=before_month).alias("recent_deals"),
            sum_counts("deal_count", where=in_previous_month).alias("latest_deals"),
            count_if(before_month).alias("active_days"),
            F.max(when(before_month, col("date"))).alias("last_deal"),
            bool_and(before_month).alias("went_dormant"),
        )
        .filter(col("recent_deals") > 0)
    )
    monthly_followers = followers.groupBy(
        "origin_id", month_start("date").alias("month")
    ).agg(F.max("date").alias("date"), F.max("total_followers").alias("followers"))
    follower_stats = (
        _explode_lookback_months(
            monthly_followers.join(directory, "origin_id"), end_month
        )
        .filter(before_month)
        .groupBy("account_id", "month")
        .agg(F.max("date").alias("last_feed"), F.max("followers").alias("followers"))
    )
    last_feed = coalesce("last_feed", add_months("month", -_LOOKBACK_MONTHS))
    has_feed_started = followers.agg(F.min("date")).scalar() < col("month")
    return deal_stats.join(follower_stats, ["account_id", "month"], "left").select(
        "account_id",
        "month",
        "recent_deals",
        "went_dormant",
        log("recent_deals").alias("deals"),
        log1p("latest_deals").alias("latest_deals"),
        log("active_days").alias("active_days"),
        log(datediff("month", "last_deal")).alias("idle_days"),
        log(datediff("month", last_feed)).alias("silent_days"),
        count_or_zero(log("followers")).alias("audience"),
        when(has_feed_started, 0.0).otherwise(1.0).alias("before_feed"),
    )


def _explode_lookback_months(df: DataFrame, end_month: date) -> DataFrame:
    """Explode each row into its own ``month`` and each month whose lookback window includes it."""
    row_month = month_start("date")
    months = array(
        *[add_months(row_month, offset) for offset in range(_LOOKBACK_MONTHS + 1)]
    )
    return df.withColumn("month", explode(months)).filter(col("month") <= end_month)


def fit_logistic_regression(training: DataFrame) -> dict[str, float]:
    """Fit a logistic regression and return its intercept and feature weights.

    If either class is missing, fall back to an intercept-only model at the smoothed base rate.
    """
    dormant_count, total_count = training.agg(
        count_if("went_dormant"), count("*")
    ).first()
    if dormant_count in (0, total_count):
        return {
            "intercept": math.log(
                (dormant_count + 1) / (total_count - dormant_count + 1)
            )
        }
    labeled = training.withColumn("label", col("went_dormant").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labeled
    )
    model = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        vectors
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the dormancy model did not converge in {_MAX_ITERATIONS} steps"
        )
    weights = {"intercept": model.intercept, **dict(zip(FEATURES, model.coefficients))}
    return {
        name: round(float(weight), _WEIGHT_DECIMALS) for name, weight in weights.items()
    }


def score(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Compute each example's dormancy ``risk`` from the fitted weights."""
    terms = [col(name) * weights.get(name, 0.0) for name in FEATURES]
    risk = 1 / (1 + exp(-sum(terms, lit(weights["intercept"]))))
    return df.select("account_id", "recent_deals", "went_dormant", risk.alias("risk"))


def ordered_pair_share(scored: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or None if either class is missing."""
    if scored.select("went_dormant").distinct().count() < 2:
        return None
    labeled = scored.withColumn("label", col("went_dormant").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labeled
    )
