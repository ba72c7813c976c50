"""Account segmentation by audience size, growth and churn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log

from recoup.functions.columns import deterministic_sum
from recoup.functions.money import safe_divide
from recoup.ledgers.readings import FOLLOWER_COUNTS
from recoup.operators.k_means import fit_centres, nearest_centre
from recoup.workspace import stage

SEGMENT_FEATURES = ["log_size", "gain_rate", "loss_rate"]

_MIN_DAYS = 7


def audience_figures(current_followers: DataFrame) -> DataFrame:
    """Compute log size and daily gain and loss rates for accounts with at least a week of data."""
    return (
        current_followers.dropna(subset=FOLLOWER_COUNTS)
        .filter(F.col("total_followers") > 0)
        .groupBy("origin_id")
        .agg(
            count("*").alias("days"),
            log(avg("total_followers")).alias("log_size"),
            safe_divide(F.sum("new_followers"), F.sum("total_followers")).alias(
                "gain_rate"
            ),
            safe_divide(F.sum("lost_followers"), F.sum("total_followers")).alias(
                "loss_rate"
            ),
        )
        .filter(F.col("days") >= _MIN_DAYS)
        .drop("days")
    )


def assign_segments(features: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` by k-means on standardized features, numbered by ascending audience size."""
    num_partitions = features.sparkSession.sparkContext.defaultParallelism
    features = stage(
        features.repartition(num_partitions, "origin_id"), "audience-figures"
    )
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    feature_vector = _standardize_features(features)
    centres = fit_centres(features.select(feature_vector.alias("point")), num_segments)
    return features.withColumn("segment", nearest_centre(feature_vector, centres))


def _standardize_features(features: DataFrame) -> Column:
    """Return an array of features scaled to mean 0 and variance 1. Constant features become 0.

    Features are first min-max scaled to [0, 1], where sums are independent of partitioning.
    """
    ranges = features.agg(
        *[array(F.min(name), F.max(name)) for name in SEGMENT_FEATURES]
    ).first()
    scaled = [
        (F.col(name) - low) / (high - low or 1)
        for name, (low, high) in zip(SEGMENT_FEATURES, ranges)
    ]

    def compute_means(columns: list[Column]) -> list[float]:
        return features.agg(
            *[deterministic_sum(col) / count("*") for col in columns]
        ).first()

    centred = [col - mean for col, mean in zip(scaled, compute_means(scaled))]
    variances = compute_means([col * col for col in centred])
    return array(
        *[col / (variance**0.5 or 1) for col, variance in zip(centred, variances)]
    )


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Return the account count and feature means of each segment."""
    return assignments.groupBy("segment").agg(
        count("*").alias("account_count"),
        *[avg(name).alias(name) for name in SEGMENT_FEATURES]
    )
