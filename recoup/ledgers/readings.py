"""Normalization and deduplication of the platform's daily ad and follower metrics.

The feed contains late, duplicate and corrected rows. Reducing them to one row per key gives the
same result regardless of ordering or batching, so batch reports, incremental tables and streaming
jobs all share these functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from recoup.functions.money import from_cents
from recoup.operators.winners import top_row_per_key
from recoup.vocabulary import REPORTED_SLOTS

DAY_KEY = ["origin_id", "date"]
SLOT_KEY = [*DAY_KEY, "pos_type"]
SLOT_PRECEDENCE = ["loaded_at", "cents", "views", "clicks"]
FOLLOWER_COUNTS = ["total_followers", "new_followers", "lost_followers"]


def slot_readings(ad_slot_daily: DataFrame) -> DataFrame:
    """Map the ad feed to the library's column names, keeping every row."""
    return ad_slot_daily.select(
        col("originid").alias("origin_id"),
        col("ref_date").alias("date"),
        "pos_type",
        col("view_count").alias("views"),
        col("click_count").alias("clicks"),
        col("income").alias("cents"),
        "loaded_at",
    )


def in_reported_slot() -> Column:
    """Return a predicate matching readings for the bottom or in-article slot."""
    return col("pos_type").isin(*REPORTED_SLOTS)


def latest_slot_readings(readings: DataFrame) -> DataFrame:
    """Return the last loaded reading per account, day and slot; the highest metrics break ties."""
    return top_row_per_key(readings, SLOT_KEY, SLOT_PRECEDENCE)


def with_income(readings: DataFrame) -> DataFrame:
    """Return slot readings with ``cents`` converted to ``income`` in currency units."""
    return readings.select(
        *SLOT_KEY, "views", "clicks", from_cents("cents").alias("income"), "loaded_at"
    )


def follower_readings(follower_daily: DataFrame) -> DataFrame:
    """Map the follower feed to the ``latest_follower_readings`` schema, keeping every row."""
    return follower_daily.select(
        col("originid").alias("origin_id"),
        col("ref_date").alias("date"),
        col("cumulate_user").alias("total_followers"),
        col("new_user").alias("new_followers"),
        col("cancel_user").alias("lost_followers"),
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("last_loaded_at"),
        lit(False).alias("corrected"),
    )


def latest_follower_readings(readings: DataFrame) -> DataFrame:
    """Return the latest counts per account and day, flagging days whose readings ever differed."""
    counts = struct(*FOLLOWER_COUNTS)
    daily_counts = readings.groupBy(*DAY_KEY).agg(
        F.max(struct("last_loaded_at", *FOLLOWER_COUNTS)).alias("latest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        (bool_or("corrected") | (F.min(counts) != F.max(counts))).alias("corrected"),
    )
    return daily_counts.select("*", "latest.*").select(*readings.columns)
