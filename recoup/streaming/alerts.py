"""Streaming alerts for sustained follower losses and bursts of platform notices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, timestamp_diff
from pyspark.sql.streaming import DataStreamWriter

from recoup.functions.columns import sum_counts
from recoup.ledgers.readings import follower_readings, latest_follower_readings
from recoup.sinks.store import Release, Store
from recoup.streaming.batches import write_stream_to_store
from recoup.streaming.changes import ChangeLog, RetractableTable
from recoup.streaming.runs import RunTracker

_SLOT_TITLE_KEY = ["origin_id", "slot", "title"]

LOSSES = RunTracker(
    runs=RetractableTable("follower_loss_alerts", by_hash="origin_id"),
    events=ChangeLog("follower_readings", latest_follower_readings, by_day="date"),
    start="start_date",
    end="end_date",
    gap=1,
    least_events=5,
)
BURSTS = RunTracker(
    runs=RetractableTable("notice_bursts", by_hash="origin_id"),
    events=ChangeLog(
        "notices", lambda df: _merge_notices(df, _SLOT_TITLE_KEY), by_day="started_at"
    ),
    start="started_at",
    end="ended_at",
    gap=timedelta(minutes=30),
    least_events=3,
)


def maintain_follower_loss_alerts(
    follower_daily: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain alerts for streaks of days on which an account had a net follower loss."""
    return write_stream_to_store(follower_daily, store, _update_losses)


def _update_losses(release: Release, batch: DataFrame) -> None:
    LOSSES.take_in(release, follower_readings(batch), "date", losing_streaks)


def losing_streaks(current_followers: DataFrame) -> DataFrame:
    """Return the streaks of consecutive net-loss days that are long enough to trigger an alert."""
    loss_days = current_followers.filter(
        col("lost_followers") > col("new_followers")
    ).select(
        "origin_id",
        col("date").alias("start_date"),
        col("date").alias("end_date"),
        (col("lost_followers") - col("new_followers")).alias("net_loss"),
    )
    streaks = (
        LOSSES.numbered(loss_days)
        .groupBy("origin_id", "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("net_loss").alias("net_loss"),
        )
    )
    return streaks.filter(col("day_count") >= LOSSES.least_events).drop("run")


def maintain_notice_bursts(notifications: DataFrame, store: Store) -> DataStreamWriter:
    """Sessionize each account's notices into bursts, so an incident appears as one row."""
    return write_stream_to_store(
        notifications.filter(col("update_time").isNotNull()), store, _update_bursts
    )


def _update_bursts(release: Release, batch: DataFrame) -> None:
    """Pre-aggregate notices by account, title and tumbling window, then update the bursts.

    Each window (``slot``) is as wide as the gap, so all its notices belong to the same burst.
    Sessionization therefore sees at most one row per account and window, regardless of volume.
    """
    epoch = lit("0001-01-01").cast("timestamp_ntz")
    seconds = timestamp_diff("SECOND", epoch, "update_time")
    notices = batch.select(
        col("originid").alias("origin_id"),
        floor(seconds / BURSTS.gap.total_seconds()).alias("slot"),
        "title",
        col("update_time").alias("started_at"),
        col("update_time").alias("ended_at"),
        lit(1).cast("long").alias("notice_count"),
    )
    BURSTS.take_in(release, notices, "started_at", _detect_bursts)


def _detect_bursts(titles: DataFrame) -> DataFrame:
    window_key = ["origin_id", "slot"]
    runs = BURSTS.numbered(_merge_notices(titles, window_key)).select(
        *window_key, "run"
    )
    title_count = count_distinct("title").alias("title_count")
    bursts = _merge_notices(
        titles.join(runs, window_key), ["origin_id", "run"], title_count
    )
    return bursts.filter(col("notice_count") >= BURSTS.least_events).drop("run")


def _merge_notices(
    notices: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return notices.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        sum_counts("notice_count").alias("notice_count"),
        *extra_aggs,
    )
