"""Maintain tables of the latest ad and follower readings, partitioned by month."""

from pyspark.sql import DataFrame

from recoup.functions.dates import month_start
from recoup.incremental.merging import upsert
from recoup.ledgers import readings
from recoup.sinks.store import Release

SLOTS_TABLE = "current_slots"
FOLLOWERS_TABLE = "current_followers"


def merge_slot_rows(release: Release, ad_slot_daily: DataFrame) -> list[str]:
    """Upsert new, late, duplicate and corrected ad rows, and return the affected months."""
    changes = readings.slot_readings(ad_slot_daily)
    deduplicate = readings.latest_slot_readings
    return upsert(
        release,
        SLOTS_TABLE,
        changes,
        readings.SLOT_KEY,
        month_start("date"),
        deduplicate,
    )


def merge_follower_rows(release: Release, follower_daily: DataFrame) -> list[str]:
    """Upsert new, late, duplicate and corrected follower rows, and return the affected months."""
    changes = readings.follower_readings(follower_daily)
    deduplicate = readings.latest_follower_readings
    return upsert(
        release,
        FOLLOWERS_TABLE,
        changes,
        readings.DAY_KEY,
        month_start("date"),
        deduplicate,
    )
