"""Upgrade records: the date on which each handle became a service account.

The platform sends a notice for each upgrade. Migrated and banned accounts have no notice, so the
business teams maintain their dates manually in a supplement.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from recoup.functions.cells import cell_date
from recoup.functions.dates import timestamp_to_date
from recoup.functions.text import handle
from recoup.operators.frames import union_by_name
from recoup.operators.winners import earliest_per_key
from recoup.settings import STANDARD_RULES, Rules

NOTICE_ORDER = ["upgraded_at", "notice_id"]


def upgrade_notices(
    notifications: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the notices whose title exactly matches the upgrade title."""
    return notifications.filter(col("title") == rules.upgrade_title).select(
        col("originid").alias("origin_id"),
        col("update_time").alias("upgraded_at"),
        "notice_id",
    )


def first_notices(notices: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the earliest upgrade notice per handle, across all accounts that share it."""
    earliest_per_account = earliest_per_key(notices, ["origin_id"], NOTICE_ORDER)
    with_handles = earliest_per_account.join(
        directory.filter(col("account_id").isNotNull()), "origin_id"
    )
    return earliest_per_key(with_handles, ["account_id"], NOTICE_ORDER)


def normalize_supplement(supplement: DataFrame) -> DataFrame:
    """Normalize the handle and date of manual upgrade rows and add their source ``position``."""
    position_columns = [
        name for name in ("file_name", "row_no") if name in supplement.columns
    ]
    return supplement.select(
        handle("account_id").alias("account_id"),
        "account_name",
        cell_date("date_cell").alias("upgrade_date"),
        struct(*position_columns).alias("position"),
    )


def backfill_upgrades(
    notices: DataFrame, manual_upgrades: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return one upgrade record per roster handle that has a notice or a supplement row.

    Prefer the notice, even if its timestamp is null. Otherwise use the earliest supplement row.
    """
    records = union_by_name(
        notices.select(
            "account_id",
            "account_name",
            timestamp_to_date("upgraded_at").alias("upgrade_date"),
            lit(False).alias("by_hand"),
        ),
        manual_upgrades.withColumn("by_hand", lit(True)),
    )
    deduplicated = earliest_per_key(
        records, ["account_id"], ["by_hand", "upgrade_date", "position"]
    )
    return deduplicated.join(roster, "account_id").select(
        "account_id",
        "account_name",
        "upgrade_date",
        when(col("by_hand"), "supplement").otherwise("notice").alias("source"),
    )
