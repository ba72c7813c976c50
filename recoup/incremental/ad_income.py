"""Maintain an ad income table deduplicated by account and date.

The archived exports overlap the database and each other. The table is initialized from the
archive, and database records take precedence wherever they exist.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, negative, when

from recoup.functions.dates import month_start
from recoup.functions.money import MONEY, sum_money
from recoup.ledgers.readings import DAY_KEY
from recoup.operators.winners import earliest_per_key
from recoup.sinks.store import Release, collect_partition_keys

INCOME_TABLE = "ad_income"
REJECTED_TABLE = "rejected_history_rows"


def store_history(release: Release, archived_ads: DataFrame) -> None:
    """Initialize the table from the archive, quarantining rows with a null account or date.

    For each account and date, deduplication keeps the last row of the first file by name.
    """
    reject_reason = when(isnull("origin_id"), "no_account").when(
        isnull("date"), "no_date"
    )
    classified_rows = archived_ads.select(
        "file_name", "row_no", reject_reason.alias("reason")
    )
    release.replace(REJECTED_TABLE, classified_rows.filter(col("reason").isNotNull()))

    valid_rows = archived_ads.filter(reject_reason.isNull()).select(
        *DAY_KEY, "file_name", negative("row_no").alias("from_end"), "total_income"
    )
    daily_income = earliest_per_key(
        valid_rows, DAY_KEY, ["file_name", "from_end"]
    ).select(
        *DAY_KEY,
        lit("history").alias("source"),
        col("total_income").alias("history_income"),
        lit(None).cast(MONEY).alias("database_income"),
        col("total_income").alias("income"),
    )
    all_partitions = release.partitions(INCOME_TABLE)
    release.replace_partitions(
        INCOME_TABLE, daily_income, month_start("date"), all_partitions
    )


def merge_database_days(release: Release, slots: DataFrame) -> None:
    """Upsert daily income aggregated from the given current slot readings."""
    affected_months = collect_partition_keys(slots, month_start("date"))
    daily_income = slots.groupBy(*DAY_KEY).agg(sum_money("income").alias("latest"))
    database_income = coalesce("latest", "database_income")
    source = (
        when(database_income.isNull(), "history")
        .when(col("source").isin("history", "both"), "both")
        .otherwise("database")
    )
    merged = (
        release.read(INCOME_TABLE, affected_months)
        .join(daily_income, DAY_KEY, "full")
        .select(
            *DAY_KEY,
            source.alias("source"),
            "history_income",
            database_income.alias("database_income"),
            coalesce(database_income, "history_income").alias("income"),
        )
    )
    release.replace_partitions(
        INCOME_TABLE, merged, month_start("date"), affected_months
    )
