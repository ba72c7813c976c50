"""Cohort label history per handle (SCD Type 2), built from successive roster snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from recoup.functions.dates import timestamp_to_date, month_start
from recoup.incremental.merging import upsert
from recoup.ledgers.roster import select_labelled_rows
from recoup.operators.frames import union_by_name
from recoup.operators.running import BLOCK, add_running_columns
from recoup.operators.winners import top_row_per_key
from recoup.sinks.store import Release
from recoup.workspace import stage

OBSERVATIONS_TABLE = "label_observations"
HISTORY_TABLE = "label_history"

_OBSERVATION_KEY = ["account_id", "saved_at"]


def merge_snapshots(release: Release, roster_rows: DataFrame) -> None:
    """Merge roster snapshots into the label history, including out-of-order snapshots.

    Periods that start before the earliest month with a new snapshot keep their ``valid_from``, so
    their observations do not need to be read again.
    """
    observed = select_labelled_rows(roster_rows).filter(col("account_id").isNotNull())
    month_partition = month_start("saved_at")
    affected_months = upsert(
        release,
        OBSERVATIONS_TABLE,
        observed,
        _OBSERVATION_KEY,
        month_partition,
        _deduplicate_observations,
    )
    if HISTORY_TABLE in release and not affected_months:
        return

    months = [
        month
        for month in release.partitions(OBSERVATIONS_TABLE)
        if month >= affected_months[0]
    ]
    observations = release.read(OBSERVATIONS_TABLE, months).select(
        "account_id", "label", col("saved_at").alias("valid_from")
    )
    if HISTORY_TABLE in release:
        earlier_periods = release.read(HISTORY_TABLE).filter(
            month_start("valid_from") < affected_months[0]
        )
        observations = union_by_name(
            earlier_periods.select(*observations.columns), observations
        )
    release.replace(HISTORY_TABLE, build_label_periods(observations))


def _deduplicate_observations(observed: DataFrame) -> DataFrame:
    return top_row_per_key(
        observed, _OBSERVATION_KEY, ["file_name", "sheet_index", "row_no"]
    )


def build_label_periods(observations: DataFrame) -> DataFrame:
    """Collapse (account_id, label, valid_from) rows into one versioned period per label change."""
    keys, order_by = ["account_id"], ["valid_from"]
    by_day = observations.withColumn(BLOCK, timestamp_to_date("valid_from"))
    with_previous = add_running_columns(
        by_day, keys, order_by, previous={"earlier": col("label")}
    )
    changes = stage(
        with_previous.filter(~col("label").eqNullSafe(col("earlier"))), "labels"
    )
    periods = add_running_columns(changes, keys, order_by, totals={"version": lit(1)})
    next_periods = periods.select(
        "account_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return periods.join(next_periods, ["account_id", "version"], "left").select(
        "account_id",
        col("version").cast("int"),
        "label",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
