"""Streaming jobs for the ad feed: totals per day and slot, and a join of the two slots' income."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import DataStreamWriter

from recoup.functions.columns import sum_counts
from recoup.functions.dates import timestamp_to_date, month_start
from recoup.functions.money import money, sum_money
from recoup.ledgers.readings import (
    DAY_KEY,
    SLOT_KEY,
    in_reported_slot,
    latest_slot_readings,
    slot_readings,
    with_income,
)
from recoup.operators.frames import union_by_name
from recoup.operators.joins import many_to_many_join
from recoup.sinks.store import Release, Store
from recoup.streaming.batches import write_stream_to_store
from recoup.streaming.changes import ChangeLog
from recoup.vocabulary import BOTTOM_SLOT, INLINE_SLOT
from recoup.workspace import stage

MAX_LATENESS_DAYS = 7

_COUNT_COLUMNS = ("account_count", "views", "clicks")


def _sum_by_day_and_slot(figures: DataFrame) -> DataFrame:
    return figures.groupBy("date", "pos_type").agg(
        *[sum_counts(name).alias(name) for name in _COUNT_COLUMNS],
        sum_money("income").alias("income")
    )


TOTALS = ChangeLog("ad_daily_totals", _sum_by_day_and_slot)
PAIRS_TABLE = "slot_pairs"
LATE_ROWS_TABLE = "untimely_rows"

_READINGS = ChangeLog("slot_readings", latest_slot_readings, by_day="date")
_INCOMES = ChangeLog("timely_incomes", lambda distinct_df: distinct_df, by_day="date")


def maintain_ad_totals(ad_slot_daily: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain totals per day and slot, with corrections replacing earlier readings."""
    return write_stream_to_store(slot_readings(ad_slot_daily), store, _update_totals)


def _update_totals(release: Release, batch: DataFrame) -> None:
    """For each key in the batch, add its latest reading to the totals and retract the prior one."""
    incoming = stage(latest_slot_readings(batch), "arrived")
    existing = _READINGS.look_up(release, incoming.select(*SLOT_KEY), like=incoming)
    additions, retractions = (
        with_income(readings).withColumn("account_count", lit(1))
        for readings in (
            latest_slot_readings(union_by_name(existing, incoming)),
            existing,
        )
    )
    retractions = retractions.withColumns(
        {name: -col(name) for name in (*_COUNT_COLUMNS, "income")}
    )
    TOTALS.add(release, union_by_name(additions, retractions))
    _READINGS.add(release, incoming)


def pair_ad_slots(ad_slot_daily: DataFrame, store: Store) -> DataStreamWriter:
    """Append a day's total income once both slots arrive, and again for each corrected income."""
    readings = with_income(slot_readings(ad_slot_daily)).filter(in_reported_slot())
    return write_stream_to_store(readings, store, _append_pairs)


def _append_pairs(release: Release, batch: DataFrame) -> None:
    """Append only the slot pairs that include a previously unseen income, to avoid duplicates."""
    is_on_time = datediff(timestamp_to_date("loaded_at"), "date").between(
        0, MAX_LATENESS_DAYS
    )
    batch = stage(batch, "batch")
    month_partition = month_start("date")
    release.append(LATE_ROWS_TABLE, batch.filter(~is_on_time), month_partition)

    incomes = batch.filter(is_on_time).select(*SLOT_KEY, "income")
    seen = stage(
        _INCOMES.look_up(release, incomes.select(*DAY_KEY), like=incomes), "seen"
    )
    unseen = stage(incomes.subtract(seen), "fresh")
    pairs = union_by_name(
        _join_slot_incomes(unseen, union_by_name(seen, unseen)),
        _join_slot_incomes(seen, unseen),
    )
    _INCOMES.add(release, unseen)
    release.append(PAIRS_TABLE, pairs, month_partition)


def _join_slot_incomes(bottom_source: DataFrame, inline_source: DataFrame) -> DataFrame:
    def select_slot_income(incomes: DataFrame, slot: int, name: str) -> DataFrame:
        slot_rows = incomes.filter(col("pos_type") == slot)
        return slot_rows.select(*DAY_KEY, col("income").alias(name))

    bottom = select_slot_income(bottom_source, BOTTOM_SLOT, "bottom_income")
    inline = select_slot_income(inline_source, INLINE_SLOT, "inline_income")
    total = money(col("bottom_income") + col("inline_income"))
    return many_to_many_join([bottom, inline], DAY_KEY).withColumn(
        "total_income", total
    )
