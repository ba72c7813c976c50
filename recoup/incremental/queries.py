"""Queries that build persisted tables incrementally from a directory of input tables.

Each query updates its tables in ``output_dir`` (a new temporary directory by default) and returns
the stored result. ``load_days`` are the boundary dates between consecutive load windows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recoup.incremental import ad_income, deal_files, feeds, labels
from recoup.incremental.merging import apply_loads, build_load_windows
from recoup.ledgers.books import Books
from recoup.ledgers.readings import with_income
from recoup.settings import Rules
from recoup.sinks.store import open_output_store
from recoup.sources.tables import read_table
from recoup.workspace import stage

LOAD_DAYS = (date(2019, 1, 1), date(2019, 3, 1))


def ad_slot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[date] = LOAD_DAYS,
) -> DataFrame:
    """Upsert the latest ad metrics per account, day and slot, handling late and corrected rows."""
    store = open_output_store(spark, output_dir)
    source_df = read_table(spark, data_dir, "ad_slot_daily")
    apply_loads(
        store,
        build_load_windows(load_days),
        source_df,
        "loaded_at",
        feeds.merge_slot_rows,
    )
    return with_income(store.read(feeds.SLOTS_TABLE))


def follower_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[date] = LOAD_DAYS,
) -> DataFrame:
    """Upsert the latest follower counts per account and day, flagging corrected days."""
    store = open_output_store(spark, output_dir)
    source_df = read_table(spark, data_dir, "follower_daily")
    apply_loads(
        store,
        build_load_windows(load_days),
        source_df,
        "loaded_at",
        feeds.merge_follower_rows,
    )
    return store.read(feeds.FOLLOWERS_TABLE)


def ad_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge archived and database ad income into one table, deduplicated by account and day."""
    books = Books.open(spark, data_dir, Rules(every_history_file=True))
    books.require("ad_history", "ad_slot_daily")
    with open_output_store(spark, output_dir).release() as release:
        ad_income.store_history(release, books.archived_ads)
        ad_income.merge_database_days(release, books.reported_slots)
    return release.read(ad_income.INCOME_TABLE)


def deal_ledger_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[date] = LOAD_DAYS,
) -> DataFrame:
    """Build the deal ledger incrementally, with newer file versions replacing older ones."""
    store = open_output_store(spark, output_dir)
    source_df = read_table(spark, data_dir, "deal_rows")
    apply_loads(
        store,
        build_load_windows(load_days),
        stage(deal_files.file_versions(source_df), "file-versions"),
        "saved_at",
        lambda release, versions: deal_files.ingest_files(release, versions, source_df),
    )
    return deal_files.read_stored_ledger(store.current())


def roster_label_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_days: Sequence[date] = LOAD_DAYS[-1:],
) -> DataFrame:
    """Build each handle's cohort label history with validity periods (SCD Type 2)."""
    store = open_output_store(spark, output_dir)
    source_df = read_table(spark, data_dir, "roster_rows")
    apply_loads(
        store,
        build_load_windows(load_days),
        source_df,
        "saved_at",
        labels.merge_snapshots,
    )
    return store.read(labels.HISTORY_TABLE)
