"""Entry points that run the streaming jobs over all available data in an input directory.

Each job writes its tables and checkpoint to ``output_dir``, which defaults to a new staging
directory, and returns the stored result. Rerunning with the same ``output_dir`` processes only the
files added since the last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recoup.ledgers.books import Books
from recoup.settings import AS_OF
from recoup.sinks.store import open_output_store
from recoup.sources.folders import stream_folder
from recoup.sources.tables import read_table, stream_table
from recoup.streaming import ads, alerts, topups, upgrades, workbooks
from recoup.streaming.batches import run_available_now
from recoup.workspace import new_staging_path


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each new workbook's rows to the deal ledger exactly once, and return the ledger."""
    output_dir = output_dir or new_staging_path(spark, "output")
    if workbook_dir is None:
        files = stream_table(spark, data_dir, "workbook_files")
    else:
        files = stream_folder(spark, workbook_dir, inbox=f"{output_dir}/inbox")
    run_available_now(workbooks.ingest_deal_workbooks(files, output_dir))
    return workbooks.read_ingested_ledger(spark, output_dir)


def stream_topup_payback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the payback report for the novel and dispatch lines, updated with new top-up rows."""
    store = open_output_store(spark, output_dir)
    topup_rows = stream_table(spark, data_dir, "topup_rows")
    line_spend = read_table(spark, data_dir, "line_spend")
    run_available_now(
        topups.maintain_topup_payback(topup_rows, line_spend, store, as_of)
    )
    return store.read(topups.REPORT_TABLE)


def stream_ad_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ad totals per day and slot, with corrections replacing earlier readings."""
    store = open_output_store(spark, output_dir)
    run_available_now(
        ads.maintain_ad_totals(stream_table(spark, data_dir, "ad_slot_daily"), store)
    )
    return ads.TOTALS.read(store.current())


def stream_ad_slot_pairing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's daily ad income, appended once both slots have arrived on time."""
    store = open_output_store(spark, output_dir)
    run_available_now(
        ads.pair_ad_slots(stream_table(spark, data_dir, "ad_slot_daily"), store)
    )
    return store.read(ads.PAIRS_TABLE)


def stream_first_upgrade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each handle's earliest upgrade notice, regardless of how late it arrives."""
    store = open_output_store(spark, output_dir)
    notices = stream_table(spark, data_dir, "notifications")
    run_available_now(
        upgrades.maintain_first_upgrades(
            notices, Books.open(spark, data_dir).directory, store
        )
    )
    return upgrades.REGISTER.read(store.current())


def stream_post_upgrade_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return post-upgrade deal revenue per handle and month from the deal and notice streams."""
    store = open_output_store(spark, output_dir)
    books = Books.open(spark, data_dir)
    deals = stream_table(spark, data_dir, "deal_rows")
    notices = stream_table(spark, data_dir, "notifications")
    run_available_now(
        upgrades.maintain_post_upgrade_revenue(deals, notices, books, store, as_of)
    )
    return upgrades.REVENUE.read(store.current())


def stream_follower_loss_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for net-loss streaks of five or more days, including late or corrected rows."""
    store = open_output_store(spark, output_dir)
    run_available_now(
        alerts.maintain_follower_loss_alerts(
            stream_table(spark, data_dir, "follower_daily"), store
        )
    )
    return alerts.LOSSES.runs.read(store.current())


def stream_notice_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's bursts of platform notices. A late notice can merge two bursts."""
    store = open_output_store(spark, output_dir)
    run_available_now(
        alerts.maintain_notice_bursts(
            stream_table(spark, data_dir, "notifications"), store
        )
    )
    return alerts.BURSTS.runs.read(store.current())
