"""Check that incremental loads are order-independent, idempotent and resumable after a failure."""

from datetime import date, datetime

import pytest

from recoup import catalog
from recoup.definitions import build_sql_definition
from recoup.incremental import ad_income, deal_files, feeds, labels
from recoup.incremental.merging import build_load_windows
from recoup.incremental.queries import LOAD_DAYS, ad_history_merge
from recoup.ledgers.books import Books
from recoup.ledgers.readings import with_income
from recoup.sinks.store import Store
from recoup.sources.schemas import schema_ddl
from recoup.sources.tables import read_table
from tests.support import messy
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.plans import get_physical_plan
from tests.support.stops import stopped_at_release
from tests.support.tables import append_parquet_file, write_tables

FIRST, SECOND, LAST = build_load_windows(LOAD_DAYS)


@pytest.fixture
def store(spark, output_dir):
    return Store(spark, output_dir)


def merge_out_of_order(store: Store, source_df, arrival_col: str, merge_fn) -> None:
    for load_window in (SECOND, LAST, FIRST, SECOND):
        with store.release() as release:
            merge_fn(release, source_df.filter(load_window.holds(arrival_col)))


def test_ad_slot_upsert_is_order_independent(spark, messy_dir, store):
    source_df = read_table(spark, messy_dir, "ad_slot_daily")
    merge_out_of_order(store, source_df, "loaded_at", feeds.merge_slot_rows)
    stored_df = with_income(store.read(feeds.SLOTS_TABLE))
    assert_matches_sql(stored_df, build_sql_definition("ad_slot_upsert"), messy_dir)


def test_follower_upsert_is_order_independent(spark, messy_dir, store):
    source_df = read_table(spark, messy_dir, "follower_daily")
    merge_out_of_order(store, source_df, "loaded_at", feeds.merge_follower_rows)
    assert_matches_sql(
        store.read(feeds.FOLLOWERS_TABLE),
        build_sql_definition("follower_upsert"),
        messy_dir,
    )


def test_roster_snapshot_merge_is_order_independent(spark, messy_dir, store):
    source_df = read_table(spark, messy_dir, "roster_rows")
    merge_out_of_order(store, source_df, "saved_at", labels.merge_snapshots)
    history_df = store.read(labels.HISTORY_TABLE)
    assert_matches_sql(
        history_df, build_sql_definition("roster_label_history"), messy_dir
    )


def test_deal_ingestion_is_order_independent_and_records_each_file_once(
    spark, messy_dir, store
):
    source_df = read_table(spark, messy_dir, "deal_rows")
    versions_df = deal_files.file_versions(source_df)

    def ingest_batch(release, batch_df):
        deal_files.ingest_files(release, batch_df, source_df)

    merge_out_of_order(store, versions_df, "saved_at", ingest_batch)
    ledger_df = deal_files.read_stored_ledger(store.current())
    assert_matches_sql(
        ledger_df, build_sql_definition("deal_ledger_incremental"), messy_dir
    )
    assert collect_sorted_rows(
        store.read(deal_files.FILES_TABLE)
    ) == collect_sorted_rows(versions_df)


@pytest.mark.parametrize(
    "name", ["ad_slot_upsert", "follower_upsert", "deal_ledger_incremental"]
)
def test_restart_applies_only_pending_loads(spark, messy_dir, store, name):
    query = catalog.queries("incremental")[name]
    with stopped_at_release(store.root, 2):
        query(spark, messy_dir, store.root)
    assert store.current().notes["loads"] == [str(FIRST)]

    with stopped_at_release(store.root, 1, published=True):
        query(spark, messy_dir, store.root)
    assert store.current().notes["loads"] == [str(FIRST), str(SECOND)]
    assert_matches_sql(
        query(spark, messy_dir, store.root), build_sql_definition(name), messy_dir
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("deal_ledger_incremental", "deal_rows"), ("roster_label_history", "roster_rows")],
)
def test_late_arriving_file_is_merged(spark, tmp_path, store, name, table):
    rows = messy.tables()[table]
    recent_files = {
        row["file_name"] for row in rows if row["saved_at"].date() >= LAST.start
    }
    on_time_rows = [row for row in rows if row["file_name"] in recent_files]
    late_rows = [row for row in rows if row["file_name"] not in recent_files]
    assert late_rows

    query = catalog.queries("incremental")[name]
    data_dir = write_tables(tmp_path / "data", {table: on_time_rows})
    query(spark, data_dir, store.root)
    append_parquet_file(data_dir, table, late_rows)
    assert_matches_sql(
        query(spark, data_dir, store.root), build_sql_definition(name), data_dir
    )


def test_load_window_filter_is_pushed_down_to_scan(spark, messy_dir):
    batch_df = read_table(spark, messy_dir, "ad_slot_daily").filter(
        SECOND.holds("loaded_at")
    )
    assert "GreaterThanOrEqual(loaded_at,2019-01-01T00:00)" in get_physical_plan(
        batch_df
    )


def test_load_rewrites_only_affected_month_partitions(spark, store):
    def upsert_days(*days: date) -> set[str]:
        rows = [("gh_a", day, 1, 5, 1, 100, datetime(2019, 3, 11)) for day in days]
        with store.release() as release:
            feeds.merge_slot_rows(
                release, spark.createDataFrame(rows, schema_ddl("ad_slot_daily"))
            )
        return set(release.folders(feeds.SLOTS_TABLE))

    (unchanged_path,) = upsert_days(date(2019, 2, 28), date(2019, 3, 1)) & upsert_days(
        date(2019, 3, 2)
    )
    assert unchanged_path.endswith("2019-02-01")


def test_database_merge_is_idempotent_and_invalid_history_is_quarantined(
    spark, messy_dir, store
):
    ad_history_merge(spark, messy_dir, store.root)
    march_df = Books.open(spark, messy_dir).reported_slots.filter(
        "date >= '2019-03-05'"
    )
    with store.release() as release:
        ad_income.merge_database_days(release, march_df)

    income_df = store.read(ad_income.INCOME_TABLE)
    assert_matches_sql(income_df, build_sql_definition("ad_history_merge"), messy_dir)
    reasons = set(collect_sorted_rows(store.read(ad_income.REJECTED_TABLE), "reason"))
    assert reasons == {("no_account",), ("no_date",)}
