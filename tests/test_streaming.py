"""Tests that streaming results match batch results as data arrives, across failures and restarts."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from recoup import catalog
from recoup.definitions import build_sql_definition
from recoup.sinks.store import Store
from recoup.sources.tables import stream_table
from recoup.streaming import queries as streams
from recoup.streaming.ads import TOTALS, LATE_ROWS_TABLE, maintain_ad_totals
from recoup.streaming.changes import RetractableTable
from recoup.streaming.workbooks import read_quarantined_workbooks
from recoup.vocabulary import UPGRADE_NOTICE_TITLE
from tests.support import messy, sample
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.stops import stopped_at_release
from tests.support.tables import (
    FILE_MODIFIED_AT,
    append_parquet_file,
    sheet_rows,
    unpack_workbooks,
    write_tables,
)
from tests.support.together import run_checks_concurrently
from tests.support.workbooks import workbook, write_tree

STREAMED_TABLES = {
    "stream_topup_payback": ["topup_rows"],
    "stream_ad_daily_totals": ["ad_slot_daily"],
    "stream_ad_slot_pairing": ["ad_slot_daily"],
    "stream_first_upgrade": ["notifications"],
    "stream_post_upgrade_revenue": ["deal_rows", "notifications"],
    "stream_follower_loss_alerts": ["follower_daily"],
    "stream_notice_bursts": ["notifications"],
}


def deliver_in_thirds(spark, folder: Path, name: str) -> None:
    """Stream out-of-order rows in three batches, checking each result against the SQL definition.

    The second batch is interrupted before publishing and the third after. Both are then rerun.
    """
    tables = messy.tables(seed=2)
    output_dir = str(folder / name / "output")
    streamed_tables = {table: tables[table] for table in STREAMED_TABLES[name]}
    for rows in streamed_tables.values():
        Random(7).shuffle(rows)
    first_batch = {table: rows[::3] for table, rows in streamed_tables.items()}
    data_dir = write_tables(folder / name / "data", tables | first_batch)
    run_stream = partial(
        catalog.queries("streaming")[name], spark, data_dir, output_dir
    )
    assert_matches_sql(run_stream(), build_sql_definition(name), data_dir)

    for batch_index, published in ((1, False), (2, True)):
        for table, rows in streamed_tables.items():
            append_parquet_file(data_dir, table, rows[batch_index::3])
        with stopped_at_release(output_dir, published=published):
            run_stream()
        assert_matches_sql(run_stream(), build_sql_definition(name), data_dir)


@pytest.fixture(scope="module")
def deliveries(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    return run_checks_concurrently(request, partial(deliver_in_thirds, spark, folder))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_despite_reordering_failures_and_replays(
    request, deliveries, name
):
    deliveries[request.node.name].result()


def test_running_stream_processes_files_in_separate_micro_batches(
    spark, tmp_path, output_dir
):
    rows = messy.tables()["ad_slot_daily"]
    store = Store(spark, output_dir)
    data_dir = str(tmp_path / "data")
    for batch_index in range(3):
        append_parquet_file(data_dir, "ad_slot_daily", rows[batch_index::3])
    stream_df = stream_table(spark, data_dir, "ad_slot_daily", bytes_per_batch=1)
    query = maintain_ad_totals(stream_df, store).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.current().notes["last_batch"] == 2
    assert_matches_sql(
        TOTALS.read(store.current()),
        build_sql_definition("stream_ad_daily_totals"),
        data_dir,
    )


def make_steady_state_portfolio() -> dict[str, list]:
    """Build 12 days of identical ads, follower losses, deals and notice bursts for 40 accounts."""
    handles = [f"h{n}" for n in range(40)]
    days = [date(2019, 2, day) for day in range(1, 13)]
    account_days = [
        (handle, day, datetime(2019, 2, day.day, 9))
        for handle in handles
        for day in days
    ]
    deals = [
        ["账号", "ID", "日期", "金额"],
        *(["name", handle, day, 5] for handle, day, _ in account_days),
    ]
    notices = [(handle, UPGRADE_NOTICE_TITLE, ts) for handle, _, ts in account_days * 3]
    return {
        "accounts": [(handle, "name", handle, 2, 1) for handle in handles],
        "roster_rows": sheet_rows(
            "r", {"3.1": [["类型", "ID"], *(["18", h] for h in handles)]}
        ),
        "deal_rows": sheet_rows("d", {"明细": deals}),
        "notifications": [
            (notice_id, *notice) for notice_id, notice in enumerate(notices)
        ],
        "follower_daily": [
            (handle, day, 9, 1, 2, ts) for handle, day, ts in account_days
        ],
        "ad_slot_daily": [
            (h, day, slot, 5, 1, 100, ts)
            for h, day, ts in account_days
            for slot in (1, 4)
        ],
    }


def add_two_rows(spark, folder: Path, name: str) -> None:
    data_dir = write_tables(folder / name, make_steady_state_portfolio())
    output_dir = folder / name / "output"
    run_stream = partial(
        catalog.queries("streaming")[name], spark, data_dir, str(output_dir)
    )
    run_stream()
    existing_files = {*output_dir.rglob("*.parquet")}

    day = date(2019, 2, 6)
    ts = datetime(2019, 2, 6, 9, 10)
    deals = [
        ["账号", "ID", "日期"],
        ["name", "h1", date(2019, 1, 15)],
        ["name", "h3", day],
    ]
    late_rows = {
        "ad_slot_daily": [(handle, day, 1, 5, 1, 300, ts) for handle in ("h1", "h2")],
        "follower_daily": [(handle, day, 9, 5, 2, ts) for handle in ("h1", "h2")],
        "deal_rows": sheet_rows("e", {"明细": deals}),
        "notifications": [
            (9000, "h1", UPGRADE_NOTICE_TITLE, datetime(2019, 1, 1)),
            (9001, "h2", UPGRADE_NOTICE_TITLE, ts),
        ],
    }
    for table in STREAMED_TABLES[name]:
        append_parquet_file(data_dir, table, late_rows[table])
    assert_matches_sql(run_stream(), build_sql_definition(name), data_dir)
    new_files = {*output_dir.rglob("*.parquet")} - existing_files
    assert 2 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 8


@pytest.fixture(scope="module")
def small_batches(request, spark, tmp_path_factory):
    return run_checks_concurrently(
        request, partial(add_two_rows, spark, tmp_path_factory.mktemp("small"))
    )


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if "topup" not in name]
)
def test_small_batch_has_bounded_write_amplification(request, small_batches, name):
    small_batches[request.node.name].result()


def test_compaction_preserves_updates_and_retractions(spark, output_dir, monkeypatch):
    monkeypatch.setattr("recoup.sinks.store.FOLDERS_PER_TIER", 2)
    store = Store(spark, output_dir)
    table = RetractableTable("rows", by_hash="key")
    keys = spark.createDataFrame([("a",)], "key string")
    for rows in ([("a", 1), ("b", 1)], [("a", 2), ("a", None)], [], [("a", 1)]):
        updates = spark.createDataFrame(rows, "key string, value int")
        with store.release() as release:
            table.revise(release, table.look_up(release, keys, like=updates), updates)
        assert set(collect_sorted_rows(table.read(store.current()))) == {
            *rows,
            ("b", 1),
        }
    assert store.read("rows").count() == 2


def test_late_rows_merge_extend_and_split_loss_alerts_across_months(
    spark, tmp_path, output_dir
):
    def ingest_days(
        day_offsets, lost_followers: int = 3, delay_days: int = 0
    ) -> list[tuple]:
        loaded_at = FILE_MODIFIED_AT + timedelta(delay_days)
        days = [date(2018, 12, 1) + timedelta(offset) for offset in day_offsets]
        append_parquet_file(
            data_dir,
            "follower_daily",
            [("gh_a", day, 9, 1, lost_followers, loaded_at) for day in days],
        )
        alerts = streams.stream_follower_loss_alerts(spark, data_dir, output_dir)
        return collect_sorted_rows(alerts, "start_date", "day_count", "net_loss")

    data_dir = str(tmp_path / "data")
    assert ingest_days([-4, -3, -2, -1, *range(1, 95)]) == [
        (date(2018, 12, 2), 94, 188)
    ]
    assert ingest_days([0]) == [(date(2018, 11, 27), 99, 198)]
    assert ingest_days([95]) == [(date(2018, 11, 27), 100, 200)]
    assert ingest_days([91], lost_followers=1, delay_days=1) == [
        (date(2018, 11, 27), 95, 190)
    ]


def test_late_notice_merges_two_bursts(spark, tmp_path, output_dir):
    def ingest_notices(*minute_offsets: int) -> list[tuple]:
        notices = [
            (offset, "gh_a", str(offset % 2), midnight + timedelta(minutes=offset))
            for offset in minute_offsets
        ]
        append_parquet_file(data_dir, "notifications", notices)
        bursts = streams.stream_notice_bursts(spark, data_dir, output_dir)
        return collect_sorted_rows(bursts, "notice_count", "title_count")

    data_dir = str(tmp_path / "data")
    midnight = datetime(2019, 2, 1)
    assert ingest_notices(-10, 20, 80, 81, 82) == [(3, 2)]
    assert ingest_notices(50) == [(6, 2)]


def test_notice_overriding_supplement_date_retracts_monthly_revenue(
    spark, tmp_path, output_dir
):
    def compute_revenue() -> list[tuple]:
        totals = streams.stream_post_upgrade_revenue(spark, data_dir, output_dir)
        return collect_sorted_rows(totals, "account_id", "revenue")

    data_dir = write_tables(tmp_path / "data", sample.tables())
    assert compute_revenue() == [
        ("aa01", 0),
        ("aa01", 300),
        ("bb02", 200),
        ("cc03", 90),
    ]
    late_notices = [
        (6, "gh_c", UPGRADE_NOTICE_TITLE, datetime(2019, 3, 1)),
        (7, "gh_a", UPGRADE_NOTICE_TITLE, datetime(2018, 12, 1)),
    ]
    append_parquet_file(data_dir, "notifications", late_notices)
    assert compute_revenue() == [("aa01", 0), ("aa01", 900), ("bb02", 200)]

    append_parquet_file(
        data_dir,
        "roster_rows",
        sheet_rows("新.xlsx", {"3.3": [["类型", "ID"], ["18", "dd04"]]}),
    )
    assert compute_revenue() == [
        ("aa01", 0),
        ("aa01", 900),
        ("bb02", 200),
        ("dd04", 60),
    ]


def test_future_dated_deals_are_excluded_until_as_of_date_reaches_them(
    spark, sample_dir, output_dir
):
    def compute_revenue(as_of: date) -> list[tuple]:
        totals = streams.stream_post_upgrade_revenue(
            spark, sample_dir, output_dir, as_of
        )
        return collect_sorted_rows(totals, "account_id", "revenue")

    assert compute_revenue(date(2019, 2, 14)) == [("aa01", 0), ("aa01", 300)]
    assert compute_revenue(date(2019, 3, 11)) == [
        ("aa01", 0),
        ("aa01", 300),
        ("bb02", 450),
        ("cc03", 90),
    ]
    assert compute_revenue(date(2019, 1, 31)) == [("aa01", 300)]


def test_topup_report_reflects_as_of_date_without_new_rows(
    spark, sample_dir, output_dir
):
    def compute_dispatch_revenue(as_of: date) -> list[tuple]:
        report = streams.stream_topup_payback(spark, sample_dir, output_dir, as_of)
        return collect_sorted_rows(report.filter("line = 'dispatch'"), "day_revenue")

    assert compute_dispatch_revenue(date(2019, 3, 10)) == [(100,)]
    assert compute_dispatch_revenue(date(2019, 3, 11)) == [(20,)]


def test_late_ad_rows_are_routed_to_side_table(spark, sample_dir, output_dir):
    slot_pairs = streams.stream_ad_slot_pairing(spark, sample_dir, output_dir)
    assert collect_sorted_rows(slot_pairs) == [
        ("gh_a", date(2019, 3, 10), 12.5, 7.5, 20)
    ]
    assert collect_sorted_rows(
        Store(spark, output_dir).read(LATE_ROWS_TABLE), "income"
    ) == [(5,), (9,), (10,)]


def test_new_workbooks_are_ingested_exactly_once(spark, tmp_path, output_dir):
    def ingest_files(files: dict[str, bytes]) -> list[tuple]:
        workbook_dir = write_tree(tmp_path / "tree", files)
        ledger = streams.stream_workbook_ingest(
            spark, "unused", workbook_dir, output_dir
        )
        return collect_sorted_rows(ledger, "file_path", "amount")

    content = workbook(
        {"明细": [["账号", "金额"], ["甲", 5], [None, 6]], "草稿": [["账号"], ["乙"]]}
    )
    assert ingest_files({"deals/a.xlsx": content, "deals/old/b.xlsx": content}) == [
        ("deals/a.xlsx", 5)
    ]
    # The second file is intentionally corrupt.
    new_files = {
        "deals/a (2).xlsx": content,
        "deals/cut off.xlsx": content[:99],
        "deals/~$a.xlsx": b"lock",
    }
    assert (
        ingest_files(new_files)
        == ingest_files({})
        == [("deals/a (2).xlsx", 5), ("deals/a.xlsx", 5)]
    )
    quarantine = read_quarantined_workbooks(spark, output_dir)
    assert collect_sorted_rows(quarantine, "file_path") == [("deals/cut off.xlsx",)]

    expected_with_hidden = [
        ("deals/_b.xlsx", 5),
        ("deals/a (2).xlsx", 5),
        ("deals/a.xlsx", 5),
    ]
    assert (
        ingest_files({"deals/_b.xlsx": content, "deals/empty.xlsx": b""})
        == ingest_files({})
        == expected_with_hidden
    )
    assert read_quarantined_workbooks(spark, output_dir).count() == 2


def test_workbook_with_old_mtime_is_ingested(spark, tmp_path, output_dir):
    content = workbook({"明细": [["账号", "金额"], ["甲", 5]]})
    workbook_dir = write_tree(tmp_path / "tree", {"deals/new.xlsx": content})
    streams.stream_workbook_ingest(spark, "unused", workbook_dir, output_dir)

    write_tree(tmp_path / "tree", {"deals/old.xlsx": content})
    backdate_files(workbook_dir)
    ledger = streams.stream_workbook_ingest(spark, "unused", workbook_dir, output_dir)
    assert collect_sorted_rows(ledger, "file_path") == [
        ("deals/new.xlsx",),
        ("deals/old.xlsx",),
    ]


def test_parquet_file_with_old_mtime_is_ingested(spark, tmp_path, output_dir):
    def make_slot_rows(origin_id: str) -> list[tuple]:
        return [(origin_id, date(2019, 3, 1), 1, 5, 1, 100, FILE_MODIFIED_AT)]

    data_dir = str(tmp_path / "data")
    append_parquet_file(data_dir, "ad_slot_daily", make_slot_rows("gh_a"))
    streams.stream_ad_daily_totals(spark, data_dir, output_dir)

    append_parquet_file(data_dir, "ad_slot_daily", make_slot_rows("gh_b"))
    backdate_files(data_dir)
    totals = streams.stream_ad_daily_totals(spark, data_dir, output_dir)
    assert collect_sorted_rows(totals, "account_count", "income") == [(2, 2)]


def backdate_files(folder: str) -> None:
    for path in Path(folder).rglob("*"):
        os.utime(path, (FILE_MODIFIED_AT.timestamp(), FILE_MODIFIED_AT.timestamp()))


def test_ingested_workbooks_match_deal_ledger_sql(spark, given_dir, tmp_path):
    ledger_sql = f"""
        SELECT 'deals/' || file_name AS file_path, row_no, account_name, account_id, date, amount
        FROM ({build_sql_definition("deal_ledger")})
    """
    ingested = streams.stream_workbook_ingest(spark, given_dir)
    assert_matches_sql(ingested, ledger_sql, unpack_workbooks(given_dir, tmp_path))
