"""End-to-end job tests covering outputs, blocked publication, interruptions and reruns."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from recoup.definitions import build_sql_definition
from recoup.plans import queries as jobs
from recoup.plans.daily_close import INCOMPLETE_TABLE
from recoup.plans.deal_report import DEALS_TABLE, MISSING_HANDLES_TABLE, UPGRADES_TABLE
from recoup.plans.payback_report import PAST_REPORTS_TABLE, PAYBACK_TABLE
from recoup.settings import AS_OF
from recoup.sinks.delivery import delivery
from recoup.sinks.formats import READ_OPTIONS
from recoup.sinks.store import Store
from recoup.sources.input_check import INPUT_PROBLEMS_TABLE
from recoup.sources.schemas import DATABASE_TABLES, SchemaError
from recoup.sources.tables import read_table
from recoup.sources.workbooks import UNREADABLE_TABLE
from tests.support import sample
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.stops import stopped_at_release
from tests.support.tables import FILE_MODIFIED_AT, unpack_workbooks, write_tables
from tests.support.workbooks import build_xlsx_archive, workbook, write_tree

EXPECTED_CLOSE_RESULTS = [
    ("deals", AS_OF, True, 4, 590),
    ("payback", AS_OF, True, 8, 358),
    ("upgrades", AS_OF, True, 3, None),
]


@pytest.fixture
def unreconciled_dir(tmp_path) -> str:
    """Write the sample data with no supplement, a sheet with missing headers and a corrupt file."""
    workbooks = {
        path: book
        for path, book in sample.WORKBOOKS.items()
        if "supplement" not in path
    }
    tables = sample.tables(
        {**workbooks, "deals/bare.xlsx": {"明细": [["账号", "金额"], ["甲", 1]]}}
    )
    tables["workbook_files"].append(("deals/cut off.xlsx", FILE_MODIFIED_AT, b"PK"))
    return write_tables(tmp_path / "unreconciled", tables)


def read_rows_in_file_order(store: Store, table: str) -> list[dict]:
    (table_dir,) = store.current().folders(table)
    parts = sorted(Path(table_dir).glob("*.parquet"))
    return [row for part in parts for row in pq.read_table(part).to_pylist()]


def test_deal_report_publishes_sorted_tables_with_titles(
    spark_at_scale, sample_dir, output_dir
):
    report_df = jobs.reconciled_deal_report(spark_at_scale, sample_dir, output_dir)
    assert set(collect_sorted_rows(report_df, "dataset", "published")) == {
        ("upgrades", True),
        ("deals", True),
    }

    store = Store(spark_at_scale, output_dir)
    assert store.current().notes["titles"] == {
        UPGRADES_TABLE: "账号升级",
        DEALS_TABLE: "商务收入",
    }
    assert [row["ID"] for row in read_rows_in_file_order(store, UPGRADES_TABLE)] == [
        "aa01",
        "bb02",
        "cc03",
    ]
    assert read_rows_in_file_order(store, DEALS_TABLE) == [
        {"账号": "Alpha", "ID": "aa01", "日期": date(2019, 1, 10), "金额": 300},
        {"账号": "Alpha", "ID": "aa01", "日期": date(2019, 2, 2), "金额": None},
        {"账号": "Beta", "ID": "bb02", "日期": date(2019, 3, 10), "金额": 200},
        {"账号": "Gamma", "ID": "cc03", "日期": date(2019, 2, 15), "金额": 90},
    ]


def test_missing_upgrade_record_blocks_publication_of_both_tables(
    spark, sample_dir, unreconciled_dir, output_dir
):
    jobs.reconciled_deal_report(spark, sample_dir, output_dir)
    report_df = jobs.reconciled_deal_report(spark, unreconciled_dir, output_dir)
    assert collect_sorted_rows(report_df, "published") == [(False,)] * 5

    snapshot = Store(spark, output_dir).current()
    assert DEALS_TABLE not in snapshot and UPGRADES_TABLE not in snapshot
    assert collect_sorted_rows(snapshot.read(MISSING_HANDLES_TABLE)) == [("cc03",)]
    assert snapshot.notes["reconciliation"]["missing_keys"] == 1


def test_rerun_overwrites_formatted_payback_report(spark, sample_dir, output_dir):
    first_run_df = jobs.payback_report(
        spark, sample_dir, output_dir, run_date=date(2019, 3, 2), lag=2
    )
    assert ("dispatch", 30, 30) in collect_sorted_rows(
        first_run_df, "line", "day_revenue", "month_revenue"
    )
    assert_same_rows(
        collect_sorted_rows(jobs.payback_report(spark, sample_dir, output_dir)),
        sample.EXPECTED_PAYBACK,
    )

    rows = read_rows_in_file_order(Store(spark, output_dir), PAYBACK_TABLE)
    assert [row["line_no"] for row in rows] == [1, 2, 3, 4, 5, 6, 8, 9]
    assert (rows[-1]["label"], rows[-1]["支出"], rows[-1]["回本率"]) == (
        "合计",
        400,
        0.895,
    )


def test_daily_close_fails_on_invalid_schema_before_writing(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "data", sample.tables())
    pq.write_table(
        pa.table({"spend": ["much"]}), f"{data_dir}/line_spend.parquet/part-0.parquet"
    )
    with pytest.raises(
        SchemaError, match="line_spend: line is missing; spend is string"
    ):
        jobs.daily_close_run(spark, data_dir, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_interrupted_daily_close_publishes_nothing_until_rerun(
    spark, sample_dir, output_dir
):
    store = Store(spark, f"{output_dir}/{AS_OF}")
    with stopped_at_release(store.root):
        jobs.daily_close_run(spark, sample_dir, output_dir=output_dir)
    assert PAYBACK_TABLE not in store.current() and DEALS_TABLE not in store.current()

    for _ in range(2):
        assert (
            collect_sorted_rows(
                jobs.daily_close_run(spark, sample_dir, output_dir=output_dir)
            )
            == EXPECTED_CLOSE_RESULTS
        )
        assert store.read(DEALS_TABLE).count() == 4


def test_daily_close_writes_csv_from_extract_and_workbook_dir(
    spark, sample_dir, tmp_path
):
    tables = sample.tables()
    with Store(spark, tmp_path / "extract").release() as extract:
        for table in DATABASE_TABLES:
            extract.replace(table, read_table(spark, sample_dir, table))
    files = {path: content for path, _, content in tables["workbook_files"]}
    result_df = jobs.daily_close_run(
        spark,
        write_tables(tmp_path / "data", {"line_spend": tables["line_spend"]}),
        workbook_dir=write_tree(tmp_path / "tree", files),
        output_dir=str(tmp_path / "out"),
        file_format="csv",
        extract_dir=extract.root,
    )
    assert collect_sorted_rows(result_df) == EXPECTED_CLOSE_RESULTS
    (deals_csv,) = (tmp_path / "out" / str(AS_OF) / DEALS_TABLE).glob("*/*.csv")
    assert deals_csv.read_text("utf-8").startswith(
        "账号,ID,日期,金额\nAlpha,aa01,2019/01/10,300\n"
    )


def test_daily_close_reports_input_errors_without_affecting_other_dates(
    spark, sample_dir, unreconciled_dir, output_dir
):
    jobs.daily_close_run(spark, sample_dir, output_dir=output_dir, lag=2)
    assert collect_sorted_rows(
        jobs.daily_close_run(spark, unreconciled_dir, output_dir=output_dir)
    ) == [
        ("deals", AS_OF, False, 0, 0),
        ("payback", AS_OF, True, 8, 358),
        ("upgrades", AS_OF, False, 0, None),
    ]
    store = Store(spark, f"{output_dir}/{AS_OF}")
    assert collect_sorted_rows(store.read(UNREADABLE_TABLE), "file_path") == [
        ("deals/cut off.xlsx",)
    ]
    assert collect_sorted_rows(
        store.read(INCOMPLETE_TABLE), "source", "sheet_name", "missing"
    ) == [
        ("deals", "明细", ["date", "handle"]),
        ("novel", "充值说明", ["amount"]),
    ]
    assert Store(spark, f"{output_dir}/2019-03-09").read(DEALS_TABLE).count() == 3


@pytest.mark.parametrize(
    ("job", "same_as"),
    [
        (jobs.deal_report_from_workbooks, "reconciled_deal_report"),
        (jobs.payback_report_from_workbooks, "payback_report"),
    ],
)
def test_workbook_jobs_match_sql_on_unpacked_sheets(
    spark, given_dir, tmp_path, job, same_as
):
    unpacked_dir = unpack_workbooks(given_dir, tmp_path)
    assert_matches_sql(
        job(spark, given_dir), build_sql_definition(same_as), unpacked_dir
    )


def test_backfill_resumes_and_rebuilds_only_requested_partitions(
    spark, sample_dir, output_dir
):
    def run_backfill(start_day: int, end_day: int, rebuild: bool = False):
        date_range = date(2019, 3, start_day), date(2019, 3, end_day)
        return jobs.payback_report_backfill(
            spark, sample_dir, output_dir, *date_range, rebuild
        )

    def get_partition_dirs() -> set[str]:
        return set(Store(spark, output_dir).current().folders(PAST_REPORTS_TABLE))

    run_backfill(7, 8)
    initial_dirs = get_partition_dirs()
    with stopped_at_release(output_dir):
        run_backfill(6, 10)
    assert get_partition_dirs() == initial_dirs

    totals = collect_sorted_rows(
        run_backfill(6, 10).filter("line = 'grand_total'"), "as_of", "total_revenue"
    )
    assert [total for _, total in totals] == [200, 200, 200, 200, 338]
    resumed_dirs = get_partition_dirs()
    assert initial_dirs < resumed_dirs and len(resumed_dirs) == 5

    assert run_backfill(8, 8, rebuild=True).count() == 8
    assert (
        len(get_partition_dirs()) == 5 and len(get_partition_dirs() - resumed_dirs) == 1
    )


def test_detail_export_matches_source_ledgers(spark, messy_dir, sample_dir, output_dir):
    jobs.detail_ledger_export(spark, messy_dir, output_dir)
    exported_df = spark.read.options(**READ_OPTIONS["csv"]).csv(f"{output_dir}/novel")
    ledger_sql = f"""
        SELECT file_name, CAST(row_no AS VARCHAR) AS row_no, account_name AS 昵称, account_id AS "ID"
        FROM ({build_sql_definition("novel_ledger")})
    """
    assert_matches_sql(
        exported_df.select("file_name", "row_no", "昵称", "ID"), ledger_sql, messy_dir
    )

    jobs.detail_ledger_export(spark, sample_dir, output_dir)
    assert spark.read.csv(f"{output_dir}/all_deals", header=True).count() == 9
    dispatch_df = spark.read.csv(f"{output_dir}/dispatch", header=True, escape='"')
    extras = [
        json.loads(extra) for (extra,) in collect_sorted_rows(dispatch_df, "extra")
    ]
    assert extras == [{"渠道": "东"}, {"渠道": "西"}, {"渠道": "西"}, {}]


def test_large_single_partition_ledger_round_trips_into_multiple_partitions(
    spark, output_dir
):
    ledger_df = spark.range(0, 250_000, 1, 1).withColumn(
        "remark", lit(' two\nlines, "quoted"')
    )
    with delivery(spark, output_dir) as sink:
        sink.write("ledger", ledger_df)
    stored_df = sink.read("ledger", ledger_df.schema)
    partition_sizes_df = stored_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_sizes_df.collect()) <= 100_000
    assert stored_df.count() == 250_000 and ledger_df.exceptAll(stored_df).isEmpty()


def test_daily_close_reports_corrupt_and_renamed_sheets_with_or_without_decoded_cache(
    spark, tmp_path, output_dir
):
    def start_row_xml(row_number: int, *texts: str) -> str:
        cells = "".join(
            f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts
        )
        return f'<row r="{row_number}">{cells}'

    sheet_xml = start_row_xml(1, "账号", "ID", "日期", "金额") + "</row>"
    sheet_xml += (
        start_row_xml(2, "Alpha", "aa01")
        + "<c><v>43534</v></c><c><v>7777</v></c></row>"
    )
    tables = sample.tables()
    tables["workbook_files"] += [
        # The second sheet is corrupted on purpose.
        (
            "deals/broken draft.xlsx",
            FILE_MODIFIED_AT,
            build_xlsx_archive({"明细": sheet_xml, "草稿": "<row>"}),
        ),
        ("daily/派单C.xlsx", FILE_MODIFIED_AT, workbook({"明细": [["日期"], [43534]]})),
    ]
    data_dir = write_tables(tmp_path / "data", tables)
    store = Store(spark, f"{output_dir}/{AS_OF}")
    for decoded_dir in (None, str(tmp_path / "decoded")):
        result_df = jobs.daily_close_run(
            spark, data_dir, None, output_dir, decoded_dir=decoded_dir
        )
        assert collect_sorted_rows(result_df) == EXPECTED_CLOSE_RESULTS
        assert collect_sorted_rows(
            store.read(INPUT_PROBLEMS_TABLE), "file_path", "status"
        ) == [
            ("daily/派单C.xlsx", "no_sheet"),
            ("deals/broken draft.xlsx", "unreadable"),
        ]


def read_exported_lines(output_dir: str, dataset: str) -> list[str]:
    """Return a dataset's CSV lines in file order, including the header only once."""
    files = [
        part.read_text("utf-8")
        for part in sorted(Path(output_dir, dataset).glob("*.csv"))
    ]
    return [
        files[0].splitlines()[0],
        *(line for text in files for line in text.splitlines()[1:]),
    ]


def test_report_delivery_writes_csv_files_to_fixed_paths(
    spark_at_scale, sample_dir, output_dir
):
    jobs.desk_report_delivery(
        spark_at_scale, sample_dir, output_dir, lag=30, reports=["payback"]
    )
    jobs.desk_report_delivery(spark_at_scale, sample_dir, output_dir)
    assert read_exported_lines(output_dir, "账号升级") == [
        "账号,ID,日期",
        "Alpha,aa01,2019/01/10",
        "Beta,bb02,2019/03/01",
        "Gamma,cc03,2019/02/01",
    ]
    assert read_exported_lines(output_dir, "商务收入") == [
        "账号,ID,日期,金额",
        "Alpha,aa01,2019/01/10,300",
        "Alpha,aa01,2019/02/02,",
        "Beta,bb02,2019/03/10,200",
        "Gamma,cc03,2019/02/15,90",
    ]
    assert read_exported_lines(output_dir, "payback") == [
        ",支出,总收入,日收入,本月收入,平均日收入,回本率",
        "投放小说,100,83,18,58,5.8,0.83",
        "其中：投放小说第一批,70,35,10,10,1,0.50",
        "投放小说第二批,20,45,0,40,4,2.25",
        "投放老年号,150,75,20,60,6,0.50",
        "投放未运营,50,,,,,0.00",
        "投放合计,300,158,38,118,11.8,0.53",
        "暖风派单,100,200,100,170,17,2.00",
        "合计,400,358,138,288,28.8,0.90",
    ]


def test_blocked_delivery_lists_missing_handles_and_preserves_existing_output(
    spark, sample_dir, unreconciled_dir, output_dir
):
    jobs.desk_report_delivery(spark, sample_dir, output_dir, reports=["deals"])
    initial_lines = read_exported_lines(output_dir, "商务收入")
    result_df = jobs.desk_report_delivery(
        spark, unreconciled_dir, output_dir, reports=["deals"]
    )
    assert result_df.isEmpty()
    assert read_exported_lines(output_dir, MISSING_HANDLES_TABLE) == [
        "account_id",
        "cc03",
    ]
    assert (
        read_exported_lines(output_dir, "商务收入") == initial_lines
        and not Path(output_dir, "payback").exists()
    )


def test_deal_report_requires_only_its_own_extract_and_workbooks(
    spark, sample_dir, tmp_path
):
    with Store(spark, tmp_path / "extract").release() as extract:
        for table in ("accounts", "notifications"):
            extract.replace(table, read_table(spark, sample_dir, table))
    files = {path: content for path, _, content in sample.tables()["workbook_files"]}
    sources = {
        "workbook_dir": write_tree(tmp_path / "tree", files),
        "extract_dir": extract.root,
    }
    lines_df = jobs.desk_report_delivery(spark, "unused", reports=["deals"], **sources)
    assert collect_sorted_rows(lines_df.groupBy("dataset").count()) == [
        ("商务收入", 5),
        ("账号升级", 4),
    ]
    assert jobs.deal_report_from_workbooks(spark, "unused", **sources).count() == 7
