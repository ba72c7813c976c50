from datetime import date

import pyarrow.parquet as pq
import pytest

from recoup.sinks.store import Store
from recoup.sources import queries
from recoup.sources.folders import read_folder
from recoup.sources.input_check import INPUT_PROBLEMS_TABLE, MissingInputError
from recoup.sources.queries import (
    workbook_file_routing,
    workbook_input_check,
    workbook_sheet_scan,
)
from recoup.sources.schemas import schema_ddl
from recoup.sources.workbooks import (
    ALL_SHEETS,
    FIRST_SHEET,
    UNREADABLE_TABLE,
    SheetSelector,
    scan_workbooks,
    explode_cells,
    sheet_rows,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.tables import FILE_MODIFIED_AT, write_tables
from tests.support.workbooks import build_xlsx_archive, read_cells, workbook, write_tree


def scan_workbook_cells(spark, content: bytes, sheets: SheetSelector = ALL_SHEETS):
    files = spark.createDataFrame(
        [("book.xlsx", FILE_MODIFIED_AT, content)], schema_ddl("workbook_files")
    )
    return explode_cells(sheet_rows(scan_workbooks(files, sheets)))


def make_second_row_sheet(*cells: str) -> dict[str, str]:
    return {"sheet": f'<row r="2">{"".join(cells)}</row>'}


def test_scan_parses_all_cell_types(spark):
    shared_strings = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    sheet = make_second_row_sheet(
        '<c r="A2" t="s"><v>0</v></c>',
        '<c r="B2" t="s"><v>1</v></c>',
        '<c r="C2" t="inlineStr"><is><t> a_x000D_&amp;b </t></is></c>',
        '<c r="D2" t="str"><f>A2</f><v>result</v></c>',
        '<c r="E2"><f>1/4</f><v>2.50E-1</v></c>',
        '<c r="F2" t="e"><f>1/0</f><v>#DIV/0!</v></c>',
        '<c r="G2" s="1"/>',
        '<c r="AA2" t="b"><v>0</v></c>',
        '<c t="d"><v>2019-03-10T08:30:00Z</v></c>',
    )
    assert collect_sorted_rows(
        scan_workbook_cells(spark, build_xlsx_archive(sheet, shared_strings)),
        "col_no",
        "kind",
        "value",
    ) == [
        (0, "text", "rich text"),
        (2, "text", " a\r&b "),
        (3, "text", "result"),
        (4, "number", "2.50E-1"),
        (26, "bool", "false"),
        (27, "datetime", "2019-03-10 08:30:00"),
    ]


def test_number_format_distinguishes_dates_from_numbers(spark):
    date_formats = (14, 22, 31, 57, "yyyy/mm/dd", 'm"月"d"日"', "[$-804]HH:MM", "[h]")
    number_formats = (
        0,
        4,
        "General",
        "0.00E+00",
        "0.00;[Red]-0.00",
        '0" days"',
        r"0\d",
        "0_m",
    )
    formats = date_formats + number_formats
    sheet = make_second_row_sheet(
        *[f'<c s="{style}"><v>43534</v></c>' for style in range(len(formats))]
    )
    kinds = collect_sorted_rows(
        scan_workbook_cells(spark, build_xlsx_archive(sheet, formats=formats)),
        "col_no",
        "kind",
    )
    assert [kind for _, kind in kinds] == ["datetime"] * len(date_formats) + [
        "number"
    ] * len(number_formats)


@pytest.mark.parametrize(("from_1904", "serial"), [(False, 43533), (True, 42071)])
def test_timestamps_use_workbook_date_system_and_round_to_nearest_second(
    spark, from_1904, serial
):
    values = [f"{serial}.9999999", f"{serial}.354166666664", "20190301"]
    sheet = make_second_row_sheet(*[f'<c s="1"><v>{value}</v></c>' for value in values])
    assert collect_sorted_rows(
        scan_workbook_cells(spark, build_xlsx_archive(sheet, from_1904=from_1904)),
        "col_no",
        "kind",
        "value",
    ) == [
        (0, "datetime", "2019-03-10 00:00:00"),
        (1, "datetime", "2019-03-09 08:30:00"),
        (2, "number", "20190301"),
    ]


def test_scan_renames_blank_and_duplicate_headers_and_preserves_row_numbers(spark):
    content = workbook(
        {"sheet": [["金额", None, "金额", "金额", 7], [], [1, 2, 3, 4, 5, 6]]}
    )
    expected_headers = ["金额", "Unnamed: 1", "金额.1", "金额.2", "7", "Unnamed: 5"]
    actual = collect_sorted_rows(
        scan_workbook_cells(spark, content), "row_no", "col_no", "header"
    )
    assert actual == [
        (3, col_no, header) for col_no, header in enumerate(expected_headers)
    ]


@pytest.mark.parametrize(
    ("sheets", "chosen"),
    [
        (FIRST_SHEET, [(0, "汇总")]),
        (SheetSelector(names=("明细",)), [(2, "明细")]),
        (SheetSelector(tokens=(".", "表")), [(1, "3.1"), (3, "明细表")]),
        (SheetSelector(names=("absent",)), []),
    ],
)
def test_sheets_are_selected_by_position_name_or_token(spark, sheets, chosen):
    content = workbook(dict.fromkeys(["汇总", "3.1", "明细", "明细表"], [["a"], [1]]))
    assert (
        collect_sorted_rows(
            scan_workbook_cells(spark, content, sheets), "sheet_index", "sheet_name"
        )
        == chosen
    )
    selected_cells = scan_workbook_cells(spark, content).filter(sheets.selected())
    assert collect_sorted_rows(selected_cells, "sheet_index", "sheet_name") == chosen


def test_corrupt_workbook_is_quarantined_without_partial_rows(
    spark, tmp_path, output_dir
):
    valid_content = workbook({"sheet": [["日期"], [date(2019, 3, 10)]]})
    # These files are intentionally corrupt.
    corrupt_files = {
        "cut off.xlsx": valid_content[: len(valid_content) // 2],
        "empty.xlsx": b"",
        "plain text.xlsx": "账号,ID\n".encode(),
        "row out of range.xlsx": build_xlsx_archive(
            {"sheet": f'<row r="{10**30}"><c><v>1</v></c></row>'}
        ),
        "second sheet broken.xlsx": build_xlsx_archive(
            {**make_second_row_sheet("<c><v>1</v></c>"), "other": "<row>"}
        ),
        "string missing.xlsx": build_xlsx_archive(
            make_second_row_sheet('<c t="s"><v>9</v></c>')
        ),
        "wrong address.xlsx": build_xlsx_archive(
            make_second_row_sheet('<c r="ZZZZZZ2"><v>1</v></c>')
        ),
    }
    files = {
        **corrupt_files,
        "whole.xlsx": valid_content,
        "a/~$whole.xlsx": valid_content,
        "~$lock.xlsx": b"owner",
    }
    rows = [(path, FILE_MODIFIED_AT, content) for path, content in files.items()]
    data_dir = write_tables(tmp_path / "data", {"workbook_files": rows})

    cells = workbook_sheet_scan(spark, data_dir, output_dir=output_dir)
    assert collect_sorted_rows(cells, "file_path", "value") == [
        ("whole.xlsx", "2019-03-10 00:00:00")
    ]
    reasons = dict(
        collect_sorted_rows(Store(spark, output_dir).read("unreadable_workbooks"))
    )
    assert reasons.keys() == corrupt_files.keys() and all(reasons.values())

    for query in (
        queries.scan_first_sheet,
        queries.scan_named_sheet,
        queries.scan_matching_sheets,
    ):
        assert {
            row.file_path for row in query(spark, data_dir, None, output_dir).collect()
        } <= {"whole.xlsx"}
        assert (
            dict(collect_sorted_rows(Store(spark, output_dir).read(UNREADABLE_TABLE)))
            == reasons
        )


def test_folder_scan_includes_hidden_and_empty_files(spark, tmp_path, output_dir):
    valid_content = workbook({"sheet": [["金额"], [7]]})
    names = [
        "a.xlsx",
        "_b 100%.xlsx",
        ".c.xlsx",
        "_d=1.xlsx",
        "_metadata.xlsx",
        "_old/e.xlsx",
    ]
    readable_files = {
        f"deals/{name}": valid_content
        for name in (*names, "f._COPYING_", ".g=1/h.xlsx")
    }
    files = readable_files | {"deals/empty.xlsx": b"", "deals/_empty.xlsx": b""}
    workbook_dir = write_tree(tmp_path / "work books", files)
    rows = [(path, FILE_MODIFIED_AT, content) for path, content in files.items()]
    data_dir = write_tables(tmp_path / "data", {"workbook_files": rows})

    cells = workbook_sheet_scan(spark, "unused", workbook_dir, output_dir)
    assert collect_sorted_rows(cells, "file_path", "value") == [
        (path, "7") for path in sorted(readable_files)
    ]
    quarantine = Store(spark, output_dir).read(UNREADABLE_TABLE)
    assert collect_sorted_rows(quarantine, "file_path") == [
        ("deals/_empty.xlsx",),
        ("deals/empty.xlsx",),
    ]
    routed_files = collect_sorted_rows(
        workbook_file_routing(spark, "unused", workbook_dir)
    )
    assert len(routed_files) == len(files) and routed_files == collect_sorted_rows(
        workbook_file_routing(spark, data_dir)
    )


def test_input_check_reports_missing_files_sheets_headers_and_rows(
    spark, tmp_path, output_dir
):
    deal_headers = ["账号", "ID", "金额", "发号日期"]
    novel_headers = ["日期", "昵称", "ID", "当日充值"]
    workbook_dir = write_tree(
        tmp_path / "tree",
        {
            "deals/ok.xlsx": workbook(
                {"a": [deal_headers, [1], [], [2]], "draft": [["x"], [1]]}
            ),
            "deals/bare.xlsx": workbook({"a": [["账号", "金额"], [1]]}),
            "deals/blank.xlsx": workbook({"a": [deal_headers]}),
            # This file's second sheet is intentionally corrupt.
            "deals/broken.xlsx": build_xlsx_archive(
                {**make_second_row_sheet("<c><v>1</v></c>"), "other": "<row>"}
            ),
            "deals/~$ok.xlsx": b"lock",
            "deals/old/unread.xlsx": b"",
            "daily/派单回本.xlsx": workbook(
                {
                    "明细": [["日期"], [1]],
                    "充值": [novel_headers, [1]],
                    "旧充值": [novel_headers[1:]],
                    "充值说明": [["x"], [1]],
                }
            ),
            "daily/流量1.xlsx": workbook({"a": [["日期", "收入合计"], [1]]}),
            "daily/流量2.xlsx": b"",
            "supplement/s.xlsx": workbook({"a": [["ID", "日期"], [1]]}),
        },
    )
    assert collect_sorted_rows(workbook_input_check(spark, "unused", workbook_dir)) == [
        ("deals", "deals/bare.xlsx", "missing_header", 1, 1, 1),
        ("deals", "deals/blank.xlsx", "no_rows", 1, 0, 0),
        ("deals", "deals/broken.xlsx", "unreadable", 0, 0, 0),
        ("deals", "deals/ok.xlsx", "ok", 1, 0, 2),
        ("dispatch", "daily/派单回本.xlsx", "no_sheet", 0, 0, 0),
        ("history", "daily/流量1.xlsx", "ok", 1, 0, 1),
        ("novel", "daily/派单回本.xlsx", "missing_header", 2, 1, 1),
        ("roster", None, "no_file", 0, 0, 0),
        ("supplement", "supplement/s.xlsx", "ok", 1, 0, 1),
    ]
    with pytest.raises(MissingInputError, match="2 expected"):
        workbook_input_check(spark, "unused", workbook_dir, output_dir, strict=True)
    problems = collect_sorted_rows(
        Store(spark, output_dir).read(INPUT_PROBLEMS_TABLE), "role", "problem"
    )
    assert len(problems) == 6
    assert {
        ("deals", "ID, 日期 or 发号日期"),
        ("dispatch", "明细表"),
        ("novel", "日期"),
    } < set(problems)


def test_folder_and_table_sources_return_same_rows(spark, tmp_path, sample_dir):
    files = pq.read_table(f"{sample_dir}/workbook_files.parquet").to_pylist()
    workbook_dir = write_tree(
        tmp_path / "work books", {row["file_path"]: row["content"] for row in files}
    )
    for query in (workbook_sheet_scan, workbook_file_routing):
        folder_result = query(spark, "unused", workbook_dir=workbook_dir)
        assert collect_sorted_rows(folder_result) == collect_sorted_rows(
            query(spark, sample_dir)
        )


def test_file_name_filter_matches_literal_substring(spark, tmp_path):
    names = ["a[1].xlsx", "a1.xlsx", "sub/b[1] 100%.xlsx"]
    workbook_dir = write_tree(tmp_path, dict.fromkeys(names, b"content"))
    matched_paths = collect_sorted_rows(
        read_folder(spark, workbook_dir, name_contains="[1]"), "file_path"
    )
    assert matched_paths == [(names[0],), (names[2],)]


def test_scan_matches_reference_reader_on_realistic_files(spark, given_dir):
    files = pq.read_table(f"{given_dir}/workbook_files.parquet").to_pylist()
    expected = [
        (row["file_path"], *cell)
        for row in files
        for cell in read_cells(row["content"])
    ]
    assert len(expected) > 10_000
    assert collect_sorted_rows(workbook_sheet_scan(spark, given_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("query", "is_chosen"),
    [
        (queries.scan_first_sheet, lambda index, name: index == 0),
        (queries.scan_named_sheet, lambda index, name: name == "明细表"),
        (
            queries.scan_matching_sheets,
            lambda index, name: "充值" in name or "绑定平台服务号" in name,
        ),
    ],
)
def test_selective_scans_match_reference_reader(spark, given_dir, query, is_chosen):
    files = pq.read_table(f"{given_dir}/workbook_files.parquet").to_pylist()
    cells = [
        (row["file_path"], *cell)
        for row in files
        for cell in read_cells(row["content"])
    ]
    expected = sort_rows(cell for cell in cells if is_chosen(*cell[1:3]))
    assert (
        expected
        and collect_sorted_rows(explode_cells(query(spark, given_dir))) == expected
    )
