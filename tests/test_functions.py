from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct

from recoup.functions.cells import cell_amount, cell_date, cell_text, cell_by_header
from recoup.functions.dates import written_date
from recoup.functions.money import from_cents, money, multiply_money
from recoup.functions.text import extract_file_name, extract_folder, handle, tidy_handle
from recoup.settings import as_of_day
from recoup.sources.schemas import CELL_TYPE


@pytest.fixture
def assert_maps(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def check(column_fn, dtype: str, cases: list[tuple]) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {dtype}"
        )
        results = [
            result for (result,) in input_df.select(column_fn("value")).collect()
        ]
        assert results == [expected for _, expected in cases]

    return check


def test_cell_date_parses_only_serial_dates_and_datetimes(assert_maps):
    cases = [
        (("number", "43534"), date(2019, 3, 10)),
        (("number", "43534.99999"), date(2019, 3, 10)),
        (("number", "3.5"), date(1900, 1, 2)),
        (("number", "-0.5"), date(1899, 12, 30)),
        (("number", "-693593"), date.min),
        (("number", "-693594"), None),
        (("number", "2958465.9"), date.max),
        (("number", "2958466"), None),
        (("number", "1e300"), None),
        (("number", "NaN"), None),
        (("datetime", "2019-03-10 23:59:59"), date(2019, 3, 10)),
        (("datetime", "2019-03-10 25:00:00"), None),
        (("datetime", "0000-03-10 00:00:00"), None),
        (("datetime", "12019-3-10 00:00:00"), None),
        (("datetime", "2019"), None),
        (("datetime", "2019-03-10T08:30:00"), None),
        (("datetime", "2019-3-1 8:30:00.00"), None),
        (("datetime", "2019-03".ljust(19)), None),
        (("number", "4.3534E+4"), date(2019, 3, 10)),
        (("number", "43534d"), None),
        (("number", "0x1p15"), None),
        (("text", "2019-03-10"), None),
        (("bool", "true"), None),
        ((None, "43534"), None),
        (None, None),
    ]
    assert_maps(cell_date, CELL_TYPE, cases)


def test_cell_amount_parses_only_numeric_cells(assert_maps):
    cases = [
        (("number", "96.5"), Decimal("96.5")),
        (("number", "-1.5E-8"), Decimal("-0.00000002")),
        (("number", "1E20"), None),
        (("text", "96.5"), None),
        (None, None),
    ]
    assert_maps(cell_amount, CELL_TYPE, cases)


def test_money_rounds_doubles_half_up(assert_maps):
    invalid_cases = [
        (value, None) for value in (float("nan"), float("-inf"), 1e20, None)
    ]
    assert_maps(money, "double", [(0.123456785, Decimal("0.12345679")), *invalid_cases])


def test_from_cents_is_exact_across_bigint_range(assert_maps):
    cases = [
        (-5, Decimal("-0.05")),
        (2**63 - 1, Decimal("92233720368547758.07")),
        (None, None),
    ]
    assert_maps(from_cents, "bigint", cases)


def test_multiply_money_preserves_eight_decimal_places(assert_maps):
    cases = [
        (Decimal(text), Decimal(text) * 3)
        for text in ("1.23456789", "-0.00000001", "7")
    ]
    assert_maps(
        lambda value: multiply_money(value, lit(3).cast("long")), "decimal(28,8)", cases
    )


def test_text_dates_must_be_complete_and_valid_with_consistent_separators(assert_maps):
    valid = ["2019-3-1", " 2019/03/01 ", "2019.3.01", "2019年3月1日"]
    invalid = [
        "2019-2-29",
        "2019/3-1",
        "3月1日",
        "20190301",
        "0000-1-1",
        "2019-3-1\n",
        "\t2019-3-1",
    ]
    cases = [(text, date(2019, 3, 1)) for text in valid] + [
        (text, None) for text in invalid
    ]
    assert_maps(written_date, "string", cases)


def test_handle_only_lowercases(assert_maps):
    assert_maps(
        handle, "string", [(" ÄB_1 ", " äb_1 "), ("ＡＢ", "ａｂ"), (None, None)]
    )


def test_tidy_handle_normalizes_full_width_characters_and_trims_spaces(assert_maps):
    assert_maps(tidy_handle, "string", [("　ａ＿１！～ ", "a_1!~"), ("a b\t", "a b\t")])


def test_paths_split_at_last_slash(assert_maps):
    cases = [
        ("a/b/c.xlsx", ("a/b", "c.xlsx")),
        ("c.xlsx", ("", "c.xlsx")),
        ("a/", ("a", "")),
    ]
    assert_maps(
        lambda path: struct(extract_folder(path), extract_file_name(path)),
        "string",
        cases,
    )


def test_cell_by_header_returns_first_match_or_null(spark):
    df = spark.createDataFrame(
        [(["a", "a", "b"], [("text", "left"), ("text", "right")])],
        f"headers array<string>, cells array<{CELL_TYPE}>",
    )
    result = df.select(*[cell_text(cell_by_header(header)) for header in "abc"]).first()
    assert tuple(result) == ("left", None, None)


def test_as_of_day_subtracts_lag_from_run_date():
    assert as_of_day(date(2019, 3, 1)) == date(2019, 2, 28)
    assert as_of_day(date(2019, 3, 1), lag=0) == date(2019, 3, 1)
    with pytest.raises(ValueError, match="negative"):
        as_of_day(date(2019, 3, 1), lag=-1)
