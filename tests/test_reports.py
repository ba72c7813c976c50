"""Test the sample portfolio's ledgers and reports against hand-calculated values."""

from datetime import date, datetime

import pytest

from recoup.ledgers import queries as ledgers
from recoup.ledgers.books import Books
from recoup.reports.payback import build_payback_report
from recoup.reports.periods import summarize_periods
from recoup.reports.reconciliation import reconcile
from recoup.settings import AS_OF, Rules
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.sample import EXPECTED_PAYBACK


def test_roster_uses_only_last_introduced_label_per_sheet(spark, sample_dir):
    assert collect_sorted_rows(ledgers.cohort_roster(spark, sample_dir)) == [
        ("aa01",),
        ("bb02",),
        ("cc03",),
    ]


@pytest.mark.parametrize(
    ("rules", "handles"),
    [
        (Rules(every_label=True), "aa01 bb02 cc03 xx09 yy10"),
        (Rules(cohort_token="17"), "dd04"),
    ],
)
def test_rules_control_roster_membership(spark, sample_dir, rules, handles):
    roster_df = Books.open(spark, sample_dir, rules).roster
    assert [handle for (handle,) in collect_sorted_rows(roster_df)] == handles.split()


def test_upgrade_dates_use_earliest_notice_and_fall_back_to_supplement(
    spark, sample_dir
):
    assert collect_sorted_rows(ledgers.upgrade_dates(spark, sample_dir)) == [
        ("aa01", "Alpha", datetime(2019, 1, 10, 15)),
        ("bb02", "Beta", datetime(2019, 3, 1)),
    ]
    assert collect_sorted_rows(ledgers.upgrade_backfill(spark, sample_dir)) == [
        ("aa01", "Alpha", date(2019, 1, 10), "notice"),
        ("bb02", "Beta", date(2019, 3, 1), "notice"),
        ("cc03", "Gamma", date(2019, 2, 1), "supplement"),
    ]


def test_deals_are_sorted_and_bounded_by_upgrade_and_as_of_dates(
    spark_at_scale, sample_dir
):
    deals = ledgers.post_upgrade_deals(spark_at_scale, sample_dir).collect()
    assert [(deal.account_id, deal.date, deal.amount) for deal in deals] == [
        ("aa01", date(2019, 1, 10), 300),
        ("aa01", date(2019, 2, 2), None),
        ("bb02", date(2019, 3, 10), 200),
        ("cc03", date(2019, 2, 15), 90),
    ]


def test_daily_ad_total_is_null_when_slot_is_missing(spark, sample_dir):
    columns = ["origin_id", "date", "bottom_income", "inline_income", "total_income"]
    assert collect_sorted_rows(
        ledgers.ad_revenue_daily(spark, sample_dir), *columns
    ) == [
        ("gh_a", date(2018, 9, 1), 10, 5, 15),
        ("gh_a", date(2019, 3, 9), 7, None, None),
        ("gh_a", date(2019, 3, 10), 12.5, 7.5, 20),
        ("gh_b", date(2019, 3, 9), None, None, None),
        ("gh_b", date(2019, 3, 10), None, 3, None),
    ]


def test_dispatch_ledger_is_sorted_by_date_with_nulls_last(spark_at_scale, messy_dir):
    dates = [
        row.date for row in ledgers.dispatch_ledger(spark_at_scale, messy_dir).collect()
    ]
    assert None in dates and dates == sorted(dates, key=lambda day: day or date.max)


def test_payback_subtotals_include_lines_but_exclude_batches(spark, sample_dir):
    assert_same_rows(
        collect_sorted_rows(build_payback_report(Books.open(spark, sample_dir), AS_OF)),
        EXPECTED_PAYBACK,
    )


@pytest.mark.parametrize(
    ("rules", "line", "total_day_month"),
    [
        (Rules(missing_slot_as_zero=True), "ads", (85, 23, 70)),
        (Rules(every_history_file=True), "ads", (78, 20, 60)),
        (Rules(month_to_date=True), "grand_total", (358, 138, 228)),
        (Rules(ad_start=date(2019, 1, 1)), "ads", (60, 20, 60)),
    ],
)
def test_each_rule_independently_affects_report(
    spark, sample_dir, rules, line, total_day_month
):
    report_df = build_payback_report(Books.open(spark, sample_dir, rules), AS_OF)
    rows = collect_sorted_rows(
        report_df, "line", "total_revenue", "day_revenue", "month_revenue"
    )
    assert (line, *total_day_month) in rows


def test_period_summary_includes_text_dates_only_in_total(spark, sample_dir):
    summary_df = summarize_periods(ledgers.deal_ledger(spark, sample_dir), AS_OF)
    assert collect_sorted_rows(summary_df) == [(1650, 200, 510, 51.0)]


def test_period_summary_is_zero_for_empty_ledger(spark, empty_dir):
    summary_df = summarize_periods(ledgers.novel_ledger(spark, empty_dir), AS_OF)
    assert collect_sorted_rows(summary_df) == [(0, 0, 0, 0.0)]


def test_reconciliation_fails_when_counts_match_but_keys_differ(spark):
    roster_df, records_df = (
        spark.createDataFrame(handles, "string").toDF("account_id")
        for handles in (["a", "b", "c", "d"], ["a", "a", "x", None])
    )
    checks_df = reconcile(roster_df, {"list": records_df})
    assert collect_sorted_rows(checks_df) == [("list", 4, 4, "equal", 3, 1, 1, False)]
