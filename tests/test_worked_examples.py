"""Test each query against hand-calculated results on the synthetic sample portfolio or a variant.

The SQL definitions and the code could share a logic error, so the expected values are
derived independently of both.
"""

from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

import pytest

from recoup import catalog
from tests.support import sample
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import FILE_MODIFIED_AT, sheet_rows, write_tables
from tests.support.together import run_checks_concurrently

QUERIES = catalog.queries()
AUGUST = date(2018, 8, 1)
SEPTEMBER = date(2018, 9, 1)
DECEMBER = date(2018, 12, 1)
TWO = "two amounts.xlsx"
ONE = "one amount (1).xlsx"
NARROW = "narrow.xlsx"


def jan(day: int = 1) -> date:
    return date(2019, 1, day)


def feb(day: int = 1) -> date:
    return date(2019, 2, day)


def mar(day: int = 1) -> date:
    return date(2019, 3, day)


def at(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 8)


def deals(
    *rows: list, file: str = "a.xlsx", saved_at: datetime = FILE_MODIFIED_AT
) -> list[dict]:
    return sheet_rows(
        file, {"明细": [["账号", "ID", "日期", "金额", "客户"], *rows]}, saved_at
    )


def roster(label: str, saved_on: date) -> list[dict]:
    return sheet_rows(
        f"{saved_on}.xlsx", {"3.1": [["类型", "ID"], [label, "AA01"]]}, at(saved_on)
    )


@dataclass
class Example:
    """Expected ``rows`` for a query filtered by ``where``, with optional sample table overrides."""

    rows: list[tuple]
    where: str = "true"
    tables: dict[str, list] = field(default_factory=dict)


EXAMPLES = {
    "cohort_membership": Example(
        [
            ("17", "dd04", 1, 1, False),
            ("18", "aa01", 1, 1, True),
            ("18", "bb02", 2, 2, True),
            ("18", "cc03", 1, 1, True),
            ("18", "xx09", 1, 1, False),
            ("18", "yy10", 1, 1, False),
        ]
    ),
    "ad_slots_side_by_side": Example(
        [
            ("gh_b", mar(8), 500, 20, 4, *[None] * 3),
            ("gh_b", mar(10), *[None] * 3, 500, 20, 3),
        ],
        "origin_id = 'gh_b'",
    ),
    "ad_revenue_with_history": Example(
        [
            ("gh_a", None, date(2018, 3, 15), *[None] * 9, 40, "history"),
            (
                "gh_a",
                "Alpha",
                SEPTEMBER,
                10,
                5,
                1000,
                500,
                20,
                10,
                500,
                20,
                5,
                15,
                "database",
            ),
        ],
        "year(date) = 2018",
    ),
    "roster_reconciliation": Example(
        [
            ("notices", 3, 2, "short", 1, 0, 0, False),
            ("appended", 3, 3, "equal", 0, 0, 0, True),
            ("backfilled", 3, 3, "equal", 0, 0, 0, True),
        ]
    ),
    "period_summary": Example(
        [
            ("ads", 75, 20, 60, 6),
            ("dispatch", 200, 100, 170, 17),
            ("novel", 83, 18, 58, 5.8),
            ("post_upgrade_deals", 590, 200, 200, 20),
        ]
    ),
    "deal_period_summary": Example(
        [
            ("account", "aa01", 900, 0, 0, 0),
            ("account", "bb02", 450, 450, 45, 200),
            ("account", "cc03", 240, 0, 0, 0),
            ("account", "dd04", 60, 60, 6, 0),
            ("all", None, 1650, 510, 51, 200),
        ]
    ),
    "novel_batch_overlap": Example(
        [
            ("both", 1, 1, 5, 0, 0),
            ("first_only", 2, 1, 30, 10, 10),
            ("second_only", 1, 1, 40, 0, 40),
            ("neither", 1, 1, 8, 8, 8),
        ]
    ),
    "daily_line_revenue": Example(
        [
            ("ads", mar(9), 2, 2, 0),
            ("ads", mar(10), 2, 1, 20),
            ("dispatch", mar(10), 1, 0, 100),
            ("dispatch", mar(11), 1, 0, 20),
            ("novel", mar(10), 2, 0, 18),
        ],
        "date >= '2019-03-09'",
    ),
    "monthly_revenue_rollup": Example(
        [
            (feb(), "novel", 20, 0.4, None),
            (feb(), "ads", 0, 0, None),
            (feb(), "placed_total", 20, 0.4, None),
            (feb(), "dispatch", 30, 0.6, None),
            (feb(), "grand_total", 50, 1, None),
            (mar(), "novel", 58, 58 / 248, 38),
            (mar(), "ads", 20, 20 / 248, 20),
            (mar(), "placed_total", 78, 78 / 248, 58),
            (mar(), "dispatch", 170, 170 / 248, 140),
            (mar(), "grand_total", 248, 1, 198),
        ],
        "year(month) = 2019",
    ),
    "revenue_calendar": Example(
        [
            ("ads", mar(2), 0, 0, 0, 55, 55 / 150),
            ("ads", mar(10), 20, 20 / 7, 20, 75, 0.5),
            ("dispatch", mar(2), 0, 80 / 7, 50, 80, 0.8),
            ("dispatch", mar(10), 100, 100 / 7, 150, 180, 1.8),
            ("novel", mar(2), 0, 0, 0, 25, 0.25),
            ("novel", mar(10), 18, 58 / 7, 58, 83, 0.83),
        ],
        "date IN (DATE '2019-03-02', DATE '2019-03-10')",
    ),
    "payback_milestones": Example(
        [
            ("ads", 25, 37.5, date(2018, 3, 15), 0),
            ("ads", 50, 75, mar(10), 0),
            ("ads", 75, 112.5, None, 37.5 / 2),
            ("ads", 100, 150, None, 75 / 2),
            ("novel", 25, 25, feb(1), 0),
            ("novel", 50, 50, mar(5), 0),
            ("novel", 75, 75, mar(10), 0),
            ("novel", 100, 100, None, 17 / 5.8),
        ],
        "line <> 'dispatch'",
    ),
    "payback_roll_forward": Example(
        [
            ("ads", mar(1), 40, 0, 0, 0, 0, 2, 42),
            ("ads", mar(6), 42, 1.5, 0, 0, 0, 0, 43.5),
            ("ads", mar(8), 43.5, 0, 2.5, 0, 0, 0, 46),
            ("ads", mar(9), 46, 0, 4, 0, 0, 0, 50),
            ("dispatch", mar(11), 0, 100, 80, 20, 0, 0, 200),
            ("novel", mar(11), 0, 18, 65, 0, 0, 0, 83),
        ],
        tables={
            "roster_rows": roster("18年", mar(1)),
            "follower_daily": [
                ("gh_a", day, 9, 1, 1, at(loaded))
                for day, loaded in (
                    (feb(20), feb(21)),
                    (mar(5), mar(6)),
                    (mar(5), mar(9)),
                )
            ],
            "ad_slot_daily": [
                ("gh_a", feb(20), 1, 5, 1, 100, at(feb(21))),
                ("gh_a", feb(20), 4, 5, 1, 100, at(feb(21))),
                ("gh_a", mar(5), 1, 5, 1, 100, at(mar(6))),
                ("gh_a", mar(5), 1, 5, 1, 100, at(mar(7))),
                ("gh_a", mar(5), 1, 5, 1, 200, at(mar(8))),
                ("gh_a", mar(5), 4, 5, 1, 50, at(mar(6))),
            ],
        },
    ),
    "payback_report_corrected": Example(
        [
            (4, "ads", 150, 88, 23, 30, 3, 88 / 150, 13),
            (8, "dispatch", 100, 200, 100, 150, 15, 2, 0),
        ],
        "line_no IN (4, 8)",
    ),
    "ad_slot_upsert": Example(
        [("gh_a", DECEMBER, 1, None, 1, 2, at(mar(2)))],
        tables={
            "ad_slot_daily": [
                ("gh_a", DECEMBER, 1, 9, 9, 900, at(DECEMBER)),
                ("gh_a", DECEMBER, 1, 5, 1, 100, at(mar(2))),
                ("gh_a", DECEMBER, 1, None, 1, 200, at(mar(2))),
            ]
        },
    ),
    "follower_upsert": Example(
        [
            ("gh_a", DECEMBER, 9, None, 1, at(DECEMBER), at(feb()), True),
            ("gh_b", DECEMBER, 9, 2, 1, at(DECEMBER), at(feb()), False),
        ],
        tables={
            "follower_daily": [
                *[
                    (account, DECEMBER, 9, 2, 1, at(DECEMBER))
                    for account in ("gh_a", "gh_b")
                ],
                ("gh_a", DECEMBER, 9, None, 1, at(feb())),
                ("gh_b", DECEMBER, 9, 2, 1, at(feb())),
            ]
        },
    ),
    "deal_ledger_incremental": Example(
        [("a.xlsx", "a 副本.xlsx", 2, "甲", "x", jan(), 6)],
        tables={
            "deal_rows": deals(
                ["甲", "x", jan(), 5], ["甲", "x", jan(), 6], saved_at=at(jan())
            )
            + deals(["甲", "X", jan(), 6], file="a 副本.xlsx")
        },
    ),
    "roster_label_history": Example(
        [
            ("aa01", 1, "A", at(jan()), at(feb()), False),
            ("aa01", 2, "B", at(feb()), at(mar()), False),
            ("aa01", 3, "A", at(mar()), None, True),
        ],
        tables={
            "roster_rows": sum(map(roster, "AABA", (jan(), jan(9), feb(), mar())), [])
        },
    ),
    "duplicate_deals": Example(
        [("x", mar(10), 5, None, None, 3, 2, "a.xlsx", 2, 10)],
        tables={
            "deal_rows": deals(["甲", "x", mar(10), 5], ["甲", "X", 43534, 5])
            + deals(
                ["乙", "x", mar(10), 5], ["甲", "x", mar(10), 5, "客"], file="b.xlsx"
            )
        },
    ),
    "near_duplicate_deal_files": Example(
        [("4.xlsx", "5.xlsx", 4, 0.8)],
        tables={
            "deal_rows": [
                row
                for size in (3, 4, 5)
                for row in deals(
                    *[["甲", "x", mar(), n] for n in range(size)], file=f"{size}.xlsx"
                )
            ]
        },
    ),
    "order_total_check": Example(
        [
            ("a.xlsx", "B", 2, 1, 9, 4, 5, "sum_differs"),
            ("a.xlsx", "C", 1, 0, None, 3, None, "no_total"),
            ("a.xlsx", "D", 2, 0, 2, 2, 0, "totals_differ"),
        ],
        tables={
            "deal_rows": sheet_rows(
                "a.xlsx",
                {
                    "明细": [
                        ["单号", "金额", "金额"],
                        *(["A", 9, 4], ["A", None, 5], ["B", 9, 4], ["B", 9, None]),
                        *(["C", None, 3], ["D", 1, 1], ["D", 2, 1]),
                    ]
                },
            )
        },
    ),
    "text_date_recovery": Example(
        [
            (NARROW, 2, "cc03", "待定", 70, None, False),
            (NARROW, 3, "cc03", "2019-03-01", 80, mar(), True),
        ]
    ),
    "deal_audit_sample": Example(
        [
            ("a.xlsx", 4, "aa01", mar(), 1, 25_000, 1),
            ("a.xlsx", 6, "aa01", mar(), 99_000, 125_000, 2),
        ],
        tables={
            "deal_rows": deals(
                *[["甲", "aa01", mar(), n] for n in (24_999, -5, 1, 1000, 99_000, 7)]
            )
        },
    ),
    "unknown_handle_matches": Example(
        [
            (" ａa01", 1, 5, "aa01", 0, 1),
            ("bb2", 2, 6, "bb02", 1, 1),
            ("zz", 1, 7, None, None, 0),
        ],
        tables={
            "deal_rows": deals(
                *(["甲", " Ａa01", mar(), 5], ["甲", "bb2", mar(), 6], ["甲", "BB2"]),
                *(["甲", "zz", mar(), 7], ["甲", "CC03", mar(), 8]),
            )
        },
    ),
    "account_identity_clusters": Example(
        [
            ("aa01", "aa01", 3),
            ("bb02", "aa01", 3),
            ("x", "aa01", 3),
            ("cc03", "cc03", 1),
        ],
        "account_id <> 'dd04'",
        {"deal_rows": deals(["Alpha", "X"], ["Beta", "x"], ["", "x"], ["", "cc03"])},
    ),
    "roster_missing_upgrades": Example([("cc03", "no_notice", True, 3, 240)]),
    "upgrade_date_conflicts": Example([("aa01", 2, jan(10), feb(1), "notice", 1, 300)]),
    "ad_income_restatements": Example(
        [(mar(5), 2, 1, 1, 1, 3.5, 2.5)],
        tables={
            "ad_slot_daily": [
                ("gh_a", mar(5), slot, 5, 1, cents, at(mar(loaded)))
                for slot, cents, loaded in (
                    (1, 100, 6),
                    (1, 300, 7),
                    (4, 50, 7),
                    (2, 900, 6),
                )
            ]
        },
    ),
    "ad_income_leakage": Example(
        [
            (AUGUST, "before_start", 1, 9, 1),
            (SEPTEMBER, "reported", 2, 15, 1),
            (mar(), "other_slot", 1, Decimal("99.99"), 99.99 / 134.99),
            (mar(), "not_in_roster", 1, 1, 1 / 134.99),
            (mar(), "no_follower_row", 1, 4, 4 / 134.99),
            (mar(), "one_sided", 2, 10, 10 / 134.99),
            (mar(), "reported", 2, 20, 20 / 134.99),
        ]
    ),
    "follower_balance_audit": Example(
        [
            (account, day, 1000, 1005, -5)
            for account, day in (
                ("gh_a", SEPTEMBER),
                ("gh_a", mar(10)),
                ("gh_b", mar(10)),
            )
        ]
    ),
    "follower_feed_gaps": Example(
        [("gh_a", mar(8), mar(10), 3, 2, 27)],
        tables={
            "follower_daily": [
                ("gh_a", mar(day), None, 1, 1, FILE_MODIFIED_AT) for day in (6, 7, 11)
            ]
        },
    ),
    "topup_running_total_audit": Example(
        [("回本.xlsx", 0, 3, "aa01", 20, 999, 1019, -20)]
    ),
    "account_revenue_by_month": Example(
        [
            ("aa01", AUGUST, 9, 0, 0, 9),
            ("aa01", SEPTEMBER, 15, 0, 0, 15),
            ("aa01", jan(), 0, 0, 900, 900),
            ("aa01", feb(), 0, 20, 0, 20),
            ("aa01", mar(), 27, 10, 0, 37),
            ("bb02", DECEMBER, 0, 5, 0, 5),
            ("bb02", mar(), 7, 48, 200, 255),
            ("cc03", feb(), 0, 0, 90, 90),
            ("dd04", mar(), 1, 0, 60, 61),
        ]
    ),
    "top_accounts_by_month": Example(
        [
            (feb(), 1, "cc03", 90, 90 / 110, None),
            (feb(), 2, "aa01", 20, 20 / 110, 1),
            (mar(), 1, "bb02", 255, 255 / 353, None),
            (mar(), 2, "dd04", 61, 61 / 353, None),
            (mar(), 3, "aa01", 37, 37 / 353, 2),
        ],
        "month >= '2019-02-01'",
    ),
    "revenue_concentration": Example(
        [
            ("aa01", 981, 1, 981, 981 / 1392, "A"),
            ("bb02", 260, 2, 1241, 1241 / 1392, "A"),
            ("cc03", 90, 3, 1331, 1331 / 1392, "B"),
            ("dd04", 61, 4, 1392, 1, "C"),
        ]
    ),
    "account_ad_payback": Example(
        [("gh_a", 30, 75, 54, 75 / 54, SEPTEMBER), ("gh_b", 20, 0, 36, 0, None)],
        tables={"line_spend": [("ads", Decimal(90))]},
    ),
    "dispatch_channel_payback": Example(
        [
            ("all", None, None, 3, 180, 100, 1.3),
            ("channel", None, None, 1, 30, 60, 0.5),
            ("channel", "东", None, 2, 150, 40, 2.5),
            ("month", None, None, 1, 30, 60, 0.5),
            ("month", "东", mar(), 2, 150, 40, 2.5),
        ],
        tables={
            "topup_rows": sheet_rows(
                "派单.xlsx",
                {
                    "明细表": [
                        ["日期", "当天充值（分成后）", "渠道", "成本"],
                        *(
                            [mar(1), 100, "东", 40],
                            [mar(2), 50, "东"],
                            ["待定", 30, None, 60],
                        ),
                    ]
                },
            )
        },
    ),
    "account_deal_statement": Example(
        [
            ("aa01", 1, TWO, 2, jan(10), 300, 300, 300, 0),
            ("aa01", 2, TWO, 4, feb(2), None, 300, 0, 23),
            ("bb02", 1, ONE, 2, mar(10), 200, 200, 200, 9),
            ("cc03", 1, NARROW, 4, feb(15), 90, 90, 90, 14),
        ]
    ),
    "account_rate_card": Example(
        [
            ("aa01", None, 2, 300, 375, 450, 525, 600, 300),
            ("bb02", None, 2, 200, 212.5, 225, 237.5, 250, 200),
            ("cc03", None, 3, 70, 75, 80, 85, 90, 90),
            ("dd04", None, 1, *[60] * 6),
        ]
    ),
    "deal_price_per_follower": Example(
        [
            (TWO, 2, "aa01", jan(10), 300, jan(10), 600, 500),
            (TWO, 3, "aa01", jan(9), 600, None, None, None),
            (TWO, 4, "aa01", feb(2), None, jan(10), 600, None),
        ],
        "account_id = 'aa01'",
        {
            "follower_daily": [
                ("gh_a", day, total, 1, 1, FILE_MODIFIED_AT)
                for day, total in ((jan(10), 600), (feb(1), None), (feb(3), 9))
            ]
        },
    ),
    "advertiser_retention": Example(
        [(jan(), 0, 2, 2, 1, 3), (jan(), 2, 1, 2, 0.5, 8), (feb(), 0, 1, 1, 1, 0)],
        tables={
            "deal_rows": deals(
                *(["甲", "x", jan(5), 1, "A"], ["甲", "x", jan(9), 2, "B"]),
                *(["甲", "x", mar(1), 4, "A"], ["甲", "x", mar(2), 4, "A"]),
                *(["甲", "x", mar(11), 9, "B"], ["甲", "x", feb(), None, "C"]),
            )
        },
    ),
    "approx_heavy_accounts": Example(
        [("aa01", 3, 9), ("bb02", 2, 9), ("cc03", 3, 9), ("dd04", 1, 9)]
    ),
    "upgrade_before_after": Example(
        [("aa01", jan(10), 600, 300, 1, 2, 2, 4), ("cc03", feb(1), 0, 90, 0, 0, 0, 0)],
        tables={
            table: [
                ("gh_a", day, *metrics, FILE_MODIFIED_AT)
                for day in (
                    date(2018, 12, 10),
                    date(2018, 12, 11),
                    jan(10),
                    feb(8),
                    feb(9),
                )
            ]
            for table, metrics in (
                ("ad_slot_daily", (1, 5, 1, 100)),
                ("follower_daily", (9, 3, 1)),
            )
        },
    ),
    "upgrade_cohort_curve": Example(
        [
            (jan(), 0, 1, 1, 1, 300, 300),
            (jan(), 1, 1, 1, 1, 0, 300),
            (jan(), 2, 1, 0, 0, 0, 300),
            (feb(), 0, 1, 1, 1, 90, 90),
            (feb(), 1, 1, 0, 0, 0, 90),
            (mar(), 0, 1, 1, 1, 200, 200),
        ]
    ),
    "ad_slot_efficiency": Example(
        [
            ("gh_a", 1, mar(), 2, 1000, 40, 19.5, 0.04, 19.5, 12.25),
            ("gh_b", 1, mar(), 1, 500, 20, 4, 0.04, 8, 12.25),
            ("gh_d", 1, mar(), 1, 500, 20, 1, 0.04, 2, 12.25),
        ],
        "pos_type = 1 AND year(month) = 2019",
    ),
    "ad_income_anomalies": Example(
        [("gh_a", 1, feb(15), 15, 14, 10, (14 / 13) ** 0.5, 5 / (14 / 13) ** 0.5)],
        tables={
            "ad_slot_daily": [
                (account, feb(day), 1, 5, 1, cents, FILE_MODIFIED_AT)
                for account, last_day_cents in (("gh_a", 1500), ("gh_b", 1400))
                for day, cents in enumerate([*[900, 1100] * 7, last_day_cents], start=1)
            ]
        },
    ),
    "portfolio_followers_daily": Example(
        [
            (date(2018, 9, 8), 1, 1, 1000, 0, 0, 0),
            (date(2018, 9, 9), 0, 0, 0, 0, 0, None),
            (mar(10), 3, 0, 3000, 30, 15, 0.005),
        ],
        "date IN (DATE '2018-09-08', DATE '2018-09-09', DATE '2019-03-10')",
    ),
    "ad_rate_index": Example(
        [
            *(("account", "gh_a", 2, 2), ("account", "gh_b", 4, 2)),
            *(("day", "2019-03-01", 0.5, 2), ("day", "2019-03-03", 1.5, 2)),
        ],
        tables={
            "ad_slot_daily": [
                (
                    account,
                    mar(level),
                    1,
                    100,
                    1,
                    10_000 * rate * level,
                    FILE_MODIFIED_AT,
                )
                for account, rate in (("gh_a", 1), ("gh_b", 2))
                for level in (1, 3)
            ]
        },
    ),
    "novel_decay_curves": Example(
        [("x", 14, feb(1), feb(14), 8192, 0.5, 1)],
        tables={
            "topup_rows": sheet_rows(
                "回本.xlsx",
                {
                    "充值": [
                        ["日期", "ID", "充值"],
                        *([feb(14 - n), "x", 2**n] for n in range(14)),
                    ]
                },
            )
        },
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def check_example(name: str) -> None:
        example = EXAMPLES[name]
        result_df = QUERIES[name](
            spark, write_tables(base_dir / name, sample.tables() | example.tables)
        )
        assert_same_rows(
            collect_sorted_rows(result_df.filter(example.where)), example.rows
        )

    return run_checks_concurrently(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(request, comparisons, name):
    comparisons[request.node.name].result()


def test_breakdowns_reconcile_with_payback_report(spark, messy_dir):
    def run_query(name: str):
        return QUERIES[name](spark, messy_dir)

    report_totals = dict(
        collect_sorted_rows(run_query("payback_report"), "line", "total_revenue")
    )
    line_totals = {line: report_totals[line] for line in ("ads", "dispatch", "novel")}
    assert (
        dict(
            collect_sorted_rows(
                run_query("daily_line_revenue").groupBy("line").sum("revenue")
            )
        )
        == line_totals
    )
    closing_balances = collect_sorted_rows(
        run_query("payback_roll_forward"), "line", "run_date", "closing"
    )
    assert {line: balance for line, _, balance in closing_balances} == line_totals

    segment_totals = dict(
        collect_sorted_rows(
            run_query("novel_batch_overlap"), "segment", "total_revenue"
        )
    )
    assert sum(segment_totals.values()) == report_totals["novel"]
    assert (
        segment_totals["first_only"] + segment_totals["both"]
        == report_totals["novel_batch_1"]
    )
    assert (
        segment_totals["second_only"] + segment_totals["both"]
        == report_totals["novel_batch_2"]
    )


def test_counted_deal_totals_match_post_upgrade_deals(spark, messy_dir):
    counted_df = QUERIES["deal_row_disposition"](spark, messy_dir).filter(
        "disposition = 'counted'"
    )
    reported_deals = QUERIES["post_upgrade_deals"](spark, messy_dir).collect()
    totals = counted_df.groupBy().sum("row_count", "amount").first()
    assert totals == (
        len(reported_deals),
        sum(deal.amount or 0 for deal in reported_deals),
    )


def test_top_accounts_with_large_limit_returns_all_rows(spark, given_dir):
    ranked_df = QUERIES["top_accounts_by_month"](spark, given_dir, places=10**6)
    assert (
        ranked_df.count()
        == QUERIES["account_revenue_by_month"](spark, given_dir).count()
    )
