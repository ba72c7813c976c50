"""A synthetic four-account portfolio, small enough to calculate expected reports by hand."""

from datetime import date, datetime
from decimal import Decimal

from recoup.vocabulary import UPGRADE_NOTICE_TITLE
from tests.support.tables import FILE_MODIFIED_AT, build_sheet_tables
from tests.support.workbooks import workbook

_NOVEL_HEADERS = ["日期", "昵称", "ID"]
_DISPATCH_HEADERS = ["日期", "当天充值（分成后）", "渠道"]

WORKBOOKS = {
    "roster/清单.xlsx": {
        "3.1": [
            ["类型", "ID"],
            ["18年老年号", "Aa01"],
            ["17年", "dd04"],
            ["18年老年号", "bb02"],
            [18, "ee05"],
        ],
        "3.2": [
            ["类型", "ID"],
            ["18年A", "xx09"],
            ["18年B", "cc03"],
            ["18年B", "bb02"],
            ["18年A", "yy10"],
        ],
        "汇总": [["类型", "ID"], ["18年", "zz11"]],
    },
    "supplement/补录.xlsx": {
        "补录": [["账号", "ID", "日期"], ["Gamma", "CC03", 43497]]
    },
    "deals/two amounts.xlsx": {
        "明细": [
            ["账号", "ID", "发号日期", "金额", "金额"],
            ["Alpha", "AA01", datetime(2019, 1, 10, 8), 900, 300],
            ["Alpha", "aa01", date(2019, 1, 9), 900, 600],
            ["Alpha", "aa01", date(2019, 2, 2), 500, None],
            [None, "aa01", date(2019, 2, 1), 900, 900],
        ],
        "草稿": [
            ["账号", "ID", "日期", "金额"],
            ["Alpha", "aa01", date(2019, 2, 3), 777],
        ],
    },
    "deals/one amount (1).xlsx": {
        "明细": [
            ["账号", "ID", "发号日期", "金额"],
            ["Beta", "bb02", 43534, 200],
            ["Beta", "bb02", date(2019, 3, 11), 250],
        ]
    },
    "deals/narrow.xlsx": {
        "明细": [
            ["账号", "ID", "日期", "金额"],
            ["Gamma", "cc03", "待定", 70],
            ["Gamma", "cc03", "2019-03-01", 80],
            ["Gamma", "cc03", date(2019, 2, 15), 90],
            ["Delta", "dd04", date(2019, 3, 1), 60],
        ]
    },
    "daily/流量主.xlsx": {
        "存档": [["原始id", "日期", "收入合计"], ["gh_a", date(2018, 3, 15), 40]]
    },
    "daily/流量主旧.xlsx": {
        "存档": [["原始id", "日期", "收入合计"], ["gh_a", date(2018, 4, 1), 3]]
    },
    "daily/派单A.xlsx": {
        "汇总": [_DISPATCH_HEADERS, [43534, 999, "东"]],
        "明细表": [
            _DISPATCH_HEADERS,
            [43534.9, 100, "东"],
            [datetime(2019, 3, 1, 8, 30), 50, None],
        ],
    },
    "daily/派单B.xlsx": {
        "明细表": [
            _DISPATCH_HEADERS,
            [date(2019, 2, 28), 30, "西"],
            [date(2019, 3, 11), 20, "西"],
        ]
    },
    "daily/回本.xlsx": {
        "第一批充值": [
            [*_NOVEL_HEADERS, "当日充值", "累计充值"],
            [43534, "Alpha", "aa01", 10, 999],
            [date(2019, 2, 1), "Alpha", "aa01", 20, 999],
        ],
        "第二批充值": [
            [*_NOVEL_HEADERS, "充值金额"],
            [date(2019, 3, 5), "Beta", "bb02", 40],
        ],
        "第一批十二月充值": [
            [*_NOVEL_HEADERS, "充值"],
            [date(2018, 12, 1), "Beta", "bb02", 5],
        ],
        "绑定平台服务号": [
            [*_NOVEL_HEADERS, "充值"],
            [date(2019, 3, 10), "Beta", "bb02", 8],
        ],
        "充值说明": [
            [*_NOVEL_HEADERS, "备注"],
            [date(2019, 3, 10), "Beta", "bb02", 999],
        ],
        "汇总": [[*_NOVEL_HEADERS, "充值"], [date(2019, 3, 10), "Beta", "bb02", 999]],
    },
}

# Line number, business line, spend, total/day/month revenue, daily average and payback ratio.
EXPECTED_PAYBACK = [
    (1, "novel", 100, 83, 18, 58, 5.8, 0.83),
    (2, "novel_batch_1", 70, 35, 10, 10, 1.0, 0.5),
    (3, "novel_batch_2", 20, 45, 0, 40, 4.0, 2.25),
    (4, "ads", 150, 75, 20, 60, 6.0, 0.5),
    (5, "idle", 50, None, None, None, None, 0.0),
    (6, "placed_total", 300, 158, 38, 118, 11.8, 158 / 300),
    (8, "dispatch", 100, 200, 100, 170, 17.0, 2.0),
    (9, "grand_total", 400, 358, 138, 288, 28.8, 0.895),
]

_FOLLOWER_DAYS = [
    ("gh_a", date(2018, 8, 31)),
    ("gh_a", date(2018, 9, 1)),
    ("gh_a", date(2019, 3, 9)),
    ("gh_a", date(2019, 3, 10)),
    ("gh_b", date(2019, 3, 9)),
    ("gh_b", date(2019, 3, 10)),
    ("gh_d", date(2019, 3, 10)),
]
_SLOT_CENTS = [
    ("gh_a", date(2018, 8, 31), 1, 900),
    ("gh_a", date(2018, 9, 1), 1, 1000),
    ("gh_a", date(2018, 9, 1), 4, 500),
    ("gh_a", date(2019, 3, 9), 1, 700),
    ("gh_a", date(2019, 3, 10), 1, 1250),
    ("gh_a", date(2019, 3, 10), 1, 1250),
    ("gh_a", date(2019, 3, 10), 4, 750),
    ("gh_a", date(2019, 3, 10), 2, 9999),
    ("gh_b", date(2019, 3, 8), 1, 400),
    ("gh_b", date(2019, 3, 10), 4, 300),
    ("gh_d", date(2019, 3, 10), 1, 100),
]
_SPEND = {
    "novel": 100,
    "novel_batch_1": 70,
    "novel_batch_2": 20,
    "ads": 150,
    "idle": 50,
    "dispatch": 100,
}


def tables(workbooks: dict = WORKBOOKS) -> dict[str, list]:
    """Build all input tables, including each workbook as both sheet rows and a raw file."""
    return {
        "accounts": [
            ("gh_a", "Alpha", "Aa01", 2, 1),
            ("gh_b", "Beta", "bb02", 2, 1),
            ("gh_c", "Gamma", "cc03", 2, 0),
            ("gh_d", "Delta", "dd04", 2, 1),
        ],
        "follower_daily": [
            (*key, 1000, 10, 5, FILE_MODIFIED_AT) for key in _FOLLOWER_DAYS
        ],
        "ad_slot_daily": [
            (*key, 500, 20, cents, FILE_MODIFIED_AT) for *key, cents in _SLOT_CENTS
        ],
        "notifications": [
            (1, "gh_a", UPGRADE_NOTICE_TITLE, datetime(2019, 2, 1, 9)),
            (2, "gh_a", UPGRADE_NOTICE_TITLE, datetime(2019, 1, 10, 15)),
            (3, "gh_b", UPGRADE_NOTICE_TITLE, datetime(2019, 3, 1)),
            (4, "gh_c", "其他通知", datetime(2019, 1, 5, 10)),
            (5, "gh_d", UPGRADE_NOTICE_TITLE, datetime(2019, 1, 1, 10)),
        ],
        "line_spend": [(line, Decimal(spend)) for line, spend in _SPEND.items()],
        "workbook_files": [
            (path, FILE_MODIFIED_AT, workbook(sheets))
            for path, sheets in workbooks.items()
        ],
        **build_sheet_tables(workbooks),
    }
