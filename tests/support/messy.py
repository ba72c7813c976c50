"""Synthetic portfolio with frequent examples of every data quality issue the inputs allow.

Values are sampled from small pools so that ties, duplicates and near matches are common. Malformed
cells and corrupt files are intentional.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from recoup.vocabulary import UPGRADE_NOTICE_TITLE
from tests.support import sample
from tests.support.tables import FILE_MODIFIED_AT, sheet_rows

_ORIGINS = [f"gh_{digit:x}" for digit in range(14)]
_HANDLES = [
    "aa01",
    "AA01",
    "bb02",
    "Bb02",
    "cc03",
    "dd04",
    "ee05",
    "ab01",
    "aa0",
    "ÄÖ7",
    "x",
    "",
]
_USER_ENTERED_HANDLES = [
    *_HANDLES,
    *["aa01"] * 6,
    " aa01",
    "ａａ０１　",
    "aa001",
    "ac01",
    "zz",
    " ",
    None,
]
_NAMES = ["甲", "乙", "丙", " 甲", 'a,"b"\nc\r\\', "", None]
_AMOUNTS = [10, 10, 20.5, 0, -7.25, 60_000, 130_000, 1.234567895, 1e-9, None]
_EDGE_CASE_AMOUNTS = [float("nan"), float("inf"), 1e21]
_EDGE_CASE_DATES = [
    *[
        None,
        True,
        3.5,
        -1.5,
        20190301,
        43534.999,
        date(2018, 3, 10),
        date(2017, 12, 31),
    ],
    *[
        "待定",
        "43534",
        "2019-3-1",
        " 2019.03.10 ",
        "2019年2月29日",
        "2019年3月1日",
        "2019/3-1",
    ],
    *["0000-1-1", "2019/3/11", "2019-3-1\n", "２０１９-3-1"],
    {"kind": "number", "value": "soon"},
    {"kind": "number", "value": "4.3534E4"},
    {"kind": "datetime", "value": "2019-02-30 00:00:00"},
    {"kind": "datetime", "value": "43534"},
    {"kind": "text", "value": None},
    {"kind": None, "value": "43534"},
]
_MODIFICATION_TIMES = [
    datetime(2018, 12, 31, 23, 59),
    datetime(2019, 1, 1),
    datetime(2019, 3, 1),
    FILE_MODIFIED_AT,
]
_DEAL_LAYOUTS = [
    ["账号", "ID", "日期", "金额", "客户", "位置"],
    ["账号", "ID", "发号日期", "金额", "金额", "单号"],
    ["日期", "发号日期", "账号", "ID", "金额", "客户", "单号", "金额"],
    ["账号", "ID"],
]
_TOPUP_LAYOUTS = [
    ["日期", "昵称", "ID", "当日充值", "累计充值"],
    ["ID", "累计充值", "日期", "充值"],
    ["日期", "渠道", "成本", "当天充值（分成后）", "备注", "备注"],
    ["渠道", "当天充值(分成后)", "成本"],
    ["日期", "备注"],
]


def tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables deterministically from ``seed``."""
    generator = _MessyDataGenerator(seed)
    return {
        "accounts": generator.accounts(),
        "follower_daily": generator.follower_rows(),
        "ad_slot_daily": generator.slot_rows(),
        "notifications": generator.notices(),
        "deal_rows": generator.deal_rows(),
        "topup_rows": generator.topup_rows(),
        "roster_rows": generator.roster_rows(),
        "upgrade_supplement": sheet_rows(
            "补录", {"补录": generator.sheet(["账号", "ID", "日期"], 14)}
        ),
        "ad_history": generator.history_rows(),
        "line_spend": [
            *[
                ("novel", Decimal("100000.00000001")),
                ("novel", None),
                ("novel", Decimal(50)),
            ],
            *[
                ("ads", Decimal(300)),
                ("idle", Decimal(0)),
                ("dispatch", Decimal(90_000_000)),
            ],
            *[("grand_total", Decimal(5)), ("other", Decimal(5))],
        ],
        "workbook_files": _make_workbook_files(),
    }


def _make_workbook_files() -> list[tuple]:
    files = sample.tables()["workbook_files"]
    paths = [
        "loose.xlsx",
        "deals/old/a.xlsx",
        "daily/~$流量.xlsx",
        "daily/派单回本流量.xlsx",
        "daily/x",
    ]
    copies = [(path, FILE_MODIFIED_AT, files[0][2]) for path in paths]
    return [
        *files,
        *copies,
        ("deals/empty.xlsx", FILE_MODIFIED_AT, b""),
        ("Deals/a.xlsx", FILE_MODIFIED_AT, b""),
    ]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def accounts(self) -> list[tuple]:
        aliases = [*_HANDLES, None]
        return [
            (key, self._pick(_NAMES), alias, 2, 1)
            for key, alias in zip(_ORIGINS, aliases)
        ]

    def follower_rows(self) -> list[tuple]:
        pools = [
            [100, 100, 98, 0, 7, None],
            [1] * 12 + [0, -1, 5, None],
            [3] * 12 + [1, None],
        ]
        return [
            (*key, *map(self._pick, pools), loaded_at)
            for key, loaded_at in self._deliveries()
        ]

    def slot_rows(self) -> list[tuple]:
        pools = [
            [0, 50, 50, 80, None],
            [0, 1, 1, 4, None],
            [100, 110] * 15 + [0, -40, 9000, None],
        ]
        return [
            (*key, slot, *map(self._pick, pools), loaded_at)
            for slot in (1, 2, 4)
            for key, loaded_at in self._deliveries()
        ]

    def notices(self) -> list[tuple]:
        titles = [UPGRADE_NOTICE_TITLE, f"{UPGRADE_NOTICE_TITLE} ", *"abcdefg", None]
        day_boundaries = [
            datetime(2019, 1, 1),
            datetime(2019, 2, 1),
            datetime(2019, 2, 9),
            None,
        ]
        rows = []
        for notice_id in self._random.sample(range(1000), 400):
            timestamp = self._pick(day_boundaries)
            if timestamp:
                steps = self._random.randint(-4, 4)
                timestamp += timedelta(
                    minutes=30 * steps, microseconds=self._pick([0, 0, 0, 1])
                )
            rows.append(
                (notice_id, self._pick(_ORIGINS), self._pick(titles), timestamp)
            )
        return rows

    def deal_rows(self) -> list[dict]:
        rows = []
        for file_index, headers in enumerate(_DEAL_LAYOUTS * 2):
            sheet = self.sheet(headers, 70)
            draft = self.sheet(headers, 3)
            n_copied_rows = self._pick([71, 71, 66, 58, 50, 1])
            for name, sheet_data in (
                (f"{file_index}.xlsx", sheet),
                (f"{file_index} 副本.xlsx", sheet[:n_copied_rows]),
            ):
                rows += sheet_rows(
                    name,
                    {"明细": sheet_data, "草稿": draft},
                    self._pick(_MODIFICATION_TIMES),
                )
        return rows

    def topup_rows(self) -> list[dict]:
        rows = []
        for file_index, name in enumerate(
            ["回本", "派单", "派单回本二", "周报", "回本一", "派单"]
        ):
            sheets = {
                sheet_name: self.sheet(
                    _TOPUP_LAYOUTS[(file_index + sheet_index) % len(_TOPUP_LAYOUTS)], 90
                )
                for sheet_index, sheet_name in enumerate(
                    ["充值", "明细表", "二月充值", "绑定平台服务号"]
                )
            }
            rows += sheet_rows(f"{name}{file_index}.xlsx", sheets)
        for row in rows[::17]:
            row["cells"] = row["cells"][:-2]
        for row in rows[::23]:
            row["headers"] = [*row["headers"][:-1], row["headers"][1]]
        return rows

    def roster_rows(self) -> list[dict]:
        rows = []
        for file_index in range(7):
            sheets = {
                name: self.sheet(["类型", "ID"], 9) for name in ("1.5", "汇总", "2.5")
            }
            modified_at = self._pick(_MODIFICATION_TIMES) + timedelta(
                hours=self._pick([0, 0, 5])
            )
            rows += sheet_rows(f"清单{file_index}.xlsx", sheets, modified_at)
        return rows

    def history_rows(self) -> list[dict]:
        headers = ["原始id", "日期", "新增用户", "收入合计"]
        return [
            row
            for name in ("关注.xlsx", "流量b.xlsx", "流量a.xlsx")
            for row in sheet_rows(name, {"存档": self.sheet(headers, 500)})
        ]

    def sheet(self, headers: list[str], n_rows: int) -> list[list]:
        rows = [[self._value(header) for header in headers] for _ in range(n_rows)]
        return [headers, *rows]

    def _value(self, header: str):
        if "日期" in header:
            day = date(2019, 3, 12) - timedelta(self._random.randint(0, 80))
            return self._pick(
                [
                    day,
                    day,
                    (day - date(1899, 12, 30)).days,
                    self._pick(_EDGE_CASE_DATES),
                ]
            )
        if "充值" in header or header == "成本":
            return self._pick([*_AMOUNTS, *_EDGE_CASE_AMOUNTS, "96.5", True])
        pools = {
            "ID": _USER_ENTERED_HANDLES,
            "账号": [*_NAMES[-3:], *[f"号{i}" for i in range(2000)]],
            "昵称": _NAMES,
            "金额": _AMOUNTS * 3 + _EDGE_CASE_AMOUNTS,
            "收入合计": [1.5, 2, -3, float("nan"), None],
            "新增用户": [4, 0, -2, None],
            "原始id": [*_ORIGINS, None],
            "类型": ["18年A", "18年B", "1718", "17年", "１８年", 18, None],
        }
        if header == "账号" and self._random.random() < 0.1:
            return self._pick(["", None])
        return self._pick(pools.get(header, ["p", "q", "P", "r", "s", "", None]))

    def _deliveries(self):
        """Yield each feed row's (account, day) key and load time, with gaps and duplicate keys."""
        for origin in _ORIGINS:
            start_date = self._pick(
                [date(2018, 8, 20), date(2019, 1, 15), date(2019, 1, 28)]
            )
            for day in (start_date + timedelta(offset) for offset in range(45)):
                for _ in range(self._pick([0, *[1] * 9, 2, 2, 3])):
                    delay = timedelta(self._pick([-1, 0, 1, 1, 1, 1, 2, 7, 8, 30]))
                    time_of_day = self._pick([time.min, time.max])
                    yield (origin, day), datetime.combine(day + delay, time_of_day)
