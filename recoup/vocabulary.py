"""Headers, labels and codes used by the business teams and the publishing platform, verbatim."""

# Column headers of the manually maintained sheets. A duplicate header has the suffix ".1".
NAME_HEADER = "账号"
NICKNAME_HEADER = "昵称"
HANDLE_HEADER = "ID"
LABEL_HEADER = "类型"
DATE_HEADER = "日期"
ISSUE_DATE_HEADER = "发号日期"
AMOUNT_HEADER = "金额"
SECOND_AMOUNT_HEADER = "金额.1"
ORDER_HEADER = "单号"
ADVERTISER_HEADER = "客户"
PLACEMENT_HEADER = "位置"
TOPUP_HEADER_TOKEN = "充值"
RUNNING_TOPUP_HEADER = "累计充值"
NOVEL_AMOUNT_HEADER = "当日充值(分成后)"
DISPATCH_AMOUNT_HEADER = "当天充值（分成后）"
CHANNEL_HEADER = "渠道"
COST_HEADER = "成本"

# Folder names and file or sheet name substrings that identify a sheet's contents.
DEALS_FOLDER = "deals"
ROSTER_FOLDER = "roster"
SUPPLEMENT_FOLDER = "supplement"
DAILY_FOLDER = "daily"
HISTORY_FILE_TOKEN = "流量"
DISPATCH_FILE_TOKEN = "派单"
NOVEL_FILE_TOKEN = "回本"
DISPATCH_SHEET_NAME = "明细表"
NOVEL_SHEET_TOKENS = ("充值", "绑定平台服务号")
SNAPSHOT_SHEET_TOKEN = "."
FIRST_BATCH_TOKEN = "一"
SECOND_BATCH_TOKEN = "二"
LOCK_FILE_PREFIX = "~$"
RESAVED_FILE_MARK = " 副本"

# Codes used in the platform's database.
ACCOUNT_KEY_PREFIX = "gh_"
BOTTOM_SLOT = 1
INLINE_SLOT = 4
REPORTED_SLOTS = (BOTTOM_SLOT, INLINE_SLOT)
UPGRADE_NOTICE_TITLE = "帐号成功转为服务号的通知"
# Two characters used interchangeably in the word for "account".
ACCOUNT_SPELLINGS = ("账", "帐")

# Display titles of the published tables and their columns.
TABLE_TITLES = {"upgrades": "账号升级", "deals": "商务收入"}
DEAL_TITLES = {
    "account_name": NAME_HEADER,
    "account_id": HANDLE_HEADER,
    "date": DATE_HEADER,
    "amount": AMOUNT_HEADER,
}
NOVEL_TITLES = {
    "date": DATE_HEADER,
    "account_name": NICKNAME_HEADER,
    "account_id": HANDLE_HEADER,
    "amount": NOVEL_AMOUNT_HEADER,
    "source_tag": LABEL_HEADER,
}
DISPATCH_TITLES = {"date": DATE_HEADER, "amount": DISPATCH_AMOUNT_HEADER}
AD_TITLES = {
    "origin_id": "原始id",
    "account_name": NICKNAME_HEADER,
    "date": DATE_HEADER,
    "new_followers": "新增用户",
    "lost_followers": "取关用户",
    "total_followers": "总粉丝数",
    "bottom_views": "底部广告阅读量",
    "bottom_clicks": "底部广告点击量",
    "bottom_income": "底部广告收入",
    "inline_views": "文中广告阅读量",
    "inline_clicks": "文中广告点击量",
    "inline_income": "文中广告收入",
    "total_income": "收入合计",
}
PAYBACK_TITLES = {
    "spend": "支出",
    "total_revenue": "总收入",
    "day_revenue": "日收入",
    "month_revenue": "本月收入",
    "avg_daily_revenue": "平均日收入",
    "payback_ratio": "回本率",
}

# Row labels of the published payback report.
LINE_LABELS = {
    "novel": "投放小说",
    "novel_batch_1": "其中：投放小说第一批",
    "novel_batch_2": "投放小说第二批",
    "ads": "投放老年号",
    "idle": "投放未运营",
    "placed_total": "投放合计",
    "dispatch": "暖风派单",
    "grand_total": "合计",
}
